"""Result tables that are safe to rewrite on a retry.

``BatchTable`` keeps what each micro-batch (or run) wrote in its own folder
``<path>/batch=<n>``; writing batch ``n`` again replaces only that folder,
so a retried micro-batch leaves the same state.

``VersionedTable`` is a keyed store on top of it: for every key, readers see
the rows of the newest version that wrote the key, and older values stay
for keys a newer batch did not touch (the latest-count store of the
popularity stream, streaming aggregates in update mode, per-cart
suggestions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import materialize

BATCH_COL = "batch"
BUCKET_COL = "bucket"
# Micro-batches between snapshots of a keyed store.
DEFAULT_SNAPSHOT_EVERY = 100
DEFAULT_BUCKETS = 64


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


class BatchTable:
    """Rows written batch by batch under ``<path>/batch=<n>``."""

    # Set by keyed stores whose keys are spread over bucket folders.
    bucket_by: str | None = None
    buckets = 0

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def _stored_schema(self) -> T.StructType:
        """The columns with those that folder names hold."""
        bucket = [T.StructField(BUCKET_COL, T.IntegerType())] if self.bucket_by else []
        return T.StructType(self.schema.fields + bucket + [T.StructField(BATCH_COL, T.LongType())])

    def _save(self, df: DataFrame, path: str) -> None:
        if self.bucket_by:
            bucket = F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets)).cast("int")
            df = df.withColumn(BUCKET_COL, bucket).repartition(BUCKET_COL)
            df.write.mode("overwrite").partitionBy(BUCKET_COL).parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)

    def write(self, df: DataFrame, batch: int) -> None:
        self._save(df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]),
                   f"{self.path}/{BATCH_COL}={int(batch)}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows, with the ``batch`` column; only batches < ``before`` if given."""
        full = self._stored_schema()
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], full)
        df = spark.read.schema(full).parquet(self.path)
        if before is not None:
            df = df.where(F.col(BATCH_COL) < F.lit(int(before)))
        return df

    def read_batch(self, spark: SparkSession, batch: int) -> DataFrame:
        """The rows of one batch, from its folder alone."""
        rows = spark.read.schema(self.schema).parquet(f"{self.path}/{BATCH_COL}={int(batch)}")
        return rows.select(*self.schema.names)

    def read_after(self, spark: SparkSession, batch: int, before: int | None = None) -> DataFrame:
        """Rows of batches above ``batch`` (and < ``before``), with the
        ``batch`` column; folders of earlier batches are not opened."""
        full = self._stored_schema()
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(jvm_path)] if fs.exists(jvm_path) else []
        numbers = [int(n.split("=", 1)[1]) for n in names if n.startswith(f"{BATCH_COL}=")]
        paths = [f"{self.path}/{BATCH_COL}={n}" for n in sorted(numbers)
                 if n > batch and (before is None or n < before)]
        if not paths:
            return spark.createDataFrame([], full)
        return spark.read.schema(full).option("basePath", self.path).parquet(*paths)


class VersionedTable(BatchTable):
    """Keyed store: per key, the rows of the highest ``version`` win.

    ``version`` defaults to the batch number.  Rows whose ``marker`` column
    is true only record that a key was rewritten (possibly to nothing) and
    are dropped on read.
    """

    def __init__(self, path: str, schema: T.StructType, keys: Sequence[str],
                 version: str | None = None, marker: str | None = None,
                 snapshot_every: int | None = DEFAULT_SNAPSHOT_EVERY,
                 bucket_by: str | None = None, buckets: int = DEFAULT_BUCKETS):
        """With ``bucket_by``, rows lie in a folder per bucket of that column,
        and ``current(touched=...)`` opens only the buckets it needs.  All rows
        of a key must have the same value in it."""
        super().__init__(path, schema)
        self.bucket_by, self.buckets = bucket_by, buckets
        self.keys = list(keys)
        self.version = version
        self.marker = marker
        self.snapshot_every = snapshot_every

    def write(self, df: DataFrame, batch: int) -> None:
        """Write batch ``batch``; every ``snapshot_every`` batches, also a snapshot."""
        super().write(df, batch)
        if self.snapshot_every and batch > 0 and batch % self.snapshot_every == 0:
            self.snapshot(df.sparkSession, batch)

    @property
    def snapshot_root(self) -> str:
        return f"{self.path}_snapshots"

    def _latest_snapshot(self, spark: SparkSession, before: int | None) -> int | None:
        """Newest snapshot taken at a batch below ``before`` (any when None)."""
        if not path_exists(spark, self.snapshot_root):
            return None
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(self.snapshot_root)
        fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        taken = []
        for status in fs.listStatus(jvm_path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("upto="):
                if path_exists(spark, f"{status.getPath().toString()}/_SUCCESS"):
                    taken.append(int(name.split("=", 1)[1]))
        taken = [t for t in taken if before is None or t < before]
        return max(taken) if taken else None

    def snapshot(self, spark: SparkSession, upto: int) -> None:
        """Write the view as of batch ``upto`` so later reads skip older folders.

        Older folders stay in place; readers only stop scanning them.  Only
        older snapshots are read, so a retried batch can replace its own.
        """
        view = self._resolve(self._rows(spark, upto + 1, self._latest_snapshot(spark, upto)))
        self._save(view.drop(BUCKET_COL), f"{self.snapshot_root}/upto={int(upto)}")

    def _rows(self, spark: SparkSession, before: int | None, taken: int | None) -> DataFrame:
        """Rows with their batch column: snapshot ``taken`` plus later batches."""
        if taken is None:
            return self.read(spark, before)
        full = self._stored_schema()
        base = spark.read.schema(full).parquet(f"{self.snapshot_root}/upto={taken}")
        return base.unionByName(self.read_after(spark, taken, before))

    def _resolve(self, rows: DataFrame) -> DataFrame:
        version = self.version or BATCH_COL
        newest = rows.groupBy(*[F.col(k).alias(f"_k_{k}") for k in self.keys]).agg(
            F.max(version).alias("_newest"))
        # Null-safe: a key column may be null (an aggregate group without a product).
        cond = [rows[k].eqNullSafe(newest[f"_k_{k}"]) for k in self.keys]
        result = (rows.join(newest, cond).where(F.col(version) == F.col("_newest"))
                  .drop("_newest", *[f"_k_{k}" for k in self.keys]))
        if self.marker:
            result = result.where(~F.col(self.marker))
        return result

    def _touched(self, rows: DataFrame, touched: DataFrame) -> DataFrame:
        """The rows whose ``bucket_by`` value is in ``touched``."""
        bucket = F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets)).cast("int")
        # At most one number per bucket.
        needed = [r[0] for r in touched.select(bucket).distinct().collect()]
        wanted = touched.select(F.col(self.bucket_by).alias("_touched")).distinct()
        return rows.where(F.col(BUCKET_COL).isin(needed)).join(
            wanted, F.col(self.bucket_by).eqNullSafe(F.col("_touched")), "left_semi")

    def current(self, spark: SparkSession, before: int | None = None,
                touched: DataFrame | None = None) -> DataFrame:
        """The newest rows of every key (of batches below ``before`` if given;
        only of keys with a ``bucket_by`` value in ``touched`` if given)."""
        columns = [f.name for f in self.schema.fields] + ([] if self.version else [BATCH_COL])
        if self.marker:
            columns.remove(self.marker)
        rows = self._rows(spark, before, self._latest_snapshot(spark, before))
        if touched is not None:
            rows = self._touched(rows, touched)
        return self._resolve(rows).select(*columns)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                         fmt: str = "parquet") -> None:
    """Write ``df`` replacing only the partitions it holds (a rerun of the
    same run or file replaces its rows instead of adding copies)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def replace_partitions(df: DataFrame, path: str, column: str, values: DataFrame) -> None:
    """Write ``df`` as the new content of every partition named in ``values``.

    ``values`` lists, in its column ``column``, all partitions that the run
    covers.  One that gets no rows now but has some from an earlier run ends
    up empty, so a corrected input leaves nothing behind.  A table without any
    rows still gets a file, from which readers learn its columns.
    """
    spark = df.sparkSession
    df = materialize(df)
    kept = (spark.read.schema(df.schema).parquet(path).select(column).distinct()
            if path_exists(spark, path) else df.select(column).limit(0))
    stale = (kept.join(values.select(column), column, "left_semi")
             .join(df.select(column), column, "left_anti").collect())
    if not stale and df.isEmpty():
        stale = values.select(column).limit(1).collect() or [(None,)]
    folder = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for row in stale:
        name = folder(column, None if row[0] is None else str(row[0]))
        df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{name}")
    overwrite_partitions(df, path, [column])
