"""The purchase history and its quarantine, kept load by load.

Every load writes its rows to folders of its own.  A small manifest then names
the folders of all loads; it appears in one step, so readers see all of a load
or nothing of it, in both tables.  A file that is loaded again counts as its
newest load has it, so a load costs no more than its own files, however long the
history is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sinks.manifest import Manifest

PURCHASES = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("day_offset", T.DoubleType()),
    T.StructField("store_id", T.LongType()), T.StructField("store_zip", T.StringType()),
    T.StructField("customer_id", T.LongType()), T.StructField("customer_name", T.StringType()),
    T.StructField("customer_zip", T.StringType()), T.StructField("product", T.StringType()),
    T.StructField("product_id", T.LongType()), T.StructField("source_file", T.StringType())])
QUARANTINE = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])
FILES = T.StructType([T.StructField("source_file", T.StringType())])
SCHEMAS = {"purchases": PURCHASES, "quarantine": QUARANTINE, "files": FILES}
# Loads after which they are written together as one.
MERGE_AFTER = 50


class PurchaseHistory:
    """All loads below ``path``.  Loads are made one at a time."""

    def __init__(self, path: str, merge_after: int = MERGE_AFTER):
        self.path = path.rstrip("/")
        self.merge_after = merge_after
        self.manifest = Manifest(self.path)

    def loads(self, spark: SparkSession) -> list[str]:
        """The folders of the published loads, oldest first."""
        return self.manifest.read(spark) or []

    def _publish(self, spark: SparkSession, loads: list[str]) -> None:
        self.manifest.publish(spark, loads)

    def _write(self, tables: dict[str, DataFrame]) -> str:
        name = f"load-{uuid.uuid4().hex[:12]}"
        for table, schema in SCHEMAS.items():
            rows = tables[table]
            rows.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(f"{self.path}/{name}/{table}")
        return name

    def add(self, purchases: DataFrame, quarantine: DataFrame, files: DataFrame) -> None:
        """Publish a load: its rows in both tables, and all ``files`` it covers."""
        spark = purchases.sparkSession
        loads = self.loads(spark)
        loads.append(self._write({"purchases": purchases, "quarantine": quarantine, "files": files}))
        self._publish(spark, loads)
        if len(loads) > self.merge_after:
            self._publish(spark, [self._write({
                "purchases": self.purchases(spark), "quarantine": self.quarantine(spark),
                "files": self._read(spark, "files", loads).select("source_file").distinct()})])

    def _read(self, spark: SparkSession, table: str, loads: list[str]) -> DataFrame:
        rows = spark.createDataFrame([], SCHEMAS[table]).withColumn("_load", F.lit(0))
        for number, name in enumerate(loads):
            rows = rows.unionByName(spark.read.schema(SCHEMAS[table]).parquet(f"{self.path}/{name}/{table}")
                                    .withColumn("_load", F.lit(number)))
        return rows

    def _current(self, spark: SparkSession, table: str, loads: list[str] | None = None) -> DataFrame:
        loads = self.loads(spark) if loads is None else loads
        rows = self._read(spark, table, loads)
        if len(loads) < 2:
            return rows.drop("_load")
        newest = self._read(spark, "files", loads).groupBy(F.col("source_file").alias("_file")).agg(
            F.max("_load").alias("_newest"))
        outdated = [F.col("source_file") == F.col("_file"), F.col("_load") < F.col("_newest")]
        return rows.join(newest, outdated, "left_anti").drop("_load")

    def purchases(self, spark: SparkSession, loads: list[str] | None = None) -> DataFrame:
        """The purchase history as of the last published load, or as it was
        when ``loads`` were all."""
        return self._current(spark, "purchases", loads)

    def changed_purchases(self, spark: SparkSession, since: list[str]) -> DataFrame:
        """Rows that came or went since ``since`` were all loads."""
        new = [name for name in self.loads(spark) if name not in since]
        files = self._read(spark, "files", new).select("source_file").distinct()
        return self._read(spark, "purchases", new).drop("_load").unionByName(
            self.purchases(spark, since).join(files, "source_file", "left_semi"))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Invalid lines with the reason, as of the last published load."""
        return self._current(spark, "quarantine")
