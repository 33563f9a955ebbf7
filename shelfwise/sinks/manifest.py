"""A small JSON value that names what readers may see, replaced in one step.

Writers put their tables in new folders first and then publish a value that
names them, so readers see all of a run or nothing of it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Manifest:
    """The values published below ``path``; the newest one counts."""

    def __init__(self, path: str):
        self.path = f"{path.rstrip('/')}/manifests"

    def _numbers(self, spark: SparkSession):
        folder = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return fs, sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def read(self, spark: SparkSession):
        """The newest value, or None before the first."""
        _, numbers = self._numbers(spark)
        if not numbers:
            return None
        return json.loads(spark.read.text(f"{self.path}/{numbers[-1]}.json", wholetext=True).first()[0])

    def publish(self, spark: SparkSession, value) -> None:
        """Replace the value; fails if another writer was faster."""
        fs, numbers = self._numbers(spark)
        path = spark._jvm.org.apache.hadoop.fs.Path
        final = path(f"{self.path}/{numbers[-1] + 1 if numbers else 0}.json")
        # Written under a name that readers skip, then renamed whole.
        draft = path(f"{self.path}/_{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(value).encode()))
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another run was published as {final.toString()}; run again")
