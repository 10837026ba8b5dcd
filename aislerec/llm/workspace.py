"""Written intermediate results of one run, in the cluster's shared folder.

A job that needs a result more than once writes it here and reads it back.
The plan then starts from files that outlive any executor, and the shuffle
files behind it are deleted as soon as it is written.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_folder(spark, job)
        self._numbers = itertools.count()
        self._written: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read from its files."""
        path = f"{self.root}/{next(self._numbers)}"
        before = self.spark.conf.get(_CLEANUP, "false")
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, before)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._written.append((kept, path))
        return kept

    def drop(self, *frames: DataFrame) -> None:
        """Delete results that this workspace wrote and nothing reads any more."""
        for frame, name in self._written:
            if any(frame is x for x in frames):
                path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._written = [x for x in self._written if not any(x[0] is y for y in frames)]
