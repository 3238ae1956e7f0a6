"""Intermediate tables of one job, kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import fresh_location


class Scratch:
    """Tables that a job writes once and reads several times.

    They lie below the folder of ``spark.checkpoint.dir``, so a lost executor
    costs a reread, not a recomputation. ``drop`` removes one of them; only
    tables that this object wrote can be named.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.root = fresh_location(spark, label)
        self.written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            self.written.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(conf).delete(path, True)
