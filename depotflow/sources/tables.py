"""Reading the source tables.

A data set is a folder holding one Parquet table per source, named
``<table>.parquet`` (a file or a folder of part files).  Reads use the
declared schema, so column types never depend on what a file happens to hold,
and Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.sources.schemas import DDL, schema_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan source table ``name`` under ``root`` with its declared schema."""
    if name in DDL:
        return spark.read.schema(schema_of(name)).parquet(table_path(root, name))
    return spark.read.parquet(table_path(root, name))


class Sources:
    """Lazily opened source tables of one data set.

    ``Sources(spark, root).prep_lines`` is the ``prep_lines`` table.  Tables can
    be replaced with DataFrames (``Sources.of(...)``) to run a product on
    in-memory inputs, a stream's micro-batch or a filtered slice.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames = dict(frames)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Sources":
        return cls(spark, None, **frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"source table {name!r} was not given")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Sources":
        merged = dict(self._frames)
        merged.update(frames)
        return Sources(self.spark, self.root, **merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
