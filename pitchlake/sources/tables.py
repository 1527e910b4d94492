"""Reading the source tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitchlake import schemas


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table from ``<source_dir>/<name>.parquet``, schema declared."""
    return spark.read.schema(schemas.SOURCES[name]).parquet(table_path(source_dir, name))


class Sources:
    """The six source tables of one data set, read lazily on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.SOURCES:
            return read_source(self.spark, self.source_dir, name)
        raise AttributeError(name)
