"""Locating and reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (``<data_dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches the table whether it is one file or a folder.

    The file stream source needs a pattern (a bare file path is rejected as
    a base path), so the last character is written as a one-letter class.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
