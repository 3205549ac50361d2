"""Stored tables: one Parquet dataset per table under a directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name``: ``<dir>/<name>.parquet`` if present, else ``<dir>/<name>``."""
    file_form = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(file_form):
        return file_form
    return os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))
