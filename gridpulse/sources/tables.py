"""Parquet tables read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.schemas import TABLE_SCHEMAS
from gridpulse.session import work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Known tables are read with their declared schema (no inference); Parquet
    then binds columns by name and checks the types, and Catalyst prunes
    columns and pushes filters into the scan.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> tuple[DataFrame, ...]:
    """Read several tables of one folder."""
    return tuple(read_table(spark, data_dir, n) for n in names)


def stored(frame: DataFrame) -> DataFrame:
    """Write a table to the session's shared work folder and read it back.

    Later steps then neither repeat the work nor depend on executors that did it.
    """
    path = work_dir(frame.sparkSession, "stored")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
