"""Small in-memory text inputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def from_lines(spark: SparkSession, lines: Iterable[str], column: str = "text") -> DataFrame:
    """A one-column DataFrame of the given lines (for checks and examples)."""
    return spark.createDataFrame([(line,) for line in lines], f"{column} string")
