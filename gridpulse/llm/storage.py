"""Intermediate tables in the shared folder, and rows held aside from added columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stored(frame: DataFrame) -> DataFrame:
    """Write a table below ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat the work nor depend on executors that did it,
    and Spark knows the table's size when it plans a join.
    """
    spark = frame.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("spark.checkpoint.dir must name a folder that driver and executors share")
    path = f"{folder.rstrip('/')}/tables/{uuid.uuid4()}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def held(frame: DataFrame, *apart: str) -> DataFrame:
    """All columns but those apart as one, ``row``, so that no other column can clash with them.

    Columns apart that the frame has stay beside it; :func:`released` undoes this.
    """
    rest = [frame[name] for name in frame.columns if name.lower() not in apart]
    return frame.select(F.struct(*rest).alias("row"), *(name for name in frame.columns if name.lower() in apart))


def released(frame: DataFrame, names: list[str]) -> list[Column]:
    """The columns of these names of a held frame, from the row or beside it."""
    inside = frame.schema["row"].dataType.fieldNames()
    return [F.col("row")[name].alias(name) if name in inside else F.col(name) for name in names]
