"""Held-out splits and bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(of: str, by: int) -> Column:
    """CRC-32 of an id written as text, modulo a number: a split that never moves."""
    return F.crc32(F.col(of).cast("string")) % by


def bounded_sample(rows: DataFrame, label: str, each: int) -> DataFrame:
    """At most so many rows of each label 0 and 1, drawn by a hash of the id; doc_id and label.

    The sample is small by its own bound, so joins may broadcast it.
    """
    rows = rows.select("doc_id", F.col(label).cast("int").alias("label"))
    drawn = [
        rows.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each) for value in (0, 1)
    ]
    return drawn[0].unionByName(drawn[1])
