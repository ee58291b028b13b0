"""Column-shaping helpers for layer tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_struct(df: DataFrame, column: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Lift the fields of struct ``column`` to top-level columns and drop the
    struct; with ``keep``, return only those columns afterwards."""
    out = df.select("*", F.col(f"{column}.*")).drop(column)
    return out.select(*keep) if keep is not None else out


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``{old: new}``; names not present are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
