"""The tourist key: a grid cell and a calling code joined as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(*cols, sep: str = "_") -> Column:
    """Join the columns as plain decimal text with ``sep``, e.g. ``1_39``.

    NULL if any part is NULL (``concat`` semantics; ``concat_ws`` would skip
    NULL parts and silently build a wrong key).
    """
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def key_part(key, index: int = 1, sep: str = "_") -> Column:
    """The ``index``-th (0-based) part of a key; NULL when out of range."""
    return F.get(F.split(_col(key), sep, -1), index)
