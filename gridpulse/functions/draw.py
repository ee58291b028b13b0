"""Reproducible pseudo-random draws computed from row content.

A draw is the first 8 hex digits of ``md5('<purpose>|<seed>|<id1>|<id2>...')``
read as an unsigned 32-bit integer, with NULL ids written as the empty string.
It depends only on the row's own values, so it survives task retries,
executor loss and any repartitioning, and it needs no shuffle or state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_RANGE = 2**32


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def draw_text(purpose: str, seed: int, *ids) -> Column:
    """The text that is hashed: purpose, seed and ids joined by '|'."""
    parts = [F.lit(purpose), F.lit(str(seed))]
    parts += [F.coalesce(_col(c).cast("string"), F.lit("")) for c in ids]
    # Every part is non-NULL here, so concat_ws keeps all separators.
    return F.concat_ws("|", *parts)


def stable_draw(purpose: str, seed: int, *ids) -> Column:
    """Unsigned 32-bit draw in ``[0, 2**32)`` from the MD5 of the draw text."""
    digest = F.md5(draw_text(purpose, seed, *ids))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def weighted_choice(
    draw: Column, values: Sequence[int], weights_bp: Sequence[int]
) -> Column:
    """Pick one of ``values`` by comparing ``draw mod 10000`` with cumulative
    weights given in basis points (they must add up to 10000).

    One draw is compared with all thresholds, so the shares are exactly the
    weights, unlike a chain of independent random draws. The choice is
    branch-free (the number of thresholds passed indexes the values), so the
    draw is computed once per row rather than once per threshold.
    """
    if len(values) != len(weights_bp) or sum(weights_bp) != 10000:
        raise ValueError("weights must match values and add up to 10000 basis points")
    r = F.pmod(draw, F.lit(10000))
    passed = F.lit(0)
    bound = 0
    for w in weights_bp[:-1]:
        bound += w
        passed = passed + (r >= F.lit(bound)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), passed + 1)
