"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by the reference points nearest to it. Every set of two of
these has an inverted list, so vectors meet exactly where they share two or more
nearest pivots; those that meet are compared by cosine in double precision. A pair
that shares more pivots meets in several lists and is counted in the one of its
two lowest shared pivots.

Long lists are dealt into blocks and every two blocks are compared in a task of
their own, so no task holds more than two blocks and no pair is left out. Links are
counted and joined into components inside the task; pairs are never written out.

Null, zero and non-finite vectors, and those with null components, link with
nothing. Vectors of different length never link, nor do rows that share an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.components import connected_components
from gridpulse.llm.storage import stored

COSINE = 0.95
PIVOTS = 256
#: Of two vectors at the cosine above, 999 in 1000 pairs share two of their seven nearest.
NEAREST = 7
#: Pivots closer than this to an earlier one are left out.
APART = 0.7
BLOCK = 2000
#: Vectors that one task takes on average.
TASK_ROWS = 20_000


def unit(vector: list | np.ndarray | None) -> np.ndarray | None:
    """The vector at length one, or nothing if it has no direction."""
    if vector is None:
        return None
    x = np.array(vector, float)  # null becomes not a number
    top = np.abs(x).max(initial=0)
    if not np.isfinite(top) or top == 0:
        return None
    x = x / top
    return x / np.sqrt(x @ x)


def choose_pivots(vectors: DataFrame, most: int = PIVOTS) -> dict[int, np.ndarray]:
    """Reference points by vector length, from a bounded sample drawn by a hash of the id."""
    sample = vectors.where("embedding is not null").orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * most)
    chosen: dict[int, list[np.ndarray]] = {}
    for (vector,) in sample.select("embedding").collect():
        if (x := unit(vector)) is not None:
            own = chosen.setdefault(len(x), [])
            if len(own) < most and (not own or (np.stack(own) @ x).max() < APART):
                own.append(x)
    return {size: np.stack(own) for size, own in chosen.items()}


def describe(vectors: DataFrame, pivots: dict[int, np.ndarray], nearest: int = NEAREST) -> DataFrame:
    """vec_id, the vector's bytes, nearest pivots in ascending order, and the lists that it is in."""
    kind = _number(vectors)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                x = unit(vector)
                if x is None or vec_id is None:
                    continue
                known = pivots.get(len(x))
                near = [] if known is None else np.sort(np.argsort(-(known @ x), kind="stable")[:nearest]).tolist()
                lists = [*combinations(near, 2)] if known is not None and len(known) > nearest else [(0, 0)]
                for column, value in zip(
                    out, (vec_id, np.array(vector, kind).tobytes(), near, [(len(x) << 32) | (a << 16) | b for a, b in lists]), strict=True
                ):
                    column.append(value)
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            yield pa.record_batch([pa.array(x, k) for x, k in zip(out, kinds, strict=True)], ["vec_id", "x", "near", "lists"])

    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(
        rows, "vec_id bigint, x binary, near array<int>, lists array<bigint>"
    )


def _number(vectors: DataFrame) -> str:
    """Numpy's name for the type of the components; single precision stays as small as it came."""
    return "f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "f8"


def _local_components(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches through the matrix of links."""
    out = ids.copy()
    todo = linked.any(axis=1)
    for start in np.argsort(ids, kind="stable"):
        if todo[start]:
            edge = np.array([start])
            todo[start] = False
            while len(edge):
                out[edge] = ids[start]
                edge = np.flatnonzero(linked[edge].any(axis=0) & todo)
                todo[edge] = False
    return out


def _compare(rows: pd.DataFrame, least: float, kind: str) -> pd.DataFrame:
    """Links of the vectors of one list and pair of blocks: id, number and component."""
    ids, block = rows["vec_id"].to_numpy(), rows["block"].to_numpy()
    x = np.stack([unit(np.frombuffer(b, kind)) for b in rows["x"]])
    first, second = divmod(int(rows["list"].iloc[0]) & 0xFFFFFFFF, 1 << 16)
    linked = (x @ x.T >= least) & (ids[:, None] != ids)
    if len(np.unique(block)) > 1:
        linked &= block[:, None] != block
    if second:
        lower = np.zeros((len(rows), second), np.float32)
        for i, near in enumerate(rows["near"]):
            lower[i, [p for p in near if p < second and p != first]] = 1
        linked &= lower @ lower.T == 0
    count = linked.sum(axis=1)
    some = np.flatnonzero(count)
    return pd.DataFrame({"vec_id": ids[some], "n": count[some], "to": _local_components(linked, ids)[some]})


def link_vectors(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """Per linked vector its number of links and component. vectors: vec_id, embedding."""
    made = stored(describe(vectors, choose_pivots(vectors)))
    entry = made.select("vec_id", F.explode("lists").alias("list"))
    size = entry.groupBy("list").agg(F.count("*").alias("size")).where("size > 1")
    blocks = size.select("list", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    total = size.agg(F.sum(F.col("size") * F.ceil(F.col("size") / BLOCK))).first()[0] or 0
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    cells = (
        made.select("vec_id", "x", "near", F.explode("lists").alias("list")).join(blocks, "list")
        .withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .withColumn("task", F.pmod(F.xxhash64("list", "low", "high"), F.lit(int(total // TASK_ROWS) + 1)))
    )

    kind = _number(vectors)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cell in rows.groupby(["list", "low", "high"], sort=False):
            if len(cell) > 1:
                found.append(_compare(cell, least, kind))
        return pd.concat(found) if found else pd.DataFrame({"vec_id": [], "n": [], "to": []})

    links = stored(cells.groupBy("task").applyInPandas(compare, "vec_id bigint, n bigint, to bigint"))
    count = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("to").alias("b")))
    return count.join(components.withColumnRenamed("node", "vec_id"), "vec_id")


def near_duplicate_vectors(spark, tables: str) -> DataFrame:
    """Every vector with its number of links and its component; one vector of each is kept."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    found = vectors.select("vec_id").join(link_vectors(vectors), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
