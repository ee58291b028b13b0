"""Compress vectors to short codes by product quantisation.

Components become whole numbers, and every vector is cut into equal parts. Each part
position has a codebook, and a part is written as the number of its nearest entry.
Entries are found through a GNAT, a tree whose nodes hold a few entries as split
points, and for each subtree the range of its distances to each of them. A subtree
is left out only if a range shows that all of it is farther than the best entry so
far. Ranges are compared in rounded numbers with room for their error; entries, and
ties between them, in whole numbers.

Vectors that are null or hold null or non-finite components are dropped, as are those
of another length than the vector of the smallest id; that length must be a multiple
of the number of parts. A component of 2**18 or more stops the job: its squares would
not fit 64-bit integers. Repeated rows are coded alike and each counts in the averages.
An existing column ``compressed`` is replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.storage import held, released, stored

PARTS = 16
ENTRIES = 64
PASSES = 2
SCALE = 256
#: Components of this size or more are refused.
LARGEST = 1 << 18
#: Split points of a node; no more entries than this make a leaf.
SPLITS = 8
#: Room for rounding when distances are compared, as a share of them.
SLACK = 1e-12


class Node(NamedTuple):
    """Split points, the subtrees below them, and each subtree's least and greatest distance to each split point."""

    splits: np.ndarray
    below: list[Node | None]
    low: np.ndarray
    high: np.ndarray


def build_tree(entries: np.ndarray, members: np.ndarray) -> Node:
    """A GNAT over these members of the entries."""
    apart = np.sqrt(((entries[members][:, None] - entries[members]) ** 2).sum(axis=-1))
    if len(members) <= SPLITS:
        return Node(members, [], apart[:0], apart[:0])
    chosen = [0]
    while len(chosen) < SPLITS:  # the member farthest from all split points so far
        away = apart[chosen].min(axis=0)
        away[chosen] = -1
        chosen.append(int(away.argmax()))
    own = apart[chosen].argmin(axis=0)
    own[chosen] = -1
    groups = [np.flatnonzero(own == i) for i in range(SPLITS)]
    low = np.array([apart[chosen][:, group].min(axis=1, initial=np.inf) for group in groups])
    high = np.array([apart[chosen][:, group].max(axis=1, initial=0) for group in groups])
    below = [build_tree(entries, members[group]) if len(group) else None for group in groups]
    return Node(members[chosen], below, low, high)


def _search(node: Node, entries: np.ndarray, points: np.ndarray, best: np.ndarray, rows: np.ndarray) -> None:
    """Lower ``best``, squared distance * entries + number, by what the tree holds for these rows."""
    square = ((points[rows][:, None] - entries[node.splits]) ** 2).sum(axis=-1)
    best[rows] = np.minimum(best[rows], (square * len(entries) + node.splits).min(axis=1))
    away = np.sqrt(square)
    for i, subtree in enumerate(node.below):
        if subtree is None:
            continue
        reach = np.sqrt(best[rows] // len(entries))[:, None]
        room = SLACK * (away + reach + node.high[i])
        near = (away - reach <= node.high[i] + room) & (away + reach >= node.low[i] - room)
        if (some := near.all(axis=1)).any():
            _search(subtree, entries, points, best, rows[some])


def nearest_entries(entries: np.ndarray, points: np.ndarray, tree: Node | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest entry, of equally near ones the lowest, and its squared distance."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    _search(tree or build_tree(entries, np.arange(len(entries))), entries, points, best, np.arange(len(points)))
    return best % len(entries), best // len(entries)


def _whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers: vector, part, position within the part."""
    x = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    if np.abs(x).max(initial=0) > LARGEST * SCALE:
        raise ValueError(f"vectors must not hold components of {LARGEST} or more")
    return x.astype(np.int64).reshape(len(vectors), parts, -1)


def usable(vector: str) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


def starting_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """The parts of the vectors with the smallest ids: part, entry, position."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    rows = first["embedding"].combine_chunks()
    return _whole_numbers(rows, parts).transpose(1, 0, 2).copy() if len(rows) else np.zeros((parts, 0, 0), np.int64)


def improved_codebooks(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay.

    Every task sends one sum for each number of the codebooks, however many vectors it holds.
    """
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build_tree(book, np.arange(entries)) for book in books]
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            x = _whole_numbers(batch.column(0), parts)
            for i in range(parts):
                own, _ = nearest_entries(books[i], x[:, i], trees[i])
                np.add.at(total[i], own, np.pad(x[:, i], ((0, 0), (0, 1)), constant_values=1))
        flat = total.ravel()
        some = np.flatnonzero(flat)
        yield pa.record_batch([pa.array(some), pa.array(flat[some])], ["at", "n"])

    found = vectors.select("embedding").mapInArrow(sums, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n"))
    total = np.zeros(parts * entries * (width + 1), np.int64)
    for at, n in found.collect():  # no more rows than numbers in the codebooks
        total[at] = n
    total = total.reshape(parts, entries, width + 1)
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, passes: int = PASSES) -> tuple[DataFrame, np.ndarray]:
    """Add ``compressed`` (code and error of each vector) and give the codebooks: part, entry, position.

    vectors has vec_id and embedding. The code holds two hex digits for each part,
    the error is the squared distance between the scaled vector and its code.
    """
    if not 0 < entries <= 256:
        raise ValueError("two hex digits name at most 256 entries")
    kept = vectors.where(usable("embedding"))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    if first and first[0] % parts:
        raise ValueError(f"vectors of length {first[0]} cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("embedding") == (first[0] if first else 0))
    books = starting_codebooks(kept, parts, entries)
    for _ in range(passes if first else 0):
        books = improved_codebooks(kept, books)

    @F.arrow_udf(returnType="struct<code: string, error: bigint>")
    def code(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = [build_tree(book, np.arange(len(book))) for book in books]
        digits = pa.array([f"{i:02x}" for i in range(256)])
        for rows in columns:
            if len(rows) == 0:
                yield pa.array([], pa.struct([("code", pa.string()), ("error", pa.int64())]))
                continue
            x = _whole_numbers(rows, parts)
            found = [nearest_entries(books[i], x[:, i], trees[i]) for i in range(parts)]
            text = pc.binary_join_element_wise(*(digits.take(pa.array(own)) for own, _ in found), "")
            yield pa.StructArray.from_arrays([text, pa.array(sum(error for _, error in found))], ["code", "error"])

    names = [name for name in vectors.columns if name.lower() != "compressed"]
    rows = held(kept.select(*names), "embedding").withColumn("compressed", code("embedding"))
    return rows.select(*released(rows, names), "compressed"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks in order, comma-joined."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_vectors(spark, tables: str) -> DataFrame:
    """Every usable vector's code and error, the error of its label, and a digest of the codebooks."""
    coded, books = compress(spark.read.parquet(f"{tables}/embeddings.parquet"))
    coded = stored(coded.select("vec_id", "label", "compressed.*"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )
