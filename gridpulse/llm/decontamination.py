"""Find passages of benchmark items in whole documents by a prefix-filtered join.

Every window of 13 item words is a set of three-word shingles. A document that
holds the window holds all of its shingles, so it is enough to join on one
necessary shingle: the window's rarest in the corpus. The shingle's place in the
window bounds where the window lies in the document, and all of its words are
then compared.

Null and empty texts have no words and are never hit; items without words find
nothing; repeated items count once. A column named ``contamination`` is replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.storage import stored
from gridpulse.llm.words import ALNUM, FOLD, Words, find_words, text_slices, whole_windows, window_hashes

WINDOW = 13
SHINGLE = 3
#: Item words in one broadcast (some 40 MB); more items take further passes.
BLOCK_WORDS = 1_000_000

FOUND = "struct<n_words: bigint, n_hit: bigint, spans: array<int>, items: array<string>>"
_FOUND_TYPE = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]
)


class Index(NamedTuple):
    """Windows by their rarest shingle; words holds all item words in a row."""

    shingle: np.ndarray
    before: np.ndarray  # words of the window before the shingle
    size: np.ndarray
    at: np.ndarray  # first word of the window in words
    item: np.ndarray
    words: np.ndarray
    names: list[str]


def _cut(data: np.ndarray, offsets: np.ndarray) -> Words:
    return find_words(FOLD[data], offsets, ALNUM)


def _item_blocks(items: DataFrame, most: int) -> Iterator[tuple[list[str], list[np.ndarray]]]:
    """Item names and word hashes, at most so many words at a time (or one item)."""
    names, found, total = [], [], 0
    for name, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        for _, _, data, offsets in text_slices(pa.array([text], pa.string())):
            words = _cut(data, offsets).hashes
            if len(words) == 0:
                continue
            if names and total + len(words) > most:
                yield names, found
                names, found, total = [], [], 0
            names.append(name or "")
            found.append(words)
            total += len(words)
    if names:
        yield names, found


def _shingles(words: Words, sizes: set[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for size in sorted(sizes):
        place = whole_windows(words.first, size)
        yield size, place, window_hashes(words.hashes, size)[place]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Positions of the values that the sorted known ones hold."""
    bits = np.zeros(1 << 22, bool)
    bits[known & np.uint64(len(bits) - 1)] = True
    maybe = np.flatnonzero(bits[values & np.uint64(len(bits) - 1)])
    near = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
    return maybe[known[near] == values[maybe]]


def _rarity(texts: DataFrame, known: np.ndarray, sizes: set[int]) -> np.ndarray:
    """How often each of the known shingles occurs in all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                for _, _, found in _shingles(_cut(data, offsets), sizes):
                    found = found[_among(found, known)]
                    total += np.bincount(np.searchsorted(known, found), minlength=len(known))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["at", "n"])

    out = np.zeros(len(known), np.int64)
    for at, n in texts.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        out[at] = n
    return out


def build_index(texts: DataFrame, names: list[str], items: list[np.ndarray], window: int) -> Index:
    """Choose each window's rarest shingle over the texts."""
    sizes = {min(SHINGLE, window, len(x)) for x in items}
    own = [window_hashes(x, min(SHINGLE, window, len(x))) for x in items]
    known = np.unique(np.concatenate(own))
    count = _rarity(texts, known, sizes)
    columns: list[list[np.ndarray]] = [[] for _ in range(5)]
    base = 0
    for i, (words, shingles) in enumerate(zip(items, own, strict=True)):
        size = min(window, len(words))
        each = np.lib.stride_tricks.sliding_window_view(
            count[np.searchsorted(known, shingles)], size - min(SHINGLE, size) + 1
        )
        before = each.argmin(axis=1)
        start = np.arange(len(before))
        for column, value in zip(
            columns,
            (shingles[start + before], before, np.full(len(start), size), base + start, np.full(len(start), i)),
            strict=True,
        ):
            column.append(value)
        base += len(words)
    arrays = [np.concatenate(x) for x in columns]
    order = np.argsort(arrays[0], kind="stable")
    return Index(*(x[order] for x in arrays), np.concatenate(items), names)


def _occurrences(words: Words, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and item of every window found in the texts."""
    starts, sizes, items = [], [], []
    for _, place, found in _shingles(words, {min(SHINGLE, int(x)) for x in np.unique(index.size)}):
        hit = _among(found, index.shingle)
        left = np.searchsorted(index.shingle, found[hit], "left")
        many = np.searchsorted(index.shingle, found[hit], "right") - left
        entry = np.repeat(left - np.cumsum(many) + many, many) + np.arange(many.sum())
        shingle_at = np.repeat(place[hit], many)
        start, size = shingle_at - index.before[entry], index.size[entry]
        text = np.searchsorted(words.first, shingle_at, "right") - 1
        fits = (start >= words.first[text]) & (start + size <= words.first[text + 1])
        start, size, entry = start[fits], size[fits], entry[fits]
        for i in range(int(size.max(initial=0))):
            here = i < size
            same = np.ones(len(start), bool)
            same[here] = words.hashes[start[here] + i] == index.words[index.at[entry[here]] + i]
            start, size, entry = start[same], size[same], entry[same]
        starts.append(start)
        sizes.append(size)
        items.append(index.item[entry])
    return np.concatenate(starts), np.concatenate(sizes), np.concatenate(items)


def _finder(shared) -> Callable[..., Column]:
    @F.arrow_udf(returnType=FOUND)
    def find(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = shared.value
        for texts, earlier in columns:
            out = []
            for at, to, data, offsets in text_slices(texts):
                words = _cut(data, offsets)
                start, size, item = _occurrences(words, index)
                before = earlier.slice(at, to - at).to_pylist()
                edge = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + size, -1)
                text = np.searchsorted(words.first, start, "right") - 1
                items: dict[int, set[str]] = {}
                for t, i in np.unique(np.stack([text, item]), axis=1).T.tolist():
                    items.setdefault(t, set()).add(index.names[i])
                for t, old in enumerate(before):
                    if old:
                        items.setdefault(t, set()).update(old["items"])
                        for a, b in zip(old["spans"][::2], old["spans"][1::2], strict=True):
                            edge[words.first[t] + a] += 1
                            edge[words.first[t] + b] -= 1
                hit = np.cumsum(edge[:-1]) > 0
                counts = np.diff(words.first)
                for t, n in enumerate(counts.tolist()):
                    if t not in items:
                        out.append({"n_words": n, "n_hit": 0, "spans": [], "items": []})
                        continue
                    own = np.concatenate([[0], hit[words.first[t] : words.first[t + 1]], [0]])
                    spans = np.flatnonzero(np.diff(own))
                    out.append({"n_words": n, "n_hit": int(own.sum()), "spans": spans, "items": sorted(items[t])})
            yield pa.array(out, _FOUND_TYPE)

    return find.asNondeterministic()


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Add ``contamination``: number of words, words hit, their spans and the items found.

    docs has ``text``; items has ``item_id`` and ``text``. Items are broadcast in
    blocks of bounded size, each adding to what the blocks before it found.
    """
    texts = docs.select("text")
    docs = docs.withColumn("contamination", F.lit(None).cast(FOUND))
    spark, first = docs.sparkSession, True
    for names, block in _item_blocks(items, block_words):
        if not first:
            docs = stored(docs)
        index = build_index(texts, names, block, window)
        find = _finder(spark.sparkContext.broadcast(index))
        docs, first = docs.withColumn("contamination", find("text", "contamination")), False
    if first:
        count = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
        none = F.struct(
            count.cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_hit"),
            F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"),
        )
        docs = docs.withColumn("contamination", none)
    return docs


def is_contaminated(found: Column) -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def contaminated_documents(spark, tables: str) -> DataFrame:
    """Benchmark passages in every document: words, words hit, items and the verdict."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = F.col("contamination")
    return find_contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(found["items"]), ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"),
    )
