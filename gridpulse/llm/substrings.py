"""Remove long passages that an earlier document already holds.

A window of 50 words is removed wherever the same words also start in a document
with a smaller id. Windows are compared by two 64-bit hashes, of all their words and of
the eight in a row whose hash is least: each task sorts the windows of one bucket and
finds the smallest document of each. A window goes to the bucket of its second hash,
which its neighbours mostly share, so the windows of a passage travel and return as a
few runs.

A column named ``deduplicated`` is replaced. Null and empty texts have no words.
Rows without an id are kept whole and remove nothing; rows that share an id never
remove from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.storage import held, released
from gridpulse.llm.words import (
    NOT_SPACE, find_words, least_of, mix, stretches, text_slices, whole_windows, window_hashes,
)

WINDOW = 50
SEED = 8
#: Bytes of text whose windows one bucket gets on average.
BUCKET_BYTES = 6 << 20
#: Windows that a task holds before it writes them out.
HELD = 2_000_000


def _runs(batch: pa.RecordBatch, window: int, buckets: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Hashes of all windows, and runs of neighbours with one second hash: bucket, hash, id, start, length."""
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    seed = min(SEED, window)
    for at, to, data, offsets in text_slices(batch.column(1)):
        words = find_words(data, offsets, NOT_SPACE)
        place = whole_windows(words.first, window)
        if len(place) == 0:
            continue
        least = least_of(window_hashes(words.hashes, seed), window - seed + 1)[place]
        bucket = ((mix(least) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
        text = np.searchsorted(words.first, place, "right") - 1
        new = np.flatnonzero((np.diff(least, prepend=~least[:1]) != 0) | (np.diff(text, prepend=-1) != 0))
        length = np.diff(new, append=len(place))
        start = place[new] - words.first[text[new]]
        yield window_hashes(words.hashes, window)[place], bucket[new], least[new], ids[at:to][text[new]], start, length


def _has_earlier(hashes: np.ndarray, seeds: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows a smaller id also has; equal windows agree in both hashes."""
    order = np.argsort(hashes)
    new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    other = np.diff(seeds[order], prepend=~seeds[order[:1]]) != 0
    if (other & ~new).any():  # hashes of different windows met by chance
        order = np.lexsort((seeds, hashes))
        new = (np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0) | (np.diff(seeds[order], prepend=~seeds[order[:1]]) != 0)
    new = np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(ids[order], new), np.diff(new, append=len(order)))
    out = np.zeros(len(order), bool)
    out[order] = ids[order] > least
    return out


def _by_bucket(held: list[tuple[np.ndarray, ...]], buckets: int) -> pa.RecordBatch:
    """One row for each bucket, with its runs and their hashes as plain arrays.

    Windows that already have an earlier copy among those held are decided: their runs
    go in a row without hashes, to any bucket. Only the earliest copy travels to the
    window's own bucket, so a passage that very many documents share reaches it once
    for each batch and not once for each document.
    """
    hashes, bucket, seeds, ids, start, length = (np.concatenate(x) for x in zip(*held, strict=True))
    later = _has_earlier(hashes, np.repeat(seeds, length), np.repeat(ids, length))
    at, before, windows = stretches(later, length)
    decided = (ids[at], start[at] + before, windows)
    anywhere = int(hashes[0] % np.uint64(buckets))

    at, before, length = stretches(~later, length)
    hashes, bucket, seeds, ids, start = hashes[~later], bucket[at], seeds[at], ids[at], start[at] + before
    order = np.argsort(bucket, kind="stable")
    first = (np.cumsum(length) - length)[order]
    bucket, seeds, ids, start, length = bucket[order], seeds[order], ids[order], start[order], length[order]
    to = np.cumsum(length)
    hashes = hashes[np.repeat(first - to + length, length) + np.arange(to[-1])]
    edge = np.flatnonzero(np.diff(bucket, prepend=-1))
    at = np.concatenate([[0], to])
    rows = [(anywhere, *decided, seeds[:0], hashes[:0])] if len(windows) else []
    for a, b in zip(edge.tolist(), [*edge[1:].tolist(), len(bucket)], strict=True):
        rows.append((int(bucket[a]), ids[a:b], start[a:b], length[a:b], seeds[a:b], hashes[at[a] : at[b]]))
    kinds = (np.int64, np.int32, np.int32, np.uint64, np.uint64)
    columns = [pa.array([row[0] for row in rows], pa.int32())]
    columns += [pa.array([row[i + 1].astype(kind).tobytes() for row in rows]) for i, kind in enumerate(kinds)]
    return pa.record_batch(columns, ["bucket", "ids", "starts", "lengths", "seeds", "hashes"])


def _later_copies(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows that a smaller id also has, those decided before included."""
    def join(rows: pd.DataFrame) -> list[np.ndarray]:
        kinds = {"ids": np.int64, "starts": np.int32, "lengths": np.int32, "seeds": np.uint64, "hashes": np.uint64}
        return [np.frombuffer(b"".join(rows[name]), kind) for name, kind in kinds.items()]

    decided = rows["hashes"].map(len) == 0
    ids, start, length, seeds, hashes = join(rows[~decided])
    at, before, windows = stretches(_has_earlier(hashes, np.repeat(seeds, length), np.repeat(ids, length)), length)
    found = zip(join(rows[decided])[:3], (ids[at], start[at] + before, windows), strict=True)
    return pd.DataFrame(dict(zip(("doc_id", "start", "windows"), map(np.concatenate, found), strict=True)))


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document the runs of windows to remove: doc_id, starts and numbers of windows."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 1

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for runs in _runs(batch, window, buckets):
                held.append(runs)
                count += len(runs[0])
                if count >= HELD:
                    yield _by_bucket(held, buckets)
                    held, count = [], 0
        if held:
            yield _by_bucket(held, buckets)

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text")
    found = rows.mapInArrow(windows, "bucket int, ids binary, starts binary, lengths binary, seeds binary, hashes binary")
    later = found.groupBy("bucket").applyInPandas(_later_copies, "doc_id bigint, start int, windows int")
    return later.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def _cutter(window: int):
    @F.arrow_udf(returnType="struct<text: string, n_words: bigint, n_removed: bigint>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in columns:
            parts = []
            for at, to, data, offsets in text_slices(texts):
                words = find_words(data, offsets, NOT_SPACE)
                edge = np.zeros(len(words.start) + 1, np.int64)
                part = runs.slice(at, to - at)
                many = np.nan_to_num(np.asarray(part.value_lengths().to_numpy(zero_copy_only=False), float)).astype(int)
                flat = part.flatten()
                start = np.repeat(words.first[:-1], many) + flat.field("start").to_numpy()
                np.add.at(edge, start, 1)
                np.add.at(edge, start + flat.field("windows").to_numpy() + window - 1, -1)
                kept = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
                # Each kept word takes the white space after it along as one space, the last of a text none.
                text = np.searchsorted(words.first, kept, "right") - 1
                more = np.diff(text, append=-1) == 0
                data = np.append(data, np.uint8(32))
                data[words.end[kept[more]]] = 32
                inside = np.zeros(len(data) + 1, np.int8)
                inside[words.start[kept]] += 1
                np.subtract.at(inside, words.end[kept] + more, 1)
                stays = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
                ends = np.concatenate([[0], np.cumsum(stays)])[offsets]
                out = pa.LargeStringArray.from_buffers(
                    to - at, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[stays]))
                )
                count = np.diff(words.first)
                left = np.bincount(text, minlength=to - at)
                parts.append(pa.StructArray.from_arrays(
                    [out.cast(pa.string()), pa.array(count), pa.array(count - left)], ["text", "n_words", "n_removed"]
                ))
            kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
            yield pa.chunked_array(parts, kind).combine_chunks() if parts else pa.array([], kind)

    return cut.asNondeterministic()


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``deduplicated``: the words that stay, joined by one space, and both counts."""
    runs = repeated_passages(docs, window).withColumnRenamed("doc_id", "_id")
    names = [name for name in docs.columns if name.lower() != "deduplicated"]
    rows = held(docs.select(*names), "doc_id", "text")
    rows = rows.join(runs.hint("shuffle_hash"), F.col("doc_id") == F.col("_id"), "left")
    rows = rows.withColumn("deduplicated", _cutter(window)("text", "runs"))
    return rows.select(*released(rows, names), "deduplicated")


def deduplicated_passages(spark, tables: str) -> DataFrame:
    """Every document's words after removal of passages that an earlier one holds."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = F.col("deduplicated")
    return remove_repeated_passages(docs).select(
        "doc_id", found["n_words"].alias("n_words"), found["n_removed"].alias("n_removed"),
        F.sha2(found["text"], 256).alias("kept_sha256"),
    )
