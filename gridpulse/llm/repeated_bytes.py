"""Remove long strings that stand in more than one place, by suffix arrays.

Texts are bytes, and a string of 200 of them is removed wherever it also starts
elsewhere, in the same text or another. Suffix arrays of shards find such strings.
All places of one string have to meet in one shard, so each string goes to the shard
of one short piece of it, its rarest-looking one; neighbouring strings mostly share
that piece and travel as one stretch of text. A shard sorts only stretches whose piece
stands in two places, and only one of those that are equal.

Pieces that a hundredth of a sample of the texts hold are chosen only where a string
has no other, so that a passage in very many texts does not draw all that surrounds
it into one shard. The sample decides where strings meet, never which are removed.

Null and empty texts have no bytes. Long texts are worked on whole. Rows without an id
are kept whole and remove nothing. Ids must be unique: rows that share one lose the
strings of all of them. An existing column ``deduplicated`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.llm.storage import held, released
from gridpulse.llm.suffix_arrays import permuted_common_prefixes, suffix_array
from gridpulse.llm.words import least_of, mix, stretches, text_slices, whole_windows, window_hashes

LENGTH = 200
#: Bytes of the piece that names a string's shard.
PIECE = 40
#: Bytes of text whose strings one group of rows gets on average.
GROUP_BYTES = 6 << 20
#: Bytes of stretches that a task holds before it writes them out, and that one suffix array takes.
HELD_BYTES = 32 << 20
SHARD_BYTES = 2 << 20
#: Texts looked at for common pieces, and the share of them that makes a piece common.
SAMPLE = 2000
COMMON = 0.01
_COMMON_BITS = 22

_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))
_LOW = np.uint64(0xFFFFFFFF)
#: No byte of UTF-8; stands between the stretches of a shard.
_BETWEEN = b"\xff"
_PACKED = pa.Codec("zstd", compression_level=5)
_COLUMNS = {"ids": np.int64, "starts": np.int32, "counts": np.int32, "pieces": np.uint32, "twice": np.uint8}


def _piece_hashes(data: np.ndarray, piece: int) -> np.ndarray:
    return window_hashes(_SYMBOLS[data], piece)


def common_pieces(docs: DataFrame, texts: int, piece: int = PIECE) -> np.ndarray:
    """Which of 2**22 classes of pieces are common, from a bounded sample drawn by a hash of the id."""
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, texts // SAMPLE))) == 0).select("text").limit(2 * SAMPLE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(1 << _COMMON_BITS, np.int32), 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    total[np.unique(_piece_hashes(data[a:b], piece) >> np.uint64(64 - _COMMON_BITS)).astype(np.int64)] += 1
                rows += len(offsets) - 1
        yield pa.record_batch([pa.array([np.packbits(total > max(5, COMMON * rows)).tobytes()])], ["common"])

    found = drawn.coalesce(1).mapInArrow(count, "common binary").collect()  # half a megabyte
    return np.unpackbits(np.frombuffer(found[0][0], np.uint8)).astype(bool) if found else np.zeros(1 << _COMMON_BITS, bool)


def text_stretches(data: np.ndarray, offsets: np.ndarray, length: int, piece: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings that share a piece: begin, number of strings, piece, whether it stands there twice."""
    place = whole_windows(offsets, length)
    if len(place) == 0:
        return place, place, np.zeros(0, np.uint64), np.zeros(0, bool)
    hashes = _piece_hashes(data, piece)
    rank = (hashes >> np.uint64(1)) | (common[(hashes >> np.uint64(64 - _COMMON_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(63))
    # The least rank, and of equal ones the last place, which equal strings agree on.
    rank = (rank & ~_LOW) | (_LOW - np.arange(len(rank), dtype=np.uint64))
    at = (_LOW - (least_of(rank, length - piece + 1)[place] & _LOW)).astype(np.int64)
    name = hashes[at]
    new = np.flatnonzero((np.diff(name, prepend=~name[:1]) != 0) | (np.diff(place, prepend=-2) != 1))
    count = np.diff(new, append=len(place))
    return place[new], count, name[new], at[new] != at[new + count - 1]


def _grouped(held: list[tuple[np.ndarray, ...]], length: int, groups: int) -> pa.RecordBatch:
    """One row for each group of rows, with its stretches as plain arrays and their text compressed.

    Equal stretches among those held are decided: every string in them stands twice. One
    of them travels, and all go in a row without text.
    """
    ids, starts, counts, names, twice = (np.concatenate([x[i] for x in held]) for i in range(5))
    data = np.concatenate([x[5] for x in held])
    ends = np.cumsum(counts + length - 1)
    travels, decided = np.ones(len(ids), bool), np.zeros(len(ids), bool)
    seen: dict[bytes, int] = {}
    order = np.argsort(names)
    again = np.diff(names[order], prepend=~names[order[:1]]) == 0
    for i in order[again | np.append(again[1:], False)].tolist():
        first = seen.setdefault(data[ends[i] - counts[i] - length + 1 : ends[i]].tobytes(), i)
        if first != i:
            travels[i], decided[i], decided[first] = False, True, True
    group = ((mix(names) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)
    order = np.flatnonzero(travels)
    order = order[np.argsort(group[order], kind="stable")]
    edge = np.flatnonzero(np.diff(group[order], prepend=-1))
    parts = [(int(group[order[a]]), order[a:b]) for a, b in zip(edge, [*edge[1:], len(order)], strict=True)]
    rows = []
    if decided.any():
        rows.append((int(names[0] % np.uint64(groups)), np.flatnonzero(decided), b""))
    for own, part in parts:
        size = counts[part] + length - 1
        index = np.repeat(ends[part] - np.cumsum(size), size) + np.arange(size.sum())
        rows.append((own, part, _PACKED.compress(data[index].tobytes(), asbytes=True)))
    columns = [pa.array([row[0] for row in rows], pa.int32())]
    for column, kind in zip((ids, starts, counts, names & _LOW, twice), _COLUMNS.values(), strict=True):
        columns.append(pa.array([column[row[1]].astype(kind).tobytes() for row in rows]))
    return pa.record_batch([*columns, pa.array([row[2] for row in rows])], ["bucket", *_COLUMNS, "text"])


def repeated_strings(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its strings of this length stand in two places of the texts."""
    joined = np.frombuffer(_BETWEEN.join(texts), np.uint8)
    before, common = permuted_common_prefixes(joined, suffix_array(joined, 256))
    found = common >= length
    found[before[found]] = True
    ends = np.cumsum([len(text) + 1 for text in texts])
    return [found[end - len(text) - 1 : end - length] for end, text in zip(ends, texts, strict=True)]


def _search(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated strings of one group of rows: id, start of the first, and their number."""
    decided = rows["text"].map(len) == 0
    known = [np.frombuffer(b"".join(rows.loc[decided, name]), _COLUMNS[name]) for name in ("ids", "starts", "counts")]
    found = [known]
    rows = rows[~decided]
    ids, starts, counts, names, twice = (np.frombuffer(b"".join(rows[name]), kind) for name, kind in _COLUMNS.items())
    data = b"".join(
        _PACKED.decompress(text, int(np.frombuffer(own, np.int32).sum() + len(own) // 4 * (length - 1)), asbytes=True)
        for text, own in zip(rows["text"], rows["counts"], strict=True)
    )
    ends = np.cumsum(counts.astype(np.int64) + length - 1)
    order = np.argsort(names, kind="stable")
    new = np.diff(names[order], prepend=~names[order[:1]]) != 0
    alone = new & np.append(new[1:], True)
    order, new = order[~alone | (twice[order] > 0)], new[~alone | (twice[order] > 0)]

    shard: dict[bytes, list[int]] = {}

    def search() -> None:
        flags = repeated_strings(list(shard), length)
        for own, flag in zip(shard.values(), flags, strict=True):
            if len(own) > 1:
                flag = np.ones(len(flag), bool)
            if flag.any():
                _, begin, size = stretches(flag, np.array([len(flag)]))
                for i in own:
                    found.append([np.full(len(begin), ids[i]), starts[i] + begin, size])
        shard.clear()

    size = 0
    for i, first in zip(order.tolist(), new.tolist(), strict=True):
        if first and size > SHARD_BYTES:
            search()
            size = 0
        text = data[ends[i] - counts[i] - length + 1 : ends[i]]
        if text not in shard:
            size += len(text)
        shard.setdefault(text, []).append(i)
    if shard:
        search()
    return pd.DataFrame({name: np.concatenate(x) for name, x in zip(("doc_id", "start", "strings"), zip(*found), strict=True)})


def find_repeated(docs: DataFrame, length: int = LENGTH, piece: int = PIECE) -> DataFrame:
    """Per text the runs of strings to remove: doc_id, starts and numbers of strings."""
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text")
    texts, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    common = common_pieces(docs, texts, piece)
    groups = int((size or 0) // GROUP_BYTES) + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at, to, data, offsets in text_slices(batch.column(1)):
                begin, count, names, twice = text_stretches(data, offsets, length, piece, common)
                if len(begin) == 0:
                    continue
                text = np.searchsorted(offsets, begin, "right") - 1
                own = count + length - 1
                index = np.repeat(begin + own - np.cumsum(own), own) + np.arange(own.sum())
                held.append((ids[at:to][text], begin - offsets[text], count, names, twice, data[index]))
                size += len(index)
                if size >= HELD_BYTES:
                    yield _grouped(held, length, groups)
                    held, size = [], 0
        if held:
            yield _grouped(held, length, groups)

    kind = ", ".join(["bucket int", *(f"{name} binary" for name in _COLUMNS), "text binary"])
    found = docs.mapInArrow(cut, kind).groupBy("bucket").applyInPandas(
        lambda rows: _search(rows, length), "doc_id bigint, start int, strings int"
    )
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))


_LEFT = (
    T.StructType().add("text", T.BinaryType()).add("n_bytes", T.LongType()).add("n_removed", T.LongType())
    .add("n_spans", T.LongType())
)


def _remover(length: int):
    @F.arrow_udf(returnType=_LEFT)
    def remove(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("text", pa.binary()), *((name, pa.int64()) for name in ("n_bytes", "n_removed", "n_spans"))])
        for texts, runs in columns:
            parts = []
            for at, to, data, offsets in text_slices(texts):
                part = runs.slice(at, to - at)
                many = np.nan_to_num(np.asarray(part.value_lengths().to_numpy(zero_copy_only=False), float)).astype(int)
                flat, end = part.flatten(), np.repeat(offsets[1:], many)
                begin = np.minimum(np.repeat(offsets[:-1], many) + flat.field("start").to_numpy(), end)
                edge = np.zeros(len(data) + 1, np.int32)
                np.add.at(edge, begin, 1)
                np.add.at(edge, np.minimum(begin + flat.field("strings").to_numpy() + length - 1, end), -1)
                gone = np.cumsum(edge[:-1]) > 0
                opens = gone & ~np.append(False, gone[:-1])
                opens[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
                before = np.concatenate([[0], np.cumsum(gone)])[offsets]
                spans = np.concatenate([[0], np.cumsum(opens)])[offsets]
                kept = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), to - at, [None, pa.py_buffer(offsets - before), pa.py_buffer(data[~gone])]
                )
                parts.append(pa.StructArray.from_arrays(
                    [kept.cast(pa.binary()), *map(pa.array, (np.diff(offsets), np.diff(before), np.diff(spans)))],
                    ["text", "n_bytes", "n_removed", "n_spans"],
                ))
            yield pa.chunked_array(parts, kind).combine_chunks() if parts else pa.array([], kind)

    return remove.asNondeterministic()


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, piece: int = PIECE) -> DataFrame:
    """Add ``deduplicated``: the bytes that stay, and how many bytes and runs of them there were.

    The bytes may begin or end within a character.
    """
    runs = find_repeated(docs, length, piece).withColumnRenamed("doc_id", "_id")
    names = [name for name in docs.columns if name.lower() != "deduplicated"]
    rows = held(docs.select(*names), "doc_id", "text")
    rows = rows.join(runs.hint("shuffle_hash"), F.col("doc_id") == F.col("_id"), "left")
    rows = rows.withColumn("deduplicated", _remover(length)("text", "runs"))
    return rows.select(*released(rows, names), "deduplicated")


def deduplicated_strings(spark, tables: str) -> DataFrame:
    """Every document's bytes after removal of strings that also stand elsewhere."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = F.col("deduplicated")
    return remove_repeated_strings(docs).select(
        "doc_id", *(found[name].alias(name) for name in ("n_bytes", "n_removed", "n_spans")),
        F.sha2(found["text"], 256).alias("kept_sha256"),
    )
