"""Pack tokenized documents into training sequences by best fit, largest first.

Texts are tokenized where they lie; only piece lengths are shuffled. Pieces are
dealt into groups of a few thousand by a hash, and each group is packed by
best-fit decreasing: a segment tree over the remaining capacities finds the
tightest open sequence in logarithmic time. Groups are independent, so a lost
task is packed again alone, and each leaves at most about one sequence unfilled.

Null and empty texts are a lone separator; a repeated row is packed once per row.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridpulse.llm.storage import stored

CAPACITY = 2048
SEPARATOR = 0
#: Pieces that one task packs together.
GROUP = 4096
#: Longer texts without a break are left to the slower tokenizer, which bounds its work.
LONG_RUN = 20_000

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"
_PIECES_TYPE = pa.list_(
    pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
)


class Encoder:
    """Byte-level BPE ids of a text, as the tokenizer's JSON file defines them.

    The faster library gives the same ids but for added tokens, so texts that hold one are left to the other.
    """

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.file = os.path.join(folder, "byte_bpe_50k.json")
        with open(self.file, encoding="utf-8") as file:
            self.added = [token["content"] for token in json.load(file)["added_tokens"]]

    @cached_property
    def slow(self) -> Tokenizer:
        return Tokenizer.from_file(self.file)

    def __call__(self, text: str) -> list[int]:
        long_run = len(text) > LONG_RUN and len(max(text.split(" "), key=len)) > LONG_RUN or " " * LONG_RUN in text
        if long_run or any(token in text for token in self.added):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all full but the first."""
    first = length % capacity or capacity
    starts = [0, *range(first, length, capacity)]
    return list(zip(starts, np.diff([*starts, length]).tolist(), strict=True))


def tokenized_pieces(docs: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per document and piece: its place in the document, length and checksum."""

    @F.arrow_udf(returnType=PIECES)
    def pieces(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = Encoder(folder)
        for texts in columns:
            out = []
            for text in texts:
                ids = np.array([*encode(text.as_py() or ""), SEPARATOR], "<u4")
                out.append([
                    {"piece": i, "start": at, "length": n, "ids_crc32": zlib.crc32(ids[at : at + n])}
                    for i, (at, n) in enumerate(cut(len(ids), capacity))
                ])
            yield pa.array(out, _PIECES_TYPE)

    return docs.select("doc_id", F.explode(pieces.asNondeterministic()("text")).alias("p")).select("doc_id", "p.*")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, pieces taken from longest to shortest.

    open_at[c] lists the sequences with c tokens left; the tree over c answers
    which is the least capacity of at least a piece's length that has any.
    """
    leaves = 1 << capacity.bit_length()
    tree = [False] * (2 * leaves)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def mark(at: int, value: bool) -> None:
        at += leaves
        tree[at] = value
        while at > 1:
            at >>= 1
            value = tree[2 * at] or tree[2 * at + 1]
            if tree[at] == value:
                break
            tree[at] = value

    def tightest(least: int) -> int:
        at = least + leaves
        while not tree[at]:
            while at & 1:
                at >>= 1
            if at == 0:
                return -1
            at += 1
        while at < leaves:
            at = 2 * at if tree[2 * at] else 2 * at + 1
        return at - leaves

    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room = tightest(length)
        if room < 0:
            room, sequence[i] = capacity, count
            count += 1
        else:
            sequence[i] = open_at[room].pop()
            if not open_at[room]:
                mark(room, False)
        offset[i] = capacity - room
        if left := room - length:
            open_at[left].append(int(sequence[i]))
            mark(left, True)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Give every piece a sequence and its offset there."""
    pieces = stored(pieces)  # tokenized once: counted here, then dealt out
    full = pieces.where(F.col("length") == capacity)
    rest = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-rest.count() // group))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=False, ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=rows["part"] + groups * sequence, offset=offset).drop(columns="part")

    schema = f"{', '.join(f'{n} {t}' for n, t in pieces.dtypes)}, sequence_id bigint, offset bigint"
    dealt = rest.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    packed = dealt.groupBy("part").applyInPandas(fill, schema)
    # Full pieces are sequences of their own, numbered below zero.
    alone = full.withColumn("sequence_id", -1 - F.monotonically_increasing_id())
    return packed.unionByName(alone.withColumn("offset", F.lit(0).cast("bigint")))


def packed_sequences(spark, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack(tokenized_pieces(docs, os.environ["TOKENIZER_DIR"]))
