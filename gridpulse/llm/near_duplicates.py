"""Near-duplicate documents by probability Jaccard over weighted word shingles.

A document is its five-word shingles, each weighted 1 + ln(times it occurs), so
that a line pasted a hundred times does not outweigh the rest. ProbMinHash
sketches it: every shingle sends arrivals at the rate of its weight to random
registers, each register keeps the shingle that arrives first, and a document is
done once no arrival can be early enough. Two sketches agree in a register with
the probability Jaccard similarity of the documents.

Documents that agree on all four registers of a band meet in that band's bucket.
In a bucket of up to five, every pair is compared. In a fuller one each member is
first compared with a few hubs: the smallest and the largest id, one drawn by the
band, and the member with the fullest buckets, which is the text that the others
were copied from. That connects most copies of one text. Members of such a bucket
that are then still in different groups are compared with each other inside tasks,
block by block, so that no pair is left out and no list of pairs is written. Pairs
are verified exactly, and components of verified links are the groups of near
duplicates. Links are counted as verified: texts that others already connect are
not compared again.

Texts of one to four words are one shingle. Texts without words, null ones
included, and rows without an id belong to no group. Rows that share an id count
as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.llm.components import connected_components
from gridpulse.llm.storage import stored
from gridpulse.llm.words import ALNUM, FOLD, find_words, mix, text_slices, whole_windows, window_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 4
REGISTERS = BANDS * ROWS
#: All members of a bucket of this size are compared.
FEW = 5
#: Texts of a block; members of fuller buckets are compared by blocks.
BLOCK = 500

_HASH_BITS = np.uint64(44)
_LOW = np.uint64(0xFFFFFFFF)


def weighted_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and weight of each text's distinct shingles, and a hash of its words."""
    words = find_words(FOLD[data], offsets, ALNUM)
    count = np.diff(words.first)
    place = whole_windows(words.first, SHINGLE)
    hashes = window_hashes(words.hashes, SHINGLE)[place]
    text = np.searchsorted(words.first, place, "right") - 1
    nth = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], count)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes + nth.astype(np.uint64)))])
    whole = mix(sums[words.first[1:]] - sums[words.first[:-1]])
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole[short]])
    both = np.sort((text.astype(np.uint64) << _HASH_BITS) | (hashes >> (np.uint64(64) - _HASH_BITS)))
    new = np.flatnonzero(np.diff(both, prepend=~both[:1]))
    weight = 1 + np.log(np.diff(new, append=len(both)))
    both = both[new]
    return (both >> _HASH_BITS).astype(np.int64), both & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), weight, whole


def sketch(text: np.ndarray, shingles: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """Registers of each text: arrival time in the high half, shingle in the low half."""
    registers = np.full(texts * REGISTERS, np.iinfo(np.uint64).max)
    time, draw = np.zeros(len(text)), shingles
    while len(text):
        draw = mix(draw + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 1) / 2.0**53) / weight
        at = text * REGISTERS + (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        early = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(registers, at, early | (mix(shingles) & _LOW))
        last = (registers.reshape(texts, REGISTERS).max(axis=1) >> np.uint64(32)).astype(np.uint32)
        going = time < np.where(last == 0xFFFFFFFF, np.inf, last.view(np.float32))[text]
        text, shingles, weight = text[going], shingles[going], weight[going]
        time, draw = time[going], draw[going]
    return registers.reshape(texts, REGISTERS)


_SKETCH = (
    T.StructType().add("content", T.LongType()).add("registers", T.BinaryType())
    .add("bands", T.ArrayType(T.LongType()))
)


@F.arrow_udf(returnType=_SKETCH)
def sketches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Hash of the words, the shingle in each register, and a hash of each band; null without words."""
    kind = pa.struct([("content", pa.int64()), ("registers", pa.binary()), ("bands", pa.list_(pa.int64()))])
    for texts in columns:
        parts = []
        for at, to, data, offsets in text_slices(texts):
            text, shingles, weight, whole = weighted_shingles(data, offsets)
            some = np.zeros(to - at, bool)
            some[text] = True
            dense = (np.cumsum(some) - 1)[text]
            low = sketch(dense, shingles, weight, int(some.sum())) & _LOW
            bands = np.zeros((len(low), BANDS), np.uint64)
            for i in range(ROWS):
                bands = mix(bands + low[:, i * BANDS : (i + 1) * BANDS] + np.arange(BANDS, dtype=np.uint64))
            found = np.flatnonzero(some)
            rows: list = [None] * (to - at)
            for i, row in enumerate(found.tolist()):
                rows[row] = {
                    "content": int(whole[row].view(np.int64)), "registers": low[i].astype(np.uint32).tobytes(),
                    "bands": bands[i].view(np.int64),
                }
            parts.append(pa.array(rows, kind))
        yield pa.chunked_array(parts, kind).combine_chunks() if parts else pa.array([], kind)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact similarity of two weighted sets, each given as sorted hashes and weights.

    For a shared element with ratio r = a/b of its weights, every element j adds
    max(a_j / a, b_j / b) = max(a_j, r b_j) / a. Elements sorted by their own ratio
    split into those where a_j is the greater and the rest.
    """
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if len(in_a) == 0:
        return 0.0
    x, y = a[1][in_a], b[1][in_b]
    ratio = x / y
    order = np.argsort(ratio)
    low, high = np.concatenate([[0], np.cumsum(y[order])]), np.concatenate([[0], np.cumsum(x[order])])
    split = np.searchsorted(ratio[order], ratio)
    only_a, only_b = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    total = only_a + high[-1] - high[split] + ratio * (only_b + low[split])
    return float((x / total).sum())


@F.arrow_udf(returnType=T.DoubleType())
def similarity(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Probability Jaccard of two whole texts."""

    def sets(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        out = []
        for at, to, data, offsets in text_slices(texts):
            text, shingles, weight, _ = weighted_shingles(data, offsets)
            edge = np.searchsorted(text, np.arange(to - at + 1))
            out += [(shingles[a:b], weight[a:b]) for a, b in zip(edge[:-1], edge[1:], strict=True)]
        return out

    for left, right in columns:
        for_all = []
        for at in range(0, len(left), 256):
            pairs = zip(sets(left.slice(at, 256)), sets(right.slice(at, 256)), strict=True)
            for_all += [probability_jaccard(a, b) for a, b in pairs]
        yield pa.array(for_all, pa.float64())


@F.arrow_udf(returnType=T.DoubleType())
def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of equal registers."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(-1, REGISTERS) for x in (left, right))
    return pa.array((a == b).mean(axis=1))


def bucket_members(distinct: DataFrame) -> DataFrame:
    """Documents by bucket, with its ``size``, where at least two meet."""
    member = distinct.select("id", F.explode("bands").alias("bucket"))
    size = member.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return stored(member.join(size, "bucket"))


def candidate_pairs(member: DataFrame) -> DataFrame:
    """All pairs of small buckets, and members of fuller ones with their hubs: ``a``, ``b``, a < b."""
    fullness = member.groupBy("id").agg(F.sum("size").alias("fullness"))
    drawn = F.struct(F.xxhash64("id", "bucket").alias("draw"), "id")
    hubs = (
        member.join(fullness, "id").groupBy("bucket")
        .agg(
            F.min("id").alias("h0"), F.max("id").alias("h1"), F.min(drawn)["id"].alias("h2"),
            F.max(F.struct("fullness", -F.col("id")))["col2"].alias("h3"),
            F.collect_set(F.when(F.col("size") <= FEW, F.col("id"))).alias("all"),
        )
        .select("bucket", F.explode(F.array_union(F.array("h0", "h1", "h2", -F.col("h3")), "all")).alias("hub"))
    )
    pairs = member.join(hubs, "bucket").where("id <> hub")
    return pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def links_between_groups(table: pa.Table, least: float) -> list[tuple[int, int]]:
    """Links that connect groups, from the texts of a bucket marked ``left`` to the others.

    If shared shingles weigh c of one text and d of the other, their similarity is at
    most 1 / (1/c + 1/d - 1); pairs for which that is enough are compared exactly.
    """
    bucket = table["bucket"][0].as_py()
    left = table["left"].to_numpy()
    ids, group, stray = (table[name].to_numpy().copy() for name in ("id", "component", "stray"))
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    parts = []
    for at, to, data, offsets in text_slices(table["text"].combine_chunks()):
        text, shingles, weight, _ = weighted_shingles(data, offsets)
        parts.append((at + text, shingles, weight))
    text, shingles, weight = (np.concatenate(part) for part in zip(*parts, strict=True))
    edge = np.searchsorted(text, np.arange(len(ids) + 1))
    total = np.add.reduceat(weight, edge[:-1])
    codes = np.unique(shingles, return_inverse=True)[1]
    known = np.zeros(codes.max() + 1)
    links = []
    for x in np.flatnonzero(left):
        # Strays meet in both directions; pairs that share an earlier bucket are compared there.
        apart = ~left & (group != group[x]) & (~stray | (ids > ids[x]))
        same = bands == bands[x]
        apart &= bands[x][same.argmax(axis=1)] == bucket
        if not apart.any():
            continue
        own = slice(edge[x], edge[x + 1])
        known[codes[own]] = weight[own]
        theirs = known[codes]
        c = np.add.reduceat(theirs, edge[:-1]) / total[x]
        d = np.add.reduceat(np.where(theirs > 0, weight, 0), edge[:-1]) / total
        known[codes[own]] = 0
        bound = c * d / np.maximum(c + d - c * d, 1e-9)
        near = np.flatnonzero(apart & (bound >= least - 1e-9))
        for y in near[np.argsort(-bound[near])]:
            if group[x] == group[y]:
                continue
            other = slice(edge[y], edge[y + 1])
            if probability_jaccard((shingles[own], weight[own]), (shingles[other], weight[other])) >= least:
                links.append((min(ids[x], ids[y]), max(ids[x], ids[y])))
                group[group == group[y]] = group[x]
    return links


def remaining_links(member: DataFrame, groups: DataFrame, distinct: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Links in fuller buckets between members of different groups: ``a``, ``b``, a < b.

    In each bucket the members outside its largest group, the strays, are compared
    with all members. Both are dealt into blocks, and each two blocks meet once.
    """
    crowded = member.where(F.col("size") > FEW).join(groups.toDF("id", "component"), "id", "left")
    crowded = stored(crowded.select("bucket", "id", "size", F.coalesce("component", "id").alias("component")))
    sizes = crowded.groupBy("bucket", "size", "component").agg(F.count("*").alias("n")).groupBy("bucket", "size")
    sizes = sizes.agg(F.max(F.struct("n", "component")).alias("main")).where(F.col("main")["n"] < F.col("size"))
    sizes = sizes.select(
        "bucket", F.col("main")["component"].alias("main"), F.ceil(F.col("size") / BLOCK).alias("blocks"),
        F.ceil((F.col("size") - F.col("main")["n"]) / BLOCK).alias("stray_blocks"),
    )
    rows = stored(crowded.join(sizes, "bucket").withColumn("stray", F.col("component") != F.col("main")))
    texts = docs.join(rows.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    texts = stored(texts.join(distinct.select("id", "bands"), "id"))

    def dealt(rows: DataFrame, left: bool) -> DataFrame:
        own, met = ("stray_blocks", "blocks") if left else ("blocks", "stray_blocks")
        return rows.select(
            "bucket", "id", "component", "stray", F.lit(left).alias("left"),
            F.pmod(F.xxhash64("id"), own).alias(own), F.explode(F.sequence(F.lit(0), F.col(met) - 1)).alias(met),
        )

    def compare(table: pa.Table) -> pa.Table:
        links = np.array(links_between_groups(table, least), np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    both = dealt(rows.where("stray"), True).unionByName(dealt(rows, False)).join(texts, "id")
    return stored(both.groupBy("bucket", "blocks", "stray_blocks").applyInArrow(compare, "a bigint, b bigint").distinct())


def verified_links(pairs: DataFrame, distinct: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The pairs whose whole texts are similar."""
    lines = distinct.select("id", "registers")
    # A true pair at the threshold falls this far below it once in some hundred thousand.
    floor = least - 4.3 * (least * (1 - least) / REGISTERS) ** 0.5
    pairs = stored(
        pairs.join(lines.toDF("a", "ra"), "a").join(lines.toDF("b", "rb"), "b")
        .where(agreement("ra", "rb") >= floor).select("a", "b")
    )
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = stored(docs.join(stored(needed), "id", "left_semi").dropDuplicates(["id"]))
    return stored(
        pairs.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b")
        .withColumn("similarity", similarity.asNondeterministic()("ta", "tb"))
        .where(F.col("similarity") >= least).select("a", "b")
    )


def near_duplicate_groups(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Per document: ``component_id`` (smallest id of its group) and ``n_links`` verified to other texts."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    made = docs.where("id is not null").withColumn("s", sketches.asNondeterministic()("text"))
    made = stored(made.select("id", "s.*"))
    classes = made.where("content is not null").groupBy("content", "registers")
    distinct = stored(classes.agg(F.min("id").alias("id"), F.first("bands").alias("bands")))
    member = bucket_members(distinct)
    links = verified_links(candidate_pairs(member), distinct, docs, least)
    groups = connected_components(links)
    more = remaining_links(member, groups, distinct, docs, least)
    if not more.isEmpty():
        links = links.unionByName(more)
        groups = connected_components(links)
    count = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n"))
    named = (
        distinct.withColumnRenamed("id", "node").join(groups, "node", "left")
        .join(count, "node", "left")
        .select("content", "registers", F.coalesce("component", "node").alias("component"), "n")
    )
    return made.join(named, ["content", "registers"], "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("n", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )


def near_duplicate_documents(spark, tables: str) -> DataFrame:
    """Every document with its group of near duplicates; one document of each group is kept."""
    found = near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
