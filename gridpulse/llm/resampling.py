"""Draw documents so that they resemble a target collection.

The features of a text are its runs of one to three words, hashed into buckets. A
bucket gains where it is commoner in the target than in the documents; a document
weighs the sum of its features' gains, and Gumbel noise drawn from its id turns the
heaviest documents into an importance sample without replacement.

Separators are collapsed to single spaces, and one overlapped regular expression
finds the runs that start at each word; their CRC-32 gives the bucket. Bucket numbers
of each document are stored once, so texts are scanned once.

Null and empty texts have no features and weigh nothing. Texts of any length are
scanned whole. Equal rows weigh and score the same, and each is drawn for itself.
Documents without an id have no score and are never drawn. Existing columns
``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.llm.storage import held, released, stored

BUCKETS = 10_000
SEED = 42
#: Documents with fewer words are weighed but not drawn.
LEAST_WORDS = 20
PERCENT = 5

_SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: At each word, the runs of one, two and three words that start there, as three pieces.
_RUNS = regex.compile(rb"(?<![^ ])([^ ]++)(?:( [^ ]++)( [^ ]++)?+)?+(?![^ ])")
_ADDED = ("n_words", "n_features", "weight", "score", "rank")


def feature_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of each run of one to three words."""
    plain = _SEPARATORS.sub(b" ", (text or b"").lower()).strip(b" ")
    hashes, words = [], 0
    for run in _RUNS.finditer(plain, overlapped=True):
        first, second, third = run.groups()
        words += 1
        hashes.append(crc := crc32(first))
        if second:
            hashes.append(crc := crc32(second, crc))
            if third:
                hashes.append(crc32(third, crc))
    return words, (np.array(hashes, np.int64) % BUCKETS).astype(np.uint16)


@F.arrow_udf(returnType=T.StructType().add("n_words", T.LongType()).add("buckets", T.BinaryType()))
def features(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Words and feature buckets of whole texts, buckets as 16-bit numbers."""
    for texts in columns:
        found = [feature_buckets(text.as_buffer().to_pybytes() if text.is_valid else None) for text in texts]
        yield pa.StructArray.from_arrays(
            [pa.array([words for words, _ in found], pa.int64()), pa.array([x.tobytes() for _, x in found], pa.binary())],
            ["n_words", "buckets"],
        )


def bucket_counts(featured: DataFrame) -> DataFrame:
    """bucket, n: features of all rows; a task sends one number for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_buffer(), np.uint16), minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    return featured.select("features.buckets").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(
        F.sum("n").alias("n")
    )


def bucket_gains(source: DataFrame, target: DataFrame) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source."""
    counts = source.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket")
    for name, side in (("s", source), ("t", target)):
        counts = counts.join(bucket_counts(side).withColumnRenamed("n", name), "bucket", "left").fillna(0, [name])
    rows = counts.orderBy("bucket").toArrow()  # as many rows as buckets
    s, t = (rows[name].to_numpy().astype(float) for name in ("s", "t"))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weigh(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Replace the text by ``n_words``, ``n_features`` and ``weight``. Both tables have a text column.

    Few documents are drawn, so texts are left out; join them by id to those that are.
    """
    names = [name for name in docs.columns if name.lower() not in ("text", *_ADDED)]
    found = features.asNondeterministic()("text").alias("features")
    rows = stored(held(docs.select(*names, "text"), "text").select("row", found))
    gains = bucket_gains(rows, target.select(features.asNondeterministic()("text").alias("features")))

    @F.arrow_udf(returnType="bigint")
    def weight(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for buckets in columns:
            yield pa.array([int(gains[np.frombuffer(x.as_buffer(), np.uint16)].sum()) for x in buckets], pa.int64())

    found = F.col("features")
    return rows.select(
        *released(rows, names), found["n_words"].alias("n_words"),
        (F.octet_length(found["buckets"]) / 2).cast("bigint").alias("n_features"),
        weight(found["buckets"]).alias("weight"),
    )


def with_place(rows: DataFrame, *order) -> DataFrame:
    """Add ``place``, the position of each row in the whole order, from 1.

    Rows are sorted in ranges, each in a task of its own; a range's first place
    follows from the sizes of the ranges before it.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("_at", F.monotonically_increasing_id()))  # range number, then 33 bits of row number
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))  # one row a range
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(starts), part == F.col("_part")).select(
        *rows.columns, (F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).alias("place")
    )


def draw(weighed: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Add ``score`` and, for drawn documents, ``rank``. Takes doc_id, n_words and weight."""
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296.0)))
    names = [name for name in weighed.columns if name.lower() not in ("score", "rank")]
    rows = held(weighed.select(*names), "doc_id", "n_words", "weight").withColumn("score", F.col("weight") + gumbel)
    rows = rows.withColumn("passed", (F.col("n_words") < least_words) | F.col("score").isNull())
    rows = with_place(rows, F.col("passed"), F.col("score").desc(), F.col("doc_id"))
    most = rows.where(~F.col("passed")).count() * percent // 100
    return rows.select(*released(rows, names), "score", F.when(F.col("place") <= most, F.col("place")).alias("rank"))


def resampled_documents(spark, tables: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and the rank of those drawn."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    weighed = weigh(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return draw(weighed).select("doc_id", "n_features", "weight", "score", "rank")
