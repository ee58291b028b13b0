"""Text quality learned from trusted positives and unlabelled text.

Good texts are marked; bad ones are not known, only diluted in the unlabelled web
text at a rate that the class prior gives. The classifier minimises the
non-negative unbiased risk: the loss of positives taken as positives, plus that of
unlabelled texts taken as negatives less the positives' share in it. That
difference estimates the loss on true negatives, so it must not fall below zero;
where it does, the step goes the other way instead of overfitting.

The features are the same in every language: lengths, repetition, and shares of
kinds of characters and words. Null and empty texts have features of zero and get
the score that follows from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.labelled import remainder
from gridpulse.llm.words import NOT_SPACE, find_words, text_slices, whole_windows, window_hashes

#: Trusted positives and unlabelled texts that the classifier is fitted on, each.
SAMPLE = 10_000
HIDDEN = 24
STEPS = 1500
CHOSEN = 0.7

_BYTES = np.arange(256)
_KINDS = [
    (_BYTES >= 65) & (_BYTES <= 90),
    ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, [*b".,;:'\"()-"]),
    np.isin(_BYTES, [*b"!?"]),
    np.isin(_BYTES, [*b"|#$%&*@^~<>{}[]=+_/\\`"]),
    _BYTES == 10,
]


def features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text."""
    out = []
    for at, to, data, offsets in text_slices(texts):
        words = find_words(data, offsets, NOT_SPACE)
        count, length = np.diff(words.first), np.diff(offsets)
        n, size = np.maximum(count, 1), np.maximum(length, 1)
        text = np.repeat(np.arange(to - at), count)

        def share(places: np.ndarray, text=text, n=n) -> np.ndarray:
            return np.bincount(text[places], minlength=len(n)) / n

        def distinct(hashes: np.ndarray, text: np.ndarray, rows: int = to - at) -> np.ndarray:
            key = np.unique((text.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
            many = np.maximum(np.bincount(text, minlength=rows), 1)
            return np.bincount((key >> np.uint64(40)).astype(int), minlength=rows) / many

        same = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1]))
        runs = whole_windows(words.first, 4)
        columns = [np.log1p(count), np.log1p(length / n), distinct(words.hashes, text), share(same)]
        columns.append(distinct(window_hashes(words.hashes, 4)[runs], text[runs]))
        for kind in _KINDS:
            total = np.concatenate([[0], np.cumsum(kind[data])])
            columns.append((total[offsets[1:]] - total[offsets[:-1]]) / size)
            if kind[ord("A")] or kind[ord("|")] or kind[ord("!")]:
                whole = (total[words.end] - total[words.start]) * 2 > words.end - words.start
                columns += [share(np.flatnonzero(whole)), share(np.flatnonzero(kind[data[words.end - 1]]))]
        columns.append(share(np.flatnonzero(words.end - words.start <= 3)))
        out.append(np.stack(columns, axis=1))
    return np.concatenate(out) if out else np.zeros((0, 1))


class Model(NamedTuple):
    """A network of one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(np.clip((x - self.mean) / self.scale, -6, 6) @ a + b) @ c + d[0]


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> Model:
    """Minimise the non-negative risk with the sigmoid loss, by Adam on random batches."""
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-6
    draw = np.random.default_rng(7)
    width = both.shape[1]
    model = Model(mean, scale, [
        draw.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
    ])
    sets = [np.clip((x - mean) / scale, -6, 6) for x in (positive, unlabelled)]
    first, second = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    for step in range(1, steps + 1):
        p, u = (x[draw.integers(0, len(x), min(len(x), 1024))] for x in sets)
        x = np.concatenate([p, u])
        a, b, c, d = model.weights
        hidden = np.tanh(x @ a + b)
        loss = 1 / (1 + np.exp(np.clip(hidden @ c + d[0], -30, 30)))  # of taking a text as positive
        slope = loss * (1 - loss)
        as_negative = (1 - loss[len(p):]).mean() - prior * (1 - loss[: len(p)]).mean()
        unlabelled_part = slope[len(p):] / len(u)
        if as_negative >= 0:
            out = np.concatenate([-2 * prior * slope[: len(p)] / len(p), unlabelled_part])
        else:
            out = np.concatenate([prior * slope[: len(p)] / len(p), -unlabelled_part])
        back = out[:, None] * c * (1 - hidden**2)
        slopes = [x.T @ back, back.sum(axis=0), hidden.T @ out, np.array([out.sum()])]
        for w, g, m, v in zip(model.weights, slopes, first, second, strict=True):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Fit on bounded samples: positives of labels (doc_id, quality) and any documents.

    The class prior is the share of positives among the labels. Without positives
    there is nothing to learn and no model.
    """
    prior = labels.where("quality in (0, 1)").agg(F.avg("quality")).first()[0]
    drawn = [
        rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).withColumn("positive", F.lit(kind))
        for rows, kind in ((labels.where("quality = 1").select("doc_id"), True), (docs.select("doc_id"), False))
    ]
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(list(features(batch.column(0))), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column(1), found], ["positive", "x"])

    found = rows.select("text", "positive").mapInArrow(describe, "positive boolean, x array<double>").toPandas()
    if found["positive"].nunique() < 2:
        return None
    sets = [np.stack(found["x"][found["positive"] == kind].to_list()) for kind in (True, False)]
    return fit(*sets, prior)


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``quality_score`` from 0 to 1, 0.5 without a model; replaces a column of that name."""
    if model is None:
        return docs.withColumn("quality_score", F.lit(0.5))

    @F.arrow_udf(returnType="double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array(1 / (1 + np.exp(-np.clip(model(features(texts)), -30, 30))) if len(texts) else [], pa.float64())

    return docs.withColumn("quality_score", score.asNondeterministic()("text"))


def quality_scores(spark, tables: str) -> DataFrame:
    """Quality of every document, with one document in four held out of the training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(remainder("doc_id", 4) != 2)
    return score_quality(docs, train(docs, labels)).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= CHOSEN).cast("int").alias("predicted"),
    )
