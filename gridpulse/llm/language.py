"""Language of a text by the rank order of its n-grams.

A language's profile lists its most frequent n-grams of one to three letters, word
edges included, by rank. A document is ranked the same way, and its distance to a
profile is how far its n-grams are out of place there, summed; one that the profile
lacks counts as far as possible. The nearest profile names the language.

N-grams are hashed to 16 bits, so every script works alike. Texts that are null or
have no letters are ``und`` with a score of zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.labelled import remainder

PROFILE = 400
GRAMS = 1 << 16
#: Letters worked on at once.
PART = 1 << 18


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def count_grams(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in the whole text."""
    total = np.zeros(GRAMS, np.int64)
    for at in range(0, len(text), PART):
        part = f" {text[at : at + PART].lower()} "
        points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[points]
        points = np.where(letter, points, 0)[letter | np.concatenate([[True], letter[:-1]])]
        if len(points) < 3:
            continue
        one = points * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + one[1:]
        three = (two[:-1] ^ (two[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + one[2:]
        for grams in (one[points > 0], two, three):
            total += np.bincount(grams >> np.uint32(16), minlength=GRAMS)
    return total


def rank(counts: np.ndarray, most: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; equal ones by their hash."""
    seen = np.flatnonzero(counts)
    return seen[np.argsort(-counts[seen], kind="stable")[:most]]


def learn_profiles(rows: DataFrame, most: int = PROFILE) -> dict[str, np.ndarray]:
    """Profile of each language from all rows with text and lang."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                lang = lang.as_py()
                totals[lang] = totals.get(lang, 0) + count_grams(text.as_py())
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["lang", "gram", "n"]
            )

    rows = rows.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    profiles: dict[str, np.ndarray] = {}
    for lang, gram, n in counts.toLocalIterator():  # at most 65,536 for each language
        profiles.setdefault(lang, np.zeros(GRAMS, np.int64))[gram] = n
    return {lang: rank(total, most) for lang, total in sorted(profiles.items())}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], most: int = PROFILE) -> DataFrame:
    """Add ``language``: the nearest profile's name and a score, 1 for equal ranks and 0 for none shared.

    A column of that name is replaced.
    """
    names = [*profiles]
    places = np.full((len(names), GRAMS), 2 * most, np.int64)
    for row, grams in zip(places, profiles.values(), strict=True):
        row[grams] = np.arange(len(grams))

    @F.arrow_udf(returnType="struct<name: string, score: double>")
    def nearest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            out = []
            for text in texts:
                own = rank(count_grams(text.as_py() or ""), most)
                if len(own) == 0 or not names:
                    out.append({"name": "und", "score": 0.0})
                    continue
                there = places[:, own]
                away = np.where(there < 2 * most, np.abs(there - np.arange(len(own))), most).sum(axis=1)
                best = int(away.argmin())
                out.append({"name": names[best], "score": 1 - float(away[best]) / (most * len(own))})
            yield pa.array(out, pa.struct([("name", pa.string()), ("score", pa.float64())]))

    return docs.withColumn("language", nearest.asNondeterministic()("text"))


def document_languages(spark, tables: str) -> DataFrame:
    """Language of every document, with one document in three held out of the profiles."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    profiles = learn_profiles(docs.where(remainder("doc_id", 3) != 1))
    return identify_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"),
        F.col("language")["name"].alias("lang_pred"), F.col("language")["score"].alias("score"),
    )
