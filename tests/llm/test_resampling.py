"""Importance resampling against a plain count of all word runs."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from gridpulse.llm import resampling


def word_runs(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(run):
    return crc32(run.encode()) % 10_000


def plain_draw(docs, target):
    s = Counter(bucket(run) for _, text in docs for run in word_runs(text)[1])
    t = Counter(bucket(run) for text in target for run in word_runs(text)[1])
    S, T = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in range(10_000)]
    out = {}
    for doc_id, text in docs:
        words, runs = word_runs(text)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(run)] for run in runs)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [words, len(runs), weight, score, None]
    order = sorted((-row[3], doc_id) for doc_id, row in out.items() if row[0] >= 20)
    for rank, (_, doc_id) in enumerate(order[: 5 * len(order) // 100], 1):
        out[doc_id][4] = rank
    return {doc_id: tuple(row[1:]) for doc_id, row in out.items()}


def test_features_are_all_runs_of_up_to_three_words():
    for text in ("", " .. ", "One", "A-b  c\n\nd_E", "Ärger über ÖL 7", "x" * 50_000 + " y", "a a a a"):
        words, found = resampling.feature_buckets(text.encode())
        expected = word_runs(text)
        assert words == expected[0] and Counter(found.tolist()) == Counter(map(bucket, expected[1]))


def test_draw_matches_plain_python(spark, tmp_path):
    draw = random.Random(3)
    words = "river Stone, über bridge\n cloud; ναι 42 it's a the".split(" ")
    docs = [(i, " ".join(draw.choices(words, k=draw.choice((0, 3, 25, 60))))) for i in range(400)]
    docs += [(400, None), (401, "\t"), (402, docs[5][1]), (403, "bridge " * 30_000)]
    target = ["bridge over the cloud", None, "bridge it's 42 a bridge over the cloud"]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(str(i), x) for i, x in enumerate(target)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    found = resampling.resampled_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain_draw(docs, target) and len(found) == len(docs)


def test_empty_tables_missing_ids_and_clashing_columns(spark):
    kind = "doc_id long, text string, Weight string, features int, row int, place int"
    none = spark.createDataFrame([], kind)
    assert resampling.draw(resampling.weigh(none, none)).count() == 0
    docs = spark.createDataFrame([(None, "a b " * 20, "x", 1, 2, 3), (1, "a b " * 20, "y", 5, 5, 6)] * 2, kind)
    found = resampling.draw(resampling.weigh(docs, none), percent=100)
    assert found.columns == ["doc_id", "features", "row", "place", "n_words", "n_features", "weight", "score", "rank"]
    rows = found.collect()
    assert sorted(r.rank for r in rows if r.doc_id) == [1, 2] and {(r.features, r.place) for r in rows if r.doc_id} == {(5, 6)}
    assert {(r.score, r.rank) for r in rows if r.doc_id is None} == {(None, None)}
