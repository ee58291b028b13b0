"""Suffix arrays and removal of repeated strings against plain searches."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from gridpulse.llm import repeated_bytes, suffix_arrays


@pytest.mark.parametrize("alphabet, few", [(1024, 1 << 20), (1024, 2), (4, 2)])
def test_suffix_array_and_prefixes(monkeypatch, alphabet, few):
    monkeypatch.setattr(suffix_arrays, "ALPHABET", alphabet)
    monkeypatch.setattr(suffix_arrays, "FEW", few)
    draw = random.Random(1)
    for _ in range(300):
        letters, size = draw.choice((1, 2, 3, 200)), draw.choice((0, 1, 2, 9, 90))
        text = bytes(draw.randrange(letters) for _ in range(size))
        text = text[:15] * draw.randrange(9) + text
        data = np.frombuffer(text, np.uint8)
        order = suffix_arrays.suffix_array(data, 256)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        before, common = suffix_arrays.permuted_common_prefixes(data, order)
        for a, b in zip(order[:-1], order[1:]):
            shared = next((i for i, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), len(text) - max(a, b))
            assert (before[b], common[b]) == (a, shared)


def plain_removal(texts, length):
    """Per text: bytes, removed bytes, runs and digest of the rest, from a count of all strings."""
    texts = {i: (text or "").encode() for i, text in texts}
    count = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc_id, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for part in bytes(gone).split(b"\0") if part)
        kept = bytes(b for b, x in zip(t, gone) if not x)
        out[doc_id] = (len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def check(spark, rows, length, piece):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = repeated_bytes.remove_repeated_strings(frame, length, piece).collect()
    got = {
        r.doc_id: (r.deduplicated.n_bytes, r.deduplicated.n_removed, r.deduplicated.n_spans, hashlib.sha256(r.deduplicated.text).hexdigest())
        for r in found
    }
    assert got == plain_removal(rows, length) and len(found) == len(rows)
    return got


def test_removal_matches_a_plain_count(spark, monkeypatch):
    draw = random.Random(2)
    shared = ["".join(draw.choices("abé ", k=k)) for k in (25, 40, 90)]
    rows = []
    for i in range(150):
        parts = [draw.choice(shared) if draw.random() < 0.4 else "".join(draw.choices("abcdeß", k=30)) for _ in range(draw.randrange(5))]
        rows.append((i, "".join(parts)))
    rows += [(200, None), (201, ""), (202, "x" * 19), (203, "ab" * 40), (204, "z" * 500), (205, rows[7][1]), (206, rows[7][1])]
    check(spark, rows, 20, 6)
    monkeypatch.setattr(repeated_bytes, "HELD_BYTES", 500)  # many small batches, groups and shards
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 100)
    monkeypatch.setattr(repeated_bytes, "GROUP_BYTES", 500)
    check(spark, rows, 20, 6)


def test_default_length_and_edges(spark):
    draw = random.Random(4)
    passage = "".join(draw.choices("abcdefgh ", k=200))
    rows = [(1, "x" + passage + "y"), (2, passage), (3, passage[1:] + "z"), (4, passage[:199])]
    got = check(spark, rows, 200, 40)
    assert [got[i][1:3] for i in (1, 2, 3, 4)] == [(200, 1), (200, 1), (0, 0), (0, 0)]


def test_empty_table_missing_ids_and_clashing_columns(spark):
    kind = "doc_id long, text string, Deduplicated string, runs int, _id int"
    assert repeated_bytes.remove_repeated_strings(spark.createDataFrame([], kind)).count() == 0
    rows = spark.createDataFrame([(None, "a" * 300, "x", 1, 2), (5, "a" * 300, "x", 1, 2)], kind)
    found = repeated_bytes.remove_repeated_strings(rows)
    assert found.columns == ["doc_id", "text", "runs", "_id", "deduplicated"]
    assert {(r.doc_id, r.runs, r.deduplicated.n_removed) for r in found.collect()} == {(None, 1, 0), (5, 1, 300)}
