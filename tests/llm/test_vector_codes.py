"""Vector codes against a search through all entries."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from gridpulse.llm import vector_codes as codes


def plain_codes(rows, parts=16, entries=64, passes=2):
    """Codes, errors and the codebooks' digest in plain Python whole numbers."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(passes):
        for p, book in enumerate(books):
            own = {}
            for v in cut.values():
                own.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [
                [sum(x) // len(x) for x in zip(*own[k])] if k in own else entry for k, entry in enumerate(book)
            ]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, digest


def test_tree_finds_what_a_full_search_finds():
    draw = np.random.default_rng(5)
    for size, span, width in ((1, 5, 2), (9, 3, 1), (64, 4, 2), (64, 60, 4), (256, 9, 3)):
        entries = draw.integers(-span, span, (size, width))  # small spans make ties and equal entries
        points = draw.integers(-span - 2, span + 2, (500, width))
        square = ((points[:, None] - entries) ** 2).sum(axis=-1)
        number, distance = codes.nearest_entries(entries, points)
        assert (number == square.argmin(axis=1)).all() and (distance == square.min(axis=1)).all()


def test_tree_leaves_subtrees_out(monkeypatch):
    draw = np.random.default_rng(6)
    entries, points = draw.integers(-999, 999, (64, 2)), draw.integers(-999, 999, (1000, 2))
    seen, search = [], codes._search

    def counted(node, entries, points, best, rows):
        seen.append(len(rows) * len(node.splits))
        search(node, entries, points, best, rows)

    monkeypatch.setattr(codes, "_search", counted)
    codes.nearest_entries(entries, points)
    assert sum(seen) < 64 * 1000 / 2


def test_codes_match_plain_python(spark, tmp_path):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(9, 32))
    rows = [(i, (centres[i % 9] + draw.normal(size=32) * 0.1).tolist(), i % 4 or None) for i in range(300)]
    rows += [(i + 300, rows[i][1], 1) for i in range(5)]  # repeated vectors
    bad = [(-1, None, 1), (-2, [None] * 32, 1), (-3, [float("nan")] * 32, 1), (-4, [float("inf")] + [0.0] * 31, 1), (-5, [], 1)]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int").repartition(5)
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, digest = plain_codes(rows)
    found = codes.compressed_vectors(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected and len(found) == len(rows)
    assert {r.codebooks_sha256 for r in found} == {digest}
    label = {i: k for i, _, k in rows}
    for r in found:
        assert r.label_error == sum(e for i, (_, e) in expected.items() if label[i] == label[r.vec_id])


def test_few_none_and_other_vectors(spark):
    kind = "vec_id long, embedding array<float>, Compressed string"
    empty, books = codes.compress(spark.createDataFrame([], kind))
    assert empty.columns == ["vec_id", "embedding", "compressed"] and empty.count() == 0 and books.size == 0
    rows = [(3, [0.5] * 16, "x"), (4, [0.0] * 16, "x"), (5, [0.0] * 8, "x"), (None, [0.5] * 16, "x")]
    few, books = codes.compress(spark.createDataFrame(rows, kind))
    assert {(r.vec_id, r.compressed.code, r.compressed.error) for r in few.collect()} == {
        (3, "00" * 16, 0), (4, "01" * 16, 0), (None, "00" * 16, 0),
    }
    with pytest.raises(ValueError):
        codes.compress(spark.createDataFrame([(1, [0.5] * 15, "x")], kind))
    with pytest.raises(Exception, match="must not hold components"):
        codes.compress(spark.createDataFrame([(1, [1e9] * 16, "x")], kind))
