"""Near duplicates among texts made from one template, and words and windows whose hashes used to collide."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from gridpulse.llm import decontamination, near_duplicates, substrings
from gridpulse.llm.words import text_slices


def exact_links(texts, least):
    """All pairs of at least this similarity, from all pairs."""
    sets = {}
    for at, to, data, offsets in text_slices(pa.array(list(texts.values()))):
        text, shingles, weight, _ = near_duplicates.weighted_shingles(data, offsets)
        edge = np.searchsorted(text, np.arange(to - at + 1))
        for i, a, b in zip(list(texts)[at:to], edge[:-1], edge[1:], strict=True):
            sets[i] = (shingles[a:b], weight[a:b])
    return {(a, b) for a in sets for b in sets if a < b and near_duplicates.probability_jaccard(sets[a], sets[b]) >= least}


def test_pairs_within_a_template_are_found(spark):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(5000)]
    template = draw.choices(words, k=340)  # 85% of every text, so any two have a similarity of some 0.74
    texts = {i: " ".join(template + draw.choices(words, k=60)) for i in range(500)}
    planted = set()
    for i in range(0, 160, 2):  # of the rest, a part is shared as well
        own = draw.choices(words, k=60)
        same = draw.choice((24, 40))
        texts[i] = " ".join(template + own)
        texts[i + 1] = " ".join(template + own[:same] + draw.choices(words, k=60 - same))
        planted.add((i, i + 1))
    expected = exact_links(texts, near_duplicates.SIMILARITY)
    assert len(expected) > 60 and expected <= planted
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    group = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(frame).collect()}
    found = {(c, i) for i, c in group.items() if c != i}
    assert found <= expected and len(found) >= 0.99 * len(expected)
    kept = {r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, frame, "").collect()}
    assert kept == {i for i, c in group.items() if c == i}


@pytest.mark.parametrize("block", [500, 40])
def test_links_between_members_of_a_full_bucket_are_found(spark, monkeypatch, block):
    """Made-up texts of one template in one bucket; each pair shares its own part with no other text."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    draw = random.Random(12)
    words = [f"w{i}" for i in range(5000)]
    template = draw.choices(words, k=340)
    texts = {}
    for _ in range(75):
        own = draw.choices(words, k=60)
        for copy in range(2):
            texts[len(texts)] = " ".join(template + own[: 60 - copy] + draw.choices(words, k=copy))
    expected = exact_links(texts, near_duplicates.SIMILARITY)
    assert expected == {(i, i + 1) for i in range(0, 150, 2)}
    member = spark.createDataFrame([(i, 7, 150) for i in texts], "id long, bucket long, size long")
    distinct = spark.createDataFrame([(i, [7] * near_duplicates.BANDS) for i in texts], "id long, bands array<long>")
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    none = spark.createDataFrame([], "node long, component long")
    found = near_duplicates.remaining_links(member, none, distinct, docs, near_duplicates.SIMILARITY)
    assert {(r.a, r.b) for r in found.collect()} == expected


def test_every_pair_of_a_small_bucket_is_compared(spark):
    member = spark.createDataFrame([(i, 7, 5) for i in range(5)], "id long, bucket long, size long")
    assert near_duplicates.candidate_pairs(member).count() == 10


def alternating(letters: str) -> str:
    """1,024 letters that swap in the pattern under which sums of powers cancel."""
    return "".join(letters[bin(i).count("1") % 2] for i in range(1024))


def test_different_long_words_never_count_as_equal(spark):
    words = " ".join(f"word{i}" for i in range(49))
    rows = [(1, f"{words} {alternating('ab')}"), (2, f"{words} {alternating('ba')}"), (3, f"{words} {alternating('ab')}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = {r.doc_id: r.deduplicated.n_removed for r in substrings.remove_repeated_passages(docs).collect()}
    assert removed == {1: 0, 2: 0, 3: 50}
    item = spark.createDataFrame([("x", " ".join(rows[0][1].split()[-13:]))], "item_id string, text string")
    found = decontamination.find_contamination(docs, item).collect()
    assert {r.doc_id: r.contamination.n_hit for r in found} == {1: 13, 2: 0, 3: 13}


def test_windows_with_one_hash_but_another_second_hash_differ():
    hashes, seeds = np.array([5, 5, 5, 5, 9], np.uint64), np.array([1, 2, 1, 2, 1], np.uint64)
    assert substrings._has_earlier(hashes, seeds, np.array([4, 3, 7, 3, 1])).tolist() == [False, False, True, False, False]
