"""Operators on documents against brute-force versions, over small invented texts.

Every table has nulls, an empty text, repeated rows, and columns with the names
that the operators use themselves.
"""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridpulse.llm import decontamination, near_duplicates, packing, personal_data, substrings

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "r", "s", "ma", "vi", "do")]


def invented(draw: random.Random, count: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(count))


def table(spark, texts):
    """Documents with extra columns that carry names used inside the operators."""
    rows = [(i, text, "x", i, "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, id long, component string")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


@pytest.mark.parametrize("block_words", [60, 1_000_000])
def test_contamination_matches_brute_force(spark, block_words):
    draw = random.Random(1)
    items = [(i, invented(draw, n)) for i, n in enumerate((40, 13, 5, 2, 1, 30))] + [(6, None), (7, ""), (0, "lone item")]
    texts = [None, "", "!!", invented(draw, 300)]
    for i in range(12):
        item = items[i % 6][1].split()
        at = draw.randrange(max(1, len(item) - 20))
        texts.append(f"{invented(draw, 30)}, {' - '.join(item[at : at + 20]).upper()}. {invented(draw, i * 9)}")
    windows = defaultdict(set)
    for name, text in items:
        item = words_of(text)
        for i in range(len(item) - min(13, len(item)) + 1 if item else 0):
            windows[tuple(item[i : i + 13])].add(str(name))
    docs = table(spark, texts + texts[-2:])
    found = decontamination.find_contamination(
        docs, spark.createDataFrame(items, "item_id long, text string"), block_words=block_words
    )
    assert found.columns == [*docs.columns, "contamination"]
    rows = found.collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        own, hit, names = words_of(row.text), set(), set()
        for i in range(len(own)):
            for size in range(1, 14):
                if match := windows.get(tuple(own[i : i + size])) if i + size <= len(own) else None:
                    names |= match
                    hit.update(range(i, i + size))
        got = row.contamination
        assert (got.n_words, got.n_hit, got["items"]) == (len(own), len(hit), sorted(names))
    none = decontamination.find_contamination(docs, spark.createDataFrame([], "item_id long, text string"))
    assert {(r.contamination.n_words, r.contamination.n_hit) for r in none.collect()} == {
        (len(words_of(text)), 0) for text in texts
    }


def test_repeated_passages_match_brute_force(spark):
    draw = random.Random(2)
    shared = [invented(draw, n) for n in (12, 8, 30)]
    texts = [None, "", "one  two\n", "la " * 40]
    texts += [f" {invented(draw, 9)}\t{draw.choice(shared)} {invented(draw, 5)} {draw.choice(shared)}" for _ in range(30)]
    docs = table(spark, texts).unionByName(table(spark, texts[-1:]))  # one id twice, and a row without id
    docs = docs.unionByName(spark.createDataFrame([(None, texts[5], "", 0, "")], docs.schema))
    first = {}
    for row in sorted((r for r in docs.collect() if r.doc_id is not None), key=lambda r: r.doc_id):
        own = (row.text or "").split()
        for i in range(len(own) - 9):
            first.setdefault(tuple(own[i : i + 10]), row.doc_id)
    found = substrings.remove_repeated_passages(docs, window=10)
    assert found.columns == [*docs.columns, "deduplicated"]
    rows, removed = found.collect(), 0
    assert len(rows) == docs.count()
    for row in rows:
        own, gone = (row.text or "").split(), set()
        for i in range(len(own) - 9 if row.doc_id is not None else 0):
            if first[tuple(own[i : i + 10])] < row.doc_id:
                gone.update(range(i, i + 10))
        kept = " ".join(word for i, word in enumerate(own) if i not in gone)
        assert tuple(row.deduplicated) == (kept, len(own), len(gone))
        removed += len(gone)
    assert removed
    assert substrings.remove_repeated_passages(docs.where("false")).count() == 0


def test_near_duplicate_groups(spark):
    draw = random.Random(3)
    base = [invented(draw, 200) for _ in range(6)]
    texts, family = [None, "", "...", "ka lo", "Ka, lo!"], [-1, -2, -3, 0, 0]
    for i, text in enumerate(base, 1):
        for copy in range(12):
            own = text.split()
            if copy:
                own[draw.randrange(200)] = "changed"
            texts.append(" ".join(own) + " end" * (copy % 2))
            family.append(i)
    order = draw.sample(range(len(texts)), len(texts))
    docs = table(spark, [texts[i] for i in order])
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    least = {}
    for doc_id, i in enumerate(order):
        least.setdefault(family[i], doc_id)
    assert found == {doc_id: least[family[i]] for doc_id, i in enumerate(order)}
    assert near_duplicates.near_duplicate_groups(docs.where("false")).count() == 0


def test_probability_jaccard_matches_its_definition():
    draw = np.random.default_rng(4)
    for _ in range(20):
        sets = []
        for _ in range(2):
            keys = np.sort(draw.choice(30, 15, replace=False)).astype(np.uint64)
            sets.append((keys, draw.uniform(0.2, 3, 15)))
        a, b = (dict(zip(k.tolist(), v.tolist(), strict=True)) for k, v in sets)
        exact = sum(
            1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a.keys() | b.keys()) for i in a.keys() & b.keys()
        )
        assert near_duplicates.probability_jaccard(*sets) == pytest.approx(exact)


def test_sketches_estimate_the_similarity():
    draw, equal, exact = np.random.default_rng(5), [], []
    for _ in range(150):
        keys = draw.integers(0, 2**44, 90).astype(np.uint64)
        sets = [np.sort(keys[:70]), np.sort(keys[20:])]
        weights = [1 + (s % np.uint64(5)).astype(float) for s in sets]
        text = np.repeat([0, 1], 70)
        both = near_duplicates.sketch(text, np.concatenate(sets), np.concatenate(weights), 2) & np.uint64(0xFFFFFFFF)
        equal.append((both[0] == both[1]).mean())
        exact.append(near_duplicates.probability_jaccard(*zip(sets, weights, strict=True)))
    assert np.mean(equal) == pytest.approx(np.mean(exact), abs=0.02)


# Invented addresses and numbers; the cards only pass the check digit.
PRIVATE = (
    "Write to a.b+c@mail.example.org_x@y.example, not @ or a@b. Hosts 10.0.0.255.7 and 1.2.3.256, "
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +1 (555) 010-9999 or +12 34. é 192.168.001.1"
)


def test_personal_data_spans_and_masks(spark):
    spans = [(personal_data.KINDS[k], PRIVATE[a:b]) for a, k, b in personal_data.find_spans(PRIVATE)]
    assert spans == [
        ("email", "a.b+c@mail.example.org"), ("email", "_x@y.example"), ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("ip", "192.168.001.1"),
    ]
    rows = personal_data.sanitised(table(spark, [PRIVATE, None, "", "plain"])).orderBy("doc_id").collect()
    assert [r.text for r in rows[1:]] == [None, "", "plain"] and rows[0].runs == "x"
    assert rows[0].text.startswith("Write to [EMAIL][EMAIL], not @ or a@b. Hosts [IP].7 and 1.2.3.256, card [CARD]")
    assert len(personal_data.find_spans("1" * 200_000 + "@" + "a" * 200_000)) == 0  # linear time


def test_terms_that_reveal_a_value(spark):
    draw = random.Random(6)
    texts = [f"{invented(draw, 9)} Zelgadine box@one.example {invented(draw, 9)}" for _ in range(5)]
    texts += [f"{invented(draw, 9)} u{i}@two.example {invented(draw, 9)}" for i in range(60)]
    found = personal_data.find_personal_data(table(spark, texts + [texts[0]] * 9)).collect()
    terms = {(s.kind, r.text[s.start : s.end]) for r in found for s in r.personal_data if s.kind not in personal_data.KINDS}
    assert terms == {("removed", "Zelgadine")}


def test_words_that_are_common_elsewhere_reveal_nothing(spark):
    draw = random.Random(8)
    texts = [f"{invented(draw, 9)} weather box@one.example {invented(draw, 9)}" for _ in range(5)]
    texts += [f"{invented(draw, 9)} weather {invented(draw, 9)}" for _ in range(60)]
    texts += [f"{invented(draw, 9)} u{i}@two.example {invented(draw, 9)}" for i in range(60)]
    rows = personal_data.sanitised(table(spark, texts)).collect()
    assert sum("weather" in r.text for r in rows) == 65


def test_revealing_terms_are_masked_everywhere(spark):
    draw = random.Random(9)
    texts = [f"Zelgadine {invented(draw, 9)} Zelgadine box@one.example {invented(draw, 9)} ZELGADINE" for _ in range(20)]
    texts += [f"{invented(draw, 9)} zelgadine, {invented(draw, 9)}", "zelgadine@two.example Zelgadines"]
    texts += [f"{invented(draw, 9)} u{i}@two.example {invented(draw, 9)}" for i in range(200)]
    rows = personal_data.sanitised(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows if "zelgadine" in r.text.lower()] == [21] and rows[21].text == "[EMAIL] Zelgadines"


def test_packing_is_a_round_trip(spark):
    draw = random.Random(7)
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", " " * 50_000, "a" * 30_000, "<|endoftext|> é 字"] + [invented(draw, draw.randrange(90)) for _ in range(60)]
    texts += ["ends here <|endoftext|>", "<|endoftext|>" * 3, "a <|endoftext| > b"]
    capacity = 64
    rows = packing.pack(packing.tokenized_pieces(table(spark, texts), folder, capacity), capacity, group=30).collect()
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append(row)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    for i, text in enumerate(texts):
        ids, at = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for n, row in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (row.piece, row.start, row.ids_crc32) == (n, at, zlib.crc32(ids[at : at + row.length]))
            assert n == 0 or row.length == capacity
            at += row.length
        assert at == len(ids)
    assert len(sequences) <= sum(r.length for r in rows) / capacity + 4


def test_best_fit_takes_the_tightest_sequence():
    lengths = np.array([60, 50, 40, 35, 10, 5])
    sequence, offset = packing.best_fit(lengths, 100)
    # 60 and 40 fill one; 50 and 35 leave 15, which 10 and 5 fill.
    assert sequence.tolist() == [0, 1, 0, 1, 1, 1] and offset.tolist() == [0, 0, 60, 50, 85, 95]
