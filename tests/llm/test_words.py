"""Word cutting and hashing against regular expressions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridpulse.llm import words as w

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aB9é字 \t\n\x0b.-\x85\xa0", max_size=40)), max_size=8)


def cut(texts, kind, fold=False):
    out = []
    for _, _, data, offsets in w.text_slices(pa.array(texts, pa.string())):
        data = w.FOLD[data] if fold else data
        found = w.find_words(data, offsets, kind)
        for a, b in zip(found.first[:-1], found.first[1:], strict=True):
            out.append([bytes(data[found.start[i] : found.end[i]]).decode() for i in range(a, b)])
    return out


@settings(deadline=None)
@given(TEXTS)
def test_words_match_their_patterns(texts):
    plain = [text or "" for text in texts]
    assert cut(texts, w.NOT_SPACE) == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in plain]
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), text) for text in plain]
    assert cut(texts, w.ALNUM, fold=True) == [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text) for text in lower]


def test_equal_words_and_windows_have_equal_hashes(monkeypatch):
    monkeypatch.setattr(w, "SLICE", 300)
    draw = np.random.default_rng(3)
    tokens = [["ab", "b", "x" * 5000, "é", "ba"][i] for i in draw.integers(0, 5, 900)]
    (_, _, data, offsets), = w.text_slices(pa.array([" ".join(tokens)]))
    found = w.find_words(data, offsets, w.NOT_SPACE)
    assert len(set(zip(tokens, found.hashes.tolist(), strict=True))) == 5 == len(set(found.hashes.tolist()))
    for size in (3, 20):
        windows = [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]
        hashes = w.window_hashes(found.hashes, size).tolist()
        assert len(set(zip(windows, hashes, strict=True))) == len(set(windows)) == len(set(hashes))


def test_windows_stay_within_one_text():
    assert w.whole_windows(np.array([0, 3, 3, 4, 9]), 3).tolist() == [0, 4, 5, 6]
    assert w.whole_windows(np.array([0, 1]), 3).tolist() == []
