"""Find and mask personal data and the terms that give it away.

Addresses, card and phone numbers are found by their form. A term beside them can
reveal them too: one that the corpus keeps seeing next to the same address tells
whose it is. How strongly is measured over all texts, in bits of information
between term and protected value. Terms that most texts have beside one value are
generalised; those that hardly any text has elsewhere are removed. Both happen
wherever the term stands, in every text.

Equal texts count once, and so do contexts that repeat word for word, so copies of
a document prove nothing. Null and empty texts hold nothing. Columns named ``personal_data`` are
replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.llm.storage import held, released, stored

KINDS = ("email", "ip", "card", "phone")

# The forms of protected values. Runs are taken whole (possessive), so that long ones take linear time.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Words on either side of a value that may reveal it.
REACH = 3
WORD = re.compile(r"(?<![^\W\d_])[^\W\d_]{3,}")
LETTER = re.compile(r"[^\W\d_]")
#: Different contexts in which a term must stand beside one value.
SUPPORT = 3
#: Bits that seeing the term tells about the value.
BITS = 3.0
#: Share of the texts with a term that have it beside one value, from which it is generalised, or removed.
GENERALISED, REMOVED = 0.5, 0.9
#: Size of a filter of hashes, as a power of two.
FILTER_BITS = 23

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_NEAR = pa.struct([("value", pa.int64()), ("term", pa.string()), ("context", pa.int64())])


def passes_luhn(digits: str) -> bool:
    """Check digit of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses: from each @ left over its name, right over its domain."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", at + 1)


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind, and end of every protected value, in order."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def neighbours(text: str, spans: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Terms close to each value, with hashes of the value and of the whole context."""
    for start, _, end in spans:
        left = [*WORD.finditer(text, max(0, start - 60), start)][-REACH:]
        right = [m for m in WORD.finditer(text, end, end + 60) if m.end() < end + 60 or not LETTER.match(text, end + 60)][:REACH]
        terms = [m for m in left + right if not any(a < m.end() and m.start() < b for a, _, b in spans)]
        context = xxhash.xxh64_intdigest(" ".join(m[0].lower() for m in terms).encode(errors="replace")) >> 1
        value = xxhash.xxh64_intdigest(text[start:end].lower().encode()) >> 1
        for m in terms:
            yield {"value": value, "term": m[0].lower(), "context": context}


def words_outside(text: str, spans: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """Words of the text that are no part of a protected value."""
    at = 0
    for start, _, end in [*spans, (len(text), 0, len(text))]:
        if at < start:
            yield from WORD.finditer(text, at, start)
        at = max(at, end)


def distinct_words(text: str, spans: list[tuple[int, int, int]]) -> set[str]:
    """Lower-case words of :func:`words_outside`, without their places."""
    words, at = set(), 0
    for start, _, end in [*spans, (len(text), 0, len(text))]:
        if at < start:
            words.update(WORD.findall(text, at, start))
        at = max(at, end)
    return {word.lower() for word in words}


def text_key() -> tuple[Column, Column]:
    """Hash and length, which tell texts apart without moving them."""
    return F.xxhash64("text").alias("_key"), F.length("text").alias("_size")


def private_spans(text: str, terms: list[dict] | None) -> list[tuple[int, str, int]]:
    """Start, kind and end of every protected value, and of every place of the given terms."""
    found = find_spans(text)
    spans = [(a, KINDS[k], b) for a, k, b in found]
    if terms:
        kinds = {t["term"]: t["kind"] for t in terms}
        spans += [(m.start(), kinds[word], m.end()) for m in words_outside(text, found) if (word := m[0].lower()) in kinds]
    return spans


_SPAN_TYPE = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")
_NEAR_TYPE = T.StructType().add("value", "long").add("term", "string").add("context", "long")


@F.arrow_udf(returnType=T.ArrayType(_NEAR_TYPE))
def contexts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Terms beside the protected values of each text."""
    for texts in columns:
        read = (text.as_py() or "" for text in texts)
        yield pa.array([[*neighbours(text, find_spans(text))] for text in read], pa.list_(_NEAR))


@F.arrow_udf(returnType=T.ArrayType(_SPAN_TYPE))
def all_spans(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Protected values and the given terms in each text."""
    for texts, terms in columns:
        read = zip(texts.to_pylist(), terms.to_pylist(), strict=True)
        out = [[{"kind": k, "start": a, "end": b} for a, k, b in private_spans(text or "", own)] for text, own in read]
        yield pa.array(out, pa.list_(_SPAN))


def hash_filter(hashes: DataFrame) -> Callable[[int], bool]:
    """Test that every hash in the table's column ``hash`` passes, and few others do.

    It has the same size for any number of hashes, so it can go to every task.
    """
    low = F.col("hash").bitwiseAND(F.lit(2**FILTER_BITS - 1))
    parts = hashes.select(low.alias("low")).groupBy(F.shiftright("low", 15).alias("part"))
    bits = np.zeros((2 ** (FILTER_BITS - 15), 4096), np.uint8)
    for part, own in parts.agg(F.bitmap_construct_agg(F.col("low").bitwiseAND(F.lit(2**15 - 1)))).collect():
        bits[part] = np.frombuffer(own, np.uint8)
    packed = bits.tobytes()

    def passes(value: int) -> bool:
        value &= 2**FILTER_BITS - 1
        return bool(packed[value >> 3] >> (value & 7) & 1)

    return passes


def word_filter(terms: DataFrame) -> Callable[[str], bool]:
    """Test that every word in the table's column ``term`` passes, and few others do."""
    passes = hash_filter(terms.select(F.xxhash64("term").alias("hash")))
    return lambda word: passes(xxhash.xxh64_intdigest(word.encode(errors="replace"), seed=42))  # as Spark hashes it


def texts_with(terms: DataFrame, docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``of_term``, in how many different texts each term stands, for all terms and maybe a few more words.

    Texts that have no copy are counted where they are read; only words of the others
    travel with the key of their text.
    """
    listed, copied = word_filter(terms), hash_filter(texts.where("copies > 1").select(F.col("_key").alias("hash")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(1 << 16)(listed)
        for batch in batches:
            once: Counter[str] = Counter()
            rows: list[tuple] = []
            for key, size, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                words = [word for word in distinct_words(text, find_spans(text)) if known(word)]
                if copied(key):
                    rows += [(key, size, word, 1) for word in words]
                else:
                    once.update(words)
            rows += [(None, None, word, n) for word, n in once.items()]
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.int64())
            yield pa.record_batch([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["_key", "_size", "term", "n"])

    read = docs.where("text is not null").select(*text_key(), "text")
    found = read.mapInArrow(count, "_key bigint, _size int, term string, n bigint")
    found = found.groupBy("_key", "_size", "term").agg(F.sum("n").alias("n"))
    return found.groupBy("term").agg(F.sum(F.when(F.col("_key").isNull(), F.col("n")).otherwise(1)).alias("of_term"))


def revealing_terms(near: DataFrame, docs: DataFrame) -> DataFrame:
    """``term`` and ``kind`` of span of all that reveal a value. near: _key, _size, value, term, context."""
    texts = stored(docs.where("text is not null").groupBy(*text_key()).agg(F.count("*").alias("copies")))
    own = near.select("value", "term", "_key", "_size").distinct().groupBy("value", "term").agg(F.count("*").alias("both"))
    support = near.select("value", "term", "context").distinct().groupBy("value", "term").agg(F.count("*").alias("contexts"))
    pairs = stored(support.where(F.col("contexts") >= SUPPORT).join(own, ["value", "term"]))
    of_value = near.select("value", "_key", "_size").distinct().groupBy("value").agg(F.count("*").alias("of_value"))
    share = F.col("both") / F.col("of_term")
    return (
        pairs.join(texts_with(pairs, docs, texts), "term").join(of_value, "value")
        .where((share >= GENERALISED) & (F.log2(share * texts.count() / F.col("of_value")) >= BITS))
        .groupBy("term").agg(F.when(F.max(share) >= REMOVED, "removed").otherwise("term").alias("kind"))
    )


def _with_terms(docs: DataFrame) -> DataFrame:
    """Add ``_terms``, the revealing terms that each text holds; docs has no such column.

    They depend on the text and the corpus alone, so equal texts share theirs.
    """
    near = docs.select(*text_key(), F.explode(contexts.asNondeterministic()("text")).alias("n"))
    revealing = stored(revealing_terms(stored(near.select("_key", "_size", "n.*")), docs))
    listed = word_filter(revealing)

    @F.arrow_udf(returnType=T.ArrayType(T.StringType()))
    def maybe_revealing(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = lru_cache(1 << 16)(listed)
        for texts in columns:
            read = ((text, find_spans(text)) for text in (text or "" for text in texts.to_pylist()))
            words = [[word for word in distinct_words(*own) if known(word)] for own in read]
            yield pa.array(words, pa.list_(pa.string()))

    found = docs.select(*text_key(), F.explode(maybe_revealing.asNondeterministic()("text")).alias("term"))
    terms = found.join(revealing, "term").groupBy("_key", "_size").agg(F.collect_set(F.struct("term", "kind")).alias("_terms"))
    key, size = text_key()
    return docs.join(stored(terms), (key == F.col("_key")) & (size == F.col("_size")), "left").drop("_key", "_size")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data``: kind, start and end of every value and revealing term, in code points."""
    names = [name for name in docs.columns if name.lower() != "personal_data"]
    rows = _with_terms(held(docs.select(*names), "text"))
    rows = rows.withColumn("personal_data", all_spans.asNondeterministic()("text", "_terms"))
    return rows.select(*released(rows, names), "personal_data")


def in_order(spans: Column) -> Column:
    """Spans as kind:start:end by start, then kind as listed, joined by commas."""
    kinds = F.array(*map(F.lit, (*KINDS, "term", "removed")))
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["end"], s["kind"].alias("kind"))
    )
    text = F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(text, ",")


def mask_spans(text: str, spans: list[tuple[int, str, int]]) -> str:
    """Replace spans (start, kind, end) by their kind, or remove them; of overlapping ones the first counts."""
    parts, done = [], 0
    for start, kind, end in sorted(spans, key=lambda s: (s[0], -s[2])):
        if end > done:
            parts.append(text[done:start])
            if start >= done and kind != "removed":
                parts.append(f"[{kind.upper()}]")
            done = end
    return "".join([*parts, text[done:]])


@F.arrow_udf(returnType=T.StringType())
def mask(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Each text without its protected values and the given terms."""
    for texts, terms in columns:
        out = []
        for text, own in zip(texts.to_pylist(), terms.to_pylist(), strict=True):
            spans = private_spans(text or "", own)
            out.append(mask_spans(text, spans) if spans else text)
        yield pa.array(out, pa.string())


def sanitised(docs: DataFrame) -> DataFrame:
    """The same rows with personal data masked in ``text``."""
    rows = _with_terms(held(docs, "text"))
    rows = rows.withColumn("text", mask.asNondeterministic()("text", "_terms"))
    return rows.select(*released(rows, docs.columns))


def personal_data_spans(spark, tables: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the values and all spans."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    spans = F.col("personal_data")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS
    ]
    base = F.filter(spans, lambda s: s["kind"].isin(*KINDS))
    return find_personal_data(docs).select(
        "doc_id", *counts, F.sha2(in_order(base), 256).alias("base_sha256"), in_order(spans).alias("spans")
    )
