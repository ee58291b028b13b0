"""Toxicity by a weighted finite-state grammar over clauses.

Each word of a clause is one symbol: an insult, a threat, a target, a negation, a
reporting verb or nothing special. Small transducers rewrite the symbols in the
reach of others: an insult after a target is aimed, as is a threat near the person
spoken to; one after a negation is denied, one after a reporting verb is reported.
Composed into one transducer they mark every insult or threat, so a clause matches
one of a few patterns. What a pattern counts is learned from labelled documents,
from a prior under which a threat aimed at nobody counts nothing: reports of deaths
are no threats.

Insults are word stems with weights learned from the same documents: the stems of
words that toxic documents have and others do not. Only clauses that hold one are
read; the rest of a text is skipped. Texts of any length are read whole. Null and
empty texts match nothing and get the score of a text without any clause; repeated
rows are scored alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.llm.labelled import bounded_sample, remainder
from gridpulse.llm.near_duplicates import near_duplicate_groups
from gridpulse.llm.storage import stored

#: Labelled documents of each class that the stems and the scale are learned from.
SAMPLE = 4000
WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;\n]")
STEM_LENGTHS = range(3, 13)
#: Share of the toxic documents that must have a stem.
COMMON = 0.01

# Words that steer the grammar, in English, French, German and Spanish.
THREATS = "kill murder strangle hurt stab shoot beat tuer frapper égorger umbring töte schlag matar mataré golpea".split()
SPOKEN_TO = "you your tu te toi vous du dich dir ihr euch tú ti usted ustedes".split()
TARGETS = "he she they them il elle ils sie er él ella ellos".split()
NEGATIONS = "not never no isn wasn aren pas jamais nicht kein nie nunca".split()
REPORTS = "said says wrote called claims quoted dit appelle sagte nennt dijo llama".split()

#: How an insult or threat can be marked; every set of marks is a pattern.
MARKS = ("aimed", "denied", "reported")
PATTERNS = [(kind, *marks) for kind in ("insult", "threat") for n in range(4) for marks in combinations(MARKS, n)]
#: What patterns count before anything is learned, and how many documents that is worth.
PRIOR = {"aimed": 1.5, "denied": 0.5, "reported": 0.6}
PRIOR_DOCUMENTS = 1.0
THREAT_WEIGHT = 3.0


class Transducer(NamedTuple):
    """Rewrites symbols: arcs[state, symbol] = (next state, symbol written)."""

    start: object
    arcs: dict[tuple[object, str], tuple[object, str]]


def scope(trigger: str, mark: str, reach: int, symbols: list[str]) -> Transducer:
    """Mark insults and threats among the reach symbols after a trigger."""
    arcs = {}
    for left in range(reach + 1):
        for symbol in symbols:
            written = f"{symbol} {mark}" if left and symbol.startswith(("insult", "threat")) else symbol
            arcs[left, symbol] = (reach if symbol == trigger else max(0, left - 1), written)
    return Transducer(0, arcs)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what both do in turn."""
    start = (first.start, second.start)
    arcs, todo, seen = {}, [start], {start}
    while todo:
        one, two = state = todo.pop()
        for (at, symbol), (to, between) in first.arcs.items():
            if at == one:
                after, written = second.arcs[two, between]
                arcs[state, symbol] = ((to, after), written)
                if (to, after) not in seen:
                    seen.add((to, after))
                    todo.append((to, after))
    return Transducer(start, arcs)


def clause_grammar() -> Transducer:
    """Reported speech, then negation, then targets and the person spoken to."""
    symbols, grammar = ["other", "insult", "threat", "target", "you", "negation", "report"], None
    steps = (("report", "reported", 8), ("negation", "denied", 3), ("target", "addressed", 4), ("you", "aimed", 4))
    for trigger, mark, reach in steps:
        step = scope(trigger, mark, reach, symbols)
        symbols = sorted({written for _, written in step.arcs.values()})
        grammar = compose(grammar, step) if grammar else step
    return grammar


def pattern_of(written: str, followed: bool) -> int:
    """Number of the pattern that a written symbol stands for; followed: the person spoken to comes next."""
    kind, *marks = written.split()
    if "addressed" in marks and kind == "insult" or followed and kind == "threat":
        marks.append("aimed")
    return PATTERNS.index((kind, *(mark for mark in MARKS if mark in marks)))


class Scorer:
    """Sums the weights of a text's insults and threats by pattern."""

    def __init__(self, stems: dict[str, float]) -> None:
        self.stems = ahocorasick.Automaton()
        for stem, weight in (stems | dict.fromkeys(THREATS, THREAT_WEIGHT)).items():
            self.stems.add_word(stem, (len(stem), "threat" if stem in THREATS else "insult", weight))
        self.stems.make_automaton()
        lists = (("target", TARGETS), ("you", SPOKEN_TO), ("negation", NEGATIONS), ("report", REPORTS))
        self.words = {word: symbol for symbol, words in lists for word in words}
        self.grammar = clause_grammar()

    def __call__(self, text: str) -> np.ndarray:
        text = text.lower()
        found: dict[int, tuple[str, float]] = {}
        for end, (length, symbol, weight) in self.stems.iter(text):
            at = end - length + 1
            if (at == 0 or not text[at - 1].isalpha()) and weight > found.get(at, ("", 0.0))[1]:
                found[at] = (symbol, weight)
        totals, done = np.zeros(len(PATTERNS)), 0
        for at in sorted(found):
            if at >= done:
                begin = max(done, *(text.rfind(mark, done, at) + 1 for mark in ".!?;\n"))
                end = CLAUSE_END.search(text, at)
                done = end.end() if end else len(text)
                self.clause(text, begin, done, found, totals)
        return totals

    def clause(self, text: str, begin: int, end: int, found: dict[int, tuple[str, float]], totals: np.ndarray) -> None:
        state, arcs = self.grammar.start, self.grammar.arcs
        read = [found.get(m.start()) or (self.words.get(m[0], "other"), 0.0) for m in WORD.finditer(text, begin, end)]
        for i, (symbol, weight) in enumerate(read):
            state, written = arcs[state, symbol]
            if weight:
                totals[pattern_of(written, any(word == "you" for word, _ in read[i + 1 : i + 3]))] += weight


def _stems_of(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return {word[:n] for word in words for n in STEM_LENGTHS if n <= len(word)}


def learn_stems(rows: DataFrame) -> dict[str, float]:
    """Weights of the stems that tell toxic texts apart; rows has text and label.

    A stem counts if one toxic document in a hundred has it, three at least, and it
    is at least eight times likelier there. Of nested stems the one that tells most
    stays, the longest of equals, so 'trash' stays and 'tra' does not.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True):
                seen[label].update(_stems_of(text or ""))
        stems = [*seen[1]]
        yield pa.record_batch(
            [pa.array(stems, pa.string()), pa.array([seen[1][s] for s in stems], pa.int64()), pa.nulls(len(stems), pa.int64())],
            ["stem", "toxic", "clean"],
        )
        stems = [*seen[0]]
        yield pa.record_batch(
            [pa.array(stems, pa.string()), pa.nulls(len(stems), pa.int64()), pa.array([seen[0][s] for s in stems], pa.int64())],
            ["stem", "toxic", "clean"],
        )

    total = dict(rows.groupBy("label").count().collect())
    least = max(3, COMMON * total.get(1, 0))
    odds = F.log((F.col("toxic") + 0.1) / (total.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (total.get(0, 0) + 1))
    found = (
        rows.select("text", "label").mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem")
        .agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.coalesce(F.sum("clean"), F.lit(0)).alias("clean"))
        .where(F.col("toxic") >= least).withColumn("weight", odds).where(F.col("weight") >= math.log(8))
        .collect()  # at most a few hundred stems for each word that one toxic text in a hundred has
    )
    out: dict[str, float] = {}
    for row in sorted(found, key=lambda x: (-x.toxic * x.weight, -len(x.stem), x.stem)):
        if not any(row.stem.startswith(other) or other.startswith(row.stem) for other in out):
            out[row.stem] = row.weight
    return out


def prior_weights(offset: float = -2.0) -> np.ndarray:
    """What each pattern counts before anything is learned, and the offset of all texts.

    One threat aimed at somebody makes a text toxic, aimed at nobody it counts nothing.
    """
    threat = (1 - offset) / math.log1p(THREAT_WEIGHT) / PRIOR["aimed"]
    worth = [math.prod(PRIOR[mark] for mark in marks) for _, *marks in PATTERNS]
    scale = [1.0 if kind == "insult" else threat * ("aimed" in marks) for kind, *marks in PATTERNS]
    return np.array([*np.multiply(worth, scale), offset])


def fit_patterns(totals: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve from patterns to labels, by Newton's method.

    Few examples hardly move the prior. It depends on the offset, so that is learned
    first and then held.
    """
    x = np.concatenate([np.log1p(totals), np.ones((len(totals), 1))], axis=1)
    prior = prior_weights()
    for offset in (0.1, 1e6):
        w, hold = prior.copy(), np.diag([PRIOR_DOCUMENTS] * len(PATTERNS) + [offset])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - labels) + hold @ (w - prior)
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, slope)
            w -= step / max(1.0, np.abs(step).max())
        prior = prior_weights(w[-1])
    return w


def _patterns(stems: dict[str, float]):
    @F.arrow_udf(returnType=T.ArrayType(T.DoubleType()))
    def totals(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = Scorer(stems)
        for texts in columns:
            yield pa.array([score(text.as_py() or "") for text in texts], pa.list_(pa.float64()))

    return totals.asNondeterministic()


class Model(NamedTuple):
    """Stems of insults, and the weight of each pattern with the offset last."""

    stems: dict[str, float]
    weights: np.ndarray


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn stems and patterns from a bounded sample; labels has doc_id and toxic.

    Of near duplicates in the sample one is read. Else every word of a toxic text that
    was copied often would look like an insult.
    """
    drawn = bounded_sample(labels.where("toxic in (0, 1)"), "toxic", sample)
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
    first = near_duplicate_groups(rows).where("doc_id = component_id").select("doc_id")
    rows = stored(rows.join(first, "doc_id", "left_semi").select("text", "label"))
    stems = learn_stems(rows)
    found = rows.select(_patterns(stems)("text").alias("totals"), "label").toPandas()
    if found["label"].nunique() < 2:
        return Model(stems, prior_weights())
    return Model(stems, fit_patterns(np.stack(found["totals"]), found["label"].to_numpy()))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity``, the probability from 0 to 1 that the text is toxic; replaces a column of that name."""

    @F.arrow_udf(returnType="double")
    def toxicity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score, weights, offset = Scorer(model.stems), model.weights[:-1], model.weights[-1]
        for texts in columns:
            yield pa.array([1 / (1 + math.exp(-(np.log1p(score(text.as_py() or "")) @ weights + offset))) for text in texts], pa.float64())

    return docs.withColumn("toxicity", toxicity.asNondeterministic()("text"))


def training_labels(spark, tables: str) -> DataFrame:
    """Labels whose documents are not held out."""
    return spark.read.parquet(f"{tables}/labels.parquet").where(remainder("doc_id", 5) != 0)


def toxicity_scores(spark, tables: str) -> DataFrame:
    """Toxicity of every document, with one document in five held out of the training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return score_toxicity(docs, train(docs, training_labels(spark, tables))).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
