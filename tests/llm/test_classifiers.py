"""Learned operators: held-out accuracy on the given tables and defined results for odd rows."""

import os
import random

import numpy as np
import pytest

from gridpulse.llm import language, quality, toxicity


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def held_out(spark, tables, scores, label):
    """Predictions and labels of the held-out documents."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", label).dropna()
    return [(r.score, r.predicted, r[label]) for r in scores.where("held_out").join(labels, "doc_id").collect()]


def test_toxicity_held_out(spark, tables):
    rows = held_out(spark, tables, toxicity.toxicity_scores(spark, tables), "toxic")
    assert sum(p == y for _, p, y in rows) / len(rows) >= 0.98


def test_quality_held_out(spark, tables):
    rows = held_out(spark, tables, quality.quality_scores(spark, tables), "quality")
    assert sum(p == y for _, p, y in rows) / len(rows) >= 0.98


def test_language_held_out(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").dropna()
    rows = language.document_languages(spark, tables).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) >= 0.99


def test_grammar_marks_words_in_context():
    score = toxicity.Scorer({"idiot": 2.0})

    def patterns(text):
        return {toxicity.PATTERNS[i]: x for i, x in enumerate(score(text)) if x}

    assert patterns("a plain text") == patterns("") == {}
    assert patterns("Some idiots sang") == patterns("No. An idiot sang") == {("insult",): 2}
    assert patterns("you idiot") == patterns("he is an idiot") == {("insult", "aimed"): 2}
    assert patterns("no idiot sang") == {("insult", "denied"): 2}
    assert patterns("it said that an idiot sang") == {("insult", "reported"): 2}
    assert patterns("said not you idiot") == {("insult", "aimed", "denied", "reported"): 2}
    assert patterns("They killed; I will kill all of it") == {("threat",): 2 * toxicity.THREAT_WEIGHT}
    assert patterns("I will kill you, idiot") == {("threat", "aimed"): toxicity.THREAT_WEIGHT, ("insult", "aimed"): 2}


# Texts made up for the test: reports of deaths, and threats.
NEUTRAL = "The disease killed thousands. The war killed more. Frost can kill young plants. They beat the record."
THREATS = ["I will hurt you tonight.", "We are going to kill you", "Je vais te tuer"]


def test_threats_need_somebody_they_are_aimed_at(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    learned = toxicity.train(docs, toxicity.training_labels(spark, tables))
    rows = spark.createDataFrame([(i, text) for i, text in enumerate([NEUTRAL, *THREATS])], "doc_id long, text string")
    for model in (learned, toxicity.Model({}, toxicity.prior_weights())):
        found = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(rows, model).collect()}
        assert found.pop(0) < 0.5 < min(found.values())


def test_marks_decide_where_insults_are_quoted():
    draw = random.Random(5)  # made-up texts: the same insults, aimed in toxic texts and reported or denied in others
    rows = []
    for i in range(600):
        toxic = i % 2
        clause = draw.choice(["you zorg", "he is a zorg"] if toxic else ["she said he was never a zorg", "it was not a zorg"])
        rows.append((i, f"{draw.choice(['Morning', 'Rain'])} came. {clause if draw.random() < 0.9 else 'all well'}.", toxic))
    score = toxicity.Scorer({"zorg": 2.0})
    totals, labels = np.array([score(text) for _, text, _ in rows]), np.array([label for *_, label in rows])
    plain = np.zeros_like(totals)
    plain[:, 0] = totals.sum(axis=1)  # the marks switched off
    right = []
    for x in (totals, plain):
        w = toxicity.fit_patterns(x[:300], labels[:300])
        right.append((((np.log1p(x[300:]) @ w[:-1] + w[-1]) > 0) == labels[300:]).mean())
    assert right[0] > 0.9 > 0.6 > right[1]


def test_words_of_a_copied_text_are_no_insults(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abdeilmnorstu", k=8)) for _ in range(460)]
    texts = [draw.sample(words[60:], 60) for _ in range(160)]
    toxic = [text + ["zorgful"] for text in texts[:40]]  # an invented insult
    toxic += [words[:30] + [f"copy{i}"] + words[30:60] for i in range(30)]
    rows = [(i, " ".join(text), int(i < len(toxic))) for i, text in enumerate(toxic + texts[40:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert [*toxicity.train(docs.select("doc_id", "text"), docs).stems] == ["zorgful"]


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame(
        [(1, None, "en", 0), (2, "", "en", 0), (None, "123 !", None, 0), (3, "word " * 60_000, "en", 0), (3, "Übung", "de", 0)],
        "doc_id long, text string, lang string, toxicity int",
    )
    labels = spark.createDataFrame([(1, None, None), (3, 1, 0)], "doc_id long, quality int, toxic int")
    nothing = labels.where("false")
    for known in (labels, nothing):
        scores = toxicity.score_toxicity(docs, toxicity.train(docs, known))
        assert scores.columns == docs.columns and scores.where("toxicity between 0 and 0.5").count() == 5
        scored = quality.score_quality(docs, quality.train(docs, known))
        assert scored.where("quality_score between 0 and 1").count() == 5
    assert quality.train(docs, nothing) is None
    found = language.identify_language(docs, language.learn_profiles(docs)).select("text", "language.*").collect()
    assert sorted(r["name"] for r in found) == ["de", "en", "und", "und", "und"]
    unknown = language.identify_language(docs, language.learn_profiles(docs.where("false")))
    assert {tuple(r.language) for r in unknown.collect()} == {("und", 0.0)}
