"""Voting quality rules: counts against brute force, estimates on made-up votes, and labelled documents."""

import re

import numpy as np
import pytest

from derrick.llm import queries, rule_votes
from derrick.llm.common import load
from tests.conftest import data_dir

#: Made-up texts: repeated windows that overlap, repeated and blank lines, white space beyond ASCII, symbols.
TEXTS = [None, "", " \n\t", "a b c a b c a", "x " * 60, "one two three\n\none two three\nfour", "a b c d", "## $5 | <b> 100% & *", "ÄÖ é\r\nÄÖ é\r\n", "w " * 2 + "é中文 " * 3]


def _counts(text):
    """The counted columns, straight from their definitions."""
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(re.search("[^\x20\x09-\x0d]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_counts_against_brute_force(spark):
    rng = np.random.default_rng(8)
    made = ["".join(rng.choice(list("ab#\n \t.é"), 80)) for _ in range(200)]
    stored = [r.text for r in load(spark, data_dir("odd"), "documents").select("text").limit(100).collect()]
    for text in [*TEXTS, *made, *(t for t in stored if t is None or len(t) < 5000)]:
        assert rule_votes.statistics(text)[:5] == _counts(text)


def test_estimates_find_the_rates_of_made_up_votes():
    """Four rules, each with its own rates of objecting, abstaining and approving, on texts of which a fifth are poor."""
    rng = np.random.default_rng(9)
    good = np.array([[0.01, 0.2, 0.79], [0.02, 0.5, 0.48], [0.01, 0.1, 0.89], [0.03, 0.3, 0.67]])
    poor = np.array([[0.7, 0.2, 0.1], [0.6, 0.3, 0.1], [0.5, 0.3, 0.2], [0.8, 0.1, 0.1]])
    is_good = rng.random(50_000) < 0.8
    votes = np.stack([np.where(is_good, rng.choice(3, 50_000, p=g), rng.choice(3, 50_000, p=p)) - 1 for g, p in zip(good, poor)], axis=1)
    rows, times = np.unique(votes, axis=0, return_counts=True)
    trust = rule_votes.estimate(rows, times.astype(float))
    assert abs(trust.share - 0.8) < 0.02
    assert np.abs(trust.about_good - good).max() < 0.03 and np.abs(trust.about_poor - poor).max() < 0.05
    assert ((trust.chance(votes) > 0.5) == is_good).mean() > 0.95


def test_labelled_documents(spark):
    directory = data_dir("sf0.1")
    judged = queries.judged_documents(spark, directory).select("doc_id", "base_failed", "kept")
    labelled = judged.join(load(spark, directory, "labels").withColumnRenamed("quality", "label"), "doc_id").toPandas()
    assert not (labelled["kept"] & labelled["base_failed"]).any()
    fit = labelled[~labelled["base_failed"]]
    assert fit[fit["label"] == 1]["kept"].mean() > 0.99 and fit[fit["label"] == 0]["kept"].mean() < 0.05


def test_odd_rows(spark):
    rows = [(i, t, "given") for i, t in enumerate(TEXTS)] + [(None, "word " * 3, "no id"), (1, "", "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string").repartition(2)
    judged = rule_votes.judge(docs).collect()
    assert len(judged) == len(rows) and not any(r.kept for r in judged) and all(0 <= r.quality <= 1 for r in judged)
    assert rule_votes.judge(docs.limit(0)).count() == 0
    long = spark.createDataFrame([(1, " ".join(f"word{i} and{i % 7}" + "." * (i % 12 == 0) for i in range(200_000)))], "doc_id long, text string")
    assert rule_votes.judge(long).first().n_words == 400_000


@pytest.mark.parametrize("words, failed", [(49, True), (50, False)])
def test_short_texts_fail(spark, words, failed):
    text = " ".join(f"word{i}" for i in range(words))
    assert rule_votes.judge(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().base_failed == failed
