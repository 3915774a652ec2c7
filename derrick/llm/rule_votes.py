"""Quality rules that vote, weighed by how far each can be trusted.

Every rule looks at one property of a text and votes for it, against it, or not at
all.  No labels are needed: expectation-maximisation finds how often each rule votes
for and against good and poor texts from how the rules agree over the whole corpus,
and the votes then add up to the chance that a text is good.  Texts that are too short
or mostly repeat themselves fail whatever the rules say.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from derrick.llm.common import add_columns, stored

#: Texts with fewer words fail, and those with a larger share of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
WINDOW_WORDS = 3
#: Texts with at least this chance of being good are kept.
THRESHOLD = 0.5

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_ended_lines", "n_capitals", "n_plain_words", "n_distinct_words")


@dataclass(frozen=True)
class Rule:
    """Votes for a text whose ``value`` is in ``good``, against one where it is in ``poor``; the ends belong to the ranges."""

    name: str
    value: str
    good: tuple[float, float]
    poor: tuple[float, float]

    def vote(self) -> Column:
        """1, -1, or 0 for an abstention, also where the value can't be told."""
        value = F.expr(self.value)
        return F.when(value.between(*self.good), 1).when(value.between(*self.poor), -1).otherwise(0)


_ANY = math.inf
RULES = (
    Rule("symbols", "n_symbols / nullif(n_words, 0)", (0, 0.02), (0.1, _ANY)),
    Rule("word_length", "word_chars / nullif(n_words, 0)", (3.5, 9), (0, 2.5)),
    Rule("repeated_lines", "if(n_lines >= 5, n_dup_lines / n_lines, null)", (0, 0.05), (0.4, 1)),
    Rule("repeated_words", "n_repeat_words / nullif(n_words, 0)", (0, 0.1), (0.35, 1)),
    Rule("capitals", "n_capitals / nullif(word_chars, 0)", (0, 0.1), (0.4, 1)),
    Rule("plain_words", "n_plain_words / nullif(n_words, 0)", (0.9, 1), (0, 0.7)),
    Rule("ended_lines", "n_ended_lines / nullif(n_lines, 0)", (0.75, 1), (0, 0.1)),
    Rule("distinct_words", "if(n_words >= 50, n_distinct_words / sqrt(n_words), null)", (4, _ANY), (0, 2.5)),
)

_SPACES, _SYMBOLS, _CAPITALS = " \t\n\v\f\r", "#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STOPS = tuple(c.encode() for c in ".!?:;\"')…”»。！？")
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_NO_MARKS = bytes(b for b in _MARKS if b not in b"'-")


def statistics(text: str | None) -> tuple[int, ...]:
    """The STATISTICS of a text; null has none of anything.

    Words are parted by white space of ASCII.  ``n_repeat_words`` are the words inside windows of three words
    that occur more than once, ``n_dup_lines`` the lines with a word that equal an earlier line, and plain words
    have no mark inside but for an apostrophe or a hyphen, and at most one at their end.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    if not words:
        return (0,) * len(STATISTICS)
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    repeated, covered = 0, 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + WINDOW_WORDS - max(i, covered)
                covered = i + WINDOW_WORDS
    times = Counter(words)
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines)), repeated, len(lines),
            sum(line.rstrip().endswith(_STOPS) for line in lines), len(data) - len(data.translate(None, _CAPITALS)),
            sum(n for word, n in times.items() if _is_plain(word)), len(times))


def _is_plain(word: bytes) -> bool:
    core = word[:-1] if word[-1] in _MARKS else word
    return bool(core) and len(core.translate(None, _NO_MARKS)) == len(core)


def with_votes(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Replaces the text of each row by its STATISTICS, and adds ``votes``: one number for each rule."""
    def compute(batch: pa.RecordBatch) -> list:
        rows = np.array([statistics(t) for t in batch.column(text_col).to_pylist()], np.int64).reshape(-1, len(STATISTICS))
        return [pa.array(column) for column in rows.T]

    counted = add_columns(docs, ", ".join(f"{s} long" for s in STATISTICS), compute, drop=(text_col, "votes"))
    return counted.withColumn("votes", F.array(*[rule.vote().cast("tinyint") for rule in rules]))


@dataclass
class Trust:
    """The share of good texts, and how often each rule objects, abstains and approves of good and of poor ones."""

    share: float
    about_good: np.ndarray
    about_poor: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray]:
        """Log odds of a good text before any vote, and what each rule's three outcomes add to them."""
        return math.log(self.share / (1 - self.share)), np.log(self.about_good / self.about_poor)

    def chance(self, votes: np.ndarray) -> np.ndarray:
        """The chance that texts with these rows of votes are good."""
        start, adds = self.evidence()
        return 1 / (1 + np.exp(-(start + _outcomes(votes, adds))))


def _outcomes(votes: np.ndarray, adds: np.ndarray) -> np.ndarray:
    return adds[np.arange(votes.shape[1]), votes + 1].sum(1)


def estimate(votes: np.ndarray, times: np.ndarray, rounds: int = 500) -> Trust:
    """Expectation-maximisation over distinct rows of votes, each met so many ``times``.

    It starts from the guess that texts are good unless a rule objects: a poor text has but one or two of all
    faults, so a majority of the rules would pass it.  An invented vote of each kind keeps rules that seldom vote
    from being trusted fully.
    """
    chance = np.where((votes < 0).any(1), 0.1, 0.9)
    for _ in range(rounds):
        rates = []
        for weight, objections in ((times * chance, 0.02), (times * (1 - chance), 1.0)):
            met = np.stack([weight @ (votes == vote) for vote in (-1, 0, 1)], axis=1) + [objections, 1, 1]
            rates.append(met / met.sum(1, keepdims=True))
        trust = Trust(float((times @ chance + 2) / (times.sum() + 4)), *rates)
        before, chance = chance, trust.chance(votes)
        if np.abs(chance - before).max(initial=0) < 1e-9:
            break
    return trust


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its text replaced by STATISTICS, ``votes``, ``quality`` (0 to 1), ``base_failed`` and ``kept``.

    A text fails at once with fewer than LEAST_WORDS words or over MOST_REPEATED of them in repeated windows; others
    are kept from a ``quality`` of THRESHOLD on.  Null and empty texts have no words, so they fail.  Repeated rows
    are judged each.  Columns of ``docs`` with the new names are replaced.  The distinct rows of votes that reach
    the driver are 3 to the power of the number of rules at most, however many texts there are.
    """
    voted = stored(with_votes(docs, rules, text_col), "votes")
    patterns = voted.groupBy("votes").count().toPandas()
    votes = np.array(patterns["votes"].tolist(), int).reshape(-1, len(rules))
    start, adds = estimate(votes, patterns["count"].to_numpy(float)).evidence()
    odds = F.lit(start)
    for i, (against, nothing, for_it) in enumerate(adds.tolist()):
        vote = F.col("votes")[i]
        odds += F.when(vote < 0, against).when(vote > 0, for_it).otherwise(nothing)
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (voted.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= THRESHOLD)))
