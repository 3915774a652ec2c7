"""A quality classifier: gradient-boosted trees over statistics of a document's text.

Training bins every statistic into a histogram and grows trees of fixed depth on
a bounded sample of labelled rows.  The trees are flattened into arrays, so that
scoring a batch of documents walks all of them level by level in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from derrick.llm.common import add_columns, blocks

#: Labelled rows that a model is fitted on at most.
TRAINING_ROWS = 20_000
#: Documents that score at least this are good.
THRESHOLD = 0.3

TREES, DEPTH, BINS, RATE, SMOOTHING = 80, 4, 64, 0.2, 5.0

_CLASSES = {
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "spaces": " \t\r", "lines": "\n",
    "stops": ".,;:'\"()-", "shouts": "!?", "marks": "#$%&*+/<=>@[\\]^_`{|}~",
}
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)  # letters a-z and all beyond ASCII
for _i, _chars in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_chars.encode())] = _i
FEATURES = ("length", *_CLASSES, "word_length", "distinct_words", "distinct_pairs", "distinct_lines")


def statistics(texts: list[str | None]) -> np.ndarray:
    """A row of FEATURES for each text; null counts as empty, and an empty text has only zeros."""
    out = np.zeros((len(texts), len(FEATURES)), np.float32)
    for row, text in zip(out, texts):
        data = (text or "").encode()
        if not data:
            continue
        shares = np.bincount(_CLASS_OF[np.frombuffer(data, np.uint8)], minlength=len(_CLASSES) + 1) / len(data)
        found, lines = data.split(), data.split(b"\n")
        distinct = len(set(found))
        pairs = len(set(zip(found, found[1:])))
        row[:] = (np.log(len(data)), *shares[:-1], len(data) / (len(found) + 1), distinct / (len(found) + 1), pairs / (len(found) + 1), len(set(lines)) / len(lines))
    return out


@dataclass
class Trees:
    """Complete binary trees as arrays: the feature and bound of each inner node, the value of each leaf."""

    feature: np.ndarray
    bound: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, stats: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        total, rows = np.full(len(stats), self.base), np.arange(len(stats))
        for feature, bound, leaf in zip(self.feature, self.bound, self.leaf):
            node = np.zeros(len(stats), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (stats[rows, feature[node]] > bound[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(stats: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosts trees on the log loss.  Without rows, or with one label only, every score is that label's share."""
    n, n_features, inner = len(stats), stats.shape[1], 2 ** DEPTH - 1
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if n else 0.5
    model = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), float(np.log(share / (1 - share))))
    if not n:
        return model
    edges = np.quantile(stats, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], stats[:, f]) for f in range(n_features)], axis=1)
    columns, total = np.arange(n_features) * BINS, np.full(n, model.base)
    for feature, bound, leaf in zip(model.feature, model.bound, model.leaf):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * n_features * BINS + columns + binned).ravel()
            sums = [np.bincount(cell, np.repeat(x, n_features), width * n_features * BINS).reshape(width, n_features, BINS).cumsum(2) for x in (slope, bend)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = (g ** 2 / (h + SMOOTHING) + (all_g - g) ** 2 / (all_h - h + SMOOTHING) - all_g ** 2 / (all_h + SMOOTHING))[:, :, :-1].reshape(width, -1)
            best = gain.argmax(1)
            split = gain[np.arange(width), best] > 1e-9
            at_feature, at_bin = best // (BINS - 1), best % (BINS - 1)
            feature[first:first + width] = at_feature
            bound[first:first + width] = np.where(split, edges[at_bin, at_feature], np.inf)
            node = 2 * node + 1 + (stats[np.arange(n), feature[node]] > bound[node])
        node -= inner
        leaf[:] = RATE * np.bincount(node, slope, inner + 1) / (np.bincount(node, bend, inner + 1) + SMOOTHING)
        total += leaf[node]
    return model


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the ids whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Trees:
    """Fits on documents with a label 0 or 1 that aren't held out; if over TRAINING_ROWS, on those with the lowest hashes of their id."""
    usable = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_ROWS)
    stats = add_columns(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "stats array<float>",
                        lambda batch: [_as_lists(batch.column("text").to_pylist())], drop=("text",))
    rows = stats.select("doc_id", "quality", "stats").toPandas().sort_values(["doc_id", "quality"])
    return fit(np.array(rows["stats"].tolist(), np.float32).reshape(len(rows), len(FEATURES)), rows["quality"].to_numpy(float))


def _as_lists(texts: list[str | None]) -> pa.Array:
    stats = statistics(texts)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(FEATURES), pa.int32()), pa.array(stats.ravel()))


def score(docs: DataFrame, model: Trees, keep_text: bool = True) -> DataFrame:
    """Adds ``score`` (0 to 1, higher is better) and ``predicted`` (1 from THRESHOLD on) to every row.

    Only the text counts.  Null and empty texts get the score of a text without
    words.  Columns of ``docs`` with the new names are replaced.
    """
    def compute(batch: pa.RecordBatch) -> list:
        texts = batch.column("text").to_pylist()
        chance = np.concatenate([model.score(statistics(texts[a:b])) for a, b in blocks(texts)] or [np.zeros(0)])
        return [pa.array(chance), pa.array((chance >= THRESHOLD).astype(np.int32))]

    return add_columns(docs, "score double, predicted int", compute, drop=() if keep_text else ("text",))
