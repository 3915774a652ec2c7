"""Finding passages of evaluation benchmarks in training documents.

Each window of 13 consecutive words of a benchmark item is a phrase (a shorter
item is one phrase).  Every shard of documents that a task reads gets an
FM-index over the stretches that can hold a phrase: runs of words that all occur
in the benchmark.  Backward search finds every occurrence of every phrase, and
overlapping occurrences merge into the spans to remove.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from derrick.llm.common import add_columns, blocks, words
from derrick.llm.fm_index import FMIndex

WINDOW = 13
#: Benchmark text that one pass over the documents looks for; a larger benchmark takes several passes.
BLOCK_BYTES = 32 << 20
#: A document is contaminated if at least one in so many of its words is hit.
CONTAMINATED_ONE_IN = 20

MARKS = "n_words long, spans array<struct<first: long, past: long>>, item_ids array<string>"


class Phrases:
    """The windows of benchmark items as numbers, and the items that have each."""

    def __init__(self, items: list[tuple[str, str]]):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            for i in range(max(min(1, len(ids)), len(ids) - WINDOW + 1)):
                found.setdefault(tuple(ids[i:i + WINDOW]), set()).add(item)
        self.by_length = {}
        for length in {len(w) for w in found}:
            same = [w for w in found if len(w) == length]
            self.by_length[length] = (np.array(same, np.int64), [found[w] for w in same])
        self.shortest = min(self.by_length, default=0)

    def mark(self, texts: list[str | None]) -> list[tuple[int, list, list]]:
        """For each text: its words, the merged spans of words that phrases cover, and the items they are from."""
        n_words, stretches, doc_of, word_of = [], [], [], []
        for doc, text in enumerate(texts):
            found = words(text)
            n_words.append(len(found))
            ids = np.fromiter(map(self.numbers.get, found, repeat(0)), np.int64, len(found))
            outside = np.concatenate([[-1], np.flatnonzero(ids == 0), [len(ids)]])
            for k in np.flatnonzero(np.diff(outside) > max(self.shortest, 1)) if self.shortest else []:
                first, past = int(outside[k]) + 1, int(outside[k + 1])
                stretches += [ids[first:past], [0]]
                doc_of.append(np.full(past - first + 1, doc))
                word_of.append(np.arange(first, past + 1))
        spans, items = [[] for _ in texts], [set() for _ in texts]
        if stretches:
            docs, starts, lengths, which = self._occurrences(np.concatenate(stretches), np.concatenate(doc_of), np.concatenate(word_of))
            for doc, start, length, its in zip(docs, starts, lengths, which):
                items[doc] |= its
                if spans[doc] and start <= spans[doc][-1][1]:
                    spans[doc][-1][1] = max(spans[doc][-1][1], start + length)
                else:
                    spans[doc].append([start, start + length])
        return [(n, s, sorted(i)) for n, s, i in zip(n_words, spans, items)]

    def _occurrences(self, sequence: np.ndarray, doc_of: np.ndarray, word_of: np.ndarray) -> tuple[list, list, list, list]:
        """Document, first word, length and items of every occurrence, in text order."""
        index = FMIndex(sequence, len(self.numbers) + 1)
        at, lengths, which = [], [], []
        for length, (phrases, items) in self.by_length.items():
            low, high = index.search(phrases)
            hits = np.flatnonzero(high > low)
            counts = (high - low)[hits]
            suffixes = np.repeat(low[hits], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            at.append(index.locate(suffixes))
            lengths.append(np.full(len(suffixes), length))
            which += [items[i] for i in np.repeat(hits, counts)]
        place, length = np.concatenate(at), np.concatenate(lengths)
        order = np.argsort(place, kind="stable")
        return doc_of[place[order]].tolist(), word_of[place[order]].tolist(), length[order].tolist(), [which[i] for i in order]


def mark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Adds n_words, spans (word ranges that benchmark passages cover), item_ids and n_hit (words in spans).

    Null and empty texts have no words; items without words are passed over;
    repeated rows stay, and repeated items count once.  Columns of ``docs`` with
    the new names are replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null and item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    spark = docs.sparkSession
    for k in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).collect()  # about BLOCK_BYTES
        docs = _mark_block(docs, spark.sparkContext.broadcast(Phrases(rows)), text_col, more=k > 0, keep_text=keep_text or k < n_blocks - 1)
    return docs.withColumn("n_hit", F.expr("aggregate(spans, 0L, (n, s) -> n + s.past - s.first)"))


def _mark_block(docs: DataFrame, phrases, text_col: str, more: bool, keep_text: bool) -> DataFrame:
    def compute(batch: pa.RecordBatch) -> list:
        texts, marks = batch.column(text_col).to_pylist(), []
        for a, b in blocks(texts, 8 << 20):
            marks += phrases.value.mark(texts[a:b])
        if more:  # merge with what earlier parts of the benchmark hit
            marks = [(n, merge([*spans, *([s["first"], s["past"]] for s in old)]), sorted({*items, *had}))
                     for (n, spans, items), old, had in zip(marks, batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist())]
        kind = pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())]))
        return [pa.array([m[0] for m in marks], pa.int64()),
                pa.array([[{"first": a, "past": b} for a, b in m[1]] for m in marks], kind),
                pa.array([m[2] for m in marks], pa.list_(pa.string()))]

    return add_columns(docs, MARKS, compute, drop=() if keep_text else (text_col,))


def merge(spans: list[list[int]]) -> list[list[int]]:
    """Overlapping and touching ranges as one."""
    out: list[list[int]] = []
    for first, past in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], past)
        else:
            out.append([first, past])
    return out


def is_contaminated() -> Column:
    """True where hits cover enough of a document that :func:`mark_passages` has marked."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_ONE_IN >= F.col("n_words"))
