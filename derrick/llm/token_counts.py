"""Counting the tokens of texts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each place of
a word; dynamic programming keeps the best score and the number of pieces up to
each place.  Ties go to the piece that starts first, as in the ``tokenizers``
library's unigram model, whose counts these equal.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from derrick.llm.common import add_columns, blocks

SPACE = "▁"
#: How much worse than the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The text pieces and scores of a SentencePiece model file, without control, byte and unused ones."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    skip = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not any(f(i) for f in skip)]


class PieceCounter:
    """Counts the pieces of the best segmentation; a character outside the vocabulary counts as its UTF-8 bytes."""

    def __init__(self, pieces: list[tuple[str, float]], capacity: int = 600_000):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.capacity = capacity
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """The number of pieces of one word, given with its leading space mark."""
        best: list[float | None] = [0.0] + [None] * len(word)
        count = [0] * (len(word) + 1)
        matches = self.automaton.iter(word)
        end, found = next(matches, (len(word), None))
        for at in range(len(word)):
            single = False
            while found is not None and end == at:  # the longest piece comes first
                length, score = found
                single |= length == 1
                score += best[at + 1 - length]
                if best[at + 1] is None or score > best[at + 1]:
                    best[at + 1], count[at + 1] = score, count[at + 1 - length] + 1
                end, found = next(matches, (len(word), None))
            if not single and (best[at + 1] is None or best[at] + self.unknown > best[at + 1]):
                best[at + 1], count[at + 1] = best[at] + self.unknown, count[at] + len(word[at].encode())
        return count[-1]

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; none for null or empty ones."""
        split = []
        for text in texts:
            marked = (text or "").replace(SPACE, " ")
            split.append((marked[1:] if marked[:1] == " " else marked).split(" ") if marked else [])
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > self.capacity:
            self.known.clear()
            new = set().union(*split)
        self.known.update({w: self.count_word(SPACE + w) for w in new})
        return [sum(map(self.known.__getitem__, ws)) for ws in split]


@lru_cache(maxsize=1)
def _counter(pieces: tuple) -> PieceCounter:
    return PieceCounter(list(pieces))


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Adds ``n_tokens`` and drops the text.

    The pieces and scores of ``model_file`` are taken as a unigram vocabulary.
    Null and empty texts have no tokens; repeated rows stay; a column already
    named n_tokens is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(read_pieces(model_file)))  # a vocabulary: a few MB

    def compute(batch: pa.RecordBatch) -> list:
        texts, counts = batch.column(text_col).to_pylist(), []
        for a, b in blocks(texts):
            counts += _counter(shared.value).count(texts[a:b])
        return [pa.array(counts, pa.int64())]

    return add_columns(docs, "n_tokens long", compute, drop=(text_col,))
