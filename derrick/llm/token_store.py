"""Token ids of a corpus as Parquet list columns, in document order.

The files hold one row for each document, sorted by id: the token ids as a
dictionary-encoded list column, their number, and the document's other
columns.  Small pages with indexes let a reader fetch the ids of a few
documents, or only the metadata, without reading the rest.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from derrick.llm.common import add_columns, blocks

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 64 << 10
#: A full stop or comma after a letter or digit of ASCII, at the end of a word: always a token of its own.
_FINAL_STOP = re.compile(rb"(?<=[A-Za-z0-9])([.,]) ")
#: First bytes of all characters beyond ASCII but those of U+00C0 to U+02BF, which are letters except for two signs.
_OTHER_SCRIPTS = bytes(b for b in range(0xC0, 0x100) if not 0xC3 <= b < 0xCB)
#: These signs, and a letter that has a mark of its own in lower case.
_NO_LETTERS = tuple(c.encode() for c in "×÷İ")
#: Full stops and commas as ".", other marks of ASCII as "!", all other bytes but the space as "a".
_SHAPE = bytes(32 if b == 32 else 46 if b in b".," else 33 if b < 128 and not chr(b).isalnum() else 97 for b in range(256))


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file whose words end in a suffix such as ``</w>``.

    Such a tokenizer drops white space and encodes each word by itself, so the
    ids of a text are those of its words.  The ids of up to ``capacity`` words
    are kept from one text to the next; the library encodes all others.
    """

    def __init__(self, tokenizer_json: str, capacity: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        suffix = spec["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError("this tokenizer has no word-end suffix, so its words can't be encoded one by one")
        normalizer = spec["normalizer"] or {}
        self.lowers = any(n["type"] == "Lowercase" for n in normalizer.get("normalizers", [normalizer]) if n)
        self.added = [t["content"].lower().encode() for t in spec["added_tokens"]]
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.capacity = capacity
        self.known: dict[bytes, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, found: list[str]) -> list[bytes]:
        """The ids of words of letters only: encoded as one text, which is cut after each word's last token."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(found)], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
        if len(ends) != len(found):  # a letter that the tokenizer takes for something else
            return self._whole(found)
        raw, cuts = ids.tobytes(), [0, *ends.tolist()]
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, new: set[bytes]) -> None:
        found = [w.decode() for w in new]
        letters, others = [w for w in found if w.isalpha()], [w for w in found if not w.isalpha()]
        for i in range(0, len(letters), 2000):
            self.known.update(zip((w.encode() for w in letters[i:i + 2000]), self._letters(letters[i:i + 2000])))
        self.known.update(zip((w.encode() for w in others), self._whole(others)))

    def _words(self, data: bytes) -> list[bytes]:
        """Cuts at spaces, and before a final full stop or comma, so that fewer distinct words are left to encode."""
        if self.lowers and b"\xcc" not in data and b"\xcd" not in data:  # a combining mark may join only small letters
            data = data.lower()
        data = data.replace(b"\n", b" ") + b" "
        latin = len(data.translate(None, _OTHER_SCRIPTS)) == len(data) and not any(c in data for c in _NO_LETTERS)
        shape = data.translate(_SHAPE) if latin else b"!. "
        if b"!. " not in shape and b".. " not in shape:  # then letters or digits stand before all final stops and commas
            data = data.replace(b". ", b" . ").replace(b", ", b" , ")
        else:
            data = _FINAL_STOP.sub(rb" \1 ", data)
        return data.split(b" ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        split, whole = [], {}
        for i, text in enumerate(texts):
            data = (text or "").encode()
            if any(a in data.lower() for a in self.added):
                whole[i] = text
                data = b""
            split.append(self._words(data))
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > self.capacity:
            self.known.clear()
            new = set().union(*split)
        self._learn(new)
        out = [b"".join(map(self.known.__getitem__, ws)) for ws in split]
        for i, ids in zip(whole, self._whole(list(whole.values()))):
            out[i] = ids
        return out


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes the token ids of every document, followed by ``end_id``, to ``path`` in ascending id order.

    A null or empty text has the end id alone.  Rows with equal ids are kept,
    in the order of a hash of their text; rows with a null id come first.
    Other columns are written too, but for those named as the new ones:
    token_ids, n_tokens, part and part_start (the file's number, and the number
    of ids before the document in it).
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary: a few MB
    before = {"part": -1, "ids": 0}

    def compute(batch: pa.RecordBatch) -> list:
        part = TaskContext.get().partitionId()
        if before["part"] != part:
            before.update(part=part, ids=0)
        texts, ids = batch.column(text_col).to_pylist(), []
        end = np.array([end_id], "<u4").tobytes()
        for a, b in blocks(texts):
            ids += [x + end for x in _encoder(shared.value).encode(texts[a:b])]
        counts = np.array([len(x) // 4 for x in ids], np.int64)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        start = before["ids"] + offsets[:-1]
        before["ids"] += int(offsets[-1])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        return [pa.array(np.full(len(ids), part, np.int32)), pa.array(start), pa.array(counts), lists]

    ordered = docs.repartitionByRange(F.col(id_col), F.xxhash64(text_col)).sortWithinPartitions(F.col(id_col), F.xxhash64(text_col))
    (add_columns(ordered, "part int, part_start long, n_tokens long, token_ids array<int>", compute, drop=(text_col,))
     .write.option("compression", "zstd").option("parquet.enable.dictionary", "true").option("parquet.writer.version", "v2")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``, the number of ids of all documents before each one."""
    files = spark.read.parquet(path)
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("_ids"))  # a row for each file
    bases = sizes.select("part", F.coalesce(F.sum("_ids").over(ahead), F.lit(0)).alias("_base"))
    return files.join(F.broadcast(bases), "part").withColumn("start", F.col("_base") + F.col("part_start")).drop("_base", "part", "part_start")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replaces the ids by ``ids_crc32``, the unsigned CRC-32 of them as little-endian 32-bit integers."""
    def compute(batch: pa.RecordBatch) -> list:
        ids = batch.column("token_ids")
        raw, cuts = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B"), ids.offsets.to_numpy()
        return [pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], pa.int64())]

    return add_columns(tokens, "ids_crc32 long", compute, drop=("token_ids",))
