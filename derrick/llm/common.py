"""Helpers shared by the corpus operators: reading, shared intermediate tables, words, Arrow columns."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from derrick.session import checkpoint_root
from derrick.sources.tables import table_path

#: Every ASCII character that is neither a letter nor a digit parts words; all others belong to words.
_PARTING = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path not used before in the folder that all executors share."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back: computed once, and safe from lost executors."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, with A-Z in lower case; none for null."""
    return text.encode().lower().translate(_PARTING).split() if text else []


def blocks(texts: list[str | None], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cuts a list into ranges of about ``size`` characters, so that a batch of long texts takes little memory."""
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= size:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def add_columns(df: DataFrame, new: str, compute: Callable[[pa.RecordBatch], list], drop: tuple[str, ...] = ()) -> DataFrame:
    """Appends the columns of the DDL schema ``new``, which ``compute`` makes from an Arrow batch.

    Columns of ``df`` with a name in ``new`` are replaced; those in ``drop`` are read but not returned.
    """
    fields = T.StructType.fromDDL(new)
    gone = {n.lower() for n in (*drop, *fields.fieldNames())}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    kept_names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch)
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept_names] + made, kept_names + fields.fieldNames())

    return df.mapInArrow(run, T.StructType([*kept, *fields.fields]))


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and has finite entries only.

    Vectors of different lengths can't be compared: those of the most frequent length stay, the longer of two as frequent.
    """
    whole = vectors.where(F.size(column) > 0).where(
        f"forall(`{column}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    lengths = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole if lengths is None else whole.where(F.size(column) == lengths["length"])
