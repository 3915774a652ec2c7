"""Prepares a corpus for training: drops poor, repeated and contaminated documents, balances the mix and deals out shards.

Each stage takes the documents that the one before it kept, and is written as a
table before the next one starts.  Null and empty texts, repeated rows and empty tables
pass through like any others, as each operator defines; columns that a stage doesn't
need stay as they were given.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.llm import decontamination, near_duplicates, quality, queries, sharding
from derrick.llm.common import load, stored


#: Columns of documents that the stages read; what else a table holds is only passed on.
READ = ("doc_id", "text", "lang", "source")


def passing_on(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets ``stage`` see the columns in READ alone, so that none it adds for itself can replace one it was given."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in READ]
        seen = docs.select(*[c for c in docs.columns if c in READ], F.struct(F.lit(0), *others).alias("_passed_on"))
        return stage(spark, seen, sf_dir).select(*[f"_passed_on.{c}" if c in others else c for c in docs.columns])

    return run_stage


@passing_on
def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a classifier fitted on this corpus and its labels rejects."""
    scored = quality.score(docs, quality.train(docs, load(spark, sf_dir, "labels")))
    return scored.where("predicted = 1").select(*docs.columns)


@passing_on
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


@passing_on
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    marked = decontamination.mark_passages(docs, load(spark, sf_dir, "benchmark"))
    return marked.where(~decontamination.is_contaminated()).select(*docs.columns)


@passing_on
def balance_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents so that sources, languages and topics have their target shares of the tokens."""
    return queries.mixed(docs).where("drawn").select(*docs.columns)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffles all documents into shards of even row counts; adds shard and slot, in place of any given ones."""
    return sharding.shuffle_to_shards(docs, queries.N_SHARDS)


STAGES = [
    ("quality classifier", drop_poor),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", balance_mixture),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
