"""Sampling a corpus so that its tokens have wanted shares by source, language and topic.

Iterative proportional fitting (raking) finds a weight for each combination of
the three such that the weighted tokens meet all three sets of shares at once.
Documents are then kept with probabilities in proportion to the weights.  Texts are
read once to count the tokens of each combination; the rounds work on these counts as
a Spark table, so a dimension may have any number of values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from derrick.llm.common import stored

#: Rounds end when no share is off by more than this part of itself, or when the shares contradict each other: a round
#: that leaves more than STUCK of what the one before was off by gains nothing worth its time.
ROUNDS, TOLERANCE, STUCK = 30, 1e-6, 0.9

#: For each dimension, the relative target of a value, in terms of ``value`` and ``n``, the tokens it has now.
Targets = Mapping[str, Column]


def tempered(power: float) -> Column:
    """Targets in proportion to the present tokens raised to ``power``: below 1, it lifts small values at the cost of large ones."""
    return F.pow("n", F.lit(power))


def with_wanted(cells: DataFrame, dimension: str, target: Column) -> DataFrame:
    """Adds the tokens that each value of a dimension should have, as wanted_<dimension>.

    Values whose target is null keep what they have, and the others divide the rest.
    """
    values = cells.groupBy(dimension).agg(F.sum("n").alias("n")).where("n > 0").withColumn("value", F.col(f"{dimension}.value"))
    values = values.withColumn("target", target.cast("double"))
    sums = values.agg(F.sum(F.when(F.col("target").isNotNull(), F.col("n"))).alias("n"), F.sum("target").alias("target")).first()
    scale = F.lit((sums["n"] or 0) / (sums["target"] or 1))
    return cells.join(values.select(dimension, F.coalesce(F.col("target") * scale, "n").alias(f"wanted_{dimension}")), dimension, "left")


def rake(cells: DataFrame, targets: Targets) -> DataFrame:
    """Adds ``weight`` to ``cells``, which has a row of tokens ``n`` for each combination of values.

    Each dimension is a struct that holds its value, so that null is a value like others.  With the
    weights, every value has its target share of the tokens, or comes near it where no weights meet all
    targets at once.  Combinations without tokens can't get any.
    """
    for dimension, target in targets.items():
        cells = with_wanted(cells, dimension, target)
    cells = stored(cells.withColumns({"weight": F.lit(1.0), "off": F.lit(0.0)}), "mixture")
    before = float("inf")
    for _ in range(ROUNDS):
        cells = cells.withColumn("off", F.lit(0.0))
        for dimension in targets:
            now = cells.groupBy(dimension).agg(F.sum(F.col("n") * F.col("weight")).alias("now"))
            factor = F.when(F.col("now") > 0, F.col(f"wanted_{dimension}") / F.col("now")).otherwise(1.0)
            cells = stored(cells.join(now, dimension).withColumns({  # each plan then holds one dimension, not all before it
                "weight": F.col("weight") * factor, "off": F.greatest("off", F.abs(factor - 1))}).drop("now"), "mixture")
        off = cells.agg(F.max("off")).first()[0] or 0
        if off <= TOLERANCE or off > STUCK * before:
            break
        before = off
    return cells


def with_probabilities(docs: DataFrame, targets: Targets, tokens: Column) -> DataFrame:
    """Adds ``probability`` to every row: 1 for the combination that is furthest below its target.

    ``targets`` names the dimensions, columns of ``docs``.  Null is a value of its own.  Rows of a
    combination without any tokens have probability 1.  A given column ``probability`` is replaced.
    """
    keys = {f"_{d}": F.struct(F.col(d).cast("string").alias("value")) for d in targets}
    docs = docs.drop("probability").withColumns(keys)
    cells = stored(docs.groupBy(*keys).agg(F.coalesce(F.sum(tokens), F.lit(0)).cast("double").alias("n")), "mixture")
    raked = rake(cells, {f"_{d}": target for d, target in targets.items()}).where("n > 0")
    most = raked.agg(F.max("weight")).first()[0] or 1.0
    known = raked.select(*keys, (F.col("weight") / F.lit(most)).alias("probability"))
    return docs.join(known, list(keys), "left").drop(*keys).withColumn("probability", F.coalesce("probability", F.lit(1.0)))


def is_drawn(seed: int, *identity: str) -> Column:
    """True with the row's probability; rows that are equal in ``identity`` are drawn together, on every run alike."""
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / F.lit(float(1 << 53))
    return chance < F.col("probability")


def topic(text: Column) -> Column:
    """What kind of text a document is, by its form: table, notice, contact, list, long or short prose."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.contains(text, F.lit(" | ")), "table")
            .when(F.regexp_like(text, F.lit(r"(?i)licen[cs]e|all rights reserved")), "notice")
            .when(F.regexp_like(text, F.lit(r"[\w.]@\w+\.\w")), "contact")
            .when(F.length(text) >= 5000, "long prose").otherwise("short prose"))


def estimated_tokens(text: Column) -> Column:
    """A text's tokens without a tokenizer: one for every four bytes of UTF-8, which also holds where no spaces part words."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")
