"""Candidate pairs of similar sets from the rarest shingles that they share."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.session import materialize


def _beyond(size: Column, share: Fraction) -> Column:
    """How many elements a set has beyond the share of its size that it must have in common with
    another, and one more: two sets that agree on so many share one of their first elements."""
    return size - F.ceil(size * share.numerator / share.denominator - F.lit(1e-9)) + 1


def rare_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs ``(a, b)`` that include all of different ``component`` whose Jaccard similarity is the
    threshold or more, from ``sets(node, component, shingles)``.

    With the shingles of every set in one order, the rarest first, two similar sets share one of the
    first few: of the larger set, those beyond the threshold's share of its size, and of the
    smaller one fewer still, as the other has at least its size. A shingle of one set alone is no
    key. So texts of one family meet where they share what the rest of the family lacks.
    """
    whole = Fraction(2 * threshold, 1 + threshold)
    each = sets.select("node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = materialize(each.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1"), "shared_shingles")
    # Only shared shingles are put in order; a set's others come before them.
    shared = each.join(counts, "shingle")
    rank = F.row_number().over(Window.partitionBy("node").orderBy("uses", "shingle"))
    alone = F.col("n") - F.count("*").over(Window.partitionBy("node"))
    first = materialize(
        shared.withColumn("rank", rank + alone)
        .where(F.col("rank") <= _beyond(F.col("n"), threshold))
        .withColumn("early", F.col("rank") <= _beyond(F.col("n"), whole))
        .select("shingle", "node", "component", "n", "rank", "early"),
        "rare_shingles",
    )
    x, y = first.where("early").alias("x"), first.alias("y")
    # What both can still have in common from here on, shingle included.
    left = F.least(F.col("x.n") - F.col("x.rank"), F.col("y.n") - F.col("y.rank")) + 1
    pairs = x.join(y, F.col("x.shingle") == F.col("y.shingle")).where(
        (F.struct("x.n", "x.node") < F.struct("y.n", "y.node"))
        & (F.col("x.component") != F.col("y.component"))
        & (F.col("x.n") * threshold.denominator >= F.col("y.n") * threshold.numerator)
        & (left * (threshold.numerator + threshold.denominator) >= (F.col("x.n") + F.col("y.n")) * threshold.numerator)
    )
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
