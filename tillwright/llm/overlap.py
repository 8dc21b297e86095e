"""Exact Jaccard similarity of candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _overlapping(threshold: Fraction):
    """Keep pairs whose sorted arrays overlap enough, by merging both and counting repeats."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                both = np.sort(np.concatenate([x.values.to_numpy(), y.values.to_numpy()]), kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(threshold.denominator * common >= threshold.numerator * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return rows


def overlapping_pairs(pairs: DataFrame, shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs ``(a, b)`` of which the sets in ``shingles(node, shingles)``, sorted and without
    repeats, have the threshold as Jaccard similarity or more."""
    one = shingles.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    other = shingles.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y").mapInArrow(_overlapping(threshold), "a long, b long")
