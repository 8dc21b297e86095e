"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Documents of like size share a band. Within a band, shingles are dealt into so many parts by
hash that two documents over the threshold must agree on one part in full; the band, the
part and its content make a tile, and only documents that meet in a tile are compared. In a
large family too far apart to link with one original, only those that share a rare shingle are.
Hashed bitmaps bound the overlap of a pair from above by bit counts; pairs that pass are
decided by intersecting the sorted shingle arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import reduce
from itertools import count
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.hashing import mix, shingle_hashes
from tillwright.llm.linking import link_groups
from tillwright.llm.overlap import overlapping_pairs
from tillwright.llm.rare_shingles import rare_pairs
from tillwright.session import materialize

BITMAP_WORDS = 16
#: Sizes of one band differ by up to this factor.
BAND_RATIO = 1.5
#: Tables that the tiles are dealt to and shuffled in one by one, as a document can have hundreds.
TILE_TABLES = 4


def most_differences(threshold: Fraction, size: int) -> int:
    """How many shingles only one of two similar documents has at most, if neither has more
    than ``size``."""
    return math.floor(2 * size * (1 - threshold) / (1 + threshold))


def tiles(hashes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Keys of the tiles of a document: those of its size band, and of every further one in
    which a similar document can be."""
    size = len(hashes)
    band = int(math.log(size) / math.log(BAND_RATIO)) if size else 0
    while BAND_RATIO ** (band + 1) <= size:
        band += 1
    while BAND_RATIO**band > size:
        band -= 1
    keys = []
    for at in count(band):
        if size < BAND_RATIO**at * threshold:
            break
        differences = most_differences(threshold, math.ceil(BAND_RATIO ** (at + 1)))
        if differences:
            # With more filled parts than differences, one that is filled agrees. Where either of two
            # documents has so many, empty parts need no key, which most others would share.
            least = float(BAND_RATIO**at * threshold)
            parts = differences + 2 + math.ceil(2 * differences * math.exp(-least / differences))
            part = ((hashes >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
            content = np.zeros(parts, np.uint64)
            np.add.at(content, part, mix(hashes))
            filled = np.unique(part)
            if len(filled) <= differences:
                filled = np.arange(parts)
            keys.append(mix(content[filled] + mix(filled.astype(np.uint64) + np.uint64(at << 40))))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def bitmap(hashes: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * BITMAP_WORDS, np.uint8)
    bits[(hashes >> np.uint64(7)) % np.uint64(len(bits))] = 1
    return np.packbits(bits).view(np.int64)


def _sketched(words: int, threshold: Fraction):
    names = ["doc_id", "n_shingles", "content", "bits", "tiles"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(shingle_hashes(x.as_py(), words)) for x in batch.column(1)]
            sizes = [len(h) for h in sets]
            # Two sums of scrambled hashes in one number: equal sets have equal content.
            content = [int((mix(h).sum(dtype=np.uint64) ^ mix(h ^ np.uint64(5)).sum(dtype=np.uint64)).view(np.int64)) for h in sets]
            lists = [pa.array([f(h).view(np.int64) for h in sets], pa.list_(pa.int64())) for f in (bitmap, lambda h: tiles(h, threshold))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(content, pa.int64()), *lists], names)

    return rows


def _shingled(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(shingle_hashes(x.as_py(), words)).view(np.int64) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return rows


def similar_documents(docs: DataFrame, threshold: str = "0.8", words: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document: the size of its set of
    distinct word shingles and the smallest ``doc_id`` that links lead to.

    Two documents link when their sets' Jaccard similarity is the threshold or more, compared in
    whole numbers. Documents without words, null texts included, have no shingles and link
    with nothing; one shorter than a shingle has its whole word sequence as one. ``doc_id``
    is a whole number and unique. Documents with equal sets are compared once.
    """
    limit = Fraction(threshold)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = materialize(
        texts.mapInArrow(
            _sketched(words, limit), "doc_id long, n_shingles long, content long, bits array<long>, tiles array<long>"
        ),
        "sketched",
    )
    sets = sketched.where("n_shingles > 0").groupBy("content", "n_shingles").agg(F.min("doc_id").alias("node"))
    sets = materialize(sets, "distinct_sets")
    chosen = sketched.join(sets.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").withColumnRenamed("doc_id", "node")

    def ones(word: Callable[[int], Column]) -> Column:
        return reduce(add, [F.bit_count(word(k)) for k in range(BITMAP_WORDS)])

    def may_link(a: Column, b: Column) -> Column:
        # Every bit that only one of both has stands for a shingle that the other lacks.
        shared = ones(lambda k: a[f"bits{k}"].bitwiseAND(b[f"bits{k}"]))
        overlap = F.least(a["n"] - a["ones"], b["n"] - b["ones"]) + shared
        return (limit.denominator + limit.numerator) * overlap >= limit.numerator * (a["n"] + b["n"])

    def shingled(nodes: DataFrame) -> DataFrame:
        needed = texts.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi")
        return materialize(needed.mapInArrow(_shingled(words), "node long, shingles array<long>"), "shingles")

    def verify(pairs: DataFrame) -> DataFrame:
        needed = materialize(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "compared")
        return overlapping_pairs(pairs, shingled(needed), limit)

    def narrow(nodes: DataFrame) -> DataFrame:
        return rare_pairs(shingled(nodes).join(nodes, "node"), limit)

    # One field per bitmap word keeps the comparison of a pair small enough to be compiled.
    bits = [F.col("bits")[k] for k in range(BITMAP_WORDS)]
    sketch = F.struct(F.col("n_shingles").alias("n"), ones(bits.__getitem__).alias("ones"), *[x.alias(f"bits{k}") for k, x in enumerate(bits)])
    members = chosen.select("node", F.explode("tiles").alias("key"))
    groups = link_groups(
        [members.where(F.pmod("key", F.lit(TILE_TABLES)) == k) for k in range(TILE_TABLES)],
        chosen.select("node", sketch.alias("sketch")),
        may_link,
        verify,
        narrow,
    )
    named = sets.join(groups, "node", "left").select("content", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return sketched.join(named, ["content", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
