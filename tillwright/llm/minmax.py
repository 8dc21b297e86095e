"""Near-duplicate documents by min-max hashing.

Each hash function orders the shingles of a set anew. Both the first and the last shingle of an
order agree between two sets as often as the sets' Jaccard similarity, so one evaluation per
shingle gives two signature values. Least values and greatest values are banded apart, as those
of one function are not independent. Documents that agree on a band are compared: first by
one bit of each signature value, then exactly on their whole sets. In a large family of texts
too far apart to link with one original, only texts that share a rare shingle are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from math import sqrt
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

#: Signature values in a band, and hash functions; these give 32 bands. Two sets of similarity
#: 0.8 then agree on no band in 3 of a million cases.
BAND_VALUES = 5
FUNCTIONS = 80
#: Shingles hashed at once, unless one document has more.
_BLOCK = 1 << 19

_FACTORS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)
_OFFSETS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64) << np.uint64(32))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row per set, none of them empty: the least value under each function, then the greatest."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    hashes = np.concatenate(sets)
    found = np.empty((len(sets), 2 * FUNCTIONS), np.uint64)
    for k in range(FUNCTIONS):
        values = hashes * _FACTORS[k] + _OFFSETS[k]
        # The low bits of a product depend on low bits only; folding the high ones in mixes them.
        values ^= values >> np.uint64(32)
        values *= _FACTORS[k]
        found[:, k] = np.minimum.reduceat(values, starts)
        found[:, FUNCTIONS + k] = np.maximum.reduceat(values, starts)
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    """A row of keys per signature, one for each band."""
    bands = found.reshape(len(found), -1, BAND_VALUES)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(BAND_VALUES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys


def _blocks(sets: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    block, size = [], 0
    for one in sets:
        if block and size + len(one) > _BLOCK:
            yield block
            block, size = [], 0
        block.append(one)
        size += len(one)
    if block:
        yield block


def _signed(words: int):
    names = ["doc_id", "n_shingles", "content", "bits", "keys"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(shingle_hashes(x.as_py(), words)) for x in batch.column(1)]
            sizes = np.array([len(s) for s in sets], np.int64)
            found = [signatures(block) for block in _blocks([s for s in sets if len(s)])]
            keys, bits = np.empty((0, 2 * FUNCTIONS // BAND_VALUES), np.uint64), np.empty((0, 0), np.int64)
            if found:
                found = np.concatenate(found)
                odd = np.packbits((mix(found) & np.uint64(1)).astype(np.uint8), axis=1)
                bits = np.pad(odd, ((0, 0), (0, -odd.shape[1] % 8))).view(np.int64)
                keys = band_keys(found)

            def lists(table: np.ndarray) -> pa.Array:
                """One list per document, of no values where it has no shingles."""
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, table.shape[1], 0))]).astype(np.int32)
                return pa.ListArray.from_arrays(pa.array(ends), pa.array(table.view(np.int64).ravel()))

            content = [int((mix(s).sum(dtype=np.uint64) ^ mix(s ^ np.uint64(5)).sum(dtype=np.uint64)).view(np.int64)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(content, pa.int64()), lists(bits), lists(keys)], names
            )

    return rows


def _shingled(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(shingle_hashes(x.as_py(), words)).view(np.int64) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return rows


def near_duplicates(docs: DataFrame, threshold: str = "0.8", words: int = 4) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` of every document: the size of its set of
    distinct word shingles, the smallest ``doc_id`` that links lead to, and whether it is that one.

    Two documents link when their sets' Jaccard similarity is the threshold or more, compared in
    whole numbers on the full sets. Bands are cut for thresholds of about 0.8 and above. Documents
    without words, null texts included, have no shingles and link with nothing; one shorter than
    a shingle has its whole word sequence as one. ``doc_id`` is a whole number and unique; other
    columns are not read. Documents with equal sets are compared once.
    """
    limit = Fraction(threshold)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(
        texts.mapInArrow(_signed(words), "doc_id long, n_shingles long, content long, bits array<long>, keys array<long>"),
        "signatures",
    )
    sets = materialize(
        signed.where("n_shingles > 0").groupBy("content", "n_shingles").agg(F.min("doc_id").alias("node")), "distinct_sets"
    )
    chosen = signed.join(sets.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").withColumnRenamed("doc_id", "node")

    # One bit of each value agrees with probability (1 + similarity) / 2. Five standard deviations
    # below what the threshold lets expect, no similar pair is lost but one in millions.
    values, unlike = 2 * FUNCTIONS, (1 - float(limit)) / 2
    most_unlike = int(values * unlike + 5 * sqrt(values * unlike * (1 - unlike)))
    n_words = -(-values // 64)

    def may_link(a: Column, b: Column) -> Column:
        differ = reduce(add, [F.bit_count(a[f"bits{k}"].bitwiseXOR(b[f"bits{k}"])) for k in range(n_words)])
        return (limit.denominator * F.least(a["n"], b["n"]) >= limit.numerator * F.greatest(a["n"], b["n"])) & (differ <= most_unlike)

    def shingled(nodes: DataFrame) -> DataFrame:
        chosen = texts.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi")
        return materialize(chosen.mapInArrow(_shingled(words), "node long, shingles array<long>"), "shingles")

    def verify(pairs: DataFrame) -> DataFrame:
        needed = materialize(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "compared")
        return overlapping_pairs(pairs, shingled(needed), limit)

    def narrow(nodes: DataFrame) -> DataFrame:
        return rare_pairs(shingled(nodes).join(nodes, "node"), limit)

    sketch = F.struct(F.col("n_shingles").alias("n"), *[F.get("bits", F.lit(k)).alias(f"bits{k}") for k in range(n_words)])
    groups = link_groups(
        chosen.select("node", F.explode("keys").alias("key")), chosen.select("node", sketch.alias("sketch")), may_link, verify, narrow
    )
    named = sets.join(groups, "node", "left").select("content", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    found = signed.join(named, ["content", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
