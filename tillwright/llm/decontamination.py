"""Find benchmark items inside documents: size-partitioned MinHash containment search,
verified by the exact share of an item's shingles that the document has."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.hashing import mix, shingle_hashes
from tillwright.session import materialize

#: Two filters of 2**FILTER_BITS bits (4 MB each, whatever the input) tell documents and keys
#: that no item shares; with very many items they let more through, and lose none.
FILTER_BITS = 25


def _seeds(permutations: int) -> np.ndarray:
    return mix(np.arange(1, permutations + 1, dtype=np.uint64))


def _band(shingles: int) -> int:
    """Items of 2**(band-1) < shingles <= 2**band share a size partition."""
    return max(0, int(shingles - 1).bit_length())


def _signature(values: np.ndarray, band: int, k: int) -> np.ndarray:
    """One key per minimum, which tells partitions and permutations apart."""
    return mix(values ^ np.uint64((band + 1) << 32 | k)).view(np.int64)


def _item_rows(words: int, permutations: int):
    seeds = _seeds(permutations)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, bands, shingles, keys = [], [], [], []
            for item, text in zip(batch.column(0), batch.column(1)):
                hashes = np.unique(shingle_hashes(text.as_py(), words))
                if len(hashes):
                    band = _band(len(hashes))
                    items.append(item.as_py())
                    bands.append(band)
                    shingles.append(hashes.view(np.int64))
                    least = [mix(hashes ^ s).min(keepdims=True) for s in seeds]
                    keys.append(np.concatenate([_signature(m, band, k) for k, m in enumerate(least)]))
            columns = [pa.array(items, batch.schema[0].type), pa.array(bands, pa.int32())]
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (shingles, keys)]
            yield pa.RecordBatch.from_arrays([*columns, *lists], ["item_id", "band", "shingles", "keys"])

    return rows


def _marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set in a filter from :func:`_filter_of`."""
    return marks[hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)]


def _filter_of(items: DataFrame, column: str) -> bytes:
    """A filter with one bit for the leading part of every hash in an array column, gathered
    as at most ``2**(FILTER_BITS - 6)`` numbers."""
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    gathered = (
        items.select(F.explode(column).alias("hash"))
        .select(slot.alias("slot"))
        .groupBy(F.floor(F.col("slot") / 64).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
        .collect()
    )
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in gathered:
        bits[row["at"]] = row["bits"]
    return bits.tobytes()


def _document_rows(words: int, permutations: int, bands: list[int], least: int, filters):
    seeds = _seeds(permutations)

    def window_minima(hashes: np.ndarray, band: int) -> np.ndarray:
        """Minima over windows of two blocks of 2**band shingles; an item of this partition
        always lies within one window and fills an eighth of it or more."""
        size = 1 << band
        padded = np.pad(hashes, (0, -len(hashes) % size), constant_values=np.iinfo(np.uint64).max)
        blocks = padded.reshape(-1, size).min(axis=1)
        return np.minimum(blocks[:-1], blocks[1:]) if len(blocks) > 1 else blocks

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked_shingles, marked_keys = (
            np.unpackbits(np.frombuffer(f, np.uint8), bitorder="little").view(bool) for f in filters.value
        )
        for batch in batches:
            docs, found, keys = [], [], []
            for doc, text in zip(batch.column(0), batch.column(1)):
                hashes = shingle_hashes(text.as_py(), words)
                hits = _marked(hashes, marked_shingles)
                if np.count_nonzero(hits) < least:
                    continue
                signatures = [
                    _signature(np.unique(window_minima(permuted, band)), band, k)
                    for k, s in enumerate(seeds)
                    for permuted in [mix(hashes ^ s)]
                    for band in bands
                ]
                signatures = np.unique(np.concatenate(signatures))
                docs.append(doc.as_py())
                found.append(np.unique(hashes[hits]).view(np.int64))
                keys.append(signatures[_marked(signatures, marked_keys)])
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (found, keys)]
            yield pa.RecordBatch.from_arrays([pa.array(docs, batch.schema[0].type), *lists], ["doc_id", "found", "keys"])

    return rows


def contained_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, words: int = 5, permutations: int = 32
) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every item of ``items(item_id, text)`` of whose
    distinct word shingles a document of ``docs(doc_id, text)`` holds the threshold or more.

    Items are partitioned by size, and for each partition a long document is searched in
    windows of matching length, so short items are found however long the document is.
    Null and empty texts contain nothing and are contained nowhere. An item shorter than a
    shingle is found only in a document of the same words. A whole item is missed with a
    probability under 0.75 ** permutations, one in ten thousand by default.
    """
    item_type, doc_type = dict(items.dtypes)["item_id"], dict(docs.dtypes)["doc_id"]
    sought = materialize(
        items.select("item_id", "text").mapInArrow(
            _item_rows(words, permutations), f"item_id {item_type}, band int, shingles array<long>, keys array<long>"
        ),
        "items",
    )
    bands = sorted(r[0] for r in sought.select("band").distinct().collect())
    # No document with fewer shingles of items than this can hold enough of any item.
    smallest = sought.agg(F.min(F.size("shingles"))).first()[0] or 1
    least = max(1, math.ceil(threshold * smallest - 1e-9))
    filters = docs.sparkSession.sparkContext.broadcast([_filter_of(sought, "shingles"), _filter_of(sought, "keys")])
    candidates = materialize(
        docs.select("doc_id", "text").mapInArrow(
            _document_rows(words, permutations, bands, least, filters),
            f"doc_id {doc_type}, found array<long>, keys array<long>",
        ),
        "searched",
    )
    keys = sought.select("item_id", F.explode("keys").alias("key"))
    pairs = candidates.select("doc_id", F.explode("keys").alias("key")).join(keys, "key").select("doc_id", "item_id").distinct()
    shared = F.size(F.array_intersect("shingles", "found")) / F.size("shingles")
    return (
        pairs.join(sought.select("item_id", "shingles"), "item_id")
        .join(candidates.select("doc_id", "found"), "doc_id")
        .select("doc_id", "item_id", shared.alias("containment"))
        .where(F.col("containment") >= threshold)
    )
