"""Remove paragraphs that nearly repeat across documents, found by MinHash banding, and
passages that repeat within longer paragraphs."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.hashing import joined_hashes, mix, word_hashes, word_lines
from tillwright.llm.linking import link_groups, repeats, sent_if_small, without_lines
from tillwright.llm.overlap import overlapping_pairs
from tillwright.llm.rare_shingles import rare_pairs
from tillwright.llm.shared_runs import cut_shared_runs
from tillwright.session import materialize, settled


#: Texts are hashed together until they have so many shingles, which fit a core's cache.
BLOCK = 1 << 14
#: Longs that hold a paragraph's bitmap.
BITMAP_WORDS = 4


def tuned_bands(threshold: float, recall: float = 0.995, rows: int = 4) -> int:
    """The least number of bands of ``rows`` minima each by which a pair at the threshold
    collides with the wanted probability."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**rows)))


def paragraphs(text: bytes | None, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all paragraphs that have ``words`` words or more, where each paragraph
    starts among them, and its line number."""
    empty = np.empty(0, np.int64)
    hashes = word_hashes(text)
    if len(hashes) < words:
        return empty.astype(np.uint64), empty, empty
    lines = word_lines(text)
    whole = lines[words - 1 :] == lines[: len(lines) - words + 1]
    at = lines[: len(lines) - words + 1][whole]
    starts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1]))) if len(at) else empty
    return joined_hashes(hashes, words)[whole], starts, at[starts]


def contents(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number per paragraph, equal for paragraphs of the same shingles."""
    return mix(np.add.reduceat(mix(hashes), starts)).view(np.int64)


def bitmaps(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of ``BITMAP_WORDS`` numbers per paragraph, in which each shingle sets one bit."""
    bit = np.uint64(1) << (hashes >> np.uint64(7)) % np.uint64(64)
    word = (hashes >> np.uint64(20)) % np.uint64(BITMAP_WORDS)
    return np.stack([np.bitwise_or.reduceat(np.where(word == k, bit, np.uint64(0)), starts) for k in range(BITMAP_WORDS)], axis=1)


def _banded(words: int, bands: int, rows: int):
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))

    def table(block: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, lines, hashes, starts = (np.concatenate(x) for x in zip(*block))
        keys = np.zeros((len(starts), bands), np.uint64)
        for k, seed in enumerate(seeds):
            band = keys[:, k // rows]
            band[:] = mix(band + np.minimum.reduceat(mix(hashes ^ seed), starts) + np.uint64(k // rows))
        lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.view(np.int64).ravel())
        sizes = np.diff(starts, append=len(hashes))
        bits = np.ascontiguousarray(bitmaps(hashes, starts).view(np.int64).T)
        columns = [pa.array(x) for x in (ids, lines, contents(hashes, starts))] + [lists] + [pa.array(x) for x in (sizes, *bits)]
        return pa.RecordBatch.from_arrays(columns, names)

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, size = [], 0
            for doc, text in zip(batch.column(0), batch.column(1)):
                hashes, starts, lines = paragraphs(text.as_py(), words)
                if len(starts):
                    block.append((np.full(len(starts), doc.as_py(), np.int64), lines, hashes, starts + size))
                    size += len(hashes)
                if size >= BLOCK:
                    yield table(block)
                    block, size = [], 0
            if block:
                yield table(block)

    names = ["doc_id", "line_no", "node", "keys", "n", *(f"bits{k}" for k in range(BITMAP_WORDS))]
    return banded


def _wanted_shingles(words: int):
    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sets = [], []
            for text, asked in zip(batch.column(0), batch.column(1)):
                hashes, starts, _ = paragraphs(text.as_py(), words)
                found, asked = contents(hashes, starts), set(asked.as_py())
                for node, own in zip(found.tolist(), np.split(hashes, starts[1:])):
                    if node in asked:
                        asked.remove(node)
                        nodes.append(node)
                        sets.append(np.unique(own).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return wanted


def drop_repeated_paragraphs(docs: DataFrame, threshold: str = "0.8", words: int = 5) -> DataFrame:
    """``(doc_id, text, n_removed)`` of every document, without paragraphs and
    passages that occur earlier; ``n_removed`` counts both.

    A paragraph is a line. Two of them link when the Jaccard similarity of their word shingles
    is the threshold or more; of each linked group the first by ``doc_id`` and place stays.
    Bands of minima are tuned to bring 995 of 1000 pairs at the threshold together, and exact
    similarity decides. From the paragraphs left, :func:`cut_shared_runs` cuts passages that stand
    in unlike ones. Paragraphs shorter than a shingle stay. A null text stays null;
    ``doc_id`` is a whole number and unique.
    """
    gone = settled(lambda: _repeated_paragraphs(docs, Fraction(threshold), words), "repeated_paragraphs")
    return cut_shared_runs(materialize(without_lines(docs.select("doc_id", "text"), gone), "distinct_texts"))


def _repeated_paragraphs(docs: DataFrame, limit: Fraction, words: int) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "UTF-8").alias("data"))
    bands, rows = tuned_bands(float(limit)), 4
    found = materialize(
        texts.mapInArrow(
            _banded(words, bands, rows),
            "doc_id long, line_no long, node long, keys array<long>, n long, " + ", ".join(f"bits{k} long" for k in range(BITMAP_WORDS)),
        ),
        "banded",
    )
    holders = materialize(found.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "distinct_paragraphs")
    once = found.join(holders, ["node", "doc_id"]).dropDuplicates(["node"])
    once = materialize(once.drop("doc_id", "line_no"), "compared_paragraphs")

    def may_link(a: Column, b: Column) -> Column:
        # Every bit that only one of both has stands for a shingle that the other lacks.
        apart = reduce(add, [F.bit_count(a[f"bits{k}"].bitwiseXOR(b[f"bits{k}"])) for k in range(BITMAP_WORDS)])
        return apart * (limit.denominator + limit.numerator) <= (a["n"] + b["n"]) * (limit.denominator - limit.numerator)

    def shingled(nodes: DataFrame) -> DataFrame:
        asked = holders.join(nodes.select("node"), "node").groupBy("doc_id").agg(F.collect_list("node").alias("asked"))
        shingles = texts.join(sent_if_small(materialize(asked, "compared")), "doc_id").select("data", "asked")
        return materialize(shingles.mapInArrow(_wanted_shingles(words), "node long, shingles array<long>"), "shingles")

    def verify(pairs: DataFrame) -> DataFrame:
        return overlapping_pairs(pairs, shingled(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()), limit)

    def narrow(nodes: DataFrame) -> DataFrame:
        return rare_pairs(shingled(nodes).join(nodes, "node"), limit)

    sketch = F.struct("n", *[f"bits{k}" for k in range(BITMAP_WORDS)])
    keys = once.select("node", F.explode(F.array_distinct("keys")).alias("key"))
    groups = link_groups(keys, once.select("node", sketch.alias("sketch")), may_link, verify, narrow)
    return repeats(found.select("doc_id", "line_no", "node"), groups)
