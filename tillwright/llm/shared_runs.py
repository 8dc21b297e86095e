"""Cut passages out of texts that an earlier text holds too, wherever they stand in its lines.

Runs of a few words are compared, at any word. Of every stretch of neighbouring runs the one
with the least hash is an anchor, so a shared passage has the same anchors in all texts.
Anchors that occur once rule most of the corpus out; near the others, every run is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.hashing import joined_hashes, word_bounds, word_hashes, word_lines
from tillwright.llm.linking import sent_if_small
from tillwright.llm.repeated_passages import sliding_least
from tillwright.session import materialize, settled


def run_hashes(text: bytes | None, run: int) -> np.ndarray:
    """One hash per run of ``run`` words; none for a shorter text."""
    hashes = word_hashes(text)
    return joined_hashes(hashes, run) if len(hashes) >= run else np.empty(0, np.uint64)


def covered(starts: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie from ``before`` places ahead of a start to ``after`` behind it."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.maximum(starts - before, 0), 1)
    np.add.at(edges, np.minimum(starts + after, size), -1)
    return np.cumsum(edges[:-1]) > 0


def passages(starts: np.ndarray, run: int, least: int, size: int) -> list[tuple[int, int]]:
    """First word and end of each passage of ``least`` words or more that repeated runs make up.
    Up to a quarter of a run may differ between two of them, such as a changed word."""
    inside = np.concatenate(([False], covered(starts, 0, run, size), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, end = edges[::2], edges[1::2]
    apart = first[1:] - end[:-1] > run // 4
    first, end = first[np.concatenate(([True], apart))], end[np.concatenate((apart, [True]))]
    return [(a, b) for a, b in zip(first.tolist(), end.tolist()) if b - a >= least]


def _anchors(run: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for doc, text in zip(batch.column(0), batch.column(1)):
                hashes = run_hashes(text.as_py(), run)
                if len(hashes):
                    found.append(hashes[np.isin(hashes, sliding_least(hashes, min(run, len(hashes))))])
                    ids.append(np.full(len(found[-1]), doc.as_py(), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "run"])

    return rows


def _runs_near(run: int, reach: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, anchors in zip(*(batch.column(k) for k in range(3))):
                hashes = run_hashes(text.as_py(), run).view(np.int64)
                at = np.flatnonzero(np.isin(hashes, anchors.values.to_numpy()))
                near = np.flatnonzero(covered(at, reach, reach + 1, len(hashes)))
                columns = [np.full(len(near), doc.as_py(), np.int64), near, hashes[near]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "run"])

    return rows


def _cut(run: int, least: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, count, starts in zip(*(batch.column(k) for k in range(1, 4))):
                data, count = text.as_py(), count.as_py()
                if starts.is_valid:
                    (first, end), lines = word_bounds(np.frombuffer(data, np.uint8)), word_lines(data)
                    kept, at = [], 0
                    for a, b in passages(starts.values.to_numpy(), run, least, len(first)):
                        kept.append(data[at : first[a]])
                        # The space behind goes too, but a line's end stays.
                        at = first[b] if b < len(first) and lines[b] == lines[b - 1] else end[b - 1]
                        count += 1
                    data = b"".join([*kept, data[at:]])
                texts.append(data)
                counts.append(count)
            columns = [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_removed"])

    return rows


def cut_shared_runs(docs: DataFrame, least: int = 40, run: int = 10) -> DataFrame:
    """``docs(doc_id, text, n_removed)`` without the passages of ``least`` words or more that
    occur earlier, by ``doc_id`` and place; ``n_removed`` grows by one for each.

    Case and white space make no difference. A passage may have changed words between runs
    of ``run`` words that agree, and these go with it. Any two texts that share ``2 * run - 1``
    words in a row are compared there. ``doc_id`` is a whole number and unique.
    """
    again = settled(lambda: _repeated_runs(docs, least, run), "repeated_runs")
    marked = docs.join(again, "doc_id", "left").select("doc_id", F.encode("text", "UTF-8").alias("data"), "n_removed", "starts")
    return marked.mapInArrow(_cut(run, least), f"doc_id {dict(docs.dtypes)['doc_id']}, text string, n_removed long")


def _repeated_runs(docs: DataFrame, least: int, run: int) -> DataFrame:
    """``(doc_id, starts)``: where the runs start that occur earlier, near an anchor that two places share."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "UTF-8").alias("data"))
    anchors = materialize(texts.mapInArrow(_anchors(run), "doc_id long, run long"), "anchors")
    shared = materialize(anchors.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run"), "shared_anchors")
    asked = anchors.join(sent_if_small(shared), "run").groupBy("doc_id").agg(F.collect_set("run").alias("anchors"))
    near = texts.join(asked, "doc_id").select("doc_id", "data", "anchors")
    runs = materialize(near.mapInArrow(_runs_near(run, least), "doc_id long, start long, run long"), "runs")
    first = runs.groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first")).where("n > 1")
    again = runs.join(sent_if_small(materialize(first.select("run", "first"), "first_runs")), "run")
    return again.where("doc_id <> first.doc_id or start <> first.start").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
