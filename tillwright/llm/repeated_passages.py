"""Remove byte strings that repeat anywhere in a corpus.

The method follows prefix-free parsing: a rolling hash cuts texts into phrases by their
content alone, so repeated text gives repeated phrases, and most of the work is done once per
distinct phrase. Every start of a string of the given length belongs to the phrase of the
string's trigger, the least rolling hash inside it; a phrase is a run of starts with one
trigger. Equal strings thus lie in phrases with equal triggers, at the same distance.

1. Phrases are ordered by trigger, content and place. Of phrases with equal content all but
   the first hold repeats only.
2. Only where a trigger has several contents can parts of phrases repeat. There the first
   phrase of each content is ordered string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.hashing import Rolling
from tillwright.llm.linking import sent_if_small
from tillwright.session import materialize, settled

#: Texts are read in blocks of so many starts, which bounds the memory of a task.
BLOCK = 1 << 20


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def phrases(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, trigger and content hash of each phrase."""
    gram, found = max(1, length // 3), []
    for at in range(0, len(data) - length + 1, BLOCK):
        part = data[at : at + BLOCK + length - 1]
        rolling = Rolling(part)
        places = np.arange(len(part) - gram + 1)
        hashes = rolling(places, places + gram)
        # The place in the low bits makes values unique; of equal hashes the first is least.
        least = sliding_least(hashes >> np.uint64(24) << np.uint64(24) | places.astype(np.uint64), length - gram + 1)
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        count = np.diff(first, append=len(least))
        trigger = hashes[(least[first] & np.uint64((1 << 24) - 1)).astype(np.int64)]
        found.append((first + at, count, trigger, rolling(first, first + count + length - 1)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 4


def _phrase_rows(length: int):
    names = ["doc_id", "start", "starts", "trigger", "content"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                found = phrases(np.frombuffer(text.as_py(), np.uint8), length)
                start, starts, *keys = found
                ids = pa.array(np.full(len(start), doc.as_py(), np.int64))
                columns = [ids, pa.array(start.astype(np.int64)), pa.array(starts.astype(np.int32)), *(pa.array(k.astype(np.uint64).view(np.int64)) for k in keys)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return rows


def _string_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, spans in zip(batch.column(0), batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_py(), np.uint8)
                for span in spans.as_py():
                    start, starts = span["start"], span["starts"]
                    places = np.arange(starts)
                    hashes = Rolling(data[start : start + starts + length - 1])(places, places + length)
                    columns = [np.full(starts, doc.as_py(), np.int64), places + start, hashes.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "string"])

    return rows


def _cut(length: int):
    """Cut the covered bytes out of each text."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, spans, copied in zip(*(batch.column(k) for k in range(4))):
                data = np.frombuffer(text.as_py(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int32)
                if copied.as_py() and len(data) >= length:
                    edges[[0, -1]] = 1, -1
                for span in spans.as_py() or ():
                    edges[span["start"]] += 1
                    edges[span["start"] + span["starts"] + length - 1] -= 1
                covered = np.cumsum(edges[:-1]) > 0
                runs = np.count_nonzero(covered & ~np.concatenate(([False], covered[:-1])))
                out.append((doc.as_py(), len(data), int(np.count_nonzero(covered)), int(runs), data[~covered].tobytes()))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, kinds)], names)

    return rows


def cut_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: each text without the bytes covered by
    a string of ``length`` bytes that also starts earlier, in a smaller ``doc_id`` or before it
    in the same text.

    Strings never cross texts, overlapping occurrences count, and all are judged on the input.
    ``kept`` holds the bytes left, which can end within a character. A null text is empty;
    ``doc_id`` is a whole number and unique. Copies of a whole text are settled by a hash first,
    and so add nothing to the phrases.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("data"))
    copies = texts.select("doc_id", F.sha2("data", 256).alias("whole")).groupBy("whole").agg(F.min("doc_id").alias("doc_id"))
    first = materialize(copies.select("doc_id"), "first_copies")
    originals = texts.join(sent_if_small(first), "doc_id", "left_semi")
    # Stored first, so the texts shuffled to find the strings are gone when those to cut are.
    spans = settled(lambda: _repeated_spans(originals, length), "repeated_spans")
    marked = texts.join(spans, "doc_id", "left").join(
        sent_if_small(first).withColumn("original", F.lit(True)), "doc_id", "left"
    )
    return marked.select("doc_id", "data", "spans", F.col("original").isNull().alias("copied")).mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _repeated_spans(originals: DataFrame, length: int) -> DataFrame:
    """``(doc_id, spans)``: where the strings start that also start earlier."""
    found = originals.mapInArrow(_phrase_rows(length), "doc_id long, start long, starts int, trigger long, content long")
    same = Window.partitionBy("trigger", "content").orderBy("doc_id", "start")
    alike = Window.partitionBy("trigger")
    placed = (
        found.repartition("trigger")
        .withColumn("first", F.row_number().over(same) == 1)
        .withColumn("mixed", F.min("content").over(alike) != F.max("content").over(alike))
        .where("mixed or not first")
    )
    placed = materialize(placed.select("doc_id", "start", "starts", "first"), "repeated_phrases")

    unclear = placed.where("first").groupBy("doc_id").agg(F.collect_list(F.struct("start", "starts")).alias("spans"))
    strings = originals.join(unclear, "doc_id").mapInArrow(_string_rows(length), "doc_id long, start long, string long")
    again = F.row_number().over(Window.partitionBy("string").orderBy("doc_id", "start")) > 1
    repeated = strings.withColumn("again", again).where("again").select("doc_id", "start", F.lit(1).alias("starts"))
    spans = placed.where("not first").select("doc_id", "start", "starts").unionByName(repeated)
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "starts")).alias("spans"))
