"""Token counts of whole texts under a byte-pair vocabulary.

A text is normalised and split into words as the vocabulary file says; each word starts as
one symbol per byte, and a heap yields the adjacent pair of lowest rank until no known pair
is left. The count is the number of symbols minus the number of merges, so no identifiers
are looked up. Counts are kept per task in a bounded table, as most words recur.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of text between white space whose counts are remembered per task; the table is
#: emptied when it is full.
REMEMBERED_RUNS = 1 << 20
_SYMBOL_SEPARATORS = regex.compile("[\x1c-\x1f]")


def _printable_bytes() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte value."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in shown)}
    return [chr(hidden.get(b, b)) for b in range(256)]


BYTE_SYMBOLS = _printable_bytes()


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once the lowest-rank adjacent pair (the leftmost of equal
    ones) has been merged over and over. Neighbours form a linked list; heap entries whose
    pair has changed since they were pushed are skipped."""
    symbols = list(symbols)
    last = len(symbols)
    left, right = list(range(-1, last - 1)), list(range(1, last + 1))
    heap = []
    for i, pair in enumerate(zip(symbols, symbols[1:])):
        if pair in ranks:
            heap.append((ranks[pair], i, pair))
    heapq.heapify(heap)
    count = last
    while heap:
        _, i, pair = heapq.heappop(heap)
        gone = right[i]
        if gone == last or symbols[i] != pair[0] or symbols[gone] != pair[1]:
            continue
        symbols[i], symbols[gone] = pair[0] + pair[1], ""
        after = right[i] = right[gone]
        if after != last:
            left[after] = i
            if (pair := (symbols[i], symbols[after])) in ranks:
                heapq.heappush(heap, (ranks[pair], i, pair))
        if (before := left[i]) >= 0 and (pair := (symbols[before], symbols[i])) in ranks:
            heapq.heappush(heap, (ranks[pair], before, pair))
        count -= 1
    return count


class WordPairCounter:
    """Counts tokens by a vocabulary file whose words are lower-cased, split by a pattern and
    closed by a word-end mark."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): k for k, m in enumerate(model["model"]["merges"])}
        self.word_end = model["model"]["end_of_word_suffix"]
        special = [regex.escape(t["content"]) for t in model["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        splits = model["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(next(s["pattern"]["Regex"] for s in splits if s["type"] == "Split"))
        self.known: dict[str, int] = {}

    def _remember(self, run: str, count: int) -> int:
        if len(self.known) >= REMEMBERED_RUNS:
            self.known.clear()
        if len(run) <= 64:
            self.known[run] = count
        return count

    def _word(self, word: str) -> int:
        symbols = [BYTE_SYMBOLS[b] for b in word.encode()]
        symbols[-1] += self.word_end
        return self._remember(word, merged_length(symbols, self.ranks))

    def _run(self, run: str) -> int:
        """Tokens of a run without white space, which holds one or more words."""
        words = self.words.findall(run)
        count = sum(self.known.get(word) or self._word(word) for word in words)
        return count if words == [run] else self._remember(run, count)

    def count(self, text: str | None) -> int:
        """Tokens of the text; each special string in it is one token."""
        if not text:
            return 0
        total = 0
        if self.special and "<|" in text:
            text, total = self.special.subn("\n", text)
        # Letters are lower-cased one by one: a capital sigma never becomes a final sigma.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split() also parts at these four, which the vocabulary takes for symbols.
        runs = Counter(self.words.findall(text) if _SYMBOL_SEPARATORS.search(text) else text.split())
        known = self.known.get
        for run, n in runs.items():
            count = known(run)
            total += n * (self._run(run) if count is None else count)
        return total


@lru_cache(maxsize=4)
def _counter(spec: str) -> WordPairCounter:
    return WordPairCounter(spec)


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text; a null text is empty.

    ``vocabulary`` is the content of a tokenizer file (a few MB, whatever the input), sent
    to the executors once. No special tokens are added, nothing is cut off or padded.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(spec.value)
        for batch in batches:
            texts = batch.column(1)
            found = [counter.count(texts[i].as_py()) for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.int64())], names)

    names = ["_key", "n_bytes", "n_tokens"]
    size: Column = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    narrow = docs.select(F.col(key).alias("_key"), F.col(text), size.alias("n_bytes"))
    kind = dict(narrow.dtypes)["_key"]
    return narrow.mapInArrow(counts, f"_key {kind}, n_bytes long, n_tokens long").withColumnRenamed("_key", key)


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file's content; the folder defaults to the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
