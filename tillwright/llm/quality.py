"""Quality classifier from weak labels.

Overlapping heuristic labellers vote on every document. Expectation-maximisation over the
counts of all vote patterns estimates how often each labeller is right, which turns a
document's votes into a probability of being clean. Those posteriors train a linear scorer
over hashed words, and the scorer decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.hashing import mix, word_hashes

#: Hashed features: whole words and their first bytes, each in its half of the table.
FEATURE_BITS = 19
LEADING_BYTES = 4
#: Five labellers judge the writing, two the wording.
LABELLERS = 7

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!#$%&*+/<=>@\\^_`{|}~")] = True
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def features(text: str | bytes | None) -> np.ndarray:
    """The distinct hashed features of a text: places in a table of ``2**FEATURE_BITS``."""
    half = np.uint64(1 << (FEATURE_BITS - 1))
    whole = np.unique(word_hashes(text) % half)
    starts = np.unique(word_hashes(text, LEADING_BYTES) % half)
    return np.concatenate([whole, starts + half]).astype(np.int32)


def style_votes(text: bytes | None) -> list[int]:
    """Votes on the writing: 1 clean, -1 junk, 0 undecided. The labellers look at repeated
    words, words repeated at once, capitals, marks, and words that end in several marks."""
    data = np.frombuffer(text or b"", np.uint8)
    hashes = word_hashes(text)
    if not len(hashes):
        return [-1, 0, 0, 0, 0]
    # Longer texts repeat more words; a text is judged by stretches of 256 words.
    stretches = hashes ^ mix(np.arange(len(hashes), dtype=np.uint64) // np.uint64(256))
    distinct = len(np.unique(stretches)) / len(hashes)
    again = float(np.mean(hashes[1:] == hashes[:-1])) if len(hashes) > 1 else 0.0
    solid = data[~_SPACE[data]]
    upper, lower = np.count_nonzero((solid >= 65) & (solid <= 90)), np.count_nonzero((solid >= 97) & (solid <= 122))
    marks = np.count_nonzero(_MARK[solid]) / len(solid)
    ends = np.flatnonzero(_SPACE[np.append(data[1:], 32)] & ~_SPACE[data])
    ragged = float(np.mean(~_LETTER[data[ends]] & ~_LETTER[data[np.maximum(ends - 1, 0)]]))

    def vote(value: float, clean_to: float, junk_from: float) -> int:
        return 1 if value <= clean_to else -1 if value >= junk_from else 0

    return [
        vote(1 - distinct, 0.55, 0.7) if len(hashes) >= 20 else 0,
        vote(again, 0.05, 0.2),
        vote(upper / max(1, upper + lower), 0.25, 0.6),
        vote(marks, 0.03, 0.08),
        vote(ragged, 0.1, 0.4),
    ]


@dataclass
class VoteModel:
    """Class share and, per labeller, the probability of each vote given the class."""

    clean_share: float
    vote_rates: np.ndarray  # labeller, vote + 1, class (0 junk, 1 clean)

    def clean(self, votes: np.ndarray) -> np.ndarray:
        """Posterior probability of the clean class for rows of votes."""
        rates = np.log(self.vote_rates)[np.arange(votes.shape[1]), votes + 1].sum(axis=1)
        odds = rates[:, 1] - rates[:, 0] + np.log(self.clean_share / (1 - self.clean_share))
        return probability(odds)


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> VoteModel:
    """Estimate a vote model from distinct vote patterns and how many documents have each.

    It starts from labellers that seldom call clean text junk but miss half of the junk, as
    each looks for one kind; each round computes posteriors and then the rates that fit them
    best. One pseudo-count per vote keeps rates positive.
    """
    start = np.array([[0.4, 0.02], [0.1, 0.1], [0.5, 0.88]])
    model = VoteModel(0.8, np.repeat(start[None], patterns.shape[1], axis=0))
    for _ in range(rounds):
        clean = model.clean(patterns)
        weights = np.stack([counts * (1 - clean), counts * clean], axis=1)
        rates = np.stack([[weights[patterns[:, k] == v].sum(axis=0) + 1 for v in (-1, 0, 1)] for k in range(patterns.shape[1])])
        share = np.clip(weights[:, 1].sum() / max(1, counts.sum()), 0.01, 0.99)
        model = VoteModel(float(share), rates / rates.sum(axis=1, keepdims=True))
    return model


def flagged_terms(rows: list[np.ndarray], abusive: np.ndarray) -> np.ndarray:
    """Features of labelled documents that are found almost only in abusive ones, and in one in
    a hundred of these or more. Documents whose least feature hash is the same count as one,
    so the words of one text that was copied many times are not taken for abuse."""

    def spread(chosen: list[np.ndarray]) -> tuple[np.ndarray, int]:
        chosen = [r for r in chosen if len(r)]
        if not chosen:
            return np.zeros(1 << FEATURE_BITS), 1
        families = np.unique([mix(r.astype(np.uint64)).min() for r in chosen], return_inverse=True)[1]
        pairs = np.concatenate([r.astype(np.int64) << 32 | f for r, f in zip(chosen, families)])
        return np.bincount(np.unique(pairs) >> 32, minlength=1 << FEATURE_BITS), int(families.max()) + 1

    (clean, of_clean), (having, of_abusive) = (spread([r for r, a in zip(rows, abusive) if a == x]) for x in (0, 1))
    share = having / of_abusive
    return (having >= 3) & (share >= 0.01) & (share > 30 * (clean + 0.5) / of_clean)


def term_votes(places: np.ndarray, terms: np.ndarray) -> list[int]:
    """Votes of two labellers: flagged whole words, flagged beginnings of words."""
    hits, half = places[terms[places]], 1 << (FEATURE_BITS - 1)
    return [-1 if np.any(hits < half) else 1, -1 if np.any(hits >= half) else 1]


def with_votes(places: np.ndarray, votes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """A document's features as places and values: its words, scaled to length 1 together, and
    one place per vote."""
    cast = [(1 << FEATURE_BITS) + 3 * k + v + 1 for k, v in enumerate(votes)]
    values = np.full(len(places) + len(cast), 1 / max(1, len(places)) ** 0.5)
    values[len(places) :] = 1
    return np.append(places, cast).astype(np.int64), values


def probability(score: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def train_scorer(
    rows: list[tuple[np.ndarray, np.ndarray]], clean: np.ndarray, rounds: int = 10, rate: float = 0.1
) -> np.ndarray:
    """Weights of a logistic scorer over hashed features, fitted to posterior labels by steps
    on small batches, with a step size per weight."""
    size = (1 << FEATURE_BITS) + 3 * LABELLERS
    weights, seen = np.zeros(size), np.full(size, 1e-8)
    shuffle = np.random.default_rng(0)
    for _ in range(rounds if rows else 0):
        for batch in np.array_split(shuffle.permutation(len(rows)), -(-len(rows) // 64)):
            owner = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            places, values = (np.concatenate([rows[i][k] for i in batch]) for k in (0, 1))
            score = np.bincount(owner, weights[places] * values, len(batch))
            error = (probability(score) - clean[batch]) / len(batch)
            touched, at = np.unique(places, return_inverse=True)
            gradient = np.bincount(at, error[owner] * values)
            seen[touched] += gradient**2
            weights[touched] -= rate * gradient / np.sqrt(seen[touched])
    return weights


def classify_quality(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> DataFrame:
    """``(doc_id, clean, keep)`` for every document: the scorer's probability that it is clean
    and whether it is 0.5 or more. Null and empty texts are not kept.

    ``labels(doc_id, toxic)`` covers some documents. At most ``sample`` of them, picked by a
    hash of their id, show which terms abusive texts have and train the scorer; accuracies
    of the labellers are estimated on the votes for all documents. Without labels no term is
    flagged and the scorer trains on as many documents by the same pick.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", F.encode("text", "UTF-8").alias("data"))
    known = labels.select("doc_id", F.coalesce("toxic", F.lit(0)).alias("toxic"))
    if known.isEmpty():
        known = docs.select("doc_id", F.lit(0).alias("toxic"))
    chosen = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [x.as_py() for x in batch.column(0)]
            lists = [pa.array([f(x) for x in data], pa.list_(pa.int32())) for f in (features, style_votes)]
            yield pa.RecordBatch.from_arrays([*lists, batch.column(1)], ["places", "votes", "toxic"])

    training = (
        texts.join(F.broadcast(chosen), "doc_id")  # at most ``sample`` short rows
        .select("data", F.col("toxic").cast("int"))
        .mapInArrow(described, "places array<int>, votes array<int>, toxic int")
        .toArrow()
    )
    rows = [np.asarray(x.values, np.int32) for x in training["places"]]
    terms = flagged_terms(rows, np.asarray(training["toxic"]))
    shared_terms = context.broadcast(np.packbits(terms))

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flagged = np.unpackbits(shared_terms.value).view(bool)
        for batch in batches:
            votes = [style_votes(x) + term_votes(features(x), flagged) for x in (y.as_py() for y in batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.list_(pa.int32()))], ["votes"])

    # At most 3**5 * 2**2 patterns, whatever the number of documents.
    counted = texts.select("data").mapInArrow(voted, "votes array<int>").groupBy("votes").count().collect()
    patterns = np.array([r["votes"] for r in counted], int).reshape(len(counted), LABELLERS)
    counts = np.array([r["count"] for r in counted], float)
    style, wording = fit_votes(patterns[:, :5], counts), fit_votes(patterns[:, 5:], counts)
    votes = np.array([x.as_py() + term_votes(r, terms) for x, r in zip(training["votes"], rows)], int).reshape(len(rows), LABELLERS)
    clean = style.clean(votes[:, :5]) * wording.clean(votes[:, 5:])
    shared_weights = context.broadcast(train_scorer([with_votes(r, v) for r, v in zip(rows, votes)], clean))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, flagged = shared_weights.value, np.unpackbits(shared_terms.value).view(bool)

        def score(data: bytes | None) -> float:
            places = features(data)
            if not len(places):
                return 0.0
            places, values = with_votes(places, style_votes(data) + term_votes(places, flagged))
            return float(probability(weights[places] @ values))

        for batch in batches:
            scores = [score(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "clean"])

    kind = dict(docs.dtypes)["doc_id"]
    return texts.mapInArrow(scored, f"doc_id {kind}, clean double").withColumn("keep", F.col("clean") >= 0.5)
