"""Scoring texts by how well each word is predicted from both of its neighbours.

A small network sees the words left and right of a masked position and gives
probabilities for the word in between. A document's pseudo-log-likelihood is
the sum over its positions. Frequent words are classes of their own and the
others go by length, so the network's whole output fits into one table and a
position costs one look-up. Within its class a word is as likely as its share
of the class's occurrences, counted for every word of all texts.

Every document takes part in training: each task counts the word triples of
its share and trains on them from a common start, and the tasks' weights are
averaged, with more say for more text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import wordhash
from riskloom.llm.wordhash import KeySet
from riskloom.sources.tables import stored

CLASSES, LENGTHS, WIDTH = 256, 15, 24  # class 0 is a text's edge, the next 15 are rare words by length
BATCH, EPOCHS, RATE = 2048, 6, 0.02
#: Words whose counts every worker holds. Those of the others are joined, so this changes the cost and no score.
HELD_WORDS = 400_000
SHAPES = ((CLASSES, WIDTH), (CLASSES, WIDTH), (WIDTH, CLASSES), (1, CLASSES))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, size, n) of every word of all texts: its hash, its class by length and how often it occurs."""

    def run(batches):
        for batch in batches:
            parts = [(w.hashes, np.minimum(w.ends - w.starts, LENGTHS)) for w in wordhash.words(batch.column("text"))]
            if parts:
                hashes, sizes = (np.concatenate(x) for x in zip(*parts))
                words, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(sizes[first], pa.int64()), pa.array(n, pa.int64())], names=["word", "size", "n"])

    return docs.select("text").mapInArrow(run, "word long, size long, n long").groupBy("word", "size").agg(F.sum("n").alias("n"))


def _hashes(words) -> np.ndarray:
    return words.to_numpy(dtype=np.int64).view(np.uint64)


def frequent_words(counts: DataFrame, n: int = CLASSES - LENGTHS - 1) -> np.ndarray:
    """Hashes of the ``n`` most frequent words."""
    return _hashes(counts.orderBy(F.desc("n"), "word").limit(n).toPandas()["word"])


def held_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of the most frequent words, ``HELD_WORDS`` at most."""
    words = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("n", ascending=False)
    fits = words["n"][words["words"].cumsum() <= HELD_WORDS]
    held = counts.where(F.col("n") >= int(fits.min())) if len(fits) else counts.limit(0)
    held = held.select("word", "n").toPandas()
    order = np.argsort(_hashes(held["word"]))
    return _hashes(held["word"])[order], held["n"].to_numpy(dtype=np.float64)[order]


def class_sizes(counts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How many occurrences each class by length has; 1 for the other classes, which are one word each."""
    rare = counts.where(~F.col("word").isin(frequent.view(np.int64).tolist()))
    sums = rare.groupBy("size").agg(F.sum("n").alias("n")).toPandas()
    total = np.ones(CLASSES)
    total[sums["size"].to_numpy(dtype=np.int64)] = sums["n"]
    return total


def triples(w: wordhash.Words, frequent: KeySet) -> np.ndarray:
    """(left * C + right) * C + word for each position of each text, C being the number of classes."""
    found = frequent.find(w.hashes)
    word = np.where(found >= 0, found + LENGTHS + 1, np.minimum(w.ends - w.starts, LENGTHS))
    left, right = np.append(0, word[:-1]), np.append(word[1:], 0)
    counts = np.diff(w.offsets)
    left[w.offsets[:-1][counts > 0]] = 0
    right[w.offsets[1:][counts > 0] - 1] = 0
    return ((left * CLASSES + right) * CLASSES + word)[:len(found)]


def start_weights(seed: int = 5) -> list[np.ndarray]:
    rnd = np.random.default_rng(seed)
    return [rnd.normal(0, 0.3, s).astype(np.float32) if s[0] != 1 else np.zeros(s, np.float32) for s in SHAPES]


def log_chances(weights: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hidden layer and the log-probabilities of all classes for each pair of neighbours."""
    from_left, from_right, out, bias = weights
    hidden = np.tanh(from_left[left] + from_right[right])
    scores = hidden @ out + bias
    scores -= scores.max(axis=1, keepdims=True)
    return hidden, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def fit(counts: np.ndarray, weights: list[np.ndarray], epochs: int = EPOCHS, rate: float = RATE) -> list[np.ndarray]:
    """``weights`` after some passes over counted triples (a row per pair of neighbours), by Adam steps."""
    weights = [w.copy() for w in weights]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    pairs, step, rnd = np.flatnonzero(counts.any(axis=1)), 0, np.random.default_rng(1)
    for _ in range(epochs):
        for at in np.array_split(rnd.permutation(pairs), -(-len(pairs) // BATCH)):
            left, right = at // CLASSES, at % CLASSES
            seen = counts[at].astype(np.float32)
            hidden, logs = log_chances(weights, left, right)
            wrong = (np.exp(logs) * seen.sum(axis=1, keepdims=True) - seen) / seen.sum()
            back = (wrong @ weights[2].T) * (1 - hidden**2)
            slopes = [np.zeros_like(weights[0]), np.zeros_like(weights[1]), hidden.T @ wrong, wrong.sum(axis=0, keepdims=True)]
            np.add.at(slopes[0], left, back)
            np.add.at(slopes[1], right, back)
            step += 1
            for w, m, v, g in zip(weights, first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return weights


def train(docs: DataFrame, frequent: np.ndarray, rounds: int = 2) -> list[np.ndarray]:
    """Weights of the network after ``rounds`` of training on all texts and averaging."""
    weights = start_weights()
    for k in range(rounds):
        weights = _round(docs, frequent, weights, RATE / (k + 1))
    return weights


def _round(docs: DataFrame, frequent: np.ndarray, weights: list[np.ndarray], rate: float) -> list[np.ndarray]:
    def run(batches):
        known = KeySet(frequent)
        counts = np.zeros(CLASSES**3, dtype=np.int32)
        for batch in batches:
            for w in wordhash.words(batch.column("text")):
                which, n = np.unique(triples(w, known), return_counts=True)
                counts[which] += n.astype(np.int32)
        total = float(counts.sum())
        if total:
            fitted = np.concatenate([w.ravel() for w in fit(counts.reshape(-1, CLASSES), weights, rate=rate)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(fitted))), pa.array(fitted.astype(np.float64) * total), pa.array(np.full(len(fitted), total))],
                names=["place", "value", "n"])

    sums = docs.select("text").mapInArrow(run, "place long, value double, n double").groupBy("place").agg(
        (F.sum("value") / F.sum("n")).alias("value")).toPandas().sort_values("place")
    if sums.empty:
        return weights
    cuts = np.cumsum([a * b for a, b in SHAPES])[:-1]
    return [x.reshape(s).astype(np.float32) for x, s in zip(np.split(sums["value"].to_numpy(), cuts), SHAPES)]


@lru_cache(maxsize=1)
def _table(weights: bytes) -> np.ndarray:
    """Log-probability of every triple, worked out once per worker process."""
    cuts = np.cumsum([a * b for a, b in SHAPES])[:-1]
    layers = [x.reshape(s) for x, s in zip(np.split(np.frombuffer(weights, np.float32), cuts), SHAPES)]
    pairs = np.arange(CLASSES**2)
    return np.concatenate([log_chances(layers, p // CLASSES, p % CLASSES)[1].ravel() for p in np.array_split(pairs, 32)])


def score(docs: DataFrame, counts: DataFrame, frequent: np.ndarray, weights: list[np.ndarray]) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_likelihood) of every document; see ``score_documents``."""
    flat = np.concatenate([w.ravel() for w in weights]).astype(np.float32).tobytes()
    held = docs.sparkSession.sparkContext.broadcast(held_counts(counts))
    of_class = np.log(class_sizes(counts, frequent))

    def run(batches):
        known, table = KeySet(frequent), _table(flat)
        words, times = held.value
        counted, logs = KeySet(words), np.append(np.log(times), 0)  # the last one is for words that are not held
        for batch in batches:
            for w in wordhash.words(batch.column("text")):
                n, which = np.diff(w.offsets), triples(w, known)
                rare = which % CLASSES <= LENGTHS
                found = counted.find(w.hashes)
                chances = table[which] + np.where(rare, logs[found], 0) - of_class[which % CLASSES]
                others = np.flatnonzero(rare & (found < 0))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(w.first_row, len(n)) for c in ("row", "doc_id")), pa.array(n, pa.int64()),
                     pa.array(wordhash.row_sums(chances, w.offsets)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(others, w.offsets), pa.int32()), pa.array(w.hashes[others].view(np.int64)))],
                    names=["row", "doc_id", "n_words", "held", "others"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    scored = stored(numbered.mapInArrow(run, "row long, doc_id long, n_words long, held double, others array<long>"), "scored")
    # A word that occurs once adds log 1, so only the others need their counts.
    joined = scored.select("row", F.explode("others").alias("word")).join(counts.where("n > 1"), "word").groupBy("row").agg(
        F.sum(F.log("n")).alias("joined"))
    total = F.col("held") + F.coalesce("joined", F.lit(0.0))
    return scored.join(joined, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on all of ``docs`` (``doc_id``, ``text``) and score each: higher means more like the rest.

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` (the sum over its words, in nats) and
    ``mean_log_likelihood``, which is null for null texts and texts without words. Repeated rows are
    each scored and count each time in training. Other columns are ignored.
    """
    counts = stored(word_counts(docs), "word_counts")
    frequent = frequent_words(counts)
    return score(docs, counts, frequent, train(docs, frequent))
