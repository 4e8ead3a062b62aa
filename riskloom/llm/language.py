"""Language of whole texts by unigram piece models that sum over all segmentations.

The pieces are those of a fixed public vocabulary; only their probabilities are
learned, per language, from labelled documents. A word's probability is the
sum over every way to cut it into pieces (a forward pass over its letters), so
no tokenizer's choice of cuts matters. A text's score is the product over its
words, and each different word is worked out once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import wordhash
from riskloom.llm.wordhash import U64, KeySet

UNKNOWN = "und"
LONG_RUN = 64  # longer runs of letters are worked through one by one, shorter ones many at a time
RESCALED = 8  # letters after which probabilities are scaled to 1 again, so that they stay above the smallest float
CACHED_WORDS = 400_000
LETTERS = re.compile(r"[^\W\d_]+")
_STEP = U64(0x9E3779B97F4A7C15)


def vocabulary_pieces(path: str) -> list[str]:
    """The different lower-case pieces of a sentencepiece model that consist of letters."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).replace("▁", "").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.isalpha())


class Segmenter:
    """Finds a vocabulary's pieces at every position of many words at once."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=1)
        self.keys = KeySet(np.array([self._key(p) for p in pieces], dtype=U64))

    def __len__(self) -> int:
        return len(self.keys.keys)

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for c in piece:
            key = (key * int(_STEP) + (ord(c) + 1) * 0xD6E8FEB86659FD93) & 0xFFFFFFFFFFFFFFFF
        return key

    def pieces_at(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, length, rows, pieces) for each start and length; ``words`` must go from long to short."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(U64) + U64(1)
        codes *= U64(0xD6E8FEB86659FD93)
        begins = np.cumsum(sizes) - sizes
        for start in range(int(sizes[0]) if len(sizes) else 0):
            key = np.zeros(len(words), dtype=U64)
            for length in range(1, self.longest + 1):
                n = int(np.searchsorted(-sizes, -(start + length), "right"))  # words that reach so far
                if not n:
                    break
                key = key[:n] * _STEP + codes[begins[:n] + start + length - 1]
                found = self.keys.find(key)
                if length == 1:
                    yield start, length, np.arange(n), found
                else:
                    rows = np.flatnonzero(found >= 0)
                    yield start, length, rows, found[rows]

    def pieces_along(self, run: str) -> Iterator[np.ndarray]:
        """For slices of one long run: a row per letter with the piece of each length that starts there.

        ``len(self)`` stands for a letter outside the vocabulary and ``len(self) + 1`` for no piece.
        """
        for a in range(0, len(run), 10_000):
            part = run[a:a + 10_000 + self.longest - 1]
            codes = (np.frombuffer(part.encode("utf-32-le"), dtype=np.uint32).astype(U64) + U64(1)) * U64(0xD6E8FEB86659FD93)
            out = np.full((len(part), self.longest), len(self) + 1)
            key = np.zeros(len(part) + 1, dtype=U64)
            for length in range(1, min(self.longest, len(part)) + 1):
                key = key[:-1] * _STEP + codes[length - 1:]
                found = self.keys.find(key)
                out[:len(key), length - 1] = np.where(found < 0, len(self) + (length > 1), found)
            yield out[:10_000]


def _runs(words: list[str]) -> tuple[list[str], np.ndarray]:
    """The runs of letters in each word, from long to short, and which word each is of."""
    runs = [(r, i) for i, w in enumerate(words) for r in LETTERS.findall(w.lower())]
    runs.sort(key=lambda x: -len(x[0]))
    return [r for r, _ in runs], np.array([i for _, i in runs], dtype=np.int64)


def train(docs: DataFrame, pieces: list[str]) -> tuple[list[str], np.ndarray]:
    """Languages and each one's piece probabilities, from every row of ``docs`` with ``text`` and ``lang``.

    A piece counts wherever its letters occur in a text. The last row is that of a letter outside
    the vocabulary. What comes to the driver has one number per language and piece.
    """

    def run(batches):
        segments = Segmenter(pieces)
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            names = langs.dictionary.to_pylist()
            of_row = langs.indices.to_numpy()
            numbers, strings = wordhash.WordNumbers(), []
            counts = np.zeros((len(names), 0))
            for w in wordhash.words(batch.column("text")):
                number = numbers.of(w, strings.extend)
                row = np.repeat(of_row[w.first_row:w.first_row + len(w)], np.diff(w.offsets))
                more = np.bincount(row * len(numbers) + number, minlength=len(names) * len(numbers)).reshape(len(names), -1)
                more[:, :counts.shape[1]] += counts.astype(np.int64)
                counts = more
            runs, owner = _runs(strings)
            total = np.zeros((len(names), len(segments) + 1))
            long = sum(len(r) > LONG_RUN for r in runs)
            for run, of in zip(runs[:long], owner):
                for found in segments.pieces_along(run):
                    total += np.outer(counts[:, of], np.bincount(found.ravel(), minlength=len(segments) + 2)[:-1])
            runs, owner = runs[long:], owner[long:]
            for _, _, rows, found in segments.pieces_at(runs):
                for k in range(len(names)):
                    total[k] += np.bincount(found % (len(segments) + 1), counts[k, owner[rows]], len(segments) + 1)
            k, piece = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[i] for i in k], pa.string()), pa.array(piece, pa.int64()), pa.array(total[k, piece])],
                names=["lang", "piece", "n"])

    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    sums = labelled.mapInArrow(run, "lang string, piece long, n double").groupBy("lang", "piece").agg(
        F.sum("n").alias("n")).toPandas()
    langs = sorted(sums["lang"].unique())
    counts = np.full((len(Segmenter(pieces)) + 1, len(langs)), 0.5)
    counts[sums["piece"].to_numpy(dtype=np.int64), np.searchsorted(langs, sums["lang"].to_numpy(dtype=str)) if langs else []] += sums["n"]
    return langs, counts / counts.sum(axis=0)


def _long_run_score(segments: Segmenter, chances: np.ndarray, run: str) -> np.ndarray:
    """Log-probability of one run of letters in each language."""
    chances = np.vstack([chances, np.zeros(chances.shape[1])])
    ahead = np.zeros((segments.longest + 1, chances.shape[1]))  # from the present position on
    ahead[0], scales, at = 1, np.zeros(chances.shape[1]), 0
    for found in segments.pieces_along(run):
        for row in found:
            if at % RESCALED == 0:
                scale = ahead[0].copy()
                ahead /= scale
                scales += np.log(scale)
            ahead[1:] += ahead[0] * chances[row]
            ahead[:-1] = ahead[1:]
            ahead[-1] = 0
            at += 1
    return np.log(ahead[0]) + scales


def word_scores(segments: Segmenter, chances: np.ndarray, words: list[str]) -> np.ndarray:
    """Log-probability of each word in each language, and in a last column how many letters it has."""
    out = np.zeros((len(words), chances.shape[1] + 1))
    runs, owner = _runs(words)
    long = sum(len(r) > LONG_RUN for r in runs)
    for run, of in zip(runs[:long], owner):
        out[of] += np.append(_long_run_score(segments, chances, run), sum(map(str.isalpha, run)))
    for a in range(long, len(runs), 20_000):
        part, of = runs[a:a + 20_000], owner[a:a + 20_000]
        # A piece reaches no further than the longest one, so that many positions are kept at a time, however long a run is.
        kept = segments.longest + 1
        forward = np.zeros((kept, len(part), chances.shape[1]))
        forward[0] = 1
        scales, ends = np.zeros(forward.shape[1:]), np.zeros(forward.shape[1:])
        going = len(part)
        for start, length, rows, found in segments.pieces_at(part):
            if length == 1:
                ends[len(rows):going] = forward[start % kept, len(rows):going]  # runs that have just ended
                going = len(rows)
                forward[(start - 1) % kept, :going] = 0
                if start and start % RESCALED == 0:
                    scale = forward[start % kept, :going].copy()
                    forward[:, :going] /= scale
                    scales[:going] += np.log(scale)
            forward[(start + length) % kept, rows] += forward[start % kept, rows] * chances[found]
        ends[:going] = forward[len(part[0]) % kept, :going]
        ends = np.log(ends) + scales
        for k in range(chances.shape[1]):
            out[:, k] += np.bincount(of, ends[:, k], len(words))
        out[:, -1] += np.bincount(of, [sum(map(str.isalpha, r)) for r in part], len(words))
    return out


def predict(docs: DataFrame, pieces: list[str], langs: list[str], chances: np.ndarray, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, and ``lang_pred`` and ``score`` from its whole ``text``.

    ``score`` is the probability of the predicted language among those learned, all equally likely
    before. A null text, one without a letter, or any text when nothing was learned, is ``und``
    with score 0. Equal scores go to the first language in alphabetical order.
    """
    assert not {"lang_pred", "score"} & set(keep)

    def run(batches):
        segments = Segmenter(pieces)
        numbers, scores = wordhash.WordNumbers(), np.zeros((0, len(langs) + 1))

        def learn(words: list[str]) -> None:
            nonlocal scores
            scores = np.concatenate([scores, word_scores(segments, chances, words)])

        for batch in batches:
            totals = []
            for w in wordhash.words(batch.column("text")):
                if len(numbers) > CACHED_WORDS:
                    numbers, scores = wordhash.WordNumbers(), scores[:0]
                number = numbers.of(w, learn)
                totals.append(np.stack([wordhash.row_sums(scores[number, k], w.offsets) for k in range(len(langs) + 1)], 1))
            total = np.concatenate(totals) if totals else np.zeros((0, len(langs) + 1))
            logs, letters = total[:, :-1], total[:, -1]
            if langs:
                best = logs.argmax(axis=1)
                score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                known = letters > 0.5
                names = np.where(known, np.array(langs, dtype=object)[best], UNKNOWN)
                score = np.where(known, score, 0.0)
            else:
                names, score = np.full(len(total), UNKNOWN, dtype=object), np.zeros(len(total))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                names=[*keep, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, f"{schema}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """One document in five, by its id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def identify_languages(docs: DataFrame, vocabulary: str, keep: list[str]) -> DataFrame:
    """Learn from the documents with a ``lang`` that are not held out, and predict every document's language.

    See ``predict`` for the result; a row without doc_id is not learned from.
    """
    pieces = vocabulary_pieces(vocabulary)
    langs, chances = train(docs.where(~held_out()), pieces)
    return predict(docs, pieces, langs, chances, keep)
