"""Toxicity scores from a subsequence string kernel with Nyström landmarks.

Two strings are similar when they share subsequences of characters; gaps cost a little, so an
insult with characters put between its letters stays close to the plain one.  Landmarks are the
beginnings of words that tell toxic training texts from others, chosen until each toxic text has
some, so that insults of a small language count as those of a large one.  A text is described by how
close its best word comes to each landmark and by how many of its words come close; the Nyström
map turns these values into features of a linear support vector machine, whose margin becomes a
probability.

Landmarks, map and weights are small and travel with the tasks, which score whole texts where
they read them.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.operators.membership import key_bitmap, probably_in
from dustcast.llm.text import read_table
from dustcast.session import stored

# The model is fitted on at most this many labelled texts of each class, none longer than that.
TEXTS_PER_CLASS = 1500
TRAINING_CHARS = 20_000
# Subsequences of three characters; each character that a match spans multiplies it by DECAY.
LENGTH, DECAY = 3, 0.7
# Kernel values are cubed, which keeps them a kernel and lets loose matches fade.
POWER = 3
MAX_LANDMARKS = 64
# A landmark occurs in at least LEAST_TEXTS toxic texts that have fewer than PER_TEXT others.
LEAST_TEXTS, PER_TEXT = 2, 3
# Weight of the share of close words beside the best word; shares of short texts count as of SHORT words.
SHARE_WEIGHT, SHORT = 10, 20
REGULARISATION = 5e-4
BEGINNINGS = range(4, 11)
# Counters for beginnings, a byte each.
SLOTS = 1 << 24
# Longer words are compared in overlapping parts of this length.
PART = 32
# Words remembered by a task, so that each is compared once.
REMEMBERED = 400_000
THRESHOLD = 0.3
SPACED_OUT = re.compile(r"(?<!\S)(?:\S\s){3,}\S(?!\S)")


def _codes(words: list[str]) -> np.ndarray:
    return np.array(words, f"U{PART}").view(np.uint32).reshape(len(words), PART)


def kernel(codes: np.ndarray, landmark: str) -> np.ndarray:
    """Subsequence kernel of each row of ``codes`` (zero-padded characters) with ``landmark``."""
    letters = np.array([ord(c) for c in landmark], np.uint32)
    match = (letters[:, None, None] == codes.T[None]) * np.float32(DECAY**2)
    sums = match
    for _ in range(LENGTH - 1):
        ahead = sums.copy()
        for i in range(1, ahead.shape[0]):
            ahead[i] += DECAY * ahead[i - 1]
        for j in range(1, ahead.shape[1]):
            ahead[:, j] += DECAY * ahead[:, j - 1]
        sums = np.zeros_like(match)
        sums[1:, 1:] = match[1:, 1:] * ahead[:-1, :-1]
    return sums.sum((0, 1))


def words_of(text: str) -> set[str]:
    """Lower-case words, each behind a mark for its beginning; spaced-out words count as one."""
    text = text.lower()
    return {*text.split(), *(re.sub(r"\s", "", m[0]) for m in SPACED_OUT.finditer(text))}


def choose_landmarks(texts: list[tuple[str, bool]]) -> list[str]:
    """Beginnings of words that toxic texts have at least three times as often as others.

    The most telling one over the toxic texts that still lack landmarks is taken first, among
    equals the longest, and none that is close to one taken before.  Texts are taken apart anew in each
    pass, as their beginnings would fill the memory; only those of several toxic texts are counted by name.
    """
    beginnings = lambda text: {"^" + w[:n] for w in words_of(text) for n in BEGINNINGS if len(w) >= n}
    # 0, 1 or more toxic texts, by hash; two beginnings with the same hash pass together
    seen = np.zeros(SLOTS, np.uint8)
    for text in (text for text, label in texts if label):
        slots = np.unique(np.fromiter((crc32(b.encode("utf-8", "replace")) % SLOTS for b in beginnings(text)), np.int64))
        seen[slots] = np.minimum(seen[slots] + 1, LEAST_TEXTS)
    several = lambda text: (b for b in beginnings(text) if seen[crc32(b.encode("utf-8", "replace")) % SLOTS] >= LEAST_TEXTS)
    often = {b: n for b, n in Counter(b for text, label in texts if label for b in several(text)).items() if n >= LEAST_TEXTS}
    elsewhere = Counter(b for text, label in texts if not label for b in beginnings(text) if b in often)
    n_toxic = sum(label for _, label in texts)
    telling = {b: log((n + 0.5) / (n_toxic + 1) * (len(texts) - n_toxic + 1) / (elsewhere[b] + 0.5)) for b, n in often.items()}
    telling = {b: value for b, value in telling.items() if value >= log(3)}
    names = {b: b for b in telling}  # each text's set refers to the same strings
    toxic = [{names[b] for b in beginnings(text) if b in names} for text, label in texts if label]
    lacking = Counter(b for own in toxic for b in own)
    rank = lambda b: (-round(lacking[b] * telling[b], 3), -len(b), b)
    queue = [rank(b) for b in lacking]
    heapq.heapify(queue)
    chosen: list[str] = []
    has = [0] * len(toxic)
    while queue and len(chosen) < MAX_LANDMARKS:
        before = heapq.heappop(queue)
        b = before[-1]
        if lacking[b] < LEAST_TEXTS:
            continue
        if rank(b) != before:
            heapq.heappush(queue, rank(b))
        elif not chosen or max(_closeness(_codes([b]), chosen)[0].max(), _closeness(_codes(chosen), [b]).max()) < 0.3:
            chosen.append(b)
            for i, own in enumerate(toxic):
                if b in own:
                    has[i] += 1
                    if has[i] == PER_TEXT:
                        lacking.subtract(own)
    return chosen


def _closeness(codes: np.ndarray, landmarks: list[str]) -> np.ndarray:
    """Kernel of each row with each landmark, 1 for a word that holds it; 0 where a letter lacks."""
    has = {c: (codes == ord(c)).any(1) for c in set("".join(landmarks))}
    close = np.zeros((len(codes), len(landmarks)), np.float32)
    for j, landmark in enumerate(landmarks):
        rows = np.flatnonzero(np.logical_and.reduce([has[c] for c in set(landmark)]))
        if len(rows):
            close[rows, j] = np.minimum(1, kernel(codes[rows], landmark) / kernel(_codes([landmark]), landmark)) ** POWER
    return close


def describe(texts: Iterator[list[str]], landmarks: list[str]) -> Iterator[np.ndarray]:
    """For each list of texts, a row per text: how close its best word comes to each landmark, then
    the root of the share of its words that come close to each."""
    seen: set[str] = set()
    close: dict[str, np.ndarray] = {}
    for batch in texts:
        bags = [words_of(text) for text in batch]
        new = list(set().union(*bags) - seen)  # each is compared as it is and without signs and digits
        for start in range(0, len(new), 4096):
            words = new[start:start + 4096]
            parts = [(w, ("^" + form)[i:i + PART]) for w in words for form in {w, "".join(filter(str.isalpha, w))}
                     for i in range(0, max(1, len(form) + 1 - PART // 2), PART // 2)]
            values = _closeness(_codes([part for _, part in parts]), landmarks)
            for k in np.flatnonzero(values.max(1) > 0.01):
                word = parts[k][0]
                close[word] = np.maximum(close.get(word, 0), values[k])
        best, total = np.zeros((2, len(batch), len(landmarks)), np.float32)
        for row, bag in enumerate(bags):
            for word in sorted(close.keys() & bag):  # in order, as sums depend on it
                np.maximum(best[row], close[word], out=best[row])
                total[row] += close[word]
        n_words = np.array([[max(len(bag), SHORT)] for bag in bags])
        yield np.hstack([best, SHARE_WEIGHT * np.sqrt(total / n_words)])
        if len(seen) > REMEMBERED:
            seen, close = set(), {}
        else:
            seen.update(new)


@dataclass
class ToxicityModel:
    """A fitted model; without landmarks every score is 0."""

    landmarks: list[str]
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
        """(id, score) for each row, from its text alone; null and empty texts get the score of a
        text without any insult.  Repeated rows get equal scores."""
        landmarks, weights, intercept = self.landmarks, self.weights, self.intercept

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids: list[pa.Array] = []

            def texts() -> Iterator[list[str]]:
                for batch in batches:
                    for start in range(0, batch.num_rows, 256):
                        part = batch.slice(start, 256)
                        ids.append(part.column(0))
                        yield part.column(1).to_pylist()

            for rows in describe(texts(), landmarks):
                scores = 1 / (1 + np.exp(-(rows @ weights + intercept)))
                yield pa.RecordBatch.from_arrays([ids.pop(), pa.array(scores.astype(float))], [id_col, "score"])

        texts = docs.select(id_col, F.coalesce("text", F.lit("")).alias("text"))
        if not landmarks:
            return texts.select(id_col, F.lit(0.0).alias("score"))
        return texts.mapInArrow(scored, texts.select(id_col, F.lit(0.0).alias("score")).schema)


def fit(labelled: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Fits the model to ``labelled`` (text, toxic 0/1); rows with a null label or text are left out.

    With one class only, or no word that tells the classes apart, the model scores 0.
    """
    usable = labelled.where(F.length("text") <= TRAINING_CHARS).select("text", F.col("toxic").cast("int").alias("toxic"))
    per_class = [usable.where(F.col("toxic") == label).dropDuplicates(["text"]).orderBy(F.xxhash64("text"), "text").limit(texts_per_class)
                 for label in (0, 1)]
    rows = per_class[0].unionByName(per_class[1]).collect()
    landmarks = choose_landmarks([(r.text, r.toxic == 1) for r in rows])
    if len({r.toxic for r in rows}) < 2 or not landmarks:
        return ToxicityModel([], np.zeros(0), 0.0)
    values, vectors = np.linalg.eigh(np.sqrt((c := _closeness_matrix(landmarks)) * c.T))
    nystroem = vectors @ np.diag(np.maximum(values, 1e-3) ** -0.5) @ vectors.T
    features = np.concatenate(list(describe(([r.text for r in rows[i:i + 256]] for i in range(0, len(rows), 256)), landmarks)))
    toxic = np.array([r.toxic == 1 for r in rows])
    nystroem = np.kron(np.eye(2), nystroem)  # for the best words and for the shares
    weights, intercept = _machine(features @ nystroem, toxic)
    weights = nystroem @ weights
    slope, shift = _probability(features @ weights + intercept, toxic)
    return ToxicityModel(landmarks, weights * slope, intercept * slope + shift)


def _machine(features: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    x, y = np.column_stack([features, np.ones(len(features))]), np.where(toxic, 1.0, -1.0)
    ridge = np.diag([*np.full(features.shape[1], REGULARISATION), 1e-9]) * len(y)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        inside = y * (x @ w) < 1
        before, w = w, np.linalg.solve(x[inside].T @ x[inside] + ridge, x[inside].T @ y[inside])
        if np.allclose(before, w, atol=1e-6):
            break
    return w[:-1], w[-1]


def _probability(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the sigmoid that turns margins into probabilities, by Newton steps.

    Targets stay a little off 0 and 1, so that classes without overlap give a finite slope.
    """
    n, m = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (n + 1) / (n + 2), 1 / (m + 2))
    x, w = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - target))
        w = w - np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def _closeness_matrix(landmarks: list[str]) -> np.ndarray:
    return _closeness(_codes(landmarks), landmarks).astype(float)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted to the documents with a label, but for the quarter held out to judge it."""
    known = stored(labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic"), "toxicity-labels")
    # chosen by hash as in fit(), so that only the texts it takes are shuffled
    hashes = (docs.where(F.length("text") <= TRAINING_CHARS).select("doc_id", F.xxhash64("text").alias("hash")).join(known, "doc_id")
              .groupBy(F.col("toxic").cast("int").alias("toxic"), "hash").agg(F.min("doc_id").alias("doc_id")))
    first = [hashes.where(F.col("toxic") == label).orderBy("hash").limit(TEXTS_PER_CLASS) for label in (0, 1)]
    taken = stored(first[0].unionByName(first[1]).select("doc_id", "toxic"), "training-texts")
    key = F.xxhash64("doc_id")
    return fit(probably_in(docs.select("doc_id", "text"), key, key_bitmap(taken, key)).join(taken, "doc_id"))


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    scores = fit_on_labels(docs, read_table(spark, folder, "labels")).score(docs)
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
