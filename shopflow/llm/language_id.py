"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector over hashed 1- to 3-byte grams of its lower-cased letters.
Each language has a few centroids, found by spherical k-means on a bounded sample of labelled
texts, so that one language may have several styles.  A text takes the language of the centroid
with the highest cosine; it is rejected when that cosine lies far below what the centroid's own
training texts reach.  Short texts have few grams and thus low cosines in any language: they are held
against pieces of the training texts that are as short.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm import texts

UNKNOWN = "und"
DIMENSIONS = 4096
#: Characters of the pieces that set the limits of short texts; from ``LONG`` on, whole texts set them.
PIECES = (4, 8, 16, 32, 64, 128)
LONG = 200
_BLOCK = 1 << 20
#: ASCII bytes other than letters count as spaces.
_LETTERS_ONLY = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed gram of 1 to 3 bytes occurs in the whole text, words joined by one space."""
    data = np.frombuffer(b" " + b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split()) + b" ", np.uint8)
    counts = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(data), _BLOCK):
        a = data[at:at + _BLOCK + 2].astype(np.uint32)
        n = min(_BLOCK, len(data) - at)
        pairs = a[:-1] * np.uint32(257) + a[1:]
        triples = pairs[:-1] * np.uint32(257) + a[2:]
        for grams, salt in ((a, 11), (pairs, 12), (triples, 13)):
            slots = (grams[:n] * np.uint32(2654435761) + np.uint32(salt * 40503)) >> np.uint32(20)
            counts += np.bincount(slots, minlength=DIMENSIONS)
    return counts


@dataclass
class LanguageModel:
    """Centroids with their languages, the gram weights, and the lowest cosine each centroid accepts.

    ``short_accepts`` has the lowest cosine that each centroid's language accepts at each length of ``PIECES``.
    """

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    accepts: np.ndarray
    short_accepts: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether the text is too far from every language."""
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        cosines = self.centroids @ self.vectors(gram_counts(text))
        best = int(np.argmax(cosines))
        score = float(min(1.0, max(0.0, cosines[best])))
        return self.languages[best], score, bool(score < self.least(best, len(text)))

    def least(self, centroid: int, length: int) -> float:
        """The lowest cosine that a centroid accepts of a text with so many characters."""
        limit = float(self.accepts[centroid])
        if length >= LONG:
            return limit
        return float(np.interp(np.log(length), np.log([*PIECES, LONG]), np.minimum([*self.short_accepts[centroid], limit], limit)))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def _clusters(vectors: np.ndarray, k: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means, started from vectors far from each other; the centroids and each row's own."""
    start = [0]
    while len(start) < min(k, len(vectors)):
        start.append(int(np.argmin((vectors @ vectors[start].T).max(axis=1))))
    centroids = vectors[start]
    for _ in range(steps):
        own = np.argmax(vectors @ centroids.T, axis=1)
        centroids = _unit(np.stack([vectors[own == i].sum(axis=0) if (own == i).any() else c
                                    for i, c in enumerate(centroids)]))
    return centroids, np.argmax(vectors @ centroids.T, axis=1)


def _short_limits(model: LanguageModel, centroids: np.ndarray, pieces: list[str], margin: float) -> np.ndarray:
    """``margin`` of the lowest cosine that pieces of a language reach, for each length; 0 where no text is that long."""
    limits = []
    for length in PIECES:
        cut = [p[:length] for p in pieces if len(p) >= length and any(map(str.isalpha, p[:length]))]
        cosines = [float((centroids @ model.vectors(gram_counts(p))).max()) for p in cut]
        limits.append(margin * np.quantile(cosines, 0.05) if cosines else 0.0)
    return np.array(limits)


def fit(labelled: DataFrame, per_language: int = 400, clusters: int = 4, margin: float = 0.5) -> LanguageModel:
    """Learn from ``doc_id, text, lang``, using at most ``per_language`` texts of each language.

    The sample is the texts with the smallest hashed ids, so it does not depend on the partitioning.
    ``margin`` is the share of the lowest training cosine that a centroid still accepts.  Rows with a
    null text or language teach nothing; without any labelled text every prediction is ``und``.
    """
    usable = labelled.filter("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("n", F.row_number().over(order))
              .filter(F.col("n") <= per_language).select("doc_id"))

    def count(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in parts:
            yield {"lang": part["lang"], "grams": [gram_counts(t).tobytes() for t in part["text"]],
                   "piece": [t[len(t) // 3:][:PIECES[-1]] for t in part["text"]]}

    sample = usable.join(chosen, "doc_id", "left_semi").select("text", "lang")
    rows = sorted(tuple(r) for r in texts.over_batches(sample, count, "lang string, grams binary, piece string").collect())
    if not rows:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), np.zeros(0), np.zeros((0, len(PIECES))))
    langs = np.array([r[0] for r in rows])
    counts = np.stack([np.frombuffer(r[1], np.float32) for r in rows])
    idf = (np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 0.1).astype(np.float32)
    model = LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), idf, np.zeros(0), np.zeros((0, len(PIECES))))
    vectors = model.vectors(counts)
    centroids, accepts, short = [], [], []
    for lang in sorted(set(langs)):
        mine = vectors[langs == lang]
        found, own = _clusters(mine, clusters)
        limits = _short_limits(model, found, [r[2] for r in rows if r[0] == lang], margin)
        for i, centroid in enumerate(found):
            members = mine[own == i] @ centroid
            model.languages.append(str(lang))
            centroids.append(centroid)
            short.append(limits)
            accepts.append(margin * (np.quantile(members, 0.05) if len(members) else 1.0))
    model.centroids, model.accepts = np.stack(centroids).astype(np.float32), np.array(accepts)
    model.short_accepts = np.stack(short)
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every whole text.

    A null text, an empty one and one without a letter give ``und``, score 0, and are rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in parts:
            found = [shared.value.predict(t) for t in part["text"]]
            yield {"doc_id": part["doc_id"], "lang_pred": [x[0] for x in found],
                   "score": [x[1] for x in found], "rejected": [x[2] for x in found]}

    return texts.over_batches(docs.select(F.col("doc_id").cast("long"), "text"), predict,
                              "doc_id long, lang_pred string, score double, rejected boolean")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled two thirds that are not held out."""
    docs = texts.documents(spark, tables_dir)
    held_out = texts.fold(F.col("doc_id"), 3) == 1
    model = fit(docs.filter(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
