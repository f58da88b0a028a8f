"""Importance resampling: documents drawn by how much their word runs resemble those of a target.

Features are runs of words, hashed into buckets by CRC-32.  A document's words are joined by single
spaces and scanned once; the running CRC is noted where each word begins and ends.  For a text ``AB``,
``crc(AB) = shift(crc(A), len(B)) ^ crc(B)``, where ``shift`` is linear over GF(2).  So the CRC of any run
follows from two of the noted ones, whatever its length, without reading the run again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import session
from shopflow.llm import texts
from shopflow.sources import tables

#: ASCII capitals become small letters; every other ASCII character that is no letter or digit becomes a space.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


@cache
def _shift_table(power: int) -> np.ndarray:
    """What appending ``2**power`` zero bytes does to a CRC, for each value of each of its four bytes."""
    if power:
        half = _shift_table(power - 1)
        ones = [_apply(half, half[b >> 3, 1 << (b & 7)][None])[0] for b in range(32)]
    else:
        # the CRC of one byte, without the inversions before and after it
        byte = [crc32(bytes([v ^ 255])) ^ 0xFF000000 for v in range(256)]
        ones = [byte[1 << b] if b < 8 else 1 << (b - 8) for b in range(32)]
    table = np.zeros((4, 256), np.uint32)
    for b in range(32):
        values = np.arange(256)
        table[b >> 3, (values >> (b & 7) & 1) == 1] ^= np.uint32(ones[b])
    return table


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0, crcs & 255] ^ table[1, crcs >> 8 & 255] ^ table[2, crcs >> 16 & 255] ^ table[3, crcs >> 24]


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The part of each CRC that is left in the CRC of a text ``lengths`` bytes longer."""
    crcs = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        longer = (lengths >> power & 1).astype(bool)
        crcs[longer] = _apply(_shift_table(power), crcs[longer])
    return crcs


def run_crcs(text: str | None, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and the CRC-32 of every run of 1 to ``longest`` words joined by single spaces."""
    words = (text or "").encode().translate(_FOLD).split()
    begins, ends, crc = [], [], 0
    for word in words:
        begins.append(crc)
        crc = crc32(word, crc)
        ends.append(crc)
        crc = crc32(b" ", crc)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    end_at = np.cumsum(sizes + 1) - 1
    begin_at = end_at - sizes
    before, after = np.array(begins, np.uint32), np.array(ends, np.uint32)
    runs = []
    for n in range(1, min(longest, len(words)) + 1):
        first, last = slice(0, len(words) - n + 1), slice(n - 1, None)
        runs.append(after[last] ^ shifted(before[first], end_at[last] - begin_at[first]))
    return len(words), np.concatenate(runs) if runs else np.zeros(0, np.uint32)


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks add up their own texts first."""

    def work(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        counts = np.zeros(buckets, np.int64)
        for part in parts:
            for text in part["text"]:
                counts += np.bincount(run_crcs(text, longest)[1] % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield {"bucket": used, "n": counts[used]}

    counts = np.zeros(buckets, np.int64)
    for bucket, n in (texts.over_batches(docs.select("text"), work, "bucket int, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):  # at most one row per bucket
        counts[bucket] = n
    return counts


def gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the log of how much more frequent it is in the target, with one feature added."""
    size, s_all, t_all = len(docs), int(docs.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size))))
                     for s, t in zip(docs.tolist(), target.tolist())], np.int64)


def weights(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every text; weight is the sum of its features' gains."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def work(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        gain = shared.value
        for part in parts:
            found = [run_crcs(t, longest) for t in part["text"]]
            yield {"doc_id": part["doc_id"], "n_words": [n for n, _ in found], "n_features": [len(c) for _, c in found],
                   "weight": [int(gain[c % len(gain)].sum()) for _, c in found]}

    return texts.over_batches(docs.select(F.col("doc_id").cast("long"), "text"), work,
                              "doc_id long, n_words long, n_features long, weight long")


def ranked(rows: DataFrame, *order) -> DataFrame:
    """The rows with ``rank``, 1 for the first by ``order``: sorted by ranges, and counted on from range to range."""
    at = F.monotonically_increasing_id()  # the partition's number above the row's place in it
    placed = texts.stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at), "ranks")
    begins, begin = [], 1
    for part, n in sorted(placed.groupBy(F.shiftright("_at", 33)).count().collect()):  # one row per partition
        begins.append((part, begin - (part << 33)))
        begin += n
    offsets = rows.sparkSession.createDataFrame(begins, "_part long, _begin long")
    return (placed.join(F.broadcast(offsets), F.shiftright("_at", 33) == F.col("_part"))
            .select(*rows.columns, (F.col("_at") + F.col("_begin")).alias("rank")))


def resample(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000, least_words: int = 20,
             percent: int = 10, seed: int = 0) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every document; those drawn have a rank.

    ``score`` is the weight plus Gumbel noise that depends only on ``seed`` and the id, so the highest scores
    are a sample without replacement in proportion to the weights.  ``percent`` of the documents with
    ``least_words`` words are drawn, rounded down; ties go to the smaller id, and rows that repeat an id
    follow each other.  A null text has no words; a document without an id has no score and is drawn last.
    """
    session.shared_dir(docs.sparkSession)
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = texts.stored(weights(docs, gain, longest).withColumn("score", F.col("weight") + noise), "weights")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    inside = ranked(scored.where(enough), F.desc_nulls_last("score"), "doc_id", "weight", "n_words")
    return (inside.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's; all documents are listed."""
    docs, target = (tables.read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target, longest=1, seed=2024).select("doc_id", "n_features", "weight", "score", "rank")
