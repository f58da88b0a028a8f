"""Packing of token streams into fixed windows: concatenate and cut.

The first pass encodes every document, with an end token behind it, and notes its place within its
partition.  A prefix sum over the partitions' totals turns that into a place in one endless stream,
without moving any text.  The second pass cuts at the multiples of the window; a document that crosses
a boundary gives one record on each side.  Only the last window is not full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow import session
from shopflow.llm import texts, tokens

END = 0


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, part, place, ids``: 16-bit ids with the end token, and the tokens before them in the partition."""

    def work(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        encoder = tokens.byte_level_encoder(vocabulary)
        partition, at = TaskContext.get().partitionId(), 0
        for part in parts:
            ids = [encoder.encode(t) + END.to_bytes(2, "little") for t in part["text"]]
            ends = np.cumsum([0] + [len(x) // 2 for x in ids]) + at
            yield {"doc_id": part["doc_id"], "part": [partition] * len(ids), "place": ends[:-1], "ids": ids}
            at = int(ends[-1])

    return texts.over_batches(docs.select(F.col("doc_id").cast("long"), "text"), work,
                              "doc_id long, part int, place long, ids binary")


def pack(docs: DataFrame, vocabulary: str, window: int = 1024) -> DataFrame:
    """Pieces of documents in sequences of ``window`` tokens, one row per piece.

    Columns: ``doc_id, start, length, ids`` (16-bit, little-endian), ``doc_tokens, sequence_id, offset``.
    Every token, the end token of each document included, lies in exactly one piece.  A null or empty
    text is only its end token.  The encoded documents are checkpointed, so partitions keep their rows.
    """
    session.shared_dir(docs.sparkSession)
    encoded = encode(docs, vocabulary).checkpoint()
    # one row per partition, whatever their size
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (encoded.groupBy("part").agg(F.sum(F.octet_length("ids") / 2).cast("long").alias("total"))
              .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("begin")))
    placed = encoded.join(F.broadcast(begins), "part").select("doc_id", (F.col("begin") + F.col("place")).alias("at"), "ids")

    def cut(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
        for part in parts:
            rows = []
            for doc, at, ids in zip(part["doc_id"], part["at"], part["ids"]):
                total, start = len(ids) // 2, 0
                while start < total:
                    sequence, offset = divmod(at + start, window)
                    length = min(window - offset, total - start)
                    rows.append((doc, start, length, ids[2 * start:2 * (start + length)], total, sequence, offset))
                    start += length
            yield dict(zip(names, map(list, zip(*rows)))) if rows else {n: [] for n in names}

    return texts.over_batches(placed, cut, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                           "sequence_id long, offset long")


def checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32``, over the ids as little-endian 32-bit numbers, in place of the ids."""

    def work(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in parts:
            ids = part.pop("ids")
            yield part | {"ids_crc32": [zlib.crc32(np.frombuffer(x, "<u2").astype("<u4").tobytes()) for x in ids]}

    return texts.over_batches(pieces, work, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                            "sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as byte-level BPE tokens in sequences of 1024, one row per piece."""
    return checksums(pack(texts.documents(spark, tables_dir), f"{tokens.folder()}/byte_bpe_50k.json"))
