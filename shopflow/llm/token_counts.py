"""Exact token counts of texts under a vocabulary, without merging the words that are tokens themselves."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import texts, tokens


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every whole text; null texts count as empty.

    ``model`` is the path of a ``sentencepiece`` BPE model that every worker can read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens.whole_tokens(model))  # at most the vocabulary

    def work(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        counter = tokens.PieceCounter(model, shared.value)
        for part in parts:
            yield {"doc_id": part["doc_id"], "n_bytes": [len((t or "").encode()) for t in part["text"]],
                   "n_tokens": [counter.count(t) for t in part["text"]]}

    return texts.over_batches(docs.select(F.col("doc_id").cast("long"), "text"), work,
                              "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is longer than a context of ``limit`` tokens."""
    counts = count_tokens(texts.documents(spark, tables_dir), f"{tokens.folder()}/piece_bpe_32k.model")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
