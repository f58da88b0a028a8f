"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything the one before it kept.  All but
the last return documents with the columns they came with.  Rows without a ``doc_id`` are never
matched to others: they pass the stages that compare documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import session
from shopflow.llm import decontaminate, language_id, packing, secrets, simhash, texts, tokens
from shopflow.sources import tables


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are null, have no letter, or are too far from every language of the labelled texts."""
    model = spark.sparkContext.broadcast(language_id.fit(docs))
    rejected = texts.per_text(spark, lambda text: model.value.predict(text)[2], "boolean")
    return docs.filter(~rejected("text"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; rows that repeat an id go together."""
    copies = simhash.near_duplicates(docs, words=4, distance=4).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words, or all words, of a benchmark item."""
    benchmark = tables.read_table(spark, tables_dir, "benchmark")
    hit = decontaminate.contamination(docs, benchmark).filter("n_hit > 0").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret, encoded ones included, by a mark; ``n_chars`` follows the text."""
    redacted = docs.withColumn("text", texts.per_text(spark, secrets.redact, "string")("text"))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024, one row per piece of a document."""
    return packing.pack(docs, f"{tokens.folder()}/byte_bpe_50k.json")


STAGES = [
    ("language", in_known_language),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; what each returns is written to the shared folder and read again."""
    folder = session.run_dir(spark, "corpus")
    docs = texts.documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
