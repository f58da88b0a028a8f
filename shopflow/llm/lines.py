"""Removal of repeated lines and passages across a corpus: the earliest occurrence stays, with all offsets kept.

Whole lines are compared whatever their length.  The sentences inside a line are compared too, also with
lines that consist of one sentence, so a passage that was pasted into a longer line is met.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import session
from shopflow.llm import texts

#: Where a new sentence begins; letter case plays no part, as lines are compared without it.
_NEXT_SENTENCE = re.compile(r"(?<=[.!?;:…])[\"'»”’)\]]*\s+|(?<=[。！？；])[」』”’）]*\s*")

Unit = tuple[int, int, int, int, int]  # start, end, whether it is a whole line, and the document and start of its source


def units(text: str) -> Iterator[tuple[int, int, int, str]]:
    """``start, end, is_line, words`` of every line that is not blank, and of its sentences if it has several.

    A line's end includes the line break, a sentence's the space behind it.
    """
    at = 0
    for line in text.split("\n"):
        end = at + len(line)
        if words := line.lower().split():
            yield at, min(end + 1, len(text)), 1, " ".join(words)
            cuts = [0, *(m.end() for m in _NEXT_SENTENCE.finditer(line) if m.end() < len(line)), len(line)]
            if len(cuts) > 2:
                for a, b in zip(cuts, cuts[1:]):
                    if words := line[a:b].lower().split():
                        yield at + a, at + b, 0, " ".join(words)
        at = end + 1


def unit_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end, is_line, digest``: the lines and sentences of every whole text.

    They are compared in lower case with single spaces.  Offsets count code points of the original text.
    """

    def work(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in parts:
            rows: dict[str, list] = {"doc_id": [], "start": [], "end": [], "is_line": [], "digest": []}
            for doc, text in zip(part["doc_id"], part["text"]):
                for start, end, is_line, words in units(text or ""):
                    digest = hashlib.blake2b(words.encode(), digest_size=16).digest()
                    for column, value in zip(rows.values(), (doc, start, end, is_line, digest)):
                        column.append(value)
            yield rows

    return texts.over_batches(docs.select(F.col("doc_id").cast("long"), "text"), work,
                              "doc_id long, start int, end int, is_line int, digest binary")


def repeated_units(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end, is_line, first_doc, first_start``: every line and sentence that stands earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same document and a smaller offset.  The first
    occurrence is a minimum, so even a line that a third of all texts share is summed up before it is
    shuffled.
    """
    session.shared_dir(docs.sparkSession)
    found = texts.stored(unit_digests(docs), "lines")
    first = (found.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select("digest", "first"))
    return (found.join(first, "digest").filter(F.struct("doc_id", "start") > F.col("first"))
            .select("doc_id", "start", "end", "is_line", F.col("first.doc_id").alias("first_doc"),
                    F.col("first.start").alias("first_start")))


def removable(text: str, repeated: list[Unit], min_bytes: int) -> list[Unit]:
    """The repeated lines, and the repeated sentences elsewhere that form stretches of ``min_bytes`` or more."""
    found: list[Unit] = []
    stretch: list[Unit] = []

    def close() -> None:
        if stretch and len(text[stretch[0][0]:stretch[-1][1]].encode()) >= min_bytes:
            found.extend(stretch)
        stretch.clear()

    reach = 0
    for unit in sorted(repeated, key=lambda u: (u[0], -u[1])):
        if unit[2]:
            close()
            found.append(unit)
            reach = unit[1]
        elif unit[0] >= reach:
            if stretch and stretch[-1][1] != unit[0]:
                close()
            stretch.append(unit)
    close()
    return found


def long_runs(text: str, repeated: list[Unit], min_run_bytes: int) -> list[Unit]:
    """Those of the units that stand in runs of ``min_run_bytes`` or more, with nothing but white space in between."""
    runs: list[list[Unit]] = []
    for unit in repeated:
        if runs and not text[runs[-1][-1][1]:unit[0]].strip():
            runs[-1].append(unit)
        else:
            runs.append([unit])
    return [unit for run in runs if len(text[run[0][0]:run[-1][1]].encode()) >= min_run_bytes for unit in run]


def without_repeats(docs: DataFrame, min_bytes: int = 40, min_run_bytes: int = 0) -> DataFrame:
    """``doc_id, text, removed, n_short``: each text without what is repeated, and its original offsets and sources.

    Every repeated line goes.  Repeated sentences inside other lines go in stretches of ``min_bytes`` or
    more: a shorter one, such as an abbreviation with its full stop, belongs to the sentence around it.
    With ``min_run_bytes``, only runs of that length or more go, made of such lines and sentences.  Shorter
    ones, such as a heading or a greeting, stay; ``n_short`` counts their lines and sentences.
    A null text stays null; an empty one stays empty.
    """
    names = ("start", "end", "is_line", "first_doc", "first_start")
    spans = (repeated_units(docs).groupBy("doc_id")
             .agg(F.collect_list(F.struct(*names)).alias("u"))  # at most the lines and sentences of one text
             .select("doc_id", *[F.col(f"u.{n}").alias(n) for n in names]))

    def cut(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in parts:
            rows: dict[str, list] = {"doc_id": part["doc_id"], "text": [], "n_short": [], **{n: [] for n in names}}
            for text, *columns in zip(part["text"], *(part[n] for n in names)):
                met = removable(text, list(zip(*columns)), min_bytes) if columns[0] else []
                gone = long_runs(text, met, min_run_bytes)
                if gone:
                    text = "".join(text[a:b] for a, b in zip([0, *(u[1] for u in gone)], [*(u[0] for u in gone), len(text)]))
                rows["text"].append(text)
                rows["n_short"].append(len(met) - len(gone))
                for i, name in enumerate(names):
                    rows[name].append([u[i] for u in gone])
            yield rows

    rows = texts.over_batches(
        docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left"), cut,
        "doc_id long, text string, n_short long, start array<int>, end array<int>, is_line array<int>, first_doc array<bigint>, first_start array<int>")
    return rows.select("doc_id", "text", F.arrays_zip(*names).alias("removed"), "n_short")


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 100 bytes or more that stand earlier in the corpus, with what was removed from where.

    ``n_short_repeats`` counts the repeated lines and sentences that are too short to go.
    """
    kept = without_repeats(texts.documents(spark, tables_dir), min_run_bytes=100)
    chars = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    lines = F.size(F.filter("removed", lambda r: r["is_line"] == 1)).cast("long")
    sources = F.transform("removed", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"),
                                                        r["first_doc"].alias("first_doc"), r["first_start"].alias("first_start")))
    return kept.select("doc_id", lines.alias("n_removed_lines"), chars.alias("n_removed_chars"),
                       sources.alias("removed"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
                       F.col("n_short").alias("n_short_repeats"))
