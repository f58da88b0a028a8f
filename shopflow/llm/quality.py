"""Quality rules whose limits come from the texts themselves, per language and source.

Every measure of a text is summed up in one quantile sketch per language and source.  Sketches merge,
so a language's and the whole corpus's come from those of its sources, without a second look at the
texts.  A text is dropped if a measure lies far outside the middle half of its own group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import session
from shopflow.llm import texts

_SYMBOLS = b"#*$%&|<>"
_MARKS = b"!\"'()+-/:;=?@[\\]^_`{}~" + _SYMBOLS
_CAPITALS = bytes(range(65, 91))
_INSIDE_CHARACTER = bytes(range(128, 192))  # UTF-8 bytes after a character's first

#: Measures, and the least spread that each is given: below it, differences mean nothing.
SPREADS = {"symbols": 0.01, "marks": 0.02, "capitals": 0.03, "word_length": 0.6, "dup_lines": 0.05, "repeats": 0.03}


def measure(text: str | None, window: int = 5) -> tuple[int, ...]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_marks, n_capitals, n_lines`` of a whole text."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0,) * 8
    together = b"".join(words)
    size = len(together)

    def count(bytes_: bytes) -> int:
        return size - len(together.translate(None, bytes_))

    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), size - count(_INSIDE_CHARACTER), count(_SYMBOLS), len(lines) - len(set(lines)),
            _repeated(words, window), count(_MARKS), count(_CAPITALS), len(lines))


def _repeated(words: list[bytes], window: int) -> int:
    """Words inside windows that occur twice or more in the text."""
    if len(words) <= window:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    windows = [joined[a:b - 1] for a, b in zip([0, *ends], ends[window - 1:])]
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    edge = np.zeros(len(words) + 1, np.int64)
    twice = np.array([i for i, w in enumerate(windows) if counts[w] > 1])
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + window, -1)
    return int((np.cumsum(edge) > 0).sum())


def measures(docs: DataFrame) -> DataFrame:
    """The counts of ``measure`` for every document, with its ``lang`` and ``source``; a null text has no words."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_lines")

    def work(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in parts:
            rows = np.array([measure(t) for t in part.pop("text")], np.int64).reshape(-1, len(names))
            yield part | dict(zip(names, rows.T))

    return texts.over_batches(
        docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text"),
        work, "doc_id long, lang string, source string, " + ", ".join(f"{n} long" for n in names))


def _shares() -> dict[str, Column]:
    chars, words, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("word_chars", "n_words", "n_lines"))
    return {"symbols": F.col("n_symbols") / chars, "marks": F.col("n_marks") / chars,
            "capitals": F.col("n_capitals") / chars, "word_length": F.col("word_chars") / words,
            "dup_lines": F.col("n_dup_lines") / lines, "repeats": F.col("n_repeat_words") / words}


def limits(measured: DataFrame, reach: float = 6.0, prior: int = 20) -> DataFrame:
    """``lang, source, below_*, above_*``: what each group accepts of each measure.

    A limit lies ``reach`` times the distance from the median to the quartile beyond the median.  A
    group's quantiles are drawn towards its language's as if ``prior`` texts of the language were added to
    its own, and a language's towards the corpus's, so the limits change smoothly as a group grows.
    Limits are rounded to hundredths, so a sketch's small errors do not move them.
    """
    shares = _shares()
    groups = (measured.filter("n_words > 0").select("lang", "source", *[c.alias(n) for n, c in shares.items()])
              .groupBy("lang", "source").agg(F.count("*").alias("n"), *[
                  F.kll_sketch_agg_double(n, F.lit(1000)).alias(n) for n in shares])).checkpoint()
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(n, F.lit(1000)).alias(n) for n in shares]]

    def named(level: DataFrame, prefix: str, *keys: str) -> DataFrame:
        return level.select(*keys, *[F.col(c).alias(f"{prefix}_{c}") for c in ("n", *shares)])

    by_lang = named(groups.groupBy("lang").agg(*merged), "lang", F.col("lang").alias("its_lang"))
    rows = (groups.join(by_lang, F.col("lang").eqNullSafe(F.col("its_lang")))
            .crossJoin(F.broadcast(named(groups.agg(*merged), "all"))))  # one row

    def quantile(name: str, q: float) -> Column:
        own, lang, all_ = (F.kll_sketch_get_quantile_double(f"{level}{name}", F.lit(q)) for level in ("", "lang_", "all_"))
        lang = (F.col("lang_n") * lang + prior * all_) / (F.col("lang_n") + prior)
        return (F.col("n") * own + prior * lang) / (F.col("n") + prior)

    found = []
    for name, spread in SPREADS.items():
        low, middle, high = (quantile(name, q) for q in (0.25, 0.5, 0.75))
        found += [F.round(middle - reach * F.greatest(middle - low, F.lit(spread)), 2).alias(f"below_{name}"),
                  F.round(middle + reach * F.greatest(high - middle, F.lit(spread)), 2).alias(f"above_{name}")]
    return rows.select("lang", "source", *found)


def judge(measured: DataFrame, accepted: DataFrame) -> DataFrame:
    """``measured`` with ``within``: whether every measure lies within its group's limits."""
    keys = accepted.withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    inside = F.lit(True)
    for name, share in _shares().items():
        inside = inside & share.between(F.col(f"below_{name}"), F.col(f"above_{name}"))
    return (measured.join(keys, F.col("lang").eqNullSafe(F.col("group_lang"))
                          & F.col("source").eqNullSafe(F.col("group_source")), "left")
            .select(*measured.columns, F.coalesce(inside, F.lit(False)).alias("within")))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measures, the verdict of two fixed rules, and that of its group's own limits."""
    session.shared_dir(spark)
    measured = measures(texts.documents(spark, tables_dir)).checkpoint()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judge(measured, limits(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("within")).alias("kept"))
