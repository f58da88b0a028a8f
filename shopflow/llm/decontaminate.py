"""Benchmark passages in training texts, found through a positional inverted index.

Each window of a benchmark item is known by its rarest terms, judged by how often the training
texts use them.  The index holds postings (term, document, place) for those terms only.  Shifting a
posting by the term's place in the item gives the place where the item would begin; where the
shifted lists of a window's terms meet, the window may occur.  Those few candidates are then
compared word by word.  Terms that meet within a few words of each other give proximity matches, if
most of the window's other words stand there too.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import session
from shopflow.llm import texts
from shopflow.sources import tables

#: Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
_WORD_BYTES = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90 else 32
                    for c in range(256))


#: The share of a window's words that a near match has to hold.
_NEAR_SHARE = 0.8


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


@dataclass
class Phrases:
    """A block of benchmark items: their words and, for each window, the places of its rarest terms."""

    width: int
    items: dict[str, list[bytes]]
    windows: dict[str, list[tuple[int, ...]]] = field(default_factory=dict)

    def span(self, item: str) -> int:
        return min(self.width, len(self.items[item]))

    def choose_terms(self, frequency: dict[bytes, int], terms: int) -> None:
        for item, words in self.items.items():
            span = self.span(item)
            self.windows[item] = [
                tuple(sorted(sorted(range(s, s + span), key=lambda i: (frequency.get(words[i], 0), words[i], i))[:terms]))
                for s in range(len(words) - span + 1)]

    def places(self) -> dict[bytes, list[tuple[str, int]]]:
        """Where the chosen terms stand in the items."""
        found: dict[bytes, set[tuple[str, int]]] = defaultdict(set)
        for item, windows in self.windows.items():
            for window in windows:
                for place in window:
                    found[self.items[item][place]].add((item, place))
        return {term: sorted(where) for term, where in found.items()}


def _blocks(benchmark: DataFrame, width: int, block_bytes: int) -> Iterator[Phrases]:
    """The benchmark in blocks of about ``block_bytes``, each small enough for every task to hold."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // block_bytes + 1
    for block in range(count):
        mine = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        # an id may stand for several texts: the n-th text of an id has the key "n id", or "n" without an id
        seen: Counter = Counter()
        found = {}
        for item, text in sorted(map(tuple, mine), key=lambda r: (r[0] or "", r[0] is None, r[1])):
            if words := words_of(text):
                found[f"{seen[item]}" if item is None else f"{seen[item]} {item}"] = words
                seen[item] += 1
        yield Phrases(width, found)


def _frequency(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often the training texts use each benchmark word."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        known, counts = shared.value, Counter()
        for part in parts:
            for text in part["text"]:
                counts.update(filter(known.__contains__, words_of(text)))
        yield {"term": list(counts), "n": list(counts.values())}

    counted = texts.over_batches(docs.select("text"), count, "term binary, n long")
    return {bytes(term): n for term, n in counted.groupBy("term").agg(F.sum("n")).collect()}


def build_index(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id, n_words, terms, places``: each document's postings for ``terms``, as two parallel arrays.

    ``terms`` holds positions in the given list.
    """
    shared = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def post(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        number = shared.value
        for part in parts:
            rows: dict[str, list] = {"doc_id": part["doc_id"], "n_words": [], "terms": [], "places": []}
            for text in part["text"]:
                words = words_of(text)
                places = [i for i, word in enumerate(words) if word in number]
                rows["n_words"].append(len(words))
                rows["terms"].append([number[words[i]] for i in places])
                rows["places"].append(places)
            yield rows

    return texts.over_batches(docs.select(F.col("doc_id").cast("long"), "text"), post,
                              "doc_id long, n_words long, terms array<int>, places array<int>")


def _meeting(windows: list[tuple[int, ...]], starts: dict[int, set[int]], slack: int) -> bool:
    """Whether all terms of some window agree on where the item begins, give or take ``slack`` words."""
    for window in windows:
        lists = [starts.get(place) for place in window]
        if all(lists):
            first = min(lists, key=len)
            if any(all(any(s + d in other for d in range(-slack, slack + 1)) for other in lists) for s in first):
                return True
    return False


def _compare(words: list[bytes], phrases: Phrases, item: str, starts: dict[int, set[int]],
             slack: int) -> Iterator[tuple[str, int, int]]:
    """Exact and near matches of one item's windows in a text: kind, first word and end."""
    sought, span = phrases.items[item], phrases.span(item)
    for at, window in enumerate(phrases.windows[item]):
        lists = [starts.get(place) for place in window]
        if not all(lists):
            continue
        for start in min(lists, key=len):
            begin = start + at
            if begin >= 0 and words[begin:begin + span] == sought[at:at + span]:
                yield "exact", begin, begin + span
            elif slack and all(any(start + d in other for d in range(-slack, slack + 1)) for other in lists):
                low, high = max(0, begin - slack), min(len(words), begin + span + slack)
                there = set(words[low:high])
                if sum(word in there for word in sought[at:at + span]) >= _NEAR_SHARE * span:
                    yield "near", low, high


def find(docs: DataFrame, benchmark: DataFrame, width: int = 10, terms: int = 2, slack: int = 0,
         block_bytes: int = 8 << 20) -> tuple[DataFrame, DataFrame]:
    """``(lengths, matches)`` of the windows of ``benchmark`` (``item_id, text``) in ``docs``.

    ``lengths`` has ``doc_id, n_words`` for every document.  ``matches`` has one row per document and
    item: ``doc_id, item_id, kinds, begins, ends`` (arrays, in words, end exclusive).  A window is
    ``width`` consecutive words, or the whole item if it is shorter.  ``slack`` above 0 also returns
    ``near`` matches, whose rarest terms stand that close to their places, with four fifths of the
    window's words around them.  Null texts have no words;
    items without words match nothing.
    """
    spark = docs.sparkSession
    session.shared_dir(spark)
    lengths, found = None, []
    for phrases in _blocks(benchmark, width, block_bytes):
        phrases.choose_terms(_frequency(docs, frozenset(w for ws in phrases.items.values() for w in ws)), terms)
        where = phrases.places()
        index = build_index(docs, list(where)).checkpoint()
        lengths = lengths or index.select("doc_id", "n_words")
        found.append(_matches(docs, index, phrases, list(where.values()), slack))
    return lengths, reduce(DataFrame.union, found)


def _matches(docs: DataFrame, index: DataFrame, phrases: Phrases, where: list[list[tuple[str, int]]],
             slack: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((phrases, where))

    def shifted(terms: list[int], places: list[int]) -> dict[str, dict[int, set[int]]]:
        starts: dict[str, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for term, place in zip(terms, places):
            for item, inside in shared.value[1][term]:
                starts[item][inside].add(place - inside)
        return starts

    def intersect(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        windows = shared.value[0].windows
        for part in parts:
            rows = [(d, t, p) for d, t, p in zip(part["doc_id"], part["terms"], part["places"])
                    if any(_meeting(windows[item], starts, slack) for item, starts in shifted(t, p).items())]
            yield {"doc_id": [r[0] for r in rows], "terms": [r[1] for r in rows], "places": [r[2] for r in rows]}

    def verify(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in parts:
            rows: dict[str, list] = {k: [] for k in ("doc_id", "item_id", "kinds", "begins", "ends")}
            for doc, text, terms, places in zip(part["doc_id"], part["text"], part["terms"], part["places"]):
                words = words_of(text)
                for item, starts in shifted(terms, places).items():
                    if spans := sorted(set(_compare(words, shared.value[0], item, starts, slack)), key=lambda x: x[1:]):
                        for column, value in zip(rows, (doc, item.partition(" ")[2] if " " in item else None, *map(list, zip(*spans)))):
                            rows[column].append(value)
            yield rows

    candidates = texts.over_batches(index.select("doc_id", "terms", "places").filter(F.size("terms") > 0), intersect,
                                    "doc_id long, terms array<int>, places array<int>").checkpoint()
    return texts.over_batches(
        docs.select(F.col("doc_id").cast("long"), "text").join(candidates, "doc_id"), verify,
        "doc_id long, item_id string, kinds array<string>, begins array<int>, ends array<int>")


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items, n_near_items`` for every document.

    ``n_hit`` counts the words inside exact matches, ``items`` has the ids of the items that occur exactly;
    one without an id only counts in ``n_items``.  ``n_near_items`` counts the items of which only near
    matches occur, with words moved by up to ``slack`` places.
    """
    lengths, matches = find(docs, benchmark, width, slack=slack)
    exact = F.filter(F.arrays_zip("kinds", "begins", "ends"), lambda m: m["kinds"] == "exact")
    matches = matches.select("doc_id", "item_id", exact.alias("exact"), (F.size(exact) > 0).alias("occurs"))
    hit = (matches.groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("occurs"), F.col("item_id"))))).alias("items"),
        F.count_if(F.col("occurs") & F.col("item_id").isNull()).alias("unnamed"), F.count_if(~F.col("occurs")).alias("n_near_items"),
        F.array_sort(F.array_distinct(F.transform(F.flatten(F.collect_list("exact")), lambda m: F.struct(
            m["begins"].alias("begins"), m["ends"].alias("ends"))))).alias("spans")))
    # spans are sorted by their beginning: each adds what lies beyond the furthest end so far
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    n_hit = F.aggregate("spans", start, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["ends"] - F.greatest(s["begins"], a["reach"]))).alias("n"),
        F.greatest(a["reach"], s["ends"]).alias("reach")), lambda a: a["n"])
    return (lengths.join(hit.select("doc_id", "items", "unnamed", "n_near_items", n_hit.cast("long").alias("n_hit")), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("items") + F.col("unnamed"), F.lit(0)).alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("n_near_items", F.lit(0)).alias("n_near_items")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat ten consecutive words of a benchmark item, and which items.

    ``n_near_items`` counts further items that stand there with slight changes.
    """
    found = contamination(texts.documents(spark, tables_dir), tables.read_table(spark, tables_dir, "benchmark"), slack=2)
    return found.select("doc_id", "n_words", "n_hit", F.col("n_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near_items")
