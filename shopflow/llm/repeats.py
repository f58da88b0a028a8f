"""Exact removal of long byte strings that stand earlier in the corpus, by enhanced suffix arrays.

All occurrences of a string of ``LENGTH`` bytes contain the same anchor: the gram with the smallest
hash inside it.  So texts are cut into the stretches that belong to one anchor, and strings only have
to be compared below an anchor they share.

1. Stretches that are equal as a whole are repeats of the first one; only hashes are moved for this.
2. What differs at one anchor are the edges of repeats.  Their bytes form a suffix array with common
   prefix lengths.  A scan with a stack finds its intervals, and those whose occurrences differ to the
   left are maximal repeats, each with all its occurrences.
3. An anchor with more than ``CROWDED`` different stretches, such as one in a line that very many texts
   share, is not given to one task: its strings are grouped one by one, by their hash.  Every task first
   settles what repeats among its own texts, so a common string is sent once from each task.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import session
from shopflow.llm import texts

LENGTH, GRAM = 100, 40
CROWDED = 300
_PIECE = 1 << 20
_STRINGS_AT_A_TIME = 200_000
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


class _Hasher:
    """Hashes of any stretch of a byte string, from sums of its bytes times powers of a base."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self._inverses = _powers(len(data))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers[:len(data)], dtype=np.uint64)])

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all stretches of one size."""
        return self._mixed((self._sums[size:] - self._sums[:-size]) * self._inverses[:len(self._sums) - size])

    def stretch(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        return self._mixed((self._sums[start + size] - self._sums[start]) * self._inverses[start])

    @staticmethod
    def _mixed(mixed: np.ndarray) -> np.ndarray:
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
        return mixed ^ (mixed >> np.uint64(29))


_POWERS: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < size:
        n = max(size, 1 << 16)
        _POWERS[:] = [np.cumprod(np.full(n, b, np.uint64), dtype=np.uint64) for b in (_BASE, _INVERSE)]
    return _POWERS[0], _POWERS[1]


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches of joined texts that end at ``ends``: start, number of strings, anchor and whole hash."""
    starts = np.arange(len(data) - LENGTH + 1)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hasher = _Hasher(data)
    grams = hasher.grams(GRAM)
    # the place in the low bits: of equal grams the leftmost counts, and the minimum tells where it is
    least = (grams & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    wide, reach = LENGTH - GRAM + 1, 1
    while 2 * reach <= wide:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:len(starts)], least[wide - reach:wide - reach + len(starts)])
    anchor = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    end = np.repeat(ends, np.diff(ends, prepend=0))[:len(starts)]
    inside = starts + LENGTH <= end
    starts, anchor, end = starts[inside], anchor[inside], end[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (end[1:] != end[:-1])
    first = np.nonzero(new)[0]
    count = np.diff([*first, len(starts)])
    return starts[first], count, grams[anchor[first]], hasher.stretch(starts[first], count + LENGTH - 1)


def _pieces(parts: Iterator[dict[str, list]]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts in groups of bounded size: document, offset and bytes; long ones in overlapping pieces."""
    held, size = [], 0
    for part in parts:
        for doc, text in zip(part["doc_id"], part["text"]):
            data = (text or "").encode()
            for at in range(0, max(1, len(data) - LENGTH + 1), _PIECE):
                piece = data[at:at + _PIECE + LENGTH - 1]
                if size + len(piece) > 2 * _PIECE:
                    yield held
                    held, size = [], 0
                held.append((doc, at, piece))
                size += len(piece)
    if held:
        yield held


_ENTRY = np.dtype([("anchor", "<u4"), ("whole", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("count", "u1")])


def _packed(entries: np.ndarray) -> bytes:
    """Entries in text order, byte by byte over all of them, which Spark's shuffle compresses well."""
    entries = entries[np.lexsort((entries["start"], entries["doc"]))]
    return entries.view(np.uint8).reshape(-1, _ENTRY.itemsize).T.tobytes()


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    parts = [np.frombuffer(x, np.uint8).reshape(_ENTRY.itemsize, -1).T for x in column.to_pylist()]
    return np.ascontiguousarray(np.concatenate(parts)).view(_ENTRY).ravel()


def _first(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries sorted by anchor, content and place, and which of them are the first with their content."""
    entries = entries[np.lexsort((entries["start"], entries["doc"], entries["whole"], entries["anchor"]))]
    first = np.ones(len(entries), bool)
    first[1:] = (entries["anchor"][1:] != entries["anchor"][:-1]) | (entries["whole"][1:] != entries["whole"][:-1])
    return entries, first


def _equal_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id, start, count, anchor``: repeated stretches (null anchor), and those to compare at an anchor.

    A negative ``count`` marks stretches of a crowded anchor.
    """
    session.ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // (24 << 20) + 1

    def gather(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for number, held in enumerate(_pieces(parts)):
            ends = np.cumsum([len(p[2]) for p in held])
            start, count, anchor, whole = stretches(np.frombuffer(b"".join(p[2] for p in held), np.uint8), ends)
            text = np.searchsorted(ends, start, "right")
            entries = np.zeros(len(start), _ENTRY)
            shard = (anchor % np.uint64(shards)).astype(np.int64)
            entries["anchor"], entries["whole"], entries["count"] = anchor >> np.uint64(32), whole, count
            entries["doc"] = np.array([p[0] for p in held], np.int64)[text]
            entries["start"] = start - (ends - [len(p[2]) for p in held])[text] + np.array([p[1] for p in held])[text]
            rows = []
            order = np.argsort(shard, kind="stable")
            for mine in np.split(order, np.nonzero(np.diff(shard[order]))[0] + 1) if len(order) else ():
                s = int(shard[mine[0]])
                mine, first = _first(entries[mine])
                # repeats within this group are settled here, so a common stretch goes on once
                rows.append((s, _packed(mine[first]), b""))
                if not first.all():
                    rows.append(((s + number) % shards, b"", _packed(mine[~first])))
            if rows:
                yield dict(zip(("shard", "entries", "settled"), map(list, zip(*rows))))

    found = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("count", pa.int32()), ("anchor", pa.int64())])

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        entries, first = _first(_unpacked(table["entries"]))
        settled = np.concatenate([entries[~first], _unpacked(table["settled"])])
        edges = entries[first]
        _, own, variants = np.unique(edges["anchor"], return_inverse=True, return_counts=True)
        edges, variants = edges[variants[own] > 1], variants[own][variants[own] > 1]
        both = np.concatenate([settled, edges])
        sign = np.where(np.concatenate([np.zeros(len(settled), int), variants]) > CROWDED, -1, 1)
        anchor = both["anchor"].astype(np.int64) * shards + key[0].as_py()
        return pa.Table.from_arrays([
            pa.array(both["doc"]), pa.array(both["start"]), pa.array((both["count"] * sign).astype(np.int32)),
            pa.array(anchor, mask=np.arange(len(both)) < len(settled))], schema=found)

    return (texts.over_batches(docs.select(F.col("doc_id").cast("long"), "text"), gather,
                               "shard int, entries binary, settled binary")
            .groupBy("shard").applyInArrow(merge, "doc_id long, start int, count int, anchor long"))


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low = 0
    while n - low > 1:
        middle = (low + n) // 2
        low, n = (middle, n) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def maximal_repeats(parts: list[tuple[int, int, int, bytes]], least: int = LENGTH) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats of ``least`` bytes or more: their length and all their occurrences, sorted.

    ``parts`` holds document, offset, how many suffixes count, and bytes.  An occurrence is a document
    and an offset.
    """
    shared = Counter(data[i:i + least] for _, _, n, data in parts for i in range(n))
    suffixes = sorted((data[i:], doc, at + i, data[i - 1] if i else -1 - number)
                      for number, (doc, at, n, data) in enumerate(parts) for i in range(n)
                      if shared[data[i:i + least]] > 1)
    prefix = [_common(a[0], b[0]) for a, b in zip(suffixes, suffixes[1:])] + [0]
    stack: list[tuple[int, int]] = []  # common prefix length and first suffix of each open interval
    for i, length in enumerate(prefix):
        first = i
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            members = suffixes[first:i + 1]
            if len({left for *_, left in members}) > 1:
                yield depth, sorted((doc, at) for _, doc, at, _ in members)
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))


class _FirstPlaces:
    """The earliest place of each string of ``LENGTH`` bytes in one task, and runs of its later places."""

    def __init__(self) -> None:
        self.first: dict[bytes, tuple[int, int]] = {}
        self._later: list[tuple[int, int]] = []

    def add(self, doc: int, data: bytes, starts: range) -> None:
        for start in starts:
            digest = hashlib.blake2b(data[start:start + LENGTH], digest_size=16).digest()
            here = (doc, start)
            held = self.first.setdefault(digest, here)
            if held != here:
                self.first[digest] = min(held, here)
                self._later.append(max(held, here))

    def later_runs(self) -> list[tuple[int, int, int]]:
        """Document, first offset and number of consecutive later places since the last call."""
        runs: list[list[int]] = []
        for doc, start in sorted(self._later):
            if runs and runs[-1][0] == doc and runs[-1][1] + runs[-1][2] == start:
                runs[-1][2] += 1
            else:
                runs.append([doc, start, 1])
        self._later = []
        return [tuple(run) for run in runs]

    def taken(self) -> list[tuple]:
        """The strings' digests at their earliest places, as rows to compare with other tasks; none stay held."""
        rows = [(None, doc, start, 1, digest) for digest, (doc, start) in self.first.items()]
        self.first = {}
        return rows


def repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, start, size``: byte stretches that stand earlier too, overlapping; together they are complete.

    Earlier means a smaller ``doc_id``, or the same document and a smaller offset.
    """
    found = texts.stored(_equal_stretches(docs), "stretches")
    edges = (found.filter("anchor is not null").groupBy("doc_id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"),
                  F.collect_list("anchor").alias("anchors")))  # at most one text's stretches

    def cut(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        crowded = _FirstPlaces()
        for part in parts:
            rows = []
            for doc, text, *lists in zip(*(part[c] for c in ("doc_id", "text", "starts", "counts", "anchors"))):
                data = text.encode()
                for start, count, anchor in zip(*lists):
                    if count > 0:
                        rows.append((anchor, doc, start, count, data[start:start + count + LENGTH - 1]))
                    else:
                        crowded.add(doc, data, range(start, start - count))
            rows += [(None, doc, start, count, None) for doc, start, count in crowded.later_runs()]
            if len(crowded.first) > _STRINGS_AT_A_TIME:
                rows += crowded.taken()
            if rows:
                yield columns(rows)
        if crowded.first:
            yield columns(crowded.taken())

    def columns(rows: list[tuple]) -> dict[str, list]:
        return dict(zip(("anchor", "doc_id", "start", "count", "data"), map(list, zip(*rows))))

    def scan(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        rows = (row for part in parts for row in zip(*(part[c] for c in ("anchor", "doc_id", "start", "count", "data"))))
        for _, group in groupby(rows, itemgetter(0)):
            spans = [(doc, at, size) for size, where in maximal_repeats([row[1:] for row in group]) for doc, at in where[1:]]
            if spans:
                yield dict(zip(("doc_id", "start", "size"), map(list, zip(*spans))))

    pieces = texts.stored(texts.over_batches(
        docs.select(F.col("doc_id").cast("long"), "text").join(edges, "doc_id"), cut,
        "anchor long, doc_id long, start int, count int, data binary"), "edges")
    maximal = texts.over_batches(pieces.filter("anchor is not null").repartition("anchor").sortWithinPartitions("anchor"),
                                 scan, "doc_id long, start int, size int")
    single = pieces.filter("anchor is null and data is not null").select("data", "doc_id", "start")
    first = single.groupBy("data").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    crowded = (single.join(first, "data").filter(F.struct("doc_id", "start") > F.col("first"))
               .select("doc_id", "start", F.lit(LENGTH).alias("size")))
    later = (pieces.filter("anchor is null and data is null")
             .select("doc_id", "start", (F.col("count") + LENGTH - 1).alias("size")))
    whole = found.filter("anchor is null").select("doc_id", "start", (F.abs("count") + LENGTH - 1).alias("size"))
    return whole.union(maximal).union(later).union(crowded)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, kept, starts, ends``: each text's remaining bytes and the runs that were removed.

    Texts are UTF-8 bytes, a null text is empty.  Offsets are those of the original bytes.
    """
    spans = repeats(docs).groupBy("doc_id").agg(F.collect_list("start").alias("at"), F.collect_list("size").alias("sizes"))

    def remove(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in parts:
            rows = []
            for doc, text, at, sizes in zip(*(part[c] for c in ("doc_id", "text", "at", "sizes"))):
                data, runs = (text or "").encode(), []
                for start, size in sorted(zip(at or (), sizes or ())):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], start + size)
                    else:
                        runs.append([start, start + size])
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc, len(data), kept, [r[0] for r in runs], [r[1] for r in runs]))
            yield dict(zip(("doc_id", "n_bytes", "kept", "starts", "ends"), map(list, zip(*rows))))

    return texts.over_batches(docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left"), remove,
                              "doc_id long, n_bytes long, kept binary, starts array<int>, ends array<int>")


def substring_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 100 bytes or more from earlier ones, and a digest of the rest."""
    return without_repeats(texts.documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
