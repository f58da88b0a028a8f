"""SimHash near-duplicates found through anchor points of a covering code.

A fingerprint has 64 bits.  Two that differ in at most ``d`` bits differ in at most
``t = d // 3`` of them in one of three bands of 21, 21 and 22 bits.  In each band the anchors are
the words of a code that covers the band with radius 1: a Hamming(15, 11) code word followed by any
values of the other bits.  Every fingerprint is at home at its nearest anchor and is also copied to
every anchor within radius 1 plus ``t``.  If two fingerprints are within ``t`` in a band, the second
has thus a copy at the first one's home, where they are compared.

Equal fingerprints are compared once.  An anchor reports a spanning forest of what it links, never
all pairs, so a large group of near copies gives as many links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import session
from shopflow.llm import components, texts

BITS = 64
BANDS = ((0, 21), (21, 21), (42, 22))
#: Pairs compared at a time at one anchor; bounds memory, whatever the anchor holds.
PAIRS_AT_A_TIME = 1 << 21


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """A bit is 1 if more than half of the text's shingles have it in their XXH64.

    Words are split at ASCII white space after lower-casing A-Z.  A text of fewer words is one
    shingle; a null text or one without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]).tolist()
    starts = [0, *ends[:-1]]
    hashed = xxhash.xxh64_intdigest
    stops = ends[words - 1:] or ends[-1:]
    counts, total = np.zeros(BITS, np.int64), len(stops)
    for at in range(0, total, 1 << 16):  # long texts in blocks
        block = np.array([hashed(joined[a:b - 1], seed) for a, b in zip(starts[at:at + (1 << 16)], stops[at:at + (1 << 16)])],
                         "<u8")
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id, bits`` for every whole text; ``bits`` holds the 64 bits as a signed long."""

    def work(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in parts:
            bits = np.array([fingerprint(t, words) for t in part["text"]], np.uint64)
            yield {"doc_id": part["doc_id"], "bits": bits.view(np.int64)}

    return texts.over_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, bits long")


def _syndrome(low15: np.ndarray) -> np.ndarray:
    """Of the Hamming(15, 11) code whose check matrix has the column i + 1 for bit i; 0 for code words."""
    s = np.zeros_like(low15)
    for i in range(15):
        s ^= np.where((low15 >> np.uint64(i)) & np.uint64(1), np.uint64(i + 1), np.uint64(0))
    return s


def _nearest(values: np.ndarray) -> np.ndarray:
    """The anchor within distance 1: flip the bit that the syndrome names."""
    s = _syndrome(values & np.uint64(0x7FFF))
    return values ^ np.where(s > 0, np.uint64(1) << np.maximum(s, np.uint64(1)) - np.uint64(1), np.uint64(0))


def anchors(bits: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each fingerprint its anchors in all bands: row number, anchor key, and whether it is its home.

    An anchor within 1 + ``threshold`` of a value is the nearest anchor of some value within
    ``threshold`` of it, or lies at an equal distance and never has to be looked at.
    """
    rows, keys, homes = [], [], []
    for band, (shift, width) in enumerate(BANDS):
        value = (bits >> np.uint64(shift)) & np.uint64((1 << width) - 1)
        home = _nearest(value)
        near = [home]
        for n in range(1, threshold + 1):
            for flips in combinations(range(width), n):
                near.append(_nearest(value ^ np.uint64(sum(1 << i for i in flips))))
        grid = np.sort(np.stack(near, axis=1), axis=1)
        fresh = np.ones(grid.shape, bool)
        fresh[:, 1:] = grid[:, 1:] != grid[:, :-1]
        r, c = np.nonzero(fresh)
        anchor = grid[r, c]
        rows.append(r)
        keys.append((anchor | np.uint64(band << 22)).astype(np.int64))
        homes.append(anchor == home[r])
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(homes)


def _forest(keys: np.ndarray, bits: np.ndarray, homes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys: every linked fingerprint with the first of its group there."""
    n = len(keys)
    order = np.lexsort((~homes, keys))
    keys, bits, homes = keys[order], bits[order], homes[order]
    label = np.arange(n)
    begin = np.searchsorted(keys, keys, "left")
    residents = np.cumsum(np.concatenate([[0], homes]))
    n_homes = residents[np.searchsorted(keys, keys, "right")] - residents[begin]
    # each row against the residents of its anchor that stand before it
    todo = np.minimum(n_homes, np.arange(n) - begin)
    ends = np.cumsum(todo)
    total = int(ends[-1]) if n else 0
    for at in range(0, total, PAIRS_AT_A_TIME):
        pair = np.arange(at, min(total, at + PAIRS_AT_A_TIME))
        right = np.searchsorted(ends, pair, "right")
        left = begin[right] + pair - (ends[right] - todo[right])
        close = np.bitwise_count(bits[left] ^ bits[right]) <= distance
        left, right = left[close], right[close]
        while len(left):
            a, b = label[left], label[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
    linked = np.nonzero(label != np.arange(n))[0]
    return bits[label[linked]], bits[linked]


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """``a, b``: links between different fingerprints that connect all within ``distance`` bits.

    ``prints`` has a column ``bits``.  The links join exactly what the pairs within ``distance`` join.
    """
    session.ship_package(prints.sparkSession)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(bits), 4096):
                part = bits[at:at + 4096]
                r, keys, homes = anchors(part, distance // len(BANDS))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[r].view(np.int64)), pa.array(homes)],
                                                 ["anchor", "bits", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush(table: pa.Table) -> pa.RecordBatch:
            cols = [table.column(i).to_numpy() for i in range(3)]
            a, b = _forest(cols[0], cols[1].view(np.uint64), cols[2], distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:  # sorted by anchor: all but the last anchor are complete
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1], "left"))
            if cut or (held and held[-1].column(0)[-1].as_py() != keys[0]):
                yield flush(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield flush(pa.Table.from_batches(held))

    placed = prints.select("bits").distinct().mapInArrow(place, "anchor long, bits long, home boolean")
    return (placed.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, bits, component_id``: the smallest document reachable through links, itself included.

    Null and empty texts share fingerprint 0 and are linked like any others.  ``doc_id`` is unique.
    """
    prints = fingerprints(docs, words).checkpoint()
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    edges = links(prints, distance)
    ends = (edges.join(first.select(F.col("bits").alias("a"), F.col("first_doc").alias("u")), "a")
            .join(first.select(F.col("bits").alias("b"), F.col("first_doc").alias("v")), "b").select("u", "v"))
    roots = components.smallest_reachable(ends)
    return (prints.join(first, "bits")
            .join(roots.select(F.col("node").alias("first_doc"), "root"), "first_doc", "left")
            .select("doc_id", "bits", F.coalesce("root", "first_doc").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hex and the group of near copies it belongs to."""
    groups = near_duplicates(texts.documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
