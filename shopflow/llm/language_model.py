"""Scoring of texts by a word-pair language model whose counts live in a log-frequency Bloom filter.

Texts are encoded once, in groups of bounded size.  Every word and every pair of neighbouring words
is counted, in shards by hash.  Counts of pairs are kept as powers of two.  The filter holds a pair
with level q once for each level up to q, and its count is read by probing level after level until one
is missing.  It is broadcast, so its size is bounded by ``filter_bytes``: it begins at the lowest level
at which all pairs of that level and above fit.  Pairs that the filter does not hold are looked up in
their shards, so no pair is left out, whatever the bound.

    P(word | before) = share * pairs(before, word) / count(before) + (1 - share) * P(word)

The second part stands alone after words that never occur in the training texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import session
from shopflow.llm import texts

BITS_PER_ENTRY, PROBES = 20, 7
_TOKENS_AT_A_TIME = 1_000_000
_TOKENS_PER_SHARD = 1_000_000
_LEVELS = 64
_MIX = np.uint64(0x9E3779B97F4A7C15)
_END = xxhash.xxh64_intdigest(b"")

_ENCODED = "part long, doc_id array<bigint>, learn array<int>, length array<bigint>, tokens long, words binary, codes binary"
_COUNTED = "shard int, words binary, word_n binary, pairs binary, pair_level binary, tokens long, distinct long, levels array<bigint>"
_SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double"


_ZSTD = pa.Codec("zstd")


def _pack(values: np.ndarray) -> bytes:
    """Numbers, compressed after putting all first bytes together, then all second ones, and so on."""
    planes = np.ascontiguousarray(values.view("u1").reshape(-1, values.itemsize).T).tobytes()
    return len(planes).to_bytes(8, "little") + _ZSTD.compress(planes, asbytes=True)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    planes = _ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, "u1").reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending keys, as the steps between them."""
    return _pack(np.diff(keys, prepend=keys.dtype.type(0)))


def _unpack_sorted(data: bytes, kind: str) -> np.ndarray:
    return np.cumsum(_unpack(data, kind), dtype=kind)


def _hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the text's words, in lower case (A-Z), and of one end token."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, [*words, b""]), np.uint64, len(words) + 1)


def encode(docs: DataFrame, learn: Column) -> DataFrame:
    """The texts as numbered words, one row per group of about ``_TOKENS_AT_A_TIME`` tokens, stored.

    A group has its distinct word hashes, most frequent first, and each token's position among them.  ``learn`` says
    which rows the model learns from.
    """

    def row(number: int, ids: list, learns: list, held: list[np.ndarray]) -> dict[str, list]:
        words, codes, n = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")
        rank = np.empty(len(words), "<u4")
        rank[order] = np.arange(len(words))
        return {"part": [TaskContext.get().partitionId() << 32 | number], "doc_id": [ids], "learn": [learns],
                "length": [list(map(len, held))], "tokens": [len(codes)], "words": [words[order].astype("<u8").tobytes()],
                "codes": [_pack(rank[codes])]}

    def work(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        number, size, ids, learns, held = 0, 0, [], [], []
        for part in parts:
            for doc, text, learns_it in zip(part["doc_id"], part["text"], part["learn"]):
                ids.append(doc)
                learns.append(learns_it)
                held.append(_hashes(text))
                size += len(held[-1])
                if size >= _TOKENS_AT_A_TIME:
                    yield row(number, ids, learns, held)
                    number, size, ids, learns, held = number + 1, 0, [], [], []
        if ids:
            yield row(number, ids, learns, held)

    columns = F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).cast("int").alias("learn")
    return texts.stored(texts.over_batches(docs.select(*columns), work, _ENCODED), "encoded-texts")


class _Group:
    """One row of the encoded texts, with its distinct pairs."""

    def __init__(self, words: bytes, codes: bytes, length: list[int]) -> None:
        self.words, self.codes = np.frombuffer(words, "<u8"), _unpack(codes, "<u4").astype(np.int64)
        self.length = np.array(length, np.int64)
        self.begins = np.cumsum(self.length) - self.length
        before = np.roll(self.codes, 1)
        before[self.begins] = np.nonzero(self.words == np.uint64(_END))[0][0]
        self.before = before
        both, self.pair = np.unique(before * len(self.words) + self.codes, return_inverse=True)
        first, second = self.words[both // len(self.words)], self.words[both % len(self.words)]
        mixed = (first * _MIX) ^ (second + (first >> np.uint64(29)))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
        self.pairs = mixed ^ (mixed >> np.uint64(31))


def _dealt(hashes: np.ndarray, keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts keys shard by shard and sorts them there, and where each shard begins in it."""
    shard = (hashes % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((keys, shard))
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def _short(pairs: np.ndarray) -> np.ndarray:
    """What tells pairs of one shard apart; of a million, some two in ten thousand share it with another."""
    return (pairs >> np.uint64(32)).astype("<u4")


def _per_shard(group: _Group, words: np.ndarray, pairs: np.ndarray, shards: int,
               counts: tuple[np.ndarray, np.ndarray] | None = None) -> dict[str, list]:
    """Rows for the shards that hold the given words and pairs (positions in the group), with their counts."""
    word_order, word_cuts = _dealt(group.words[words], group.words[words], shards)
    pair_order, pair_cuts = _dealt(group.pairs[pairs], _short(group.pairs[pairs]), shards)
    words, pairs = words[word_order], pairs[pair_order]
    used = np.nonzero((np.diff(word_cuts) > 0) | (np.diff(pair_cuts) > 0))[0]

    def cut(values: np.ndarray, cuts: np.ndarray, pack: Callable[[np.ndarray], bytes] = _pack) -> list[bytes]:
        return [pack(values[cuts[s]:cuts[s + 1]]) for s in used]

    rows = {"shard": used.tolist(), "words": cut(group.words[words], word_cuts, _pack_sorted),
            "pairs": cut(_short(group.pairs[pairs]), pair_cuts, _pack_sorted)}
    if counts:
        rows |= {"word_n": cut(counts[0][words].astype("<u4"), word_cuts), "pair_n": cut(counts[1][pairs].astype("<u4"), pair_cuts)}
    return rows


def _groups(parts: Iterator[dict[str, list]]) -> Iterator[tuple[dict, _Group]]:
    for part in parts:
        for values in zip(*part.values()):
            row = dict(zip(part, values))
            yield row, _Group(row["words"], row["codes"], row["length"])


def _joined(table: pa.Table, column: str, kind: str, unpack: Callable[[bytes, str], np.ndarray] = _unpack) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(unpack(part.as_py(), kind) for part in table.column(column))])


def count(encoded: DataFrame, shards: int) -> DataFrame:
    """How often each word and each pair occurs in the texts to learn from, one row per shard, stored."""

    def gather(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for row, group in _groups(parts):
            learn = np.repeat(np.array(row["learn"], bool), group.length)
            n = np.bincount(group.codes[learn], minlength=len(group.words)), np.bincount(group.pair[learn], minlength=len(group.pairs))
            yield _per_shard(group, np.nonzero(n[0])[0], np.nonzero(n[1])[0], shards, n)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        words, own = np.unique(_joined(table, "words", "<u8", _unpack_sorted), return_inverse=True)
        word_n = np.bincount(own, weights=_joined(table, "word_n", "<u4"), minlength=len(words)).astype("<i8")
        pairs, own = np.unique(_joined(table, "pairs", "<u4", _unpack_sorted), return_inverse=True)
        level = np.log2(np.bincount(own, weights=_joined(table, "pair_n", "<u4"), minlength=len(pairs))).astype(np.int8)
        return pa.table({"shard": [key[0].as_py()], "words": [_pack_sorted(words)], "word_n": [_pack(word_n)],
                         "pairs": [_pack_sorted(pairs)], "pair_level": [_pack(level)], "tokens": [int(word_n.sum())],
                         "distinct": [len(words)], "levels": [np.bincount(level, minlength=_LEVELS)]}, schema=schema)

    schema = texts.arrow_schema(encoded.sparkSession, _COUNTED)
    gathered = texts.over_batches(encoded.select("learn", "length", "words", "codes"), gather,
                                  "shard int, words binary, pairs binary, word_n binary, pair_n binary")
    return texts.stored(gathered.groupBy("shard").applyInArrow(merge, _COUNTED), "word-pair-counts")


class PairFilter:
    """A log-frequency Bloom filter in shards; a pair's shard is its hash modulo their number."""

    def __init__(self, shards: dict[int, bytes], count: int, lowest: int) -> None:
        sizes = [len(shards.get(i, b"")) for i in range(count)]
        self.begins = np.cumsum([0, *sizes[:-1]]).astype(np.int64) * 8
        self.bits = np.array(sizes, np.int64) * 8
        self.data = np.frombuffer(b"".join(shards.get(i, b"") for i in range(count)), np.uint8)
        self.lowest = lowest

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's level: its count is at least two to that power.  -1 if the filter does not hold it."""
        found = np.full(len(pairs), -1, np.int8)
        shard = (pairs % np.uint64(len(self.bits))).astype(np.int64)
        left = np.nonzero(self.bits[shard] > 0)[0]
        level = self.lowest
        while len(left):
            keys, own = _short(pairs[left]), shard[left]
            a, b = _probes(keys, level)
            there = np.arange(len(left))
            for i in range(PROBES):
                bits = self.bits[own[there]].astype(np.uint64)
                at = self.begins[own[there]] + _position(a[there], b[there], i, bits)
                there = there[(self.data[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0]
            left = left[there]
            found[left] = level
            level += 1
        return found


def _probes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each key at a level, from which the places of all its probes follow."""
    a = (keys.astype(np.uint64) + np.uint64(level << 32)) * _MIX
    a = (a ^ (a >> np.uint64(33))) * _MIX
    return a, (a * _MIX) | np.uint64(1)


def _position(a: np.ndarray, b: np.ndarray, probe: int, bits: np.ndarray | np.uint64) -> np.ndarray:
    return (((a + np.uint64(probe) * b) >> np.uint64(32)) * bits >> np.uint64(32)).astype(np.int64)


def pair_filter(counted: DataFrame, shards: int, filter_bytes: int) -> PairFilter:
    """The filter of all pairs from the lowest level at which it takes at most ``filter_bytes``."""
    entries = dict(map(tuple, counted.select(F.posexplode("levels").alias("level", "n")).groupBy("level").agg(F.sum("n")).collect()))
    lowest = 0
    while sum(n * (level - lowest + 1) for level, n in entries.items() if level >= lowest) * BITS_PER_ENTRY > 8 * filter_bytes:
        lowest += 1

    def build(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in parts:
            for shard, pairs, levels in zip(part["shard"], part["pairs"], part["pair_level"]):
                keys, levels = _unpack_sorted(pairs, "<u4"), _unpack(levels, "i1").astype(int)
                total = int(np.maximum(levels - lowest + 1, 0).sum())
                bits = np.zeros(-(-total * BITS_PER_ENTRY // 8) * 8, np.uint8)
                for level in range(lowest, int(levels.max(initial=-1)) + 1):
                    a, b = _probes(keys[levels >= level], level)
                    for i in range(PROBES):
                        bits[_position(a, b, i, np.uint64(len(bits)))] = 1
                if total:
                    yield {"shard": [shard], "bits": [np.packbits(bits, bitorder="little").tobytes()]}

    built = texts.over_batches(counted.select("shard", "pairs", "pair_level"), build, "shard int, bits binary").toArrow()
    return PairFilter(dict(zip(built["shard"].to_pylist(), built["bits"].to_pylist())), shards, lowest)


def _found(sought: np.ndarray, keys: np.ndarray, values: np.ndarray, missing: int) -> np.ndarray:
    """The value of each sought key in a sorted table."""
    if not len(keys):
        return np.full(len(sought), missing, values.dtype)
    at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
    return np.where(keys[at] == sought, values[at], missing).astype(values.dtype)


def _score_encoded(encoded: DataFrame, counted: DataFrame, shards: int, share: float, filter_bytes: int) -> DataFrame:
    spark = encoded.sparkSession
    total, distinct = counted.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    divisor = float(total + 0.5 * (distinct + 1))
    shared = spark.sparkContext.broadcast(pair_filter(counted, shards, filter_bytes))

    def ask(parts: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for row, group in _groups(parts):
            rows = _per_shard(group, np.arange(len(group.words)), np.nonzero(shared.value.levels(group.pairs) < 0)[0], shards)
            yield rows | {"part": [row["part"]] * len(rows["shard"])}

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        words, pairs = _joined(held, "words", "<u8", _unpack_sorted), _joined(held, "pairs", "<u4", _unpack_sorted)
        word_n, level = _joined(held, "word_n", "<i8"), _joined(held, "pair_level", "i1")
        rows = [asked.column(c).to_pylist() for c in ("part", "shard", "words", "pairs")]
        return pa.table({"part": rows[0], "shard": rows[1],
                         "word_n": [_pack(_found(_unpack_sorted(w, "<u8"), words, word_n, 0)) for w in rows[2]],
                         "pair_level": [_pack(_found(_unpack_sorted(p, "<u4"), pairs, level, -1)) for p in rows[3]]}, schema=answers)

    def judge(texts_: pa.Table, replies: pa.Table) -> pa.Table:
        (row, group), = _groups([texts_.to_pydict()])
        replies = replies.sort_by("shard")
        count_ = np.zeros(len(group.words), np.int64)
        count_[_dealt(group.words, group.words, shards)[0]] = _joined(replies, "word_n", "<i8")
        level = shared.value.levels(group.pairs)
        absent = np.nonzero(level < 0)[0]
        level[absent[_dealt(group.pairs[absent], _short(group.pairs[absent]), shards)[0]]] = _joined(replies, "pair_level", "i1")

        own, history = count_[group.codes], count_[group.before]
        together = np.minimum(np.where(level < 0, 0.0, 2.0 ** level)[group.pair], np.minimum(own, history))
        single = (own + 0.5) / divisor
        both = np.where(history > 0, share * together / np.maximum(history, 1) + (1 - share) * single, single)
        return pa.table({"doc_id": row["doc_id"], "n_tokens": group.length,
                         "n_known": np.add.reduceat((own > 0).astype(np.int64), group.begins),
                         "base_score": np.add.reduceat(np.log10(single), group.begins),
                         "score": np.add.reduceat(np.log10(both), group.begins)}, schema=scored)

    answers, scored = (texts.arrow_schema(spark, s) for s in ("part long, shard int, word_n binary, pair_level binary", _SCORED))
    asked = texts.over_batches(encoded.select("part", "length", "words", "codes"), ask, "part long, shard int, words binary, pairs binary")
    replies = asked.groupBy("shard").cogroup(
        counted.select("shard", "words", "word_n", "pairs", "pair_level").groupBy("shard")).applyInArrow(
        answer, "part long, shard int, word_n binary, pair_level binary")
    judged = encoded.select("part", "doc_id", "length", "words", "codes").groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(judge, _SCORED)
    return judged.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def _shards(encoded: DataFrame) -> int:
    return (encoded.agg(F.sum("tokens")).first()[0] or 0) // _TOKENS_PER_SHARD + 1


def score(docs: DataFrame, training: DataFrame, share: float = 0.2, filter_bytes: int = 32 << 20) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every whole text of ``docs``.

    ``base_score`` is the log10 probability under word counts with half a count added, ``score`` that of
    the pair model.  A null text is only an end token; so is an empty one.  Rows with a null or repeated
    ``doc_id`` are scored one by one like any other.
    """
    learned = encode(training, F.lit(True))
    shards = _shards(learned)
    return _score_encoded(encode(docs, F.lit(False)), count(learned, shards), shards, share, filter_bytes)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under models learned from the four fifths that are not held out."""
    held_out = texts.fold(F.col("doc_id"), 5) == 1
    encoded = encode(texts.documents(spark, tables_dir), ~held_out)
    shards = _shards(encoded)
    found = _score_encoded(encoded, count(encoded, shards), shards, 0.2, 32 << 20)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
