"""Importance resampling against a direct statement that cuts and hashes every run of words."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from shopflow.llm import resampling


def runs(text: str | None, longest: int) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute(docs, items, longest, buckets, least, percent, seed) -> dict:
    described = {i: runs(t, longest) for i, t in docs}
    ours, theirs = (Counter(c % buckets for _, crcs in rows for c in crcs) for rows in (described.values(), [runs(t, longest) for t in items]))
    s_all, t_all = ours.total(), theirs.total()
    rows = {}
    for i, (n, crcs) in described.items():
        weight = sum(math.floor(1000 * math.log((theirs[b] + 1) * (s_all + buckets) / ((ours[b] + 1) * (t_all + buckets))))
                     for b in (c % buckets for c in crcs))
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(crcs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, (n, _) in described.items() if n >= least), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        rows[i][3] = rank
    return rows


def test_crcs_of_runs_equal_those_of_their_text():
    for text in (None, "", "--", "One", "a-b C3 ÉÖ漢 " * 40, "x" * 70_000 + " end of IT", "İK ß"):
        n, crcs = resampling.run_crcs(text, 4)
        assert (n, crcs.tolist()) == runs(text, 4)
    lengths = np.array([0, 1, 5, 300])
    assert resampling.shifted(np.full(4, 7, np.uint32), lengths).tolist()[0] == 7


def test_draw_equals_a_direct_statement(spark):
    words = "sea boat fish net rope sail wind night house road tree bird".split()
    docs = [(i, " ".join(words[(i * k + k * k) % (6 + i % 7)] for k in range(15 + i % 20))) for i in range(1, 120)] + [(500, None), (501, ""), (502, "sea " * 9000)]
    items = ["fish net rope sail", None, "wind at night"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, rank string").repartition(4)
    target = spark.createDataFrame([(t,) for t in items], "text string")
    found = resampling.resample(frame, target, longest=3, buckets=97, seed=5, percent=30).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == brute(docs, items, 3, 97, 20, 30, 5)


def test_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = spark.createDataFrame([(1, "a " * 30)] * 5 + [(None, "b " * 30)] * 5, schema)
    empty = spark.createDataFrame([], schema)
    assert sorted(r["rank"] for r in resampling.resample(rows, empty, percent=100).collect()) == list(range(1, 11))
    assert resampling.resample(empty, rows).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_on_landed_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{path}/{t}.parquet").select(*c).collect()]
                   for t, c in (("documents", ("doc_id", "text")), ("benchmark", ("text",))))
    found = {r["doc_id"]: [*r][1:] for r in resampling.benchmark_like_documents(spark, path).collect()}
    assert found == brute(docs, [t for t, in items], 1, 10_000, 20, 10, 2024)
