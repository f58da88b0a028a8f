"""Personal data in texts against a direct statement of the fixed patterns.  All addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from shopflow.llm import personal_data
from shopflow.llm.personal_data import KINDS

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def counts(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def expected(text: str | None) -> list[tuple[int, int, int]]:
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS)
                  for m in re.finditer(PATTERNS[kind], text or "") if counts(kind, m.group()))


@pytest.fixture(scope="module")
def judge(spark):
    return personal_data.fit(personal_data.examples(spark))


def found(spark, texts, judge) -> list[tuple[list, list, str | None]]:
    """The fixed spans, all spans and the redacted text of each text."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", personal_data.personal_spans(F.col("text"), judge).alias("found"),
                       personal_data.redacted(F.col("text"), judge).alias("clean")).collect()
    return [([tuple(s) for s in r["found"]["fixed"]], [tuple(s) for s in r["found"]["spans"]], r["clean"])
            for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_fixed_patterns_equal_a_direct_search(spark, judge):
    texts = [None, "", " ", "a@b.c+d@e.f g@h", "x@y.z." + "a." * 6000, "1" * 40_000, "w" * 40_000 + "@a.b", "1.2.3.4.5.6.7.8 999.1.2.3 0001.2.3.4",
             "+1 23", "+1 (017) 555-7713 +1 2 3 4 5 6 7 8 9", "é😀漢 10.0.0.1 é a@b.de", "4111-1111 1111-1111, 4111111111111112",
             "8.8.8.8 " * 2500, "4111 1111 1111 1111  5500 0000 0000 0004"]
    assert [f[0] for f in found(spark, texts, judge)] == [expected(t) for t in texts]


def test_trees_add_what_the_patterns_miss(spark, judge):
    cases = {"two 4111111111111111 5500000000000004 cards": ["4111111111111111", "5500000000000004"],
             "at +1 (826) 555-4081 190.137.223.204 now": ["+1 (826) 555-4081", "190.137.223.204"],
             "write ann [at] example.com soon": ["ann [at] example.com"],
             "plain words, look at home. The 12 boats and 1234567890123456": []}
    for text, (fixed, spans, clean) in zip(cases, found(spark, list(cases), judge)):
        assert [text[a:b] for a, _, b in spans] == cases[text] and set(fixed) <= set(spans)
        assert clean.count("[personal]") == len(spans)


def test_accuracy_on_examples_that_were_not_learned(spark, judge):
    held = personal_data.examples(spark).where("pmod(xxhash64(id), 3) = 0")
    described = personal_data.features(*map(F.col, ("kind", "value", "before", "after")))
    limit = F.get(F.array(*map(F.lit, judge.limits)), F.col("kind"))
    chosen = held.select("label", (judge.score(described) >= limit).alias("chosen"))
    right, recall = chosen.select(F.avg(F.when(F.col("chosen"), F.col("label"))),
                                  F.avg(F.when(F.col("label") == 1, F.col("chosen").cast("int")))).first()
    assert right >= 0.97 and recall >= 0.8


def test_report_digests_on_landed_tables(spark, odd_dir):
    rows = {r["doc_id"]: r for r in personal_data.personal_data_report(spark, odd_dir).collect()}
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    for doc in docs:
        spans, row = expected(doc["text"]), rows[doc["doc_id"]]
        labels = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert row["base_sha256"] == hashlib.sha256(labels.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(k == i for _, k, _ in spans) for i in range(4)]
        assert set(labels.split(",")) <= {*row["spans"].split(","), ""}


def test_finding_needs_no_python_and_no_shuffle(spark, judge):
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text"), judge).alias("found"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan and found.count() == 0
