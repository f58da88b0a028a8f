"""The word-pair model against a direct statement of it in plain Python.  All texts are made up for these tests."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import pytest

from shopflow.llm import language_model

SCHEMA = "doc_id long, text string"


def prose(seed: int, size: int) -> str:
    drawn = random.Random(seed)
    return " ".join(f"w{int(drawn.paretovariate(0.7)) % 400}" for _ in range(size))


def tokens(text: str | None) -> list[str]:
    return [*(text or "").lower().split(), ""]


def direct_scores(docs: list, training: list, share: float = 0.2) -> list[tuple]:
    words, pairs = Counter(), Counter()
    for _, text in training:
        found = tokens(text)
        words.update(found)
        pairs.update(zip(["", *found], found))
    total = sum(words.values())
    rows = []
    for doc, text in docs:
        found, base, score = tokens(text), 0.0, 0.0
        for before, word in zip(["", *found], found):
            single = (words[word] + 0.5) / (total + 0.5 * (len(words) + 1))
            together = 1 << (pairs[before, word].bit_length() - 1) if pairs[before, word] else 0
            base += log10(single)
            score += log10(share * together / words[before] + (1 - share) * single if words[before] else single)
        rows.append((doc or 0, len(found), sum(words[w] > 0 for w in found), total, round(base, 6), round(score, 6)))
    return sorted(rows)


@pytest.mark.parametrize("filter_bytes", [32 << 20, 2000, 0])
def test_scores_equal_a_direct_count_whatever_the_filter_holds(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(language_model, "_TOKENS_AT_A_TIME", 1500)
    monkeypatch.setattr(language_model, "_TOKENS_PER_SHARD", 4000)
    training = [(i, prose(i, 300)) for i in range(60)] + [(70, prose(3, 300)), (71, None), (72, "")]
    docs = [*training[:20], (100, prose(999, 5000)), (101, "Never SEEN before"), (102, None), (102, "w1 w2"), (None, "w1 w2"), (None, "\n")]
    found = language_model.score(spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(training, SCHEMA).repartition(4),
                                 filter_bytes=filter_bytes)
    rows = sorted((r[0] or 0, *r[1:4], round(r[4], 6), round(r[5], 6)) for r in found.collect())
    expected = direct_scores(docs, training)
    assert [r[:4] for r in rows] == [r[:4] for r in expected]
    assert [x for r in rows for x in r[4:]] == pytest.approx([x for r in expected for x in r[4:]], abs=1e-5)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], SCHEMA)
    found = {r["doc_id"]: r for r in language_model.score(docs, docs.limit(0)).collect()}
    assert found[1]["n_known"] == 0 and found[1]["train_tokens"] == 0 and found[1]["score"] == found[1]["base_score"]
