"""Benchmark matches against a direct search in plain Python.  All texts are made up for these tests."""

from __future__ import annotations

import random

from shopflow.llm import decontaminate


def test_exact_hits_equal_a_direct_search_and_near_ones_come_on_top(spark):
    drawn = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(drawn.choices(vocabulary, k=size))) for i, size in enumerate([25, 12, 10, 4, 1, 30])] + [(8, None), (9, "!")]
    texts = [" ".join(drawn.choices(vocabulary, k=drawn.randint(0, 60))) for _ in range(40)] + [None, "", "W1 " * 5000]
    for i in range(0, 40, 2):
        begin = drawn.randint(0, 12)
        texts[i] = f"{texts[i]}, {' '.join(items[i % 6][1].split()[begin:begin + 14]).upper()}! {texts[i + 1]}"
    moved = items[0][1].split()
    texts.append("start " + " ".join([*moved[:6], "extra", *moved[6:11]]) + " end")
    found = {r["doc_id"]: r for r in decontaminate.contamination(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), slack=2).collect()}
    for doc, text in enumerate(texts):
        words, hit, names = decontaminate.words_of(text), set(), set()
        for item, sought in ((i, decontaminate.words_of(t)) for i, t in items):
            span = min(10, len(sought))
            windows = {tuple(sought[a:a + span]) for a in range(len(sought) - span + 1)} if span else set()
            for at in range(len(words) - span + 1):
                if tuple(words[at:at + span]) in windows:
                    hit.update(range(at, at + span))
                    names.add(str(item))
        row = found[doc]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(names)), doc
    assert found[len(texts) - 1]["n_near_items"] == 1 and found[len(texts) - 1]["n_hit"] == 0
    assert found[40]["n_near_items"] == found[41]["n_near_items"] == 0
