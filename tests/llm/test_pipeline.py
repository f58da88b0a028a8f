"""The corpus pipeline, stage by stage, on made-up rows with extra columns whose names clash."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_takes_effect_and_keeps_the_columns(spark, tmp_path):
    words = "the sea was calm and a small boat went out to fish near old stone walls by night".split()
    clean = [" ".join(words[i % 7:] + words[:i % 11] + words[i % 5::2] + [f"word{i}"] * 3) for i in range(40)]
    item = "what is the largest number of boats that ever went out to fish in one night"
    texts = [*clean, clean[0], f"{clean[1]} {item}", clean[2] + " plus token = abcdefghijklmnop more", None, "123"]
    docs = spark.createDataFrame([(i, t, "en", "web", 0, 5, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, n_words long, component_id string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert not {40, 41, 43, 44} & set(rows) and 0 in rows
    assert all("abcdefghijklmnop" not in r["text"] and r["n_chars"] == len(r["text"]) for r in rows.values())
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == set(rows)
