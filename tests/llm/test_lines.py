"""Line removal against a direct statement of it in plain Python.  All texts are made up for these tests."""

from __future__ import annotations

import random

from shopflow.llm import lines

SCHEMA = "doc_id long, text string"


def corpus() -> list[tuple]:
    drawn = random.Random(5)
    pool = [" ".join(drawn.choices("the old boat went out to sea by night".split(), k=drawn.randint(1, 14))) for _ in range(60)]
    rows = [(i, "\n".join(drawn.choices([*pool, "", "  "], k=drawn.randint(0, 12)))) for i in range(80)]
    return [*rows, (90, None), (91, ""), (92, "\n".join(pool * 40)), (93, rows[3][1].upper())]


def direct_removal(rows: list[tuple], least: int) -> dict[int, str | None]:
    """Whole lines only; the texts have no full stops."""
    seen, kept = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        parts = (text or "").splitlines(keepends=True)
        repeated = []
        for part in parts:
            words = " ".join(part.lower().split())
            repeated.append(bool(words) and words in seen)
            seen.add(words)
        gone, run = set(), []
        for i, part in enumerate([*parts, "end"]):
            if i < len(parts) and (repeated[i] or not part.strip()):
                run.append(i)
                continue
            while run and not repeated[run[-1]]:
                run.pop()
            while run and not repeated[run[0]]:
                run.pop(0)
            if len("".join(parts[j] for j in run).encode()) >= least:
                gone.update(j for j in run if repeated[j])
            run = []
        kept[doc] = None if text is None else "".join(p for i, p in enumerate(parts) if i not in gone)
    return kept


def test_removal_equals_a_direct_scan(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for least in (0, 100):
        found = {r["doc_id"]: r["text"] for r in lines.without_repeats(docs, min_run_bytes=least).collect()}
        assert found == direct_removal(rows, least)


def test_short_repeats_stay_and_are_counted(spark):
    passage = "The boat went out at night and came back without fish.\n\nNobody in the village knew where it had been all that time."
    rows = [(1, f"Contents\n{passage}\nOne"), (2, f"Contents\nTwo\n{passage}"), (3, "Contents\nThree")]
    found = {r["doc_id"]: r for r in lines.without_repeats(spark.createDataFrame(rows, SCHEMA), min_run_bytes=100).collect()}
    assert (found[2]["text"], found[2]["n_short"], len(found[2]["removed"])) == ("Contents\nTwo\n\n", 1, 2)
    assert (found[3]["text"], found[3]["n_short"]) == ("Contents\nThree", 1)
