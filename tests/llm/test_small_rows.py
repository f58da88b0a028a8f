"""The corpus jobs on small rows against direct statements of what they compute.

All texts, credentials included, are made up for these tests.
"""

from __future__ import annotations

import base64
import gzip
import os
import random
from collections import Counter

import numpy as np
import pytest

from shopflow.llm import (
    components,
    decontaminate,
    language_id,
    language_model,
    lines,
    packing,
    quality,
    repeats,
    secrets,
    simhash,
    token_counts,
    tokens,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, rejected string"
WORDS = "the sea was calm and a small boat went out to fish near old stone walls by night".split()


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, very long and non-Latin texts, and two that share a long passage."""
    passage = prose(1, 60)
    return [None, "", " \n\t ", "one", passage, passage, prose(2, 40) + "\n" + passage, "é漢😀 " * 30,
            "a  b \n  c ", prose(3, 40_000), "x" * 350, "x" * 350, prose(4, 30) + " " + passage + "\n" + passage]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i + 1, t, "en" if i % 3 else None, None if i % 4 else "web", 7, None) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_substring_removal_equals_a_direct_scan(docs):
    found = by_id(repeats.without_repeats(docs))
    seen: set[bytes] = set()
    for number, text in enumerate(odd_texts(), 1):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                covered[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        assert bytes(found[number]["kept"]) == bytes(b for b, c in zip(data, covered) if not c)


def test_crowded_anchors_give_the_same_removal(spark, monkeypatch):
    line = prose(5, 30)
    texts = [f"{prose(i, 12)} {line} {prose(100 + i, 12)}" for i in range(12)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = {k: bytes(r["kept"]) for k, r in by_id(repeats.without_repeats(rows)).items()}
    found = repeats._equal_stretches(rows)
    monkeypatch.setattr(repeats, "_equal_stretches", lambda _: found.selectExpr(
        "doc_id", "start", "if(anchor is null, count, -count) as count", "anchor"))
    assert {k: bytes(r["kept"]) for k, r in by_id(repeats.without_repeats(rows)).items()} == plain
    assert len(plain[3]) < len(texts[3]) - 100


def test_a_task_keeps_the_earliest_place_whatever_the_order_of_its_texts():
    line = prose(5, 30).encode()[:102]
    places = repeats._FirstPlaces()
    for doc in (7, 3, 9):
        places.add(doc, line, range(3))
    assert places.later_runs() == [(7, 0, 3), (9, 0, 3)] and places.later_runs() == []
    assert [row[1:4] for row in places.taken()] == [(3, 0, 1), (3, 1, 1), (3, 2, 1)] and not places.first


def test_maximal_repeats_list_every_occurrence():
    shared = b"abcdefghij" * 2
    parts = [(1, 0, 5, b"..." + shared + b"!"), (2, 0, 5, b"-" + shared + b"?----"), (3, 7, 5, b"=" + shared + b"?====")]
    found = dict(repeats.maximal_repeats(parts, least=20))
    assert found == {20: [(1, 3), (2, 1), (3, 8)], 21: [(2, 1), (3, 8)]}


def test_secrets_below_nested_encodings_map_to_their_source():
    inner = "password=%41bcdefghijklmnop"
    coded = base64.b64encode(gzip.compress(base64.b64encode(inner.encode()))).decode()
    text = f"see {coded} and \\u0041KIAABCDEFGHIJKLMNOP"
    spans = [(text[a:b], secrets.KINDS[kind], depth) for a, kind, b, depth in secrets.find_spans(text)]
    assert spans[0][0].rstrip("=") == coded.rstrip("=") and spans[0][1] == "assign" and spans[0][2] >= 2
    assert spans[1] == ("\\u0041KIAABCDEFGHIJKLMNOP", "access", 1)
    assert secrets.redact(None) is None and secrets.find_spans("%41" * 3 + "plain") == []


def test_an_encoded_secret_is_found_wherever_it_stands():
    coded = base64.b64encode(b"password=abcdefghijklmnop").decode().rstrip("=")
    outer = base64.b64encode(f"{coded} {coded}".encode()).decode().rstrip("=")
    text = f"{coded} then {coded}, {outer} and {outer}"
    assert [text[a:b] for a, _, b, _ in secrets.find_spans(text)] == [coded, coded, outer, outer]
    assert secrets.redact(text) == "[secret] then [secret], [secret] and [secret]"


def test_secrets_in_wrapped_escaped_and_unclean_base64():
    secret = b"password=abcdefghijklmnop"

    def coded(data: bytes) -> str:
        return base64.b64encode(data).decode().rstrip("=")

    packed = coded(gzip.compress(random.Random(1).randbytes(60).hex().encode() + b" " + secret, mtime=0))
    wrapped = "\n".join(packed[i:i + 32] for i in range(0, len(packed), 32))
    assert 0 < len(packed) % 32 < 20
    plain = coded(secret)
    coloured, latin = coded(gzip.compress(b"\x1b[31m" + secret + b"\x1b[0m")), coded(b"caf\xe9 " + secret)
    for run, text in ((wrapped, f"see\n{wrapped}\n"), (plain, f"data%3D{plain} end"), (plain, f"data\\u003d{plain} end"),
                      (coloured, f"log {coloured}"), (latin, f"log {latin}"), (coloured, f"{coloured}\nhello there"),
                      (plain, f"{plain}\nhello there")):
        assert [text[a:b] for a, kind, b, _ in secrets.find_spans(text) if kind == 0] == [run], text


def test_encoded_secrets_behind_a_path_or_prefix():
    secret = b"password=abcdefghijklmnop"
    for coded in (base64.b64encode(secret).decode().rstrip("="), base64.b64encode(gzip.compress(secret, mtime=0)).decode().rstrip("=")):
        for prefix in ("https://x.io/", "v1_", "path/", "Basic-", "a/bc/", "12-"):
            text = f"see {prefix}{coded} now"
            assert [text[a:b] for a, kind, b, _ in secrets.find_spans(text) if kind == 0] == [coded], text
            assert secrets.redact(text) == f"see {prefix}[secret] now"
    assert secrets.find_spans("see https://example.com/some/long/path_to-a/file-with-many_parts/index") == []


def test_packing_round_trip(docs):
    vocabulary = f"{tokens.folder()}/byte_bpe_50k.json"
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(vocabulary)
    pieces = packing.pack(docs, vocabulary, window=64).toPandas().sort_values(["sequence_id", "offset"])
    full = pieces.groupby("sequence_id").length.sum()
    assert (full.iloc[:-1] == 64).all() and (pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset).all()
    for number, text in enumerate(odd_texts(), 1):
        ids = b"".join(pieces[pieces.doc_id == number].sort_values("start").ids)
        assert np.frombuffer(ids, "<u2").tolist() == [*encoder.encode(text or "", add_special_tokens=False).ids, 0]


def test_token_counts_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokens.folder(), "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    found = by_id(token_counts.count_tokens(docs, path))
    assert [found[i]["n_tokens"] for i in found] == [len(model.encode(odd_texts()[i - 1] or "")) for i in found]


def test_exact_and_near_benchmark_matches(spark):
    item = prose(9, 14)
    changed = item.split()
    changed.insert(7, "very")
    rows = [(1, f"Well, {item.upper()}!"), (2, " ".join(changed)), (3, None), (4, "nothing here"), (5, "short one.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "Short-one"), (4, "")], "item_id long, text string")
    found = by_id(decontaminate.contamination(docs, items))
    unnamed = spark.createDataFrame([(None, item), (None, "short one"), (4, "short one")], "item_id long, text string")
    assert {k: (r["n_hit"], r["n_items"], r["items"]) for k, r in by_id(decontaminate.contamination(docs, unnamed)).items()} == {
        1: (14, 1, []), 2: (0, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (2, 2, ["4"])}
    assert {k: (r["n_hit"], r["items"]) for k, r in found.items()} == {
        1: (14, ["1"]), 2: (0, []), 3: (0, []), 4: (0, []), 5: (2, ["3"])}
    kinds = {r["doc_id"]: set(r["kinds"]) for r in decontaminate.find(docs, items, slack=2)[1].collect()}
    assert kinds[1] >= {"exact"} and kinds[2] == {"near"}


def test_near_copies_equal_all_pairs(spark):
    texts = [prose(i % 7, 120) + " " + prose(50 + i, i % 5) for i in range(60)] + [None, "", "a b"]
    found = by_id(simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    prints = [simhash.fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            root[a] = min(root[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= 4)
    assert [found[i]["component_id"] for i in range(len(texts))] == root


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(1, 40)] + [(100, 99), (7, 7)], "u long, v long")
    assert {r["node"]: r["root"] for r in components.smallest_reachable(links).collect()} == {
        **dict.fromkeys(range(1, 41), 1), 99: 99, 100: 99}


def test_word_pair_model_prefers_seen_text(spark):
    training = spark.createDataFrame([(i, prose(i % 3, 50)) for i in range(30)], "doc_id long, text string")
    docs = spark.createDataFrame([(1, prose(0, 50)), (2, " ".join(sorted(prose(0, 50).split()))), (3, None), (4, "unseen")],
                                 "doc_id long, text string")
    found = by_id(language_model.score(docs, training))
    counts = Counter(w for i in range(30) for w in [*prose(i % 3, 50).split(), ""])
    total = sum(counts.values())
    base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in [*prose(0, 50).split(), ""])
    assert found[1]["base_score"] == pytest.approx(base) and found[1]["score"] > found[2]["score"]
    assert (found[3]["n_tokens"], found[4]["n_known"], found[1]["train_tokens"]) == (1, 1, total)


def test_earliest_line_stays(spark):
    line = "This LINE stands in several of the texts here"
    rows = [(1, f"a\n{line}\nb"), (2, f"{line.lower()}\nc\n  {line}"), (3, None)]
    found = by_id(lines.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["text"] for i in (1, 2, 3)] == [rows[0][1], "c\n", None]
    assert [(r["start"], r["first_doc"], r["first_start"]) for r in found[2]["removed"]] == [(0, 1, 2), (48, 1, 2)]


def test_short_lines_and_passages_inside_lines_are_met(spark):
    passage = "The boat went out at night. It came back with no fish at all!"
    rows = [(1, f"Chapter one\n{passage}\n这一段没有空格但是很长\nMr. Grey slept."),
            (2, f"chapter  ONE\nHe said so. {passage} Nobody knew.\n这一段没有空格但是很长\nMr. Brown woke.")]
    found = by_id(lines.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1]["text"] == rows[0][1] and found[2]["text"] == "He said so. Nobody knew.\nMr. Brown woke."
    assert [r["is_line"] for r in found[2]["removed"]] == [1, 0, 0, 1]


def test_group_limits_drop_what_stands_out(spark):
    rows = [(i, prose(i, 80), "en", "web") for i in range(300)] + [(900, "### " * 40 + prose(1, 60), "en", "web"), (901, None, None, None)]
    measured = quality.measures(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    verdicts = by_id(quality.judge(measured, quality.limits(measured)))
    assert sum(verdicts[i]["within"] for i in range(300)) >= 297 and not verdicts[900]["within"] and not verdicts[901]["within"]


def test_a_small_source_has_limits_of_its_own(spark):
    rows = [(i, prose(i, 80), "en", "web") for i in range(300)]
    rows += [(1000 + i, "# " * 50 + prose(i, 80), "en", "notes") for i in range(60)]
    measured = quality.measures(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    verdicts = by_id(quality.judge(measured, quality.limits(measured)))
    assert sum(verdicts[1000 + i]["within"] for i in range(60)) >= 58


def test_languages_are_told_apart(spark):
    german = "der die das und nicht eine auf dem haus schön über für straße licht".split()
    rows = [(i, prose(i, 30) if i % 2 else " ".join(random.Random(i).choices(german, k=30)), "en" if i % 2 else "de") for i in range(80)]
    docs = spark.createDataFrame([*rows, (90, None, "en"), (91, "12 !?", "en"), (92, "licht", None), (93, "½ ² ①", "en")], "doc_id long, text string, lang string")
    found = by_id(language_id.identify(docs, language_id.fit(docs)))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [found[i]["lang_pred"] for i in (90, 91, 92, 93)] == ["und", "und", "de", "und"]


def test_short_texts_can_be_too_far_from_every_language(spark):
    rows = [(i, prose(i, 80), "en") for i in range(60)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert not any(model.predict(prose(i, 6))[2] for i in range(100, 130))
    assert all(model.predict(t)[2] for t in ("qxzjk vvkqz xjjqk zzxqv", "ελληνικά κείμενα εδώ", "这里是另一种语言的短文"))


def test_empty_tables(empty, docs):
    vocabulary = tokens.folder()
    items = empty.selectExpr("doc_id as item_id", "text")
    for df in (repeats.without_repeats(empty), secrets.find_secrets(empty), packing.pack(empty, f"{vocabulary}/byte_bpe_50k.json"),
               decontaminate.contamination(empty, items), simhash.near_duplicates(empty), lines.without_repeats(empty),
               language_id.identify(empty, language_id.fit(empty)), language_model.score(empty, empty),
               quality.judge(quality.measures(empty), quality.limits(quality.measures(empty)))):
        assert df.count() == 0
    assert decontaminate.contamination(docs, items).filter("n_hit = 0").count() == len(odd_texts())
