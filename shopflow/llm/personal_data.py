"""Personal data in texts: fixed patterns, and looser candidates that boosted trees accept or reject.

Fixed patterns miss what stands too close together, is written in groups of another kind, or is spelled
out.  Loose patterns propose such spans, which may overlap.  Each is described by its format and by the
characters around it; gradient-boosted trees score it, and a limit per kind, set on examples that the
trees did not see, decides.  Texts are only touched by Spark's own expressions: the trees become nested
conditions, so finding needs one scan and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm import texts

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

#: The fixed patterns.  Matches begin where a run of their characters does and never give any back, so long runs cost no more than short ones.
FIXED = {
    EMAIL: r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[ -]?[0-9])++",
    PHONE: r"\+[0-9][ ().0-9-]+[0-9]",
}
_INTERNATIONAL = r"(?<![0-9+])(?:\+|00)[1-9][0-9]{0,2}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){%d}(?![0-9])"
#: Loose patterns.  Those of one kind overlap where it is unclear how far a span reaches.
LOOSE = [
    (EMAIL, r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}"
            r"(?:(?: ?[\[(] ?dot ?[\])] ?| dot |\.)[A-Za-z0-9-]{2,63}){1,4}"),
    (EMAIL, r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} at [A-Za-z0-9-]{1,63}(?: dot [A-Za-z0-9-]{2,63}){1,4}"),
    (IP, r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    (CARD, r"(?<![0-9])[0-9]{12,19}(?![0-9])"),
    (CARD, r"(?<![0-9])[0-9]{4}([ ./_-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{1,7})?(?![0-9])"),
    *[(PHONE, _INTERNATIONAL % groups) for groups in (2, 3, 4)],
    (PHONE, r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
]

#: What texts with a spelled-out address contain.
_SPELLED = ("[at", "(at", "[ at", "( at", " dot ")

_PERSONAL = r"(?i)phone|mobile|\btel\b|\bcall|\bfax|card|visa|contact|mail|write to|address|\bip\b|reach"
_TECHNICAL = r"(?i)order|invoice|isbn|issn|version|\bid\b|serial|tracking|\bref|\bpart\b|build|release|\bsku\b|total"
_CERTAIN = 2 ** 31 - 1  # rank of the fixed patterns' spans
_AROUND = 24  # characters before a span that count as its context


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str, step: int = 500) -> Column:
    """All matches in order: ``start, end`` in code points, ``value``, and a little of the text ``before`` and ``after``.

    Places are summed up in blocks of ``step`` matches, so that a text with very many of them stays cheap.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.struct(
        F.length(g).alias("size"), F.right(g, F.lit(_AROUND)).alias("ending"), F.left(g, F.lit(2)).alias("beginning")))
    found = F.struct(gaps.alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))
    span = "struct<start:int,end:int,value:string,before:string,after:string>"

    def block(all_: Column, first: Column) -> Column:
        values = F.slice(all_["values"], first, step)

        def add(done: Column, value: Column) -> Column:
            at = first + F.size(done["spans"])
            gap, start = F.get(all_["gaps"], at - 1), done["end"] + F.get(all_["gaps"], at - 1)["size"]
            end = start + F.length(value)
            one = F.struct(start.alias("start"), end.alias("end"), value.alias("value"), gap["ending"].alias("before"),
                           F.get(all_["gaps"], at)["beginning"].alias("after"))
            return F.struct(end.alias("end"), F.array_append(done["spans"], one).alias("spans"))

        return F.aggregate(values, F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{span}>").alias("spans")), add)

    def moved(done: Column, part: Column) -> Column:
        spans = F.transform(part["spans"], lambda s: s.withField("start", s["start"] + done["end"])
                            .withField("end", s["end"] + done["end"]))
        return F.struct((done["end"] + part["end"]).alias("end"), F.array_append(done["parts"], spans).alias("parts"))

    def placed(all_: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_["values"]), F.lit(1)), F.lit(step)),
                             lambda first: block(all_, first))
        start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<array<{span}>>").alias("parts"))
        return F.aggregate(blocks, start, moved, lambda done: F.flatten(done["parts"]))

    return _let(found, placed)


def _if_any(text: Column, signs: tuple[str, ...], found: Column) -> Column:
    """``found``, or nothing where the text holds none of the signs; without signs, where it holds no digit."""
    present = reduce(Column.__or__, [F.contains(text, F.lit(s)) for s in signs]) if signs else text.rlike("[0-9]")
    return F.when(present, found).otherwise(F.array())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def is_valid(kind: int, value: Column) -> Column:
    """Whether a match of the fixed pattern of its kind counts."""
    size = F.length(_digits(value))
    return {
        EMAIL: F.lit(True),
        IP: value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
        CARD: size.between(12, 19) & _luhn(_digits(value)),
        PHONE: size.between(9, 15),
    }[kind]


def fixed_spans(text: Column) -> Column:
    """``kind, start, end`` of everything the fixed patterns find, kind by kind."""
    def spans(kind: int, pattern: str) -> Column:
        right = F.filter(matches(text, pattern), lambda m: is_valid(kind, m["value"]))
        return F.transform(right, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    return F.concat(
        *[_if_any(text, (sign,), spans(kind, FIXED[kind])) for kind, sign in ((EMAIL, "@"), (PHONE, "+"))],
        _if_any(text, (), F.concat(*[spans(kind, FIXED[kind]) for kind in (IP, CARD)])))


def features(kind: Column, value: Column, before: Column, after: Column) -> Column:
    """What the trees see of a candidate: its format, and the characters and hints around it."""
    groups = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    digits = _digits(value)
    parts = F.transform(groups, lambda g: F.length(g))
    return F.array(*[c.cast("double") for c in (
        kind, F.length(digits), F.size(groups), F.coalesce(F.array_max(parts), F.lit(0)), F.coalesce(F.get(parts, F.lit(0)), F.lit(0)),
        F.coalesce(_luhn(digits), F.lit(False)), is_valid(IP, F.replace(F.replace(value, F.lit("["), F.lit("")), F.lit("]"), F.lit(""))),
        value.rlike(r"^(?:\+|00)|[(\[]"), F.size(F.array_distinct(F.split(digits, ""))),
        before.rlike(r"[A-Za-z0-9_]$|[A-Za-z0-9][./:=-]$") | after.rlike(r"^[A-Za-z0-9_]|^[./:=-][A-Za-z0-9]"),
        before.rlike(_PERSONAL), before.rlike(_TECHNICAL))])


def examples(spark: SparkSession, n: int = 6000) -> DataFrame:
    """``kind, value, before, after, label``: made-up candidates, half of them personal data.

    No table tells which numbers and addresses are personal, so the trees learn from these.  Every form is
    drawn by a hash of the row's number, so the rows are always the same.
    """
    def draw(salt: int, size: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(size)).cast("int")

    def digits(salt: int, size: int) -> Column:
        return F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10 ** size)).cast("string"), size, "0")

    def one_of(salt: int, *choices: str | Column) -> Column:
        return F.get(F.array(*[c if isinstance(c, Column) else F.lit(c) for c in choices]), draw(salt, len(choices)))

    def grouped(number: Column, gap: Column, *ends: int) -> Column:
        return F.concat_ws("", *[x for a, b in zip((0, *ends), (*ends, 19)) for x in (
            F.when(F.length(number) > a, gap if a else F.lit("")), F.substring(number, a + 1, b - a))])

    good = draw(0, 2) == 1
    name, host = one_of(1, "ann", "j.smith", "info", "max_m", "o-reilly"), one_of(2, "example", "mail-7", "post", "my-shop")
    body = F.concat(one_of(3, "3", "4", "5", "6", "7", "9"), digits(4, 10), F.substring(digits(5, 7), 1, 1 + draw(6, 7)))
    # the last digit that makes the number valid, or one that doesn't
    last = F.get(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")),
                          lambda d: _luhn(F.concat(body, d)) == good), F.lit(0))
    card, gap = F.concat(body, last), one_of(7, " ", "-", ".", "")
    area, line = digits(8, 3), F.concat(digits(9, 3), one_of(10, "-", " ", "."), digits(11, 4))
    phone = one_of(12, F.concat(F.lit("+1 ("), area, F.lit(") "), line), F.concat(F.lit("("), area, F.lit(") "), line),
                   F.concat(area, F.lit("-"), digits(9, 3), F.lit("-"), digits(11, 4)),
                   F.concat(one_of(13, "+", "00"), F.lit("4"), digits(8, 1), F.lit(" "), digits(9, 3), F.lit(" "), digits(11, 7)),
                   F.concat(F.lit("+33 6 "), digits(8, 2), *[x for s in (9, 10, 11) for x in (F.lit(" "), digits(s, 2))]))
    octets = [F.pmod(F.xxhash64("id", F.lit(20 + i)), F.lit(256)).cast("string") for i in range(4)]
    ip = one_of(14, F.concat_ws(".", *octets), F.concat_ws("[.]", *octets))
    value = F.when(good, F.element_at(F.array(
        one_of(15, F.concat(name, F.lit(" [at] "), host, F.lit(".com")), F.concat(name, F.lit(" (at) "), host, F.lit(" (dot) org")),
               F.concat(name, F.lit(" at "), host, F.lit(" dot com"))),
        ip, grouped(card, gap, 4, 8, 12), phone), F.col("kind") + 1)).otherwise(F.element_at(F.array(
            F.concat(one_of(16, "look", "meet us", "arrive"), F.lit(" at "), host, F.lit("."), one_of(17, "We", "The", "com", "It")),
            F.concat_ws(".", *octets[:3], (256 + F.pmod(F.xxhash64("id", F.lit(25)), F.lit(700))).cast("string")),
            grouped(card, gap, 4, 8, 12),
            # a number that goes on into the next one, or is too short or too long for a telephone
            one_of(18, F.concat(phone, F.lit(" "), digits(19, 3)), F.concat(phone, F.lit("."), digits(19, 2), F.lit("."), digits(20, 3)),
                   F.concat(F.lit("+"), digits(9, 3), F.lit(" "), digits(19, 4)), F.concat(digits(9, 3), F.lit("."), line))),
            F.col("kind") + 1))
    # some valid forms are part of something longer, or named as something else
    role = F.when(good, draw(26, 8)).otherwise(draw(26, 6) + 2)
    before = F.when(role == 0, one_of(27, "version ", "order ", "tracking ", "serial id ")).when(role == 1, one_of(28, "x", "a1f", "9.", "v="))
    before = before.otherwise(one_of(29, "", " ", "call ", "my card ", "so the ", ". ", ", ", "\n", "contact: "))
    return (spark.range(0, n, 1, 2).withColumn("kind", F.pmod("id", F.lit(4)).cast("int"))
            .select("id", "kind", value.alias("value"), before.alias("before"), one_of(30, "", " ", ".", ", ", "\n", " t").alias("after"),
                    (good & (role > 1)).cast("double").alias("label")))


@dataclass(frozen=True)
class Judge:
    """Boosted trees as text, their weights, and the least score that each kind needs."""

    trees: tuple[str, ...]
    weights: tuple[float, ...]
    limits: tuple[float, ...]

    def score(self, described: Column) -> Column:
        """The trees' weighted sum for one array of features, as nested conditions."""
        def node(lines: Iterator[str]) -> Column:
            line = next(lines).strip()
            if line.startswith("Predict"):
                return F.lit(float(line.split()[1]))
            feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
            low = node(lines)
            next(lines)  # "Else", with the opposite condition
            return F.when(F.get(described, F.lit(int(feature))) <= float(limit), low).otherwise(node(lines))

        return reduce(Column.__add__, [w * node(iter(t.splitlines()[1:])) for t, w in zip(self.trees, self.weights)])


def fit(labelled: DataFrame, precision: float = 0.98, rounds: int = 12) -> Judge:
    """Learn from ``id, kind, value, before, after, label``; a third of the rows only set the limits.

    A kind's limit is the lowest score above which at least ``precision`` of those rows are personal data.
    A kind that never gets there is not added to.
    """
    rows = labelled.select("kind", "label", (F.pmod(F.xxhash64("id"), F.lit(3)) == 0).alias("held"),
                           features(F.col("kind"), F.col("value"), F.col("before"), F.col("after")).alias("described"))
    model = (GBTClassifier(featuresCol="x", labelCol="label", maxIter=rounds, maxDepth=4, stepSize=0.3, seed=1)
             .fit(rows.where(~F.col("held")).select("label", array_to_vector("described").alias("x"))))
    judge = Judge(tuple(t.toDebugString for t in model.trees), tuple(model.treeWeights), ())
    scored = rows.where("held").select("kind", "label", judge.score(F.col("described")).alias("score"))
    from_top = Window.partitionBy("kind").orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, 0)
    limits = dict(scored.withColumn("right", F.avg("label").over(from_top)).where(F.col("right") >= precision)
                  .groupBy("kind").agg(F.min("score")).collect())
    return Judge(judge.trees, judge.weights, tuple(limits.get(k, float("inf")) for k in range(len(KINDS))))


def _added(text: Column, judge: Judge) -> Column:
    """``kind, start, end, rank`` of the candidates that reach their kind's limit; ``rank`` is their length."""
    def described(kind: int, pattern: str) -> Column:
        return F.transform(matches(text, pattern), lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
            features(F.lit(kind), m["value"], m["before"], m["after"]).alias("described")))

    proposed = F.concat(
        _if_any(text, _SPELLED, F.concat(*[described(kind, pattern) for kind, pattern in LOOSE if kind == EMAIL])),
        _if_any(text, (), F.concat(*[described(kind, pattern) for kind, pattern in LOOSE if kind != EMAIL])))
    limits = F.array(*map(F.lit, judge.limits))
    return F.transform(F.filter(proposed, lambda c: judge.score(c["described"]) >= F.get(limits, c["kind"])), lambda c: F.struct(
        c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"), (c["end"] - c["start"]).alias("rank")))


def _wins(all_: Column) -> Callable[[Column, Column], Column]:
    """Whether no rival of a span beats it.  Rivals are next to it, as each pattern proposes a place once."""
    def wins(span: Column, at: Column) -> Column:
        def beaten(step: int) -> Column:
            other = F.when(at + step >= 0, F.get(all_, at + step))
            above = (other["rank"] >= span["rank"]) if step < 0 else (other["rank"] > span["rank"])
            return F.coalesce((other["kind"] == span["kind"]) & (other["start"] < span["end"]) & (other["end"] > span["start"])
                              & above & (span["rank"] < _CERTAIN), F.lit(False))
        return ~reduce(Column.__or__, [beaten(step) for step in (-4, -3, -2, -1, 1, 2, 3, 4)])
    return wins


def personal_spans(text: Column, judge: Judge) -> Column:
    """``fixed`` and ``spans``: arrays of ``start, kind, end``, sorted; ``fixed`` holds those of the fixed patterns.

    ``spans`` holds all of these and what the trees add.  An added span yields to one of its kind that overlaps
    it and is as long; those of the fixed patterns always stay.  Offsets count code points, ends are exclusive.
    A null text is empty and has none.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    certain = F.transform(fixed_spans(text), lambda s: s.withField("rank", F.lit(_CERTAIN)))

    def ordered(spans: Column) -> Column:
        return F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))

    return _let(F.array_sort(F.concat(certain, _added(text, judge))), lambda all_: F.struct(
        ordered(F.filter(all_, lambda s: s["rank"] == _CERTAIN)).alias("fixed"),
        ordered(F.filter(all_, _wins(all_))).alias("spans")))


def redacted(text: Column, judge: Judge, mark: str = "[personal]") -> Column:
    """The text with every span, or group of overlapping ones, replaced by ``mark``; a null text stays null."""
    def cut(done: Column, span: Column) -> Column:
        part = F.substring(done["text"], done["at"] + 1, span["start"] - done["at"])
        return F.struct(done["text"].alias("text"), F.greatest(done["at"], span["end"]).alias("at"), F.when(
            span["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], F.array(part, F.lit(mark)))).alias("out"))

    start = F.struct(text.alias("text"), F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(personal_spans(text, judge)["spans"], start, cut, lambda done: F.concat(
        F.array_join(done["out"], ""), F.substring(done["text"], done["at"] + 1, F.length(done["text"]))))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data of each kind the fixed patterns find in every document, and where all of it is."""
    found = texts.documents(spark, tables_dir).select(
        "doc_id", personal_spans(F.col("text"), fit(examples(spark))).alias("found")).select("doc_id", "found.*")

    def count(kind: int) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    def labels(spans: str) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(labels("fixed"), 256).alias("base_sha256"),
                        labels("spans").alias("spans"))
