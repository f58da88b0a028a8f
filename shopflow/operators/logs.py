"""Behaviour-log parsing, validation, new-visitor correction and the three-way split.

A raw line is a *valid record* when its body is a JSON object whose ``common`` is an
object with ``mid`` a non-empty string (exact text), and whose ``ts`` is an integer
or a string of decimal digits (epoch milliseconds).  Other lines are quarantined with
one reason: ``bad_json``, ``no_mid`` or ``no_ts``.

Scale notes
-----------
* The body is parsed once, map-side, and only the narrow fields a query uses are
  carried through shuffles: every field below is a lazy column, and Catalyst prunes
  the ones a query never reads, also through the de-duplication aggregate.
* Replayed lines share a ``seq``; ``dedupe_lines`` removes them with one shuffle on
  ``seq``, which is uniform whatever the devices look like.
* The new-visitor flag is an aggregation (earliest ``(ts, seq)`` per device, combined
  map-side, so a device sending a third of all lines costs nothing extra) joined
  back on ``seq`` — the side already partitioned by ``seq`` is not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow import session
from shopflow.functions import jsonv

START_TOPIC = "dwd_start_log"
PAGE_TOPIC = "dwd_page_log"
DISPLAY_TOPIC = "dwd_display_log"

DIGITS = r"^[0-9]+$"

# ordering key of (ts, seq) as one decimal, so min/max run in hash aggregation
_SEQ_SPAN = 10**18


def order_key(ts: Column | str = "ts", seq: Column | str = "seq") -> Column:
    """One DECIMAL(38,0) that sorts like the pair ``(ts, seq)`` for 0 <= seq < 1e18."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    seq = F.col(seq) if isinstance(seq, str) else seq
    return ts.cast("decimal(38,0)") * F.lit(_SEQ_SPAN).cast("decimal(38,0)") + seq.cast("decimal(38,0)")


def seq_of_key(key: Column | str) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(key, F.lit(_SEQ_SPAN).cast("decimal(38,0)")).cast("bigint")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse raw log lines; adds ``mid``, ``ts``, ``reason`` (NULL when valid) and fields.

    Input columns: ``seq``, ``received_at``, ``body`` (others pass through).
    """
    df = jsonv.with_value(lines, jsonv.enclosed("body"), "_v")
    whole = jsonv.get("_v", jsonv.VALUE)
    mid_v = jsonv.get("_v", f"{jsonv.VALUE}.common.mid")
    ts_v = jsonv.get("_v", f"{jsonv.VALUE}.ts")
    ts_text = jsonv.text(ts_v)
    ts = (
        F.when(jsonv.is_integer(ts_v), F.try_variant_get(ts_v, "$", "bigint"))
        .when(jsonv.is_string(ts_v) & ts_text.rlike(DIGITS), ts_text.try_cast("bigint"))
    )
    mid_ok = jsonv.is_string(mid_v) & (F.length(jsonv.text(mid_v)) > 0)
    df = df.withColumn("mid", F.when(mid_ok, jsonv.text(mid_v))).withColumn("ts", ts)
    reason = (
        F.when(F.col("mid").isNotNull() & F.col("ts").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("_v").isNull() | ~jsonv.is_object(whole), F.lit("bad_json"))
        .when(F.col("mid").isNull(), F.lit("no_mid"))
        .otherwise(F.lit("no_ts"))
    )
    df = df.withColumn("reason", reason)
    start_v = jsonv.get("_v", f"{jsonv.VALUE}.start")
    page_v = jsonv.get("_v", f"{jsonv.VALUE}.page")
    last_page_v = jsonv.get("_v", f"{jsonv.VALUE}.page.last_page_id")
    displays = jsonv.as_array("_v", f"{jsonv.VALUE}.displays")
    err_code_v = jsonv.get("_v", f"{jsonv.VALUE}.err.error_code")
    during_v = jsonv.get("_v", f"{jsonv.VALUE}.page.during_time")
    return df.select(
        *[c for c in lines.columns],
        "mid",
        "ts",
        "reason",
        jsonv.text("_v", f"{jsonv.VALUE}.common.is_new").alias("claimed_is_new"),
        jsonv.present(start_v).alias("has_start"),
        jsonv.present(page_v).alias("has_page"),
        jsonv.text("_v", f"{jsonv.VALUE}.page.page_id").alias("page_id"),
        jsonv.text(last_page_v).alias("last_page_id"),
        F.when(jsonv.is_integer(during_v), F.try_variant_get(during_v, "$", "bigint")).alias("during_time"),
        jsonv.text("_v", f"{jsonv.VALUE}.common.ch").alias("channel"),
        jsonv.text("_v", f"{jsonv.VALUE}.start.entry").alias("start_entry"),
        F.coalesce(F.size(displays), F.lit(0)).alias("n_displays"),
        displays.alias("displays"),
        F.when(jsonv.is_integer(err_code_v), F.try_variant_get(err_code_v, "$", "bigint")).alias("error_code"),
        whole.alias("record"),
    )


def dedupe_lines(df: DataFrame) -> DataFrame:
    """One row per ``seq``: replays repeat a line exactly, so any copy will do."""
    return df.dropDuplicates(["seq"])


def dedupe_narrow(df: DataFrame) -> DataFrame:
    """``dedupe_lines`` for a projection of plain columns.

    Copies of a line are equal in every derived column, so ``distinct`` gives one
    row per ``seq``; it groups by hashing rather than sorting.
    """
    return df.distinct()


def valid_records(lines: DataFrame) -> DataFrame:
    """Valid records, each ``seq`` once."""
    return dedupe_lines(parse_log_lines(lines).where(F.col("reason").isNull()))


NARROW_FIELDS = (
    "seq", "received_at", "mid", "ts", "claimed_is_new", "has_start", "has_page", "page_id", "last_page_id",
    "during_time", "channel", "start_entry", "n_displays", "error_code",
)


def checkpointed_records(lines: DataFrame, fields: tuple[str, ...] = NARROW_FIELDS) -> DataFrame:
    """Valid records with some of their narrow fields (``seq`` among them), each ``seq`` once, written once.

    Queries that join a per-device result back to the records read them twice; an
    eager ``checkpoint()`` into the session's shared checkpoint folder makes the
    bodies parse once and cuts the lineage, so a lost executor re-reads the files
    instead of re-parsing.  The join back on ``seq`` then shuffles these narrow
    rows (the checkpoint keeps no partitioning), which costs far less than a second
    scan and parse of the raw bodies.
    """
    valid = parse_log_lines(lines).where(F.col("reason").isNull()).select(*fields)
    return session.checkpoint(dedupe_narrow(valid))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantined lines, each ``seq`` once, with their ``reason``."""
    return dedupe_lines(parse_log_lines(lines).where(F.col("reason").isNotNull()))


def first_record_seqs(records: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The ``seq`` of the earliest record by ``(ts, seq)`` per device (and extra keys).

    An aggregation, combined map-side, so hot devices cost no more than others.
    Duplicated lines do not change the minimum, so it may also run before de-duplication.
    """
    keys = ["mid"] + (by or [])
    return (
        records.groupBy(*keys)
        .agg(F.min(order_key()).alias("_first_key"))
        .select(*keys, seq_of_key("_first_key").alias("first_seq"))
    )


def correct_new_visitors(records: DataFrame) -> DataFrame:
    """Rewrite ``is_new``: ``'1'`` on each device's earliest record by ``(ts, seq)``, else ``'0'``.

    ``records`` must hold each ``seq`` once.  The incoming claim is never read.
    """
    firsts = first_record_seqs(records).select(F.col("first_seq").alias("seq"), F.lit("1").alias("_is_first"))
    return records.join(firsts, "seq", "left").withColumn(
        "is_new", F.coalesce(F.col("_is_first"), F.lit("0"))
    ).drop("_is_first")


def launch_logs(records: DataFrame) -> DataFrame:
    """Records with a ``start`` section (an empty object counts)."""
    return records.where(F.col("has_start"))


def page_logs(records: DataFrame) -> DataFrame:
    """Records with a non-null ``page`` and no ``start``."""
    return records.where(~F.col("has_start") & F.col("has_page"))


def impressions(records: DataFrame) -> DataFrame:
    """One row per element of ``displays``, on any valid record; ``display_pos`` from 1.

    ``display`` holds the element as VARIANT; the record's own columns come along.
    """
    return (
        records.where(F.col("n_displays") > 0)
        .select("*", F.posexplode("displays").alias("_pos", "display"))
        .withColumn("display_pos", (F.col("_pos") + 1).cast("int"))
        .drop("_pos")
    )


def split_rows(flagged: DataFrame, values: str | None = None) -> DataFrame:
    """The split of flagged records into launch, page and impression rows, in one pass.

    Columns: topic, seq, display_pos, mid, ts, is_new, page_id.  ``start`` beats
    ``page``; impressions come from any record and need only the element count, so
    the display array itself is not carried.  With ``values``, a column that holds the JSON of the
    ``record`` and of each impression ``shown``, every row also has its ``value``.
    """
    def row(topic: Column, pos: Column, value: str, at: Column | None = None) -> Column:
        fields = [topic.alias("topic"), pos.cast("int").alias("display_pos")]
        if values:
            text = F.col(f"{values}.{value}")
            fields.append((text if at is None else F.element_at(text, at.cast("int"))).alias("value"))
        return F.struct(*fields)

    topic = F.when(F.col("has_start"), F.lit(START_TOPIC)).when(F.col("has_page"), F.lit(PAGE_TOPIC))
    own = F.filter(F.array(row(topic, F.lit(0), "record")), lambda r: r["topic"].isNotNull())
    positions = F.filter(F.sequence(F.lit(0), F.col("n_displays")), lambda i: i > 0)
    shown = F.transform(positions, lambda i: row(F.lit(DISPLAY_TOPIC), i, "shown", i))
    return flagged.select(
        "seq", "mid", "ts", "is_new", "page_id", F.explode(F.concat(own, shown)).alias("_e")
    ).select(
        "_e.topic", "seq", "_e.display_pos", "mid", "ts", "is_new",
        F.when(F.col("_e.topic") != F.lit(START_TOPIC), F.col("page_id")).alias("page_id"),
        *(["_e.value"] if values else []),
    )


def with_topic_values(flagged: DataFrame) -> DataFrame:
    """Add ``values``: the JSON its topics receive for a record, from one parse of its ``body``.

    ``record`` is the whole record with only ``common.is_new`` replaced.  ``shown`` has a flat impression for
    each element of ``displays``: the element's fields, then ``ts``, every ``common`` field and ``page_id``; later
    parts win when keys clash, and an element that is no object adds no fields.
    """
    parsed = jsonv.with_value(jsonv.with_parsed(flagged, "body", "_v"), jsonv.as_array("_v", "$.displays"), "_displays")
    claim = jsonv.get("_v", "$.common.is_new")
    as_claimed = F.coalesce(jsonv.is_string(claim) & (jsonv.text(claim) == F.col("is_new")), F.lit(False))
    has_displays = F.size("_displays") > 0
    common = F.map_concat(
        F.map_filter(jsonv.as_map("_v", "$.common"), lambda k, v: k != F.lit("is_new")),
        F.create_map(F.lit("is_new"), F.col("is_new").cast("variant")),
    )
    parsed = jsonv.with_value(parsed, F.when(has_displays | ~as_claimed, common), "_common")
    tail = F.map_concat(
        F.create_map(F.lit("ts"), jsonv.get("_v", "$.ts")),
        F.map_filter("_common", lambda k, v: ~k.isin("page_id", "ts")),
        F.create_map(F.lit("page_id"), jsonv.get("_v", "$.page.page_id")),
    )
    parsed = jsonv.with_value(parsed, F.when(has_displays, tail), "_tail")
    parsed = jsonv.with_value(parsed, F.to_json("_tail"), "_tail_text")
    record = F.when(as_claimed, F.to_json("_v")).otherwise(F.to_json(F.map_concat(
        F.map_filter(jsonv.as_map("_v"), lambda k, v: k != F.lit("common")),
        F.create_map(F.lit("common"), F.to_variant_object("_common")),
    )))

    def own_fields(element: Column) -> Column:
        own = F.coalesce(jsonv.as_map(element), F.create_map().cast("map<string,variant>"))
        return F.to_json(F.map_filter(own, lambda k, v: ~F.map_contains_key("_tail", k)))

    def with_tail(own: Column) -> Column:
        """One object of two that share no key; the tail is written once for all impressions of a record."""
        joined = F.concat(F.substr(own, F.lit(1), F.length(own) - 1), F.lit(","), F.substr("_tail_text", F.lit(2)))
        return F.when(own == F.lit("{}"), F.col("_tail_text")).otherwise(joined)

    shown = F.transform(F.transform("_displays", own_fields), with_tail)
    return jsonv.with_value(parsed, F.struct(record.alias("record"), shown.alias("shown")), "values").drop(
        "_v", "_displays", "_common", "_tail", "_tail_text")


def split_topic_rows(flagged: DataFrame) -> DataFrame:
    """``split_rows`` plus ``value``: the JSON each output topic receives."""
    return split_rows(with_topic_values(flagged), "values")
