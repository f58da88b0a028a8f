"""Routing rules as a changelog: versions over time, rules in force, and matching.

The rule tables are configuration (a row per source table and operation, plus a
short changelog); they do not grow with the change feed.  Matching a change to the
rule in force at its arrival is an as-of lookup: the rule changelog is turned into
non-overlapping validity intervals per key, and each change joins exactly one of
them with an equality on the key and a range condition on the time.  The interval
table is broadcast after its size is checked, so the change feed itself is
never shuffled for routing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RULE_COLUMNS = ["source_table", "operate_type", "sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend"]
KEY = ["source_table", "operate_type"]
UPSERT_OPS = ("+I", "+U")
BROADCAST_BYTES = 10_000_000


def project_rules(table: DataFrame) -> DataFrame:
    """The seven rule columns of a rule table, in order, names in snake_case."""
    return table.select(*RULE_COLUMNS)


def rule_changelog(route_rules: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """The rules as one changelog: the starting snapshot as inserts, then the changes.

    Columns: ``seq`` (NULL for the snapshot, else ``rule_seq``), ``op``, ``at`` (when the
    change was committed; NULL for the snapshot) and the seven rule columns.
    """
    snapshot = project_rules(route_rules).select(
        F.lit(None).cast("bigint").alias("seq"), F.lit("+I").alias("op"), F.lit(None).cast("timestamp").alias("at"),
        *RULE_COLUMNS,
    )
    changes = rule_changes.select(F.col("rule_seq").alias("seq"), "op", F.col("changed_at").alias("at"), *RULE_COLUMNS)
    return snapshot.unionByName(changes)


def changelog_upserts(changelog: DataFrame) -> DataFrame:
    """Inserts and after-images only: retractions (``-U``, ``-D``) dropped."""
    return changelog.where(F.col("op").isin(*UPSERT_OPS))


def rule_timeline(route_rules: DataFrame, rule_changes: DataFrame, honor_deletes: bool = True) -> DataFrame:
    """Versions of each rule, applying the changelog in ``rule_seq`` order.

    ``+I`` and ``+U`` start a version at ``changed_at`` and end the key's open one;
    ``-D`` ends the open version when ``honor_deletes``; ``-U`` alone ends nothing.
    Starting rules have ``valid_from`` NULL.  Columns: the seven rule columns,
    ``valid_from``, ``valid_to`` (NULL while in force).
    """
    log = rule_changelog(route_rules, rule_changes)
    kept = log.where(F.col("op").isin(*UPSERT_OPS, *(["-D"] if honor_deletes else [])))
    events = kept.select(*RULE_COLUMNS, "at", F.col("seq").alias("rule_seq"),
                         F.col("op").isin(*UPSERT_OPS).alias("starts"))
    w = Window.partitionBy(*KEY).orderBy(F.col("rule_seq").asc_nulls_first())
    return (
        events
        .withColumn("valid_to", F.lead("at").over(w))
        .where(F.col("starts"))
        .select(*RULE_COLUMNS, F.col("at").alias("valid_from"), "valid_to", "rule_seq")
    )


def current_rules(route_rules: DataFrame, rule_changes: DataFrame, honor_deletes: bool = False) -> DataFrame:
    """Rules in force after the whole changelog (one row per key still in force)."""
    return rule_timeline(route_rules, rule_changes, honor_deletes).where(F.col("valid_to").isNull()).select(
        *RULE_COLUMNS
    )


def rules_in_force(route_rules: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Non-overlapping validity intervals of the rule in force per key.

    At time ``t`` the rule of a key is the ``+I``/``+U`` change with the greatest
    ``rule_seq`` among those with ``changed_at <= t``, else the starting rule.
    Retractions (``-U``, ``-D``) are ignored, as the routing job does.
    Columns: the seven rule columns, ``valid_from`` (NULL = always), ``valid_to``.
    """
    ups = changelog_upserts(rule_changes).select(*RULE_COLUMNS, "changed_at", "rule_seq")
    instants = ups.select(*KEY, F.col("changed_at").alias("valid_from")).distinct()
    cand = instants.join(ups, KEY).where(F.col("changed_at") <= F.col("valid_from"))
    winners = cand.groupBy(*KEY, "valid_from").agg(
        F.max_by(F.struct(*[c for c in RULE_COLUMNS if c not in KEY]), "rule_seq").alias("r")
    ).select(*KEY, "r.*", "valid_from")
    first_change = instants.groupBy(*KEY).agg(F.min("valid_from").alias("valid_to"))
    initial = project_rules(route_rules).join(first_change, KEY, "left").select(
        *RULE_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"
    )
    w = Window.partitionBy(*KEY).orderBy("valid_from")
    later = winners.withColumn("valid_to", F.lead("valid_from").over(w)).select(*RULE_COLUMNS, "valid_from", "valid_to")
    return initial.unionByName(later)


def _maybe_broadcast(rules: DataFrame) -> DataFrame:
    """Broadcast the rule side if its text is at most ``BROADCAST_BYTES`` long.

    Rules are configuration and stay far below that; they are then computed once and turned into a local
    relation.  A larger rule set stays distributed and Spark picks the join; the result is the same.
    """
    size = rules.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size > BROADCAST_BYTES:
        return rules
    return F.broadcast(rules.sparkSession.createDataFrame(rules.collect(), rules.schema))


def match_at_arrival(changes: DataFrame, intervals: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Inner as-of join: each change with the rule of its (table, operation) in force at ``time_col``.

    Keys compare exactly; unmatched changes are dropped.
    """
    r = intervals.withColumnRenamed("source_table", "_rt").withColumnRenamed("operate_type", "_ro")
    cond = (
        (F.col("source_table") == F.col("_rt"))
        & (F.col("operation") == F.col("_ro"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col(time_col)))
        & (F.col("valid_to").isNull() | (F.col(time_col) < F.col("valid_to")))
    )
    return changes.join(_maybe_broadcast(r), cond, "inner").drop("_rt", "_ro", "valid_from", "valid_to")


def match_current(changes: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join of changes to one rule set on (table, operation); ``how`` may be ``left_anti``."""
    r = rules.withColumnRenamed("source_table", "_rt").withColumnRenamed("operate_type", "_ro")
    cond = (F.col("source_table") == F.col("_rt")) & (F.col("operation") == F.col("_ro"))
    out = changes.join(_maybe_broadcast(r), cond, how)
    return out if how in ("left_anti", "left_semi") else out.drop("_rt", "_ro")
