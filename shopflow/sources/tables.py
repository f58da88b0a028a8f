"""Landed input tables, one Parquet file or directory per table under a folder.

``log_lines`` and ``change_lines`` are raw topic landings; ``route_rules`` and
``rule_changes`` hold the routing rules and their changelog; ``dim_user_prior``
is a stored dimension table.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
CHANGE_LINES = "change_lines"
ROUTE_RULES = "route_rules"
RULE_CHANGES = "rule_changes"
DIM_USER_PRIOR = "dim_user_prior"

PARSE_PARTITIONS = "spark.shopflow.parse.partitions"


def table_path(tables_dir: str, name: str) -> str:
    """``<name>.parquet`` under the folder; a bare ``<name>`` folder is used when only that
    exists locally.  Folders given as URIs (``hdfs://``, ``s3a://``, ``file:``) use
    ``<name>.parquet``.
    """
    path = os.path.join(tables_dir, f"{name}.parquet")
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", tables_dir) or os.path.exists(path):
        return path
    bare = os.path.join(tables_dir, name)
    return bare if os.path.exists(bare) else path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, key: str = "seq") -> DataFrame:
    """Shuffle raw lines into as many partitions as ``spark.shopflow.parse.partitions`` says, before they are parsed.

    Off unless set.  It is for local runs on one small file, which a single task would otherwise parse;
    on a cluster the scan has splits enough, and shuffling bodies would be waste.
    """
    partitions = int(df.sparkSession.conf.get(PARSE_PARTITIONS, "0"))
    return df.repartition(partitions, key) if partitions else df


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, LOG_LINES))


def change_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, CHANGE_LINES))


def route_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ROUTE_RULES)


def rule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RULE_CHANGES)


def dim_user_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DIM_USER_PRIOR)
