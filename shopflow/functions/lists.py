"""Comma-separated name lists as they appear in routing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_names(s: Column | str) -> Column:
    """Split on commas, trim each item and drop empty items; case is kept.

    NULL text gives NULL.
    """
    s = F.col(s) if isinstance(s, str) else s
    items = F.transform(F.split(s, ","), lambda x: F.trim(x))
    return F.filter(items, lambda x: F.length(x) > 0)


def key_columns(sink_pk: Column | str) -> Column:
    """Key column names of a rule: ``sink_pk`` split like ``split_names``; NULL means ``id``."""
    pk = F.col(sink_pk) if isinstance(sink_pk, str) else sink_pk
    return F.when(pk.isNull(), F.array(F.lit("id"))).otherwise(split_names(pk))
