"""Dimension upserts against applying the changes one by one, on random changes.

Changes are generated for the test: a few keys, column lists that differ per change
(with spaces and empty items), payloads that lack listed columns or hold nulls.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.functions import jsonv
from shopflow.operators import dimensions as dims

COLS = ["id", "name", "status"]
change = st.tuples(
    st.sampled_from([1, 2, 3]),
    st.lists(st.sampled_from(["name", " status", "status", ""]), max_size=3),
    st.dictionaries(st.sampled_from(["name", "status", "extra"]), st.sampled_from(["x", "y", None, 7])),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=12))
def test_upserts_equal_sequential_application(spark, changes):
    rows, state = [], {}
    for seq, (key, listed, payload) in enumerate(changes, start=1):
        columns = "id," + ",".join(listed)
        data = {"id": key, **payload}
        rows.append((seq, json.dumps({"data": data}), "dim_t", columns, None))
        row = state.setdefault(str(key), {})
        for c in [c.strip() for c in columns.split(",") if c.strip()]:
            v = data.get(c)
            row[c] = None if v is None else str(v)
    df = spark.createDataFrame(rows, "seq long, body string, sink_table string, sink_columns string, sink_pk string")
    df = df.withColumn("data", jsonv.as_map(jsonv.parse(jsonv.keep_numbers("body")), "$.data"))
    got = {(r.key_value, r.column_name): r.value for r in dims.snapshot(dims.dimension_cells(df)).collect()}
    want = {(k, c): v for k, row in state.items() for c, v in row.items()}
    assert got == want
