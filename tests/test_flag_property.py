"""The new-visitor flag against a direct statement of the rule, on random records.

Records are generated for the test: device ids that differ only by case or a trailing
space, ties in ``ts`` broken by ``seq``, and large and negative timestamps.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.operators import logs


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(
    st.integers(min_value=0, max_value=10_000),
    st.tuples(st.sampled_from(["m", "M", "m ", "n"]),
              st.sampled_from([-5, 0, 7, 7, 1_709_517_347_431, 4_000_000_000_000])),
    min_size=1, max_size=30,
))
def test_flag_matches_first_per_device(spark, rows):
    df = spark.createDataFrame([(s, mid, ts) for s, (mid, ts) in rows.items()], "seq long, mid string, ts long")
    got = {r.seq: r.is_new for r in logs.correct_new_visitors(df).collect()}
    first = {}
    for seq, (mid, ts) in rows.items():
        if mid not in first or (ts, seq) < first[mid]:
            first[mid] = (ts, seq)
    want = {seq: "1" if (ts, seq) == first[mid] else "0" for seq, (mid, ts) in rows.items()}
    assert got == want
