"""The sliced bounce operator against a direct Python statement of the rule, on random rows.

Rows are generated for the test: few devices, timestamps clustered around slice
boundaries, ties in ``ts``, and ``last_page_id`` absent, empty, blank or set.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.operators import visitors

TIMEOUT = 30_000
SLICE = 60_000


def brute(rows):
    out = set()
    by_mid = {}
    for r in rows:
        by_mid.setdefault(r[1], []).append(r)
    for pages in by_mid.values():
        pages.sort(key=lambda r: (r[2], r[0]))
        for i, (seq, _, ts, _, last) in enumerate(pages):
            if last not in (None, ""):
                continue
            nxt = pages[i + 1] if i + 1 < len(pages) else None
            kept = nxt is not None and nxt[4] not in (None, "") and nxt[2] - ts < TIMEOUT
            if not kept:
                out.add(seq)
    return out


row = st.tuples(
    st.sampled_from(["a", "b", "A", "a "]),
    st.integers(min_value=0, max_value=4).map(lambda k: k * SLICE) | st.integers(min_value=0, max_value=300_000),
    st.integers(min_value=-2 * TIMEOUT, max_value=2 * TIMEOUT),
    st.sampled_from([None, "", " ", "home"]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_bounces_match_brute_force(spark, raw):
    rows = [(i + 1, mid, max(0, base + off), "p", last) for i, (mid, base, off, last) in enumerate(raw)]
    df = spark.createDataFrame(rows, "seq long, mid string, ts long, page_id string, last_page_id string")
    got = {r.seq for r in visitors.bounces(df, TIMEOUT, slice_ms=SLICE).collect()}
    assert got == brute(rows)
