"""Reconciliation against a brute-force Python version on random small fact sets (made up)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.catalogue import CLEAN_CATALOGUE, default_catalogue
from ledgerlake.operators import reconcile

TAGS = list(CLEAN_CATALOGUE["revenue"][1][:3]) + ["UnlistedRevenueTag"]
FRAMES = ["CY2021", "CY2021Q1", "CY2021Q2", "CY2021Q3", "CY2021Q4", "CY2022Q1", "FY2021", "CY2021Q2I"]
SCHEMA = ("concept string, ticker string, tag string, start date, end date, val bigint, accn string, fy int, "
          "fp string, form string, filed date, frame string")

fact = st.tuples(
    st.sampled_from(["AAA", "BBB"]), st.sampled_from(TAGS), st.sampled_from(FRAMES),
    st.integers(-50, 500), st.sampled_from(["a1", "a2", "a3"]), st.integers(0, 3),
    st.sampled_from(["10-Q", "10-K", "10-Q/A"]),
)


def quarter_of(frame):
    if not frame.startswith("CY") or not frame[2:6].isdigit():
        return None, None
    q = frame[6:8] if len(frame) >= 8 and frame[6] == "Q" else "FY"
    return int(frame[2:6]), q


def brute_force(rows):
    rank = {t: i + 1 for i, t in enumerate(CLEAN_CATALOGUE["revenue"][1])}
    best = {}
    for r in rows:
        ticker, tag, frame, val, accn, day, form = r
        key = (ticker, frame)
        order = (-(rank.get(tag, 2**31 - 1)), day, accn, val)
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    kept = {}
    for (ticker, frame), (_, r) in best.items():
        year, q = quarter_of(frame)
        if year is not None:
            kept.setdefault((ticker, year), []).append((q, r))
    out = []
    for (ticker, year), items in kept.items():
        vals = {}
        for q, r in items:
            if q in ("Q1", "Q2", "Q3"):
                out.append((ticker, year, q, r[3]))
            vals.setdefault(q, []).append(r[3])
        if all(q in vals for q in ("Q1", "Q2", "Q3", "FY")):
            out.append((ticker, year, "Q4", max(vals["FY"]) - (max(vals["Q1"]) + max(vals["Q2"]) + max(vals["Q3"]))))
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(fact, min_size=1, max_size=25))
def test_reconcile_matches_brute_force(spark, rows):
    base = dt.date(2022, 1, 1)
    raw = spark.createDataFrame(
        [("revenue", t, tag, None, base, v, a, 2021, "Q1", form, base + dt.timedelta(days=d), f)
         for t, tag, f, v, a, d, form in rows],
        SCHEMA,
    )
    got = sorted(
        (r.ticker, r.frame_year, r.frame_quarter, r.val)
        for r in reconcile.reconcile_quarterly(raw, default_catalogue(spark), ["revenue"]).collect()
    )
    assert got == brute_force(rows)
