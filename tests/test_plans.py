"""Plan validation, the catalogue and which version applies to a month."""

from __future__ import annotations

import datetime as dt

from ledgerloom.operators import pricing
from tests.builders import EPOCH, SUBMITTED, default_plans


def _plan(i, model="graduated", unit_price=None, tiers=None, minimum=0, meter=None, start=EPOCH, created=SUBMITTED):
    return (i, meter or f"m{i}", model, unit_price, tiers, minimum, start, created)


BAD = [
    _plan(10, tiers=[]),
    _plan(11, tiers=[("100", "0.1")]),
    _plan(12, tiers=[("100", "0.1"), ("50", "0.2"), (None, "0.3")]),
    _plan(13, tiers=[(None, "0.1"), (None, "0.2")]),
    _plan(14, tiers=[("0", "0.1"), (None, "0.2")]),
    _plan(15, model="flat", unit_price="-0.05"),
    _plan(16, model="flat", unit_price="NaN"),
    _plan(17, model="flat", unit_price="1e-3"),
    _plan(18, model="flat", unit_price="0.00750001"),
    _plan(19, model="flat", unit_price="0.1", minimum=-100),
    _plan(20, model="volume", tiers=[(None, "0.1")]),
    _plan(21, model="flat", unit_price="0.1", tiers=[(None, "0.1")]),
]
GOOD = [
    _plan(30, tiers=[("2000", "0.012"), ("25000.000", "0.009"), (None, "0.0045")]),
    _plan(31, model="flat", unit_price="9.990000"),
    _plan(32, model="flat", unit_price="0.0070"),
]


def test_validation(spark):
    plans = spark.createDataFrame(BAD + GOOD, default_plans(spark).schema)
    verdict = {r["plan_id"]: (r["valid"], r["reason"]) for r in pricing.validate_plans(plans).collect()}
    assert all(not verdict[p[0]][0] and verdict[p[0]][1] for p in BAD)
    assert all(verdict[p[0]] == (True, None) for p in GOOD)


def test_first_submission_wins_and_labels(spark):
    rows = GOOD + [_plan(40, model="flat", unit_price="0.5", meter="m31", created=SUBMITTED + dt.timedelta(days=1))]
    plans = spark.createDataFrame(rows, default_plans(spark).schema)
    cat = {r["meter"]: r["plan_id"] for r in pricing.public_catalogue(plans).collect()}
    assert cat["m31"] == 31
    labels = [r["label"] for r in pricing.plan_tiers(plans).filter("meter = 'm30'").orderBy("tier_no").collect()]
    assert labels == ["tier (0, 2000]", "tier (2000, 25000]", "tier (25000, inf]"]


def test_mid_month_version_applies_next_month(spark):
    later = _plan(50, model="flat", unit_price="0.5", meter="gb_stored", start=dt.date(2026, 2, 15))
    plans = default_plans(spark, [later])
    months = spark.createDataFrame([("2026-02",), ("2026-03",)], "month string")
    got = {(r["meter"], r["period"]): r["plan_id"] for r in pricing.plans_as_of(plans, months, "2026-03").collect()}
    assert got[("gb_stored", "2026-02")] == 2 and got[("gb_stored", "2026-03")] == 50
    assert got[("api_calls", "2026-03")] == 1


def test_add_plan_versions_never_edits(spark):
    plans = default_plans(spark)
    submitted = spark.createDataFrame(
        [_plan(60, model="flat", unit_price="0.5", meter="gb_stored"),
         _plan(61, model="flat", unit_price="0.02", meter="gb_stored", start=dt.date(2026, 1, 1))],
        plans.schema)
    merged = pricing.add_plan_versions(plans, submitted)
    got = {(r["meter"], r["effective_from"]): r["plan_id"] for r in merged.collect()}
    assert got[("gb_stored", EPOCH)] == 2 and got[("gb_stored", dt.date(2026, 1, 1))] == 61
    assert merged.count() == 3
