"""Rating rules: tier edges, half-up rounding once per line, minimums and charge."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerloom.operators import pricing, rating
from tests.builders import EPOCH, SUBMITTED, cells, default_plans


def priced(spark, plans, rows):
    return pricing.attach_plans(cells(spark, rows), pricing.plan_versions(plans), "inner")


def test_graduated_charge_around_each_bound(spark):
    charged = {
        "0": 0, "0.5": 8,                       # 7.5 cents, rounded up
        "400": 6000, "400.000001": 6000,        # the part above the bound is worth nothing yet
        "6000": 39600, "6001.25": 39603, "7777": 43154,
    }
    rated = rating.with_rating(priced(spark, default_plans(spark), [("nova", "api_calls", "2026-05", q) for q in charged]))
    assert {r["quantity"]: r["rated_cents"] for r in rated.collect()} == {Decimal(q): cents for q, cents in charged.items()}


def test_graduated_lines_and_their_parts(spark):
    one = priced(spark, default_plans(spark), [("nova", "api_calls", "2026-05", "6000.5")])
    parts = [r["part"] for r in rating.tier_split(one).orderBy("tier_no").collect()]
    assert parts == [Decimal("400"), Decimal("5600"), Decimal("0.5")]
    assert [r["amount_cents"] for r in rating.rate_graduated(one).orderBy("tier_no").collect()] == [6000, 33600, 1]


def test_flat_usage_has_one_line_and_none_at_zero(spark):
    rows = [("nova", "gb_stored", "2026-05", "842.5"), ("idle", "gb_stored", "2026-05", "0")]
    lines = rating.rate_flat(priced(spark, default_plans(spark), rows)).collect()
    assert [(r["customer_id"], r["amount_cents"], r["description"]) for r in lines] == [("nova", 2612, "gb_stored: flat")]


def test_amounts_round_half_up_from_the_full_product(spark):
    plans = spark.createDataFrame(
        [(k, f"m{k}", "flat", price, None, 0, EPOCH, SUBMITTED) for k, price in enumerate(["0.0015", "0.005", "0.13", "0.000003"])],
        default_plans(spark).schema)
    rows = [("nova", "m0", "2026-05", "3"), ("nova", "m1", "2026-05", "7"), ("nova", "m2", "2026-05", "0.5"),
            ("nova", "m3", "2026-05", "1666.666666")]  # 0.45, 3.5, 6.5 and 0.4999999998 cents
    assert {r["meter"]: r["amount_cents"] for r in rating.rate_flat(priced(spark, plans, rows)).collect()} == {
        "m0": 0, "m1": 4, "m2": 7, "m3": 0}


def test_every_tier_line_is_rounded_by_itself(spark):
    plans = spark.createDataFrame([(9, "unit", "graduated", None, [("3", "0.0018"), (None, "0.0018")], 0, EPOCH, SUBMITTED)],
                                  default_plans(spark).schema)
    lines = rating.rate_usage(priced(spark, plans, [("nova", "unit", "2026-05", "6")])).collect()
    assert sorted(r["amount_cents"] for r in lines) == [1, 1]


def test_minimum_tops_up_small_months_only(spark):
    plans = spark.createDataFrame([(4, "scans", "flat", "0.25", None, 9000, EPOCH, SUBMITTED)], default_plans(spark).schema)
    cells_of = priced(spark, plans, [("low", "scans", "2026-05", "240"), ("high", "scans", "2026-05", "361"), ("idle", "scans", "2026-05", "0")])
    usage = rating.rate_usage(cells_of)
    assert {r["customer_id"]: r["t"] for r in usage.groupBy("customer_id").agg(F.sum("amount_cents").alias("t")).collect()} == {
        "low": 9000, "high": 9025, "idle": 9000}
    assert {r["customer_id"]: r["shortfall_cents"] for r in rating.minimum_commit(cells_of).collect()} == {"low": 3000, "idle": 9000}
    added = usage.where("kind = 'minimum' and customer_id = 'low'").first()
    assert (added["quantity"], added["unit_price"]) == (1, 30)


def test_a_charge_needs_usage(spark):
    rows = [("idle", "gb_stored", "2026-05", "0"), ("nova", "gb_stored", "2026-05", "2")]
    found = rating.charge_usage(pricing.attach_plans(cells(spark, rows), pricing.plan_versions(default_plans(spark)), "left"))
    assert {r["customer_id"]: r["charge_cents"] for r in found.collect()} == {"idle": 0, "nova": 2700}


def _brute_force(quantity: Decimal, tiers: list[tuple[Decimal | None, Decimal]], minimum: int) -> int:
    lower, total = Decimal(0), 0
    for upper, price in tiers:
        top = quantity if upper is None else min(quantity, upper)
        part = max(Decimal(0), top - lower)
        total += int((part * price * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        lower = upper if upper is not None else lower
    return total if quantity == 0 else max(total, minimum)


def test_random_plans_match_brute_force(spark):
    """Seeded random quantities and tier sets against a direct Decimal computation."""
    rng = random.Random(7)
    plan_rows, cell_rows, expected = [], [], {}
    for i in range(150):
        bounds = sorted({Decimal(rng.randint(1, 10**8)) / 1000 for _ in range(rng.randint(0, 5))})
        prices = [Decimal(rng.randint(0, 10**9)) / 10**6 for _ in range(len(bounds) + 1)]
        tiers = list(zip([*bounds, None], prices))
        minimum = rng.choice([0, 0, rng.randint(1, 10**6)])
        meter = f"m{i}"
        plan_rows.append((i, meter, "graduated", None,
                          [(None if b is None else str(b), str(p)) for b, p in tiers], minimum, EPOCH, SUBMITTED))
        for j in range(3):
            q = Decimal(rng.randint(0, 10**rng.randint(1, 15))) / 10**6
            cell_rows.append((f"c{j}", meter, "2026-08", str(q)))
            expected[(f"c{j}", meter)] = _brute_force(q, tiers, minimum)
    plans = spark.createDataFrame(plan_rows, default_plans(spark).schema)
    got = rating.charge_usage(pricing.attach_plans(cells(spark, cell_rows), pricing.plan_versions(plans), "left"))
    assert {(r["customer_id"], r["meter"]): r["charge_cents"] for r in got.collect()} == expected
