"""Jobs that follow the close month by month: sync, reconciliation, audit, tracing, re-rating. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from decimal import Decimal

import pytest

from ledgerloom.operators import billing, crm, pricing
from ledgerloom.plans import rerate as rerate_job
from ledgerloom.plans.overview import CustomerMonths
from ledgerloom.session import run_folder
from tests.builders import PLAN_SCHEMA, at, default_plans, events, periods

MONTHS = [("2026-08", at(2026, 9, 2)), ("2026-09", at(2026, 10, 2)), ("2026-10", at(2026, 11, 2))]


def log(spark):
    """Usage with one late event, one ahead of its time, a repeat under a new id, and one not billed yet."""
    return events(spark, [
        ("a1", "fir", "api_calls", "700", at(2026, 8, 5)),
        ("a2", "fir", "api_calls", "700", at(2026, 8, 5), at(2026, 8, 6)),
        ("a3", "fir", "api_calls", "90", at(2026, 8, 30), at(2026, 9, 20)),
        ("a4", "fir", "api_calls", "40", at(2026, 9, 3)),
        ("b1", "oak", "gb_stored", "5000", at(2026, 10, 1), at(2026, 9, 30)),
        ("b2", "oak", "gb_stored", "10", at(2026, 11, 1)),
    ])


def hashes(invoices):
    return {r["id"]: r["content_hash"] for r in invoices.select("id", "content_hash").collect()}


def test_changes_between_invoices_are_explained(spark):
    """October's price of gb_stored doubles; api_calls only changes in usage and late events."""
    dearer = spark.createDataFrame([(20, "gb_stored", "flat", "0.062", None, 2700, dt.date(2026, 10, 1), at(2026, 9, 1))], PLAN_SCHEMA)
    plans = default_plans(spark).unionByName(dearer)
    used = events(spark, [
        ("1", "fir", "gb_stored", "1000", at(2026, 9, 5)), ("2", "fir", "gb_stored", "2000", at(2026, 10, 5)),
        ("3", "fir", "api_calls", "100", at(2026, 9, 5)), ("4", "fir", "api_calls", "10", at(2026, 9, 6), at(2026, 10, 9)),
        ("5", "oak", "api_calls", "1", at(2026, 8, 6)),
    ])
    calendar = billing.billing_calendar(periods(spark, MONTHS))
    billed, months = billing.billed_usage(used, calendar), billing.plan_months(pricing.plan_versions(plans), "2026-10")
    found = {(r["period"], r["customer_id"], r["meter"]): tuple(r)[3:] for r in
             billing.explain_changes(calendar, billed, billing.invoice_lines(billed, months), months).collect()}
    assert found == {
        ("2026-09", "oak", "api_calls"): (15, 0, -15, 0, 0),
        ("2026-09", "fir", "gb_stored"): (0, 3100, 3100, 0, 0), ("2026-09", "fir", "api_calls"): (0, 1500, 1500, 0, 0),
        ("2026-10", "fir", "gb_stored"): (3100, 12400, 3100, 6200, 0), ("2026-10", "fir", "api_calls"): (1500, 150, -1500, 0, 150)}


def test_hash_audit_rebuilds_the_document(spark):
    def line(number, text, cents):
        return {"amount_cents": cents, "description": text, "kind": "usage", "line_no": number, "meter": "m", "quantity": "2.500000",
                "unit_price": None, "usage_period": "2025-01"}

    def digest(invoice, lines):
        document = {"id": invoice, "customer_id": "c", "period": "2025-01", "currency": "USD", "lines": lines, "total_cents": sum(x["amount_cents"] for x in lines)}
        return hashlib.sha256(json.dumps(document, sort_keys=True, separators=(",", ":")).encode()).hexdigest()

    good, bare = digest("i1", [line(1, 'café "\U0001f600" ', 5), line(2, "b", 7)]), digest("i2", [])
    invoices = spark.createDataFrame([("i1", "c", "2025-01", good), ("i2", "c", "2025-01", bare), ("i3", "c", "2025-01", "edited")],
                                     "id string, customer_id string, period string, content_hash string")
    rows = [("i1", 9, "b", 7), ("i1", 4, 'café "\U0001f600" ', 5), ("unknown", 1, "x", 1)]
    lines = spark.createDataFrame([(i, n, "usage", "m", "2025-01", text, Decimal("2.5"), None, cents) for i, n, text, cents in rows],
                                  "invoice_id string, line_no bigint, kind string, meter string, usage_period string, description string, "
                                  "quantity decimal(20,6), unit_price decimal(20,6), amount_cents bigint")
    assert [tuple(r) for r in billing.audit_hashes(invoices, lines).collect()] == [("i3", "2025-01", "edited", digest("i3", []))]


def test_rerate_one_period_or_invoice_under_new_prices(spark):
    cheaper = spark.createDataFrame([(9, "gb_stored", "flat", "0.02", None, 0, dt.date(2026, 10, 1), at(2026, 12, 1)),
                                     (10, "gb_stored", "flat", "0.01", None, 0, dt.date(2026, 10, 1), at(2026, 12, 2)),
                                     (11, "gb_stored", "flat", "-1", None, 0, dt.date(2026, 9, 1), at(2026, 12, 2))], PLAN_SCHEMA)
    plans = default_plans(spark)
    assert {r["plan_id"]: r["outcome"] for r in pricing.submission_outcomes(plans, cheaper).collect()} == {9: "added", 10: "exists", 11: "invalid"}
    grown = pricing.add_plan_versions(plans, cheaper)
    for choice in ({"period": "2026-10"}, {"invoice_id": "inv_2026-10_oak"}):
        rows = rerate_job.rerate_with_plans(log(spark), periods(spark, MONTHS), plans, grown, **choice).collect()
        assert [tuple(r) for r in rows] == [("inv_2026-10_oak", "oak", 15500, 10000, -5500, False, 1)]
    with pytest.raises(rerate_job.PeriodNotClosedError):
        rerate_job.rerate_with_plans(log(spark), periods(spark, MONTHS), plans, grown, period="2026-11")


def test_only_reached_invoices_are_priced_again(spark):
    """A version for September, created after all closes, also changes October's late usage of September."""
    plans = default_plans(spark).unionByName(spark.createDataFrame(
        [(30, "api_calls", "flat", "1", None, 0, dt.date(2026, 9, 1), at(2026, 12, 1)), (31, "api_calls", "flat", "0.5", None, 0, dt.date(2026, 10, 1), at(2026, 8, 9))], PLAN_SCHEMA))
    used = events(spark, [("1", "fir", "api_calls", "9", at(2026, 8, 5)), ("2", "fir", "api_calls", "8", at(2026, 9, 5)), ("3", "oak", "gb_stored", "7", at(2026, 9, 5)),
                          ("4", "oak", "api_calls", "6", at(2026, 9, 5), at(2026, 10, 9)), ("5", "elm", "api_calls", "5", at(2026, 10, 5))])
    cal = periods(spark, MONTHS)
    (lines, stored), (new_lines, now) = rerate_job.as_billed_and_now(used, plans, cal)
    full_lines, full = rerate_job.close_now(used, plans, cal)
    assert hashes(stored) == hashes(rerate_job.close_as_billed(used, plans, cal)[1]) and hashes(now) == hashes(full)
    assert new_lines.exceptAll(full_lines).count() == 0 == full_lines.exceptAll(new_lines).count()
    months = [billing.plan_months(v, "2026-10") for v in (
        pricing.versions_known_at(pricing.plan_versions(plans), billing.billing_calendar(cal)), pricing.plan_versions(plans))]
    reached = rerate_job.reached_invoices(rerate_job.billed_once(used, cal), *months)
    assert {tuple(r) for r in reached.collect()} == {("fir", "2026-09"), ("oak", "2026-10")}


def test_meters_are_counted_over_months_and_appends(spark):
    months = CustomerMonths(spark, run_folder(spark, "test-meters"))
    first = events(spark, [("1", "fir", "b", "1", at(2026, 8, 1)), ("2", "fir", "c", "1", at(2026, 8, 2)), ("3", "oak", "c", "0", at(2026, 9, 2))])
    later = events(spark, [("4", "fir", "a", "1", at(2026, 9, 1)), ("5", "fir", "b", "1", at(2026, 9, 2)), ("6", "elm", "a", "1", at(2026, 9, 3))])
    for appended, expected in ((first, {"fir": 2, "oak": 1}), (later, {"fir": 3, "oak": 1, "elm": 1}), (later, {"fir": 3, "oak": 1, "elm": 1})):
        months.add(appended)
        assert {r["customer_id"]: r["meters"] for r in months.usage().collect()} == expected
    assert months.version()[1] == {"2026-08": 1, "2026-09": 3}


def test_retry_looks_at_the_latest_upload_only(spark):
    uploads = spark.createDataFrame([(1, "x", "old"), (2, "x", "new"), (3, "y", "same"), (4, "y", "same")], "upload_id bigint, external_id string, payload string")
    outcomes = spark.createDataFrame([(1, "Account", "x", False, "e1"), (2, "Account", "x", True, None), (3, "Account", "y", True, None),
                                      (4, "Account", "y", False, "not processed")],
                                     "upload_id bigint, entity string, external_id string, success boolean, error string")
    got = {r["external_id"]: (r["payload"], r["status"], r["error"]) for r in crm.log_uploads(uploads, outcomes).collect()}
    assert got == {"x": ("new", "ok", None), "y": ("same", "failed", "not processed")}
