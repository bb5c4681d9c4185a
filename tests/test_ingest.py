"""Ingest: request parsing, validation, whole-request rejection and first-write-wins dedupe."""

from __future__ import annotations

import json
from decimal import Decimal

from ledgerloom.operators import pricing
from tests.builders import EPOCH, REQUEST_SCHEMA, SUBMITTED, at, default_plans


def _event(i, **over):
    """An event object made up for the test."""
    ev = {"event_id": f"evt-{i}", "customer_id": "acme", "meter": "api_calls", "quantity": "1.5",
          "occurred_at": "2026-08-01T10:00:00Z"}
    ev.update(over)
    return ev


def _requests(spark, bodies):
    rows = [(i + 1, at(2026, 8, 2, 0, 0, i), path, "collector", "application/json", body)
            for i, (path, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def batch(*events):
    return ("/v1/events/batch", json.dumps({"events": list(events)}))


def test_a_submission_adds_each_plan_start_once(spark):
    plans = default_plans(spark)
    new = spark.createDataFrame([(k, "scans", "flat", price, None, 0, EPOCH, SUBMITTED) for k, price in [(11, "0.2"), (12, "0.3")]], plans.schema)
    added = pricing.add_plan_versions(plans, new)
    assert [r["plan_id"] for r in added.where("meter = 'scans'").collect()] == [11] and added.count() == 3
