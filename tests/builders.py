"""Small input tables built inside tests; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

UTC = dt.timezone.utc

PLAN_SCHEMA = ("plan_id bigint, meter string, model string, unit_price string, "
               "tiers array<struct<up_to:string,unit_price:string>>, min_commit_cents bigint, "
               "effective_from date, created_at timestamp")
EVENT_SCHEMA = ("event_id string, customer_id string, meter string, quantity decimal(20,6), "
                "occurred_at timestamp, received_at timestamp")
PERIOD_SCHEMA = "period string, closed_at timestamp, created_at timestamp"
REQUEST_SCHEMA = ("request_id bigint, received_at timestamp, path string, client string, "
                  "content_type string, body string")

EPOCH = dt.date(2020, 1, 1)
SUBMITTED = dt.datetime(2020, 1, 1, tzinfo=UTC)


def default_plans(spark, extra=()):
    """Graduated api_calls (to 400 at $0.15, to 6,000 at $0.06, then $0.02) and flat
    gb_stored at $0.031 with a $27.00 minimum, both effective 2020-01-01."""
    rows = [
        (1, "api_calls", "graduated", None,
         [("400", "0.15"), ("6000", "0.06"), (None, "0.02")], 0, EPOCH, SUBMITTED),
        (2, "gb_stored", "flat", "0.031", None, 2700, EPOCH, SUBMITTED),
        *extra,
    ]
    return spark.createDataFrame(rows, PLAN_SCHEMA)


def cells(spark, rows):
    """(customer_id, meter, month, quantity) usage cells."""
    data = [(c, m, mo, Decimal(str(q))) for c, m, mo, q in rows]
    return spark.createDataFrame(data, "customer_id string, meter string, month string, quantity decimal(30,6)")


def events(spark, rows):
    """(event_id, customer_id, meter, quantity, occurred_at[, received_at]) events."""
    data = []
    for row in rows:
        eid, cust, meter, qty, occurred = row[:5]
        received = row[5] if len(row) > 5 else occurred + dt.timedelta(minutes=5)
        data.append((eid, cust, meter, Decimal(str(qty)), occurred, received))
    return spark.createDataFrame(data, EVENT_SCHEMA)


def periods(spark, rows):
    return spark.createDataFrame([(p, c, c) for p, c in rows], PERIOD_SCHEMA)


def at(y, mo, d, h=0, mi=0, s=0, us=0):
    return dt.datetime(y, mo, d, h, mi, s, us, tzinfo=UTC)
