"""The whole close against a direct Python computation of the billing rules.

The Python side reads the same Parquet tables with pandas and applies the rules row by row
with ``Decimal``; every invoice's canonical JSON hash must match the Spark result.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from ledgerloom import queries

SIX = Decimal("0.000001")


def _price_ok(text) -> bool:
    if text is None or not re.fullmatch(r"([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return False
    whole, _, frac = text.partition(".")
    return len(whole.lstrip("0")) <= 14 and len(frac.rstrip("0")) <= 6


def _valid(plan) -> bool:
    if plan.model == "flat":
        ok = _price_ok(plan.unit_price) and plan.tiers is None
    elif plan.model == "graduated":
        tiers = list(plan.tiers) if plan.tiers is not None else []
        ok = plan.unit_price is None and len(tiers) > 0 and all(_price_ok(t["unit_price"]) for t in tiers)
        bounds = [t["up_to"] for t in tiers[:-1]]
        ok = ok and tiers[-1]["up_to"] is None and all(b is not None for b in bounds)
        ok = ok and all(_price_ok(b) and Decimal(b) > 0 for b in bounds)
        ok = ok and all(Decimal(a) < Decimal(b) for a, b in zip(bounds, bounds[1:]))
    else:
        ok = False
    return ok and plan.min_commit_cents >= 0


def _catalogue(plans: pd.DataFrame) -> dict:
    kept = {}
    for plan in sorted(plans.itertuples(), key=lambda p: (p.created_at, p.plan_id)):
        if _valid(plan) and (plan.meter, plan.effective_from) not in kept:
            kept[(plan.meter, plan.effective_from)] = plan
    return kept


def _plain(d: Decimal) -> str:
    return format(d.normalize(), "f")


def _tiers(plan):
    if plan.model == "flat":
        return [(Decimal(0), None, Decimal(plan.unit_price), "flat")]
    out, lower = [], Decimal(0)
    for t in plan.tiers:
        upper = None if t["up_to"] is None else Decimal(t["up_to"])
        label = f"tier ({_plain(lower)}, {'inf' if upper is None else _plain(upper)}]"
        out.append((lower, upper, Decimal(t["unit_price"]), label))
        lower = upper if upper is not None else lower
    return out


def _cents(amount: Decimal) -> int:
    return int((amount * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def _rate(plan, qty):
    lines = []
    for lower, upper, price, label in _tiers(plan):
        part = max(Decimal(0), (qty if upper is None else min(qty, upper)) - lower)
        if part > 0:
            lines.append(("usage", label, part, price, _cents(part * price)))
    rated = sum(line[4] for line in lines)
    if rated < plan.min_commit_cents:
        short = plan.min_commit_cents - rated
        lines.append(("minimum", "minimum commit shortfall", Decimal(1), Decimal(short) / 100, short))
    return lines


def _charge(plan, qty) -> int:
    return 0 if qty == 0 else sum(line[4] for line in _rate(plan, qty))


def python_invoices(folder: str) -> dict[str, str]:
    events = pd.read_parquet(os.path.join(folder, "usage_events.parquet"))
    plans = pd.read_parquet(os.path.join(folder, "price_plans.parquet"))
    periods = pd.read_parquet(os.path.join(folder, "billing_periods.parquet")).sort_values("period")
    catalogue = _catalogue(plans)

    def plan_for(meter, month):
        first = pd.Timestamp(f"{month}-01").date()
        versions = [k[1] for k in catalogue if k[0] == meter and k[1] <= first]
        return catalogue[(meter, max(versions))] if versions else None

    events["month"] = events["occurred_at"].dt.strftime("%Y-%m")
    docs, prev = {}, None
    for period, cutoff in zip(periods["period"], periods["closed_at"]):
        in_time = events["received_at"] <= cutoff
        usage = events[in_time & (events["month"] == period)].groupby(["customer_id", "meter"])["quantity"].sum()
        late_mask = in_time & (events["month"] < period)
        if prev is not None:
            late_mask &= events["received_at"] > prev
        late = events[late_mask].groupby(["customer_id", "meter", "month"])["quantity"].sum()
        lines = defaultdict(list)
        for (cust, meter), qty in sorted(usage.items()):
            for kind, desc, q, price, cents in _rate(plan_for(meter, period), Decimal(qty)):
                lines[cust].append((kind, meter, period, f"{meter}: {desc}", q, price, cents))
        for (cust, meter, month), qty in sorted(late.items(), key=lambda kv: (kv[0][0], kv[0][2], kv[0][1])):
            billed = Decimal(0)
            if prev is not None:
                mask = (events["customer_id"] == cust) & (events["meter"] == meter) & (events["month"] == month)
                billed = Decimal(events[mask & (events["received_at"] <= prev)]["quantity"].sum())
            plan = plan_for(meter, month)
            amount = _charge(plan, billed + Decimal(qty)) - _charge(plan, billed)
            lines[cust].append(("adjustment", meter, month, f"{meter}: late usage for {month}", Decimal(qty), None, amount))
        for cust, items in lines.items():
            inv_id = f"inv_{period}_{cust}"
            doc = {"id": inv_id, "customer_id": cust, "period": period, "currency": "USD",
                   "total_cents": sum(i[6] for i in items),
                   "lines": [{"line_no": n, "kind": k, "meter": m, "usage_period": up, "description": d,
                              "quantity": str(q.quantize(SIX)), "unit_price": None if p is None else str(p.quantize(SIX)),
                              "amount_cents": c} for n, (k, m, up, d, q, p, c) in enumerate(items, start=1)]}
            docs[inv_id] = hashlib.sha256(json.dumps(doc, sort_keys=True, separators=(",", ":")).encode()).hexdigest()
        prev = cutoff
    return docs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_every_invoice_hash_matches(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    expected = python_invoices(folder)
    got = {r["id"]: r["content_hash"] for r in queries.invoice_documents(spark, folder).collect()}
    assert got == expected
