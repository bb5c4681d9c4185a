"""CRM records, payload hashes, merge, sync log, reconciliation and repair."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from ledgerloom.operators import billing, crm, pricing
from ledgerloom.session import materialize, run_folder
from tests.builders import at, default_plans, events, periods

NOW = dt.datetime(2026, 10, 3, tzinfo=dt.timezone.utc)
SNAPSHOT_SCHEMA = ("entity string, external_id string, account_customer_id string, name string, meter string, "
                   "period string, quantity string, total string, status string, sf_id string, last_modified timestamp")
LOG_SCHEMA = ("entity string, external_id string, payload_hash string, status string, sf_id string, error string, "
              "synced_at timestamp")


def ledger(spark):
    """Three closes: rowan's July usage is completed twice, larch pays a minimum in September."""
    ev = events(spark, [
        ("r1", "rowan", "api_calls", "12.5", at(2026, 7, 30)), ("r2", "rowan", "api_calls", "7.25", at(2026, 7, 30), at(2026, 8, 31)),
        ("r3", "rowan", "api_calls", "0.000001", at(2026, 7, 30), at(2026, 9, 30)), ("l1", "larch", "gb_stored", "31", at(2026, 9, 1)),
    ])
    calendar = billing.billing_calendar(periods(spark, [("2026-07", at(2026, 8, 1)), ("2026-08", at(2026, 9, 1)), ("2026-09", at(2026, 10, 1))]))
    months = billing.plan_months(pricing.plan_versions(default_plans(spark)), billing.last_period(calendar))
    lines = materialize(billing.invoice_lines(billing.billed_usage(ev, calendar), months),
                        run_folder(spark, "test-crm"), "lines")
    return billing.invoices(lines), lines


def records(spark):
    invoices, lines = ledger(spark)
    return crm.expected_records(invoices, lines)


def test_usage_summaries_are_cumulative(spark):
    summary = {r["external_id"]: r["quantity"] for r in records(spark).filter("entity = 'Usage_Summary__c'").collect()}
    assert summary == {"rowan:api_calls:2026-07": "19.750001", "larch:gb_stored:2026-09": "31.000000"}


def test_payload_hash_matches_python_json(spark):
    rows = crm.with_payload(records(spark)).collect()
    for r in rows:
        ref = {crm.ACCOUNT_EXT_ID: r["account_customer_id"]}
        if r["entity"] == crm.ACCOUNT:
            doc = {crm.ACCOUNT_EXT_ID: r["external_id"], "Name": r["name"]}
        elif r["entity"] == crm.USAGE:
            doc = {crm.USAGE_EXT_ID: r["external_id"], "Account__r": ref, "Meter__c": r["meter"],
                   "Period__c": r["period"], "Quantity__c": r["quantity"]}
        else:
            doc = {crm.INVOICE_EXT_ID: r["external_id"], "Account__r": ref, "Period__c": r["period"],
                   "Total__c": r["total"], "Status__c": r["status"]}
        text = json.dumps(doc, sort_keys=True)
        assert r["payload"] == text
        assert r["payload_hash"] == hashlib.sha256(text.encode()).hexdigest()
    invoice = [r for r in rows if r["entity"] == crm.INVOICE and r["external_id"] == "inv_2026-09_larch"][0]
    assert (invoice["total"], invoice["status"]) == ("27.00", "Finalized")


def test_orphan_fails_alone_and_retry_sends_only_failures(spark):
    recs = records(spark).filter("entity != 'Account' OR external_id != 'larch'")
    snapshot = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    log = spark.createDataFrame([], LOG_SCHEMA)
    delta = crm.sync_delta(recs, log)
    outcomes, merged = crm.upsert_by_external_id(snapshot, delta.select(*crm.RECORD_COLUMNS), NOW)
    got = {(r["entity"], r["external_id"]): r["outcome"] for r in outcomes.collect()}
    failed = {k for k, v in got.items() if v == "failed"}
    assert failed == {("Usage_Summary__c", "larch:gb_stored:2026-09"), ("Invoice__c", "inv_2026-09_larch")}
    assert all(v == "created" for k, v in got.items() if k not in failed)
    assert merged.count() == len(got) - len(failed)
    new_log = crm.update_sync_log(log, delta, outcomes, NOW)
    retry = {(r["entity"], r["external_id"]) for r in crm.sync_delta(recs, new_log).collect()}
    assert retry == failed
    summary = {r["entity"]: (r["records"], r["sent"], r["failed"]) for r in crm.sync_summary(recs, delta, outcomes).collect()}
    assert summary["Invoice__c"] == (4, 4, 1)


def test_missing_and_case_sensitive_names(spark):
    recs = records(spark).filter("entity = 'Account'")
    snapshot = spark.createDataFrame([("Account", "larch", None, "LARCH", None, None, None, None, None, "001", NOW)], SNAPSHOT_SCHEMA)
    states = {r["external_id"]: (r["state"], r["mismatched_fields"]) for r in crm.reconcile(recs, snapshot).collect()}
    assert states == {"larch": ("mismatched", ["name"]), "rowan": ("missing", [])}
