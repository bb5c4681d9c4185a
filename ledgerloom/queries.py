"""Named billing queries over a folder of stored tables.

Each function takes a Spark session and the folder holding the tables
(``usage_events.parquet``, ``price_plans.parquet``, ...) and returns a DataFrame. They are the
entry points a scheduler or notebook calls; the logic lives in ``ledgerloom.operators``,
``ledgerloom.plans`` and ``ledgerloom.streaming``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import billing, crm, pricing, rating
from ledgerloom.plans import rerate as rerate_job
from ledgerloom.plans.overview import CustomerMonths
from ledgerloom.session import configure, join_path, materialize, run_folder
from ledgerloom.sources import bulk
from ledgerloom.sources.tables import Tables
from ledgerloom.streaming import ingest as ingest_stream

#: The open month after the last closed period, for which estimates and plan lookups run.
OPEN_MONTH = "2026-07"


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ---- price plans -------------------------------------------------------------------------

def validate_plans(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.validate_plans(_t(spark, folder).price_plans)


def plan_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.public_catalogue(_t(spark, folder).price_plans)


def plan_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.plan_tiers(_t(spark, folder).price_plans)


def _plan_months(t: Tables) -> DataFrame:
    """Billing months: the closed periods plus the open month after them."""
    periods = t.billing_periods.select(F.col("period").alias("month"))
    opened = t.spark.createDataFrame([(OPEN_MONTH,)], "month string")
    return periods.unionByName(opened).distinct()


def plans_as_of(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    months = _plan_months(t)
    return pricing.plans_as_of(t.price_plans, months, months.agg(F.max("month")).first()[0])


#: Plan versions created from this instant on are one submission to the catalogue of the earlier ones.
SUBMISSION_START = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)


def add_plan_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Add the newer plan versions to the catalogue of the older ones; what became of each."""
    plans = _t(spark, folder).price_plans
    existing, submitted = (plans.where(c) for c in (F.col("created_at") < SUBMISSION_START, F.col("created_at") >= SUBMISSION_START))
    run = run_folder(spark, "plans")
    outcomes = materialize(pricing.submission_outcomes(existing, submitted), run, "outcomes")
    grown = materialize(pricing.add_plan_versions(existing, submitted), run, "price_plans")
    materialize(pricing.public_catalogue(grown), run, "catalogue")
    if pricing.submission_outcomes(grown, submitted).where("outcome = 'added'").count():
        raise RuntimeError("submitting the same plan versions again added some")
    return outcomes


def _with_new_plans(t: Tables, rows: list[tuple]) -> DataFrame:
    """The plan table with further submissions: (meter, model, unit_price, tiers, min_commit_cents, effective_from)."""
    plans = t.price_plans
    last = plans.agg(F.max("plan_id")).first()[0] or 0
    new = t.spark.createDataFrame([(last + k, *row, SYNC_NOW) for k, row in enumerate(rows, 1)], plans.schema)
    return pricing.add_plan_versions(plans, new)


def unpriced_usage(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pricing.unpriced_usage(t.usage_events, t.price_plans)


# ---- rating over all usage cells -----------------------------------------------------------

def _cells_with_plans(t: Tables, how: str) -> DataFrame:
    cells = pricing.usage_cells(t.usage_events)
    return pricing.attach_plans(cells, pricing.plan_versions(t.price_plans), how)


def rate_flat(spark: SparkSession, folder: str) -> DataFrame:
    return rating.rate_flat(_cells_with_plans(_t(spark, folder), "inner"))


def tier_split(spark: SparkSession, folder: str) -> DataFrame:
    return rating.tier_split(_cells_with_plans(_t(spark, folder), "inner"))


def rate_graduated(spark: SparkSession, folder: str) -> DataFrame:
    return rating.rate_graduated(_cells_with_plans(_t(spark, folder), "inner"))


def minimum_commit(spark: SparkSession, folder: str) -> DataFrame:
    return rating.minimum_commit(_cells_with_plans(_t(spark, folder), "inner"))


def rate_usage(spark: SparkSession, folder: str) -> DataFrame:
    return rating.rate_usage(_cells_with_plans(_t(spark, folder), "inner"))


def charge_usage(spark: SparkSession, folder: str) -> DataFrame:
    return rating.charge_usage(_cells_with_plans(_t(spark, folder), "left"))


# ---- period close ------------------------------------------------------------------------

class Close:
    """The close of every billing period of one table folder.

    The billed cells and the invoice lines are each read by several branches, so each is
    written once to a scratch folder under the shared checkpoint folder and read back; both
    are far smaller than the event log. Calendar and plan tables are tiny and stay lazy."""

    def __init__(self, t: Tables, price_plans: DataFrame | None = None, events: DataFrame | None = None):
        self.t = t
        scratch = run_folder(t.spark, "close")
        self.calendar = billing.billing_calendar(t.billing_periods)
        plans = price_plans if price_plans is not None else t.price_plans
        rows = billing.calendar_rows(self.calendar)
        self.versions = pricing.plan_versions(plans)
        self.months = billing.plan_months(self.versions, billing.last_period(self.calendar, rows))
        log = events if events is not None else t.usage_events
        self.billed = materialize(billing.billed_usage(log, self.calendar, rows), scratch, "billed")
        self.lines = materialize(billing.invoice_lines(self.billed, self.months), scratch, "lines")
        self.invoices = billing.invoices(self.lines)


def billing_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return billing.billing_calendar(_t(spark, folder).billing_periods).orderBy("period")


def _billed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return billing.billed_usage(t.usage_events, billing.billing_calendar(t.billing_periods))


def period_usage(spark: SparkSession, folder: str) -> DataFrame:
    return billing.period_usage(_billed(spark, folder))


def late_usage(spark: SparkSession, folder: str) -> DataFrame:
    return billing.late_usage(_billed(spark, folder))


def previously_billed(spark: SparkSession, folder: str) -> DataFrame:
    return billing.previously_billed(_billed(spark, folder))


def late_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    close = Close(t)
    return billing.late_adjustments(close.billed, close.months)


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Close(_t(spark, folder)).lines


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    return billing.invoice_totals(Close(_t(spark, folder)).invoices)


def invoice_documents(spark: SparkSession, folder: str) -> DataFrame:
    return billing.invoice_documents(Close(_t(spark, folder)).invoices)


def close_summary(spark: SparkSession, folder: str) -> DataFrame:
    close = Close(_t(spark, folder))
    return billing.close_summary(close.calendar, close.invoices, close.lines)


# ---- close job, re-rating and replay -----------------------------------------------------


def _both_closes(t: Tables) -> tuple[tuple[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]:
    """The ledger as billed and as re-rated now."""
    return rerate_job.as_billed_and_now(t.usage_events, t.price_plans, t.billing_periods)


def _rerate(spark: SparkSession, folder: str) -> DataFrame:
    (_, stored), (_, recomputed) = _both_closes(_t(spark, folder))
    return rerate_job.rerate(stored, recomputed)


def rerate_periods(spark: SparkSession, folder: str) -> DataFrame:
    return _rerate(spark, folder)


def rerate_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rerate_job.rerate_summary(_rerate(spark, folder))


def diff_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    (stored, _), (recomputed, _) = _both_closes(_t(spark, folder))
    return rerate_job.diff_invoice_lines(stored, recomputed)


#: A submission of backdated prices, and the closed period whose invoices it is tried on.
BACKDATED_PLANS = [
    ("storage_gb", "flat", "0.018", None, 4000, _dt.date(2026, 4, 1)),
    ("api_calls", "graduated", None, [("2000", "0.011"), ("20000", "0.008"), (None, "0.0035")], 0, _dt.date(2026, 4, 1)),
    ("egress_gb", "flat", "0.07", None, 0, _dt.date(2020, 1, 1)),
]
RERATED_PERIOD = "2026-04"


def rerate_with_new_prices(spark: SparkSession, folder: str) -> DataFrame:
    """What would each invoice of a closed period come to under newly submitted, backdated prices?"""
    t = _t(spark, folder)
    return rerate_job.rerate_with_plans(t.usage_events, t.billing_periods, t.price_plans, _with_new_plans(t, BACKDATED_PLANS), RERATED_PERIOD)


#: The price that the open month lacks, and the cutoff of its close.
MISSING_PLANS = [("legacy_export", "flat", "0.05", None, 0, _dt.date(2026, 7, 1))]
OPEN_MONTH_CUTOFF = _dt.datetime(2026, 8, 2, tzinfo=_dt.timezone.utc)


def trace_billed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Which close and which invoice billed each event?"""
    t = _t(spark, folder)
    close = Close(t)
    return billing.trace_billed_events(t.usage_events, close.calendar, close.lines)


def invoice_hash_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored invoices no longer match their content hash?"""
    t = _t(spark, folder)
    return billing.audit_hashes(t.stored_invoices, t.stored_invoice_lines)


def ledger_digest(spark: SparkSession, folder: str) -> DataFrame:
    count, digest = rerate_job.ledger_digest(Close(_t(spark, folder)).invoices)
    return spark.createDataFrame([(count, digest)], "invoices bigint, digest string")


def bucketed_ledger_digest(spark: SparkSession, folder: str) -> DataFrame:
    """A parallel fingerprint of the ledger for ledgers too large for one sequential hash."""
    return rerate_job.bucketed_digest(Close(_t(spark, folder)).invoices)


# ---- ingest ------------------------------------------------------------------------------


# ---- rollups -----------------------------------------------------------------------------


_UTC = _dt.timezone.utc
#: Arrival watermark of the last rollup pass, and the time of the next one.
ROLLUP_WATERMARK = _dt.datetime(2026, 7, 1, tzinfo=_UTC)
ROLLUP_NOW = _dt.datetime(2026, 7, 20, 12, tzinfo=_UTC)
#: Occurrence range a backfill recomputes, half-open.
BACKFILL_RANGE = (_dt.datetime(2026, 3, 1, tzinfo=_UTC), _dt.datetime(2026, 4, 1, tzinfo=_UTC))
#: Month and bucket of the usage series report.
SERIES_PERIOD, SERIES_GRANULARITY = "2026-03", "day"


# ---- streaming ---------------------------------------------------------------------------


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the request stream, restart it from its checkpoint, and return what was appended."""
    configure(spark)
    run = run_folder(spark, "stream-ingest")
    target, checkpoint = join_path(run, "appended_events"), join_path(run, "checkpoint")
    for _ in range(2):
        stored = ingest_stream.id_stream(spark, folder, "usage_events.parquet")
        query = ingest_stream.stream_ingest(spark, folder, "ingest_requests.parquet", stored, target, checkpoint)
        query.awaitTermination()
    return ingest_stream.appended(spark, target)


# ---- CRM ---------------------------------------------------------------------------------


#: Time of the CRM sync run.
SYNC_NOW = _dt.datetime(2026, 8, 3, tzinfo=_UTC)


def _expected(t: Tables) -> tuple[Close, DataFrame]:
    close = Close(t)
    return close, crm.expected_records(close.invoices, close.lines)


def crm_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return crm.crm_accounts(Close(_t(spark, folder)).invoices).select("entity", "external_id", "name")


def crm_usage_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return crm.crm_usage_summaries(Close(_t(spark, folder)).lines).select(
        "entity", "external_id", "account_customer_id", "meter", "period", "quantity")


def crm_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return crm.crm_invoices(Close(_t(spark, folder)).invoices).select(
        "entity", "external_id", "account_customer_id", "period", "total", "status")


def sync_delta(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    _, records = _expected(t)
    return crm.sync_delta(records, t.sync_log).select("entity", "external_id", "payload", "payload_hash")


def upsert_by_external_id(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    _, records = _expected(t)
    outcomes, merged = crm.upsert_by_external_id(t.crm_records, records, SYNC_NOW)
    merged.write.parquet(join_path(run_folder(spark, "upsert"), "crm_records"))
    return outcomes.select("entity", "external_id", "outcome")


def _reconciled(t: Tables) -> DataFrame:
    _, records = _expected(t)
    return crm.reconcile(records, t.crm_records)


def reconcile_crm(spark: SparkSession, folder: str) -> DataFrame:
    return _reconciled(_t(spark, folder)).select("entity", "external_id", "state", "mismatched_fields")


def repair_sync_log(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return crm.repair_sync_log(t.sync_log, _reconciled(t))


# ---- reports -----------------------------------------------------------------------------


def explain_invoice_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Why does each invoice differ from the customer's invoice of the month before?"""
    close = Close(_t(spark, folder))
    return billing.explain_changes(close.calendar, close.billed, close.lines, close.months)


def sync_retry_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Which records does a sync send right after one with failures? Accounts come first."""
    t = _t(spark, folder)
    log = materialize(crm.log_uploads(t.bulk_uploads, bulk_outcomes(spark, folder)), run_folder(spark, "retry"), "sync_log")
    order = F.create_map(*[F.lit(x) for pair in crm.UPLOAD_ORDER.items() for x in pair])[F.col("entity")]
    return log.where("status = 'failed'").orderBy(order).select("entity", "external_id", "payload", "payload_hash", "error")


def bulk_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What the CRM's result files say about each record that was uploaded."""
    t = _t(spark, folder)
    return crm.bulk_outcomes(t.bulk_uploads, bulk.result_rows(t.bulk_results))
