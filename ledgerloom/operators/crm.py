"""CRM export and reconciliation over the closed ledger.

The CRM is a snapshot table (``crm_records``) keyed by (entity, external_id). From the ledger we
build the records it should hold: one Account per invoiced customer, one Usage_Summary__c per
(customer, meter, usage month) with the quantity billed on any invoice (so a later adjustment
raises its month's summary), and one Invoice__c per invoice. Sync sends only records whose
payload hash changed since their last successful sync; reconciliation compares expected
records with the snapshot one way (extra CRM records are not looked at).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import dollars_text
from ledgerloom.functions.text import ascii_json, six_places

ACCOUNT = "Account"
USAGE = "Usage_Summary__c"
INVOICE = "Invoice__c"
#: CRM objects in upload order: children look their Account up by external id.
UPLOAD_ORDER = {ACCOUNT: 1, USAGE: 2, INVOICE: 3}
#: External-id field of each CRM object, and the account reference field.
ACCOUNT_EXT_ID = "Billing_Customer_Id__c"
USAGE_EXT_ID = "External_Key__c"
INVOICE_EXT_ID = "Invoice_Ext_Id__c"
ACCOUNT_REF = "Account__r"

RECORD_COLUMNS = ["entity", "external_id", "account_customer_id", "name", "meter", "period", "quantity",
                  "total", "status"]


def _record(df: DataFrame, *kept: Column, **cols: Column) -> DataFrame:
    return df.select(*kept, *[cols.get(c, F.lit(None).cast("string")).alias(c) for c in RECORD_COLUMNS])


def crm_accounts(invoices: DataFrame, *kept: Column) -> DataFrame:
    customers = invoices.select("customer_id", *kept).distinct()
    return _record(customers, *[F.col(c) for c in customers.columns[1:]], entity=F.lit(ACCOUNT), external_id=F.col("customer_id"),
                   name=F.col("customer_id"))


def _summaries(billed: DataFrame, *kept: Column) -> DataFrame:
    return _record(
        billed, *kept, entity=F.lit(USAGE),
        external_id=F.concat_ws(":", "customer_id", "meter", "usage_period"),
        account_customer_id=F.col("customer_id"), meter=F.col("meter"), period=F.col("usage_period"),
        quantity=six_places(F.col("_qty")))


def _billed_quantities(lines: DataFrame, *by: str) -> DataFrame:
    """Billed quantity per (customer, meter, usage month); minimum lines never count."""
    return (lines.filter(F.col("kind").isin("usage", "adjustment"))
            .groupBy("customer_id", "meter", "usage_period", *by).agg(F.sum("quantity").alias("_qty")))


def crm_usage_summaries(lines: DataFrame) -> DataFrame:
    """Cumulative billed quantity per (customer, meter, usage month) over every invoice."""
    return _summaries(_billed_quantities(lines))


def crm_invoices(invoices: DataFrame, *kept: Column) -> DataFrame:
    status = F.concat(F.upper(F.substring("status", 1, 1)), F.lower(F.expr("substring(status, 2)")))
    return _record(invoices, *kept, entity=F.lit(INVOICE), external_id=F.col("id"),
                   account_customer_id=F.col("customer_id"), period=F.col("period"),
                   total=dollars_text(F.col("total_cents")), status=status)


def records_by_close(invoices: DataFrame, lines: DataFrame, as_of_close: bool) -> DataFrame:
    """The records that each period's close created or changed, with that period as ``close_period``:
    its invoices, their customers' accounts, and every usage summary, of earlier months too, that
    an invoice of the period has a usage or adjustment line for.

    A summary's quantity is what was billed up to that close, or up to the last one if not ``as_of_close``."""
    closed = F.col("period").alias("close_period")
    month = Window.partitionBy("customer_id", "meter", "usage_period")
    summed = _billed_quantities(lines, "period").withColumn("_qty", F.sum("_qty").over(month.orderBy("period") if as_of_close else month))
    return (crm_accounts(invoices, closed).unionByName(_summaries(summed, closed)).unionByName(crm_invoices(invoices, closed)))


def expected_records(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    return crm_accounts(invoices).unionByName(crm_usage_summaries(lines)).unionByName(crm_invoices(invoices))


def _json_string(value: Column) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(value, r"\\", r"\\\\"), '"', r'\\"')
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def payload_text(records: DataFrame) -> Column:
    """The record's payload as JSON with keys sorted at every level, ', ' between items and
    ': ' after keys; the text whose SHA-256 is the payload hash."""
    def kv(key: str, value: Column) -> Column:
        return F.concat(F.lit(f'"{key}": '), value)

    ref = F.concat(F.lit("{"), kv(ACCOUNT_EXT_ID, _json_string(F.col("account_customer_id"))), F.lit("}"))

    def obj(*pairs: Column) -> Column:
        return F.concat(F.lit("{"), F.concat_ws(", ", *pairs), F.lit("}"))

    account = obj(kv(ACCOUNT_EXT_ID, _json_string(F.col("external_id"))), kv("Name", _json_string(F.col("name"))))
    usage = obj(kv(ACCOUNT_REF, ref), kv(USAGE_EXT_ID, _json_string(F.col("external_id"))),
                kv("Meter__c", _json_string(F.col("meter"))), kv("Period__c", _json_string(F.col("period"))),
                kv("Quantity__c", _json_string(F.col("quantity"))))
    invoice = obj(kv(ACCOUNT_REF, ref), kv(INVOICE_EXT_ID, _json_string(F.col("external_id"))),
                  kv("Period__c", _json_string(F.col("period"))), kv("Status__c", _json_string(F.col("status"))),
                  kv("Total__c", _json_string(F.col("total"))))
    return ascii_json(F.when(F.col("entity") == ACCOUNT, account).when(F.col("entity") == USAGE, usage)
                      .when(F.col("entity") == INVOICE, invoice))


def with_payload(records: DataFrame) -> DataFrame:
    text = payload_text(records)
    return records.withColumn("payload", text).withColumn("payload_hash", F.sha2(text, 256))


def sync_delta(records: DataFrame, sync_log: DataFrame, force: bool = False) -> DataFrame:
    """Expected records to send: all when ``force``, else those without an ``ok`` log row
    carrying the same payload hash. Keeps all record columns plus payload and hash."""
    hashed = with_payload(records)
    if force:
        return hashed
    synced = sync_log.filter(F.col("status") == "ok").select("entity", "external_id", "payload_hash").distinct()
    return hashed.join(synced, ["entity", "external_id", "payload_hash"], "left_anti")


def snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """The snapshot with one row per (entity, external_id); repeated rows are copies."""
    return snapshot.dropDuplicates(["entity", "external_id"])


def upsert_outcomes(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """What an upsert of ``records`` by (entity, external_id) does, accounts first: the records with
    ``outcome`` (created, updated or failed), ``sf_id`` and ``error``.

    A child record fails, changing nothing, when its external id is empty or its parent
    account is absent after accounts are applied."""
    snap = snapshot_rows(snapshot)
    existing = snap.select("entity", "external_id", F.col("sf_id").alias("_old_sf_id"))
    accounts = (snap.filter(F.col("entity") == ACCOUNT).select("external_id")
                .unionByName(records.filter((F.col("entity") == ACCOUNT) & (F.col("external_id") != ""))
                             .select("external_id"))
                .distinct().select(F.col("external_id").alias("_parent"), F.lit(True).alias("_parent_ok")))
    checked = (records.join(existing, ["entity", "external_id"], "left")
               .join(accounts, F.col("account_customer_id") == F.col("_parent"), "left"))
    error = (F.when(F.col("external_id").isNull() | (F.col("external_id") == ""), F.lit("MISSING_EXTERNAL_ID"))
             .when((F.col("entity") != ACCOUNT) & F.col("_parent_ok").isNull(), F.lit("INVALID_CROSS_REFERENCE_KEY")))
    new_id = F.concat(F.lit("a0X"), F.substring(F.sha2(F.concat_ws("|", "entity", "external_id"), 256), 1, 15))
    return checked.select(
        *RECORD_COLUMNS,
        F.when(error.isNotNull(), F.lit("failed")).when(F.col("_old_sf_id").isNotNull(), F.lit("updated"))
        .otherwise(F.lit("created")).alias("outcome"),
        F.when(error.isNull(), F.coalesce("_old_sf_id", new_id)).alias("sf_id"),
        error.alias("error"))


def merge_outcomes(snapshot: DataFrame, outcomes: DataFrame, now: dt.datetime) -> DataFrame:
    """The snapshot after the records of :func:`upsert_outcomes` that didn't fail replaced or joined its own."""
    snap = snapshot_rows(snapshot)
    applied = outcomes.filter(F.col("outcome") != "failed").select(
        *RECORD_COLUMNS, "sf_id", F.lit(now).cast("timestamp").alias("last_modified"))
    kept = snap.join(applied.select("entity", "external_id"), ["entity", "external_id"], "left_anti")
    return kept.unionByName(applied.select(*snap.columns))


def upsert_by_external_id(snapshot: DataFrame, records: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Merge ``records`` into the CRM snapshot: ``(outcomes, merged)``, where outcomes has
    ``entity, external_id, outcome, sf_id, error`` per record and merged is the new snapshot."""
    outcomes = upsert_outcomes(snapshot, records)
    return outcomes.select("entity", "external_id", "outcome", "sf_id", "error"), merge_outcomes(snapshot, outcomes, now)


def bulk_outcomes(uploads: DataFrame, results: DataFrame) -> DataFrame:
    """What became of each uploaded record: ``upload_id, entity, external_id, sf_id, created, success, error``.

    ``results`` has a row per record of a result file (see ``sources.bulk.result_rows``). A failure
    overrides a success; a record in neither file was not processed. Being listed counts, even with an
    empty id or error. A record that one file lists twice is judged by its first row there.
    """
    keys = ["job_id", "entity", "external_id"]
    listed = results.groupBy(*keys).agg(*[
        F.min_by(F.struct("sf_id", "sf_created", "sf_error"), F.when(F.col("result") == kind, F.struct("file_id", "row_no"))).alias(kind)
        for kind in ("failed", "successful")])
    failed, ok = F.col("failed").isNotNull(), F.col("successful").isNotNull()
    return uploads.join(listed, keys, "left").select(
        "upload_id", "entity", "external_id",
        F.when(failed, F.col("failed.sf_id")).otherwise(F.col("successful.sf_id")).alias("sf_id"),
        F.coalesce(~failed & ok & (F.lower("successful.sf_created") == "true"), F.lit(False)).alias("created"),
        (~failed & ok).alias("success"),
        F.when(failed, F.col("failed.sf_error")).when(~ok, F.lit("not processed")).alias("error"))


def update_sync_log(sync_log: DataFrame, delta: DataFrame, outcomes: DataFrame, now: dt.datetime) -> DataFrame:
    """Replace the log row of each sent record with its latest outcome; keep every other row."""
    log = sync_log.dropDuplicates(["entity", "external_id"])
    sent = delta.select("entity", "external_id", "payload_hash").join(
        outcomes.select("entity", "external_id", "outcome", "sf_id", "error"), ["entity", "external_id"], "left")
    failed = F.col("outcome") == "failed"
    fresh = sent.select(
        "entity", "external_id", "payload_hash",
        F.when(failed, F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
        F.when(~failed, F.col("sf_id")).alias("sf_id"), F.when(failed, F.col("error")).alias("error"),
        F.lit(now).cast("timestamp").alias("synced_at"))
    kept = log.join(fresh.select("entity", "external_id"), ["entity", "external_id"], "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)


def sync_summary(records: DataFrame, delta: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per CRM object: records expected, sent, skipped as unchanged and failed."""
    expected = records.groupBy("entity").agg(F.count(F.lit(1)).alias("records"))
    sent = (delta.select("entity", "external_id")
            .join(outcomes.select("entity", "external_id", "outcome"), ["entity", "external_id"], "left")
            .groupBy("entity").agg(F.count(F.lit(1)).alias("sent"),
                                   F.count_if(F.col("outcome") == "failed").alias("failed")))
    return (expected.join(sent, "entity", "left")
            .select("entity", "records", F.coalesce("sent", F.lit(0)).alias("sent"),
                    (F.col("records") - F.coalesce("sent", F.lit(0))).alias("skipped_unchanged"),
                    F.coalesce("failed", F.lit(0)).alias("failed")))


def _differs(a: Column, b: Column) -> Column:
    return ~F.coalesce(a == b, F.lit(False))


#: Columns that reconciliation compares for each CRM object, and the decimal places of those that are numbers.
COMPARED = {ACCOUNT: ["name"], USAGE: ["account_customer_id", "meter", "period", "quantity"],
            INVOICE: ["account_customer_id", "period", "status", "total"]}
PLACES = {"quantity": 6, "total": 2}


def _compared(column: str, side: str = "") -> Column:
    """A value as reconciliation compares it: numbers rounded half-even, other text as it is."""
    text = F.col(side + column)
    if column not in PLACES:
        return text
    kind = f"decimal(38,{PLACES[column]})"
    return F.coalesce(F.bround(text.try_cast("decimal(38,20)"), PLACES[column]).cast(kind).cast("string"), text)


def reconcile(records: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each expected record as missing, mismatched or clean.

    ``mismatched_fields`` names the differing columns in alphabetical order, ``differences`` has both
    values of each. Columns of ``records`` beside the record's own are kept."""
    snap = snapshot_rows(snapshot).select(
        "entity", "external_id", *[F.col(c).alias(f"_crm_{c}") for c in RECORD_COLUMNS[2:]], F.lit(True).alias("_found"))
    joined = records.join(snap, ["entity", "external_id"], "left")
    none = F.array().cast("array<struct<field:string,ledger_value:string,crm_value:string>>")
    differences = none
    for entity, columns in COMPARED.items():
        found = F.array(*[F.when(_differs(_compared(c), _compared(c, "_crm_")), F.struct(
            F.lit(c).alias("field"), _compared(c).alias("ledger_value"), _compared(c, "_crm_").alias("crm_value"))) for c in columns])
        differences = F.when(F.col("entity") == entity, F.filter(found, lambda d: d.isNotNull())).otherwise(differences)
    joined = joined.withColumn("differences", F.when(F.col("_found"), differences).otherwise(none))
    state = F.when(F.col("_found").isNull(), F.lit("missing")).when(F.size("differences") > 0, F.lit("mismatched")).otherwise(F.lit("clean"))
    return joined.select(*[c for c in records.columns if c not in RECORD_COLUMNS], "entity", "external_id", state.alias("state"),
                         F.col("differences.field").alias("mismatched_fields"), "differences", "period", "total", "_crm_total")


def drift_report(reconciled: DataFrame) -> DataFrame:
    """A row per missing record, and one per differing field of a mismatched record with both values."""
    return reconciled.where("state != 'clean'").select("*", F.explode_outer("differences").alias("_d")).select(
        F.col("close_period").alias("period"), "entity", "external_id", "state", "_d.*")


def drift_summary(reconciled: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One reconciliation run: checked, missing, mismatched, drift and invoice totals on both
    sides (the CRM side over expected invoices found in the snapshot). A single aggregate;
    with ``by`` (for example ``["period"]``) one run per group."""
    invoice = F.col("entity") == INVOICE

    def cents(col: str) -> Column:
        return (F.bround(F.col(col).try_cast("decimal(38,20)"), 2) * 100).cast("bigint")

    grouped = reconciled.groupBy(*by) if by else reconciled.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(F.col("state") == "missing").alias("missing"),
        F.count_if(F.col("state") == "mismatched").alias("mismatched"),
        F.sum(F.when(invoice, cents("total"))).alias("_ledger"),
        F.sum(F.when(invoice & (F.col("state") != "missing"), cents("_crm_total"))).alias("_crm"),
    ).select(*(by or []), "checked", "missing", "mismatched", (F.col("missing") + F.col("mismatched")).alias("drift"),
             F.coalesce("_ledger", F.lit(0)).cast("bigint").alias("ledger_total_cents"),
             F.coalesce("_crm", F.lit(0)).cast("bigint").alias("crm_total_cents"))


def log_uploads(uploads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The sync log after the given uploads: per record its latest upload, ``ok`` or ``failed``.
    ``entity, external_id, payload, payload_hash, status, error``."""
    latest = outcomes.join(uploads.select("upload_id", "payload"), "upload_id").groupBy("entity", "external_id").agg(
        F.max_by(F.struct("payload", "success", "error"), "upload_id").alias("_last"))
    return latest.select("entity", "external_id", "_last.*").select(
        "entity", "external_id", "payload", F.sha2("payload", 256).alias("payload_hash"),
        F.when(F.col("success"), F.lit("ok")).otherwise(F.lit("failed")).alias("status"), "error")


def repair_sync_log(sync_log: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Forget log rows of drifted records, so the next sync sends exactly those again."""
    drifted = reconciled.filter(F.col("state").isin("missing", "mismatched")).select("entity", "external_id")
    return (sync_log.dropDuplicates(["entity", "external_id"])
            .join(drifted, ["entity", "external_id"], "left_anti"))
