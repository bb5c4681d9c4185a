"""Re-rating and replay: recompute closed periods and compare with the stored ledger.

Re-rating recomputes every closed period with the stored cutoffs and the current catalogue
(so a back-dated price fix shows its revenue effect) and never writes the ledger. Replay
rebuilds all periods from the raw log read in a shuffled order into a scratch folder and
proves the invoices come out byte-identical.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import billing, pricing
from ledgerloom.session import join_path, materialize, run_folder


class PeriodNotClosedError(ValueError):
    """Re-rating was asked for a period the calendar has not closed."""


def billed_once(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Billed cells of every closed period, written once for the closes that share them."""
    scratch = run_folder(events.sparkSession, "billed")
    return materialize(billing.billed_usage(events, billing.billing_calendar(periods)), scratch, "billed")


def _close(events: DataFrame, periods: DataFrame, versions_for, name: str,
           billed: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    spark = events.sparkSession
    scratch = run_folder(spark, name)
    calendar = billing.billing_calendar(periods)
    rows = billing.calendar_rows(calendar)
    months = billing.plan_months(versions_for(calendar), billing.last_period(calendar, rows))
    if billed is None:
        billed = materialize(billing.billed_usage(events, calendar, rows), scratch, "billed")
    lines = materialize(billing.invoice_lines(billed, months), scratch, "lines")
    return lines, billing.invoices(lines)


def _known_then(price_plans: DataFrame):
    return lambda calendar: pricing.versions_known_at(pricing.plan_versions(price_plans), calendar)


def close_as_billed(events: DataFrame, price_plans: DataFrame, periods: DataFrame,
                    billed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(lines, invoices)`` as each close billed them: every period priced only with plan
    versions created at or before its own cutoff."""
    return _close(events, periods, _known_then(price_plans), "close-as-billed", billed)


def close_now(events: DataFrame, price_plans: DataFrame, periods: DataFrame,
              billed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(lines, invoices)`` recomputed with the stored cutoffs and the full current catalogue."""
    return _close(events, periods, lambda cal: pricing.plan_versions(price_plans), "close-now", billed)


def reached_invoices(billed: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """``customer_id, period`` of the invoices that bill usage of a meter and month whose plan version differs
    between two plan tables (``billing.plan_months``). Versions are never edited, so any other invoice comes
    out the same under both."""
    cells = billed.withColumn("month", F.col("usage_period"))
    for months, name in ((old, "_old"), (new, "_new")):
        keys = ["meter", "month", "period"] if "period" in months.columns else ["meter", "month"]
        cells = cells.join(months.select(*keys, F.col("plan_id").alias(name)), keys, "left")
    return cells.where(~F.col("_old").eqNullSafe(F.col("_new"))).select("customer_id", "period").distinct()


def close_changed(billed: DataFrame, lines: DataFrame, invoices: DataFrame, old: DataFrame, new: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(lines, invoices)`` under the plan table ``new``, given those under ``old``: only invoices that a
    changed plan version reaches are priced and hashed again; all others are taken over."""
    invoice = ["customer_id", "period"]
    reached = materialize(reached_invoices(billed, old, new), folder, "reached")
    # late usage is priced on top of what earlier closes billed of its month, so a customer's cells stay together
    cells = billed.join(reached.select("customer_id").distinct(), "customer_id", "left_semi")
    priced = materialize(billing.invoice_lines(cells, new).join(reached, invoice, "left_semi"), folder, "priced_again")
    kept = [table.join(reached, invoice, "left_anti").select(*table.columns) for table in (lines, invoices)]
    return kept[0].unionByName(priced), kept[1].unionByName(billing.invoices(priced))


def as_billed_and_now(events: DataFrame, price_plans: DataFrame, periods: DataFrame) -> tuple[tuple[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]:
    """:func:`close_as_billed` and :func:`close_now`, from one pass over the events and with only those
    invoices priced twice that plan versions created after their close reach."""
    folder, calendar = run_folder(events.sparkSession, "rerate"), billing.billing_calendar(periods)
    billed = billed_once(events, periods)
    last = billing.last_period(calendar)
    old, new = (materialize(billing.plan_months(versions, last), folder, name) for versions, name in (
        (_known_then(price_plans)(calendar), "plans_then"), (pricing.plan_versions(price_plans), "plans_now")))
    lines = materialize(billing.invoice_lines(billed, old), folder, "lines")
    invoices = materialize(billing.invoices(lines), folder, "invoices")
    return (lines, invoices), close_changed(billed, lines, invoices, old, new, folder)


def require_closed(periods: DataFrame, wanted: list[str] | None) -> None:
    if not wanted:
        return
    closed = {r["period"] for r in periods.select("period").collect()}
    missing = sorted(set(wanted) - closed)
    if missing:
        raise PeriodNotClosedError(f"not closed: {', '.join(missing)}")


def rerate(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Per invoice id on either side: both hashes, both totals (0 when absent), identical, delta."""
    old = stored.select("id", F.col("period").alias("_op"), F.col("customer_id").alias("_oc"),
                        F.col("content_hash").alias("old_hash"), F.col("total_cents").alias("old_total"))
    new = recomputed.select("id", F.col("period").alias("_np"), F.col("customer_id").alias("_nc"),
                            F.col("content_hash").alias("new_hash"), F.col("total_cents").alias("new_total"))
    both = old.join(new, "id", "full_outer")
    return both.select(
        "id", F.coalesce("_op", "_np").alias("period"), F.coalesce("_oc", "_nc").alias("customer_id"),
        "old_hash", "new_hash", F.coalesce("old_total", F.lit(0)).cast("bigint").alias("old_total"),
        F.coalesce("new_total", F.lit(0)).cast("bigint").alias("new_total"),
        F.coalesce(F.col("old_hash") == F.col("new_hash"), F.lit(False)).alias("identical"),
        (F.coalesce("new_total", F.lit(0)) - F.coalesce("old_total", F.lit(0))).cast("bigint").alias("delta_cents"))


MATCH_KEY = ["invoice_id", "kind", "meter", "usage_period", "description"]


def diff_invoice_lines(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Lines that differ per invoice, matched on (kind, meter, usage period, description);
    unit price and line number are not compared."""
    old = stored.select(*MATCH_KEY, F.col("quantity").alias("old_quantity"), F.col("amount_cents").alias("old_cents"))
    new = recomputed.select(*MATCH_KEY, F.col("quantity").alias("new_quantity"), F.col("amount_cents").alias("new_cents"))
    both = old.join(new, MATCH_KEY, "full_outer")
    differs = (~F.col("old_quantity").eqNullSafe(F.col("new_quantity"))) | (~F.col("old_cents").eqNullSafe(F.col("new_cents")))
    return both.filter(differs).select(
        *MATCH_KEY, F.col("old_quantity").cast("decimal(30,6)").alias("old_quantity"),
        F.col("new_quantity").cast("decimal(30,6)").alias("new_quantity"), "old_cents", "new_cents")


def rerate_summary(diffs: DataFrame) -> DataFrame:
    return diffs.groupBy("period").agg(
        F.count(F.lit(1)).alias("invoices"), F.count_if("identical").alias("identical"),
        F.sum("delta_cents").cast("bigint").alias("delta_cents")).select(
        "period", "invoices", "identical", (F.col("invoices") - F.col("identical")).alias("changed"), "delta_cents")


def rerate_with_plans(events: DataFrame, periods: DataFrame, price_plans: DataFrame, new_plans: DataFrame,
                      period: str | None = None, invoice_id: str | None = None) -> DataFrame:
    """What another price catalogue would change on the invoices of one closed period, or on one invoice:
    ``id, customer_id, old_cents, new_cents, delta_cents, identical, changed_lines``. Nothing is stored."""
    if invoice_id:
        period = invoice_id.split("_")[1]
    require_closed(periods, [period])
    scratch = run_folder(events.sparkSession, "rerate")
    billed = billed_once(events, periods).where(F.col("period") <= period)

    months = [materialize(billing.plan_months(pricing.plan_versions(plans), period), scratch, name)
              for plans, name in ((price_plans, "old_plans"), (new_plans, "new_plans"))]
    wanted = F.col("invoice_id") == invoice_id if invoice_id else F.col("period") == period
    old = materialize(billing.invoice_lines(billed, months[0]).where(wanted), scratch, "old")
    before = materialize(billing.invoices(old), scratch, "invoices")
    new, after = close_changed(billed, old, before, *months, scratch)
    new, after = new.where(wanted), after.where(F.col("id") == invoice_id if invoice_id else F.col("period") == period)
    changed = diff_invoice_lines(old, new).groupBy(F.col("invoice_id").alias("id")).agg(F.count("*").cast("int").alias("changed_lines"))
    return rerate(before, after).join(changed, "id", "left").select(
        "id", "customer_id", F.col("old_total").alias("old_cents"), F.col("new_total").alias("new_cents"), "delta_cents", "identical",
        F.coalesce("changed_lines", F.lit(0)).alias("changed_lines"))


def ledger_digest(invoices: DataFrame) -> tuple[int, str]:
    """SHA-256 over ``id=content_hash\\n`` for every invoice in binary id order.

    SHA-256 is sequential, so the sorted rows stream to one hasher one partition at a time
    (``toLocalIterator``): memory holds one partition, never the ledger. For a fingerprint
    that stays parallel use :func:`bucketed_digest`."""
    rows = invoices.select("id", "content_hash").orderBy("id")
    digest = hashlib.sha256()
    count = 0
    for row in rows.toLocalIterator(prefetchPartitions=True):
        digest.update(f"{row['id']}={row['content_hash']}\n".encode("utf-8"))
        count += 1
    return count, digest.hexdigest()


def bucketed_digest(invoices: DataFrame, buckets: int = 1024) -> DataFrame:
    """A ledger fingerprint that merges by addition: ``digest``.

    Each invoice's SHA-256 (of id and content hash) is cut into eight numbers, which are added up per bucket
    of ids. Spark adds them before the shuffle, parts of a ledger can be added later, and no task holds more
    than sums. The digest is the SHA-256 of all sums; equal ledgers have equal ones, whatever their order, and
    one changed invoice changes it. The value differs from :func:`ledger_digest`."""
    code = F.sha2(F.concat("id", F.lit("="), "content_hash"), 256)
    parts = [F.sum(F.conv(F.substring(code, 8 * k + 1, 8), 16, 10).cast("bigint")).cast("string") for k in range(8)]
    sums = invoices.groupBy(F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("_bucket")).agg(F.concat_ws(",", *parts).alias("_sums"))
    every = F.array_sort(F.collect_list(F.struct("_bucket", "_sums")))
    return sums.agg(F.sha2(F.array_join(F.transform(every, lambda b: F.concat_ws(":", b["_bucket"].cast("string"), b["_sums"])), ";"), 256).alias("digest"))


def replay(spark: SparkSession, events: DataFrame, price_plans: DataFrame, periods: DataFrame,
           stored_invoices: DataFrame, scratch: str, runs: int = 2, seed: int = 1) -> DataFrame:
    """Rebuild every closed period from the raw log in a different pseudo-random order per run,
    into ``scratch`` (never the live ledger), and compare with ``stored_invoices``.

    One row per run: events read, invoices rebuilt, mismatching invoice ids (hash differs or
    one side only, also written to ``scratch``), the rebuilt ledger digest, and whether it agrees."""
    results = []
    log_rows = events.count()
    stored = stored_invoices.select("id", F.col("content_hash").alias("_stored"))
    for run in range(1, runs + 1):
        shuffled = events.withColumn("_place", F.xxhash64(F.lit(seed * 1000 + run), "event_id")).repartition("_place").sortWithinPartitions("_place").drop("_place")
        _, rebuilt = close_now(shuffled, price_plans, periods)
        run_path = join_path(scratch, f"run={run}")
        rebuilt.select("id", "customer_id", "period", "total_cents", "content_hash").write.mode("overwrite").parquet(
            join_path(run_path, "invoices"))
        written = spark.read.parquet(join_path(run_path, "invoices"))
        mismatched = (written.select("id", "content_hash").join(stored, "id", "full_outer")
                      .filter(~F.col("content_hash").eqNullSafe(F.col("_stored"))).select("id"))
        mismatched.write.mode("overwrite").parquet(join_path(run_path, "mismatched_ids"))
        n_mismatch = spark.read.parquet(join_path(run_path, "mismatched_ids")).count()
        n_invoices, digest = ledger_digest(written)
        results.append((run, log_rows, n_invoices, n_mismatch, digest))
    digests = {r[4] for r in results}
    rows = [(r[0], r[1], r[2], r[3], r[4], r[3] == 0 and len(digests) == 1) for r in results]
    return spark.createDataFrame(rows, "run int, events bigint, invoices bigint, mismatches bigint, digest string, agrees boolean")
