"""Period close: billed usage, late adjustments, invoice lines, totals and documents.

What a close bills follows from the raw events, two cutoffs and the price plans alone, so closing anew gives
the same invoices; rollups play no part. A period is a UTC month, written ``yyyy-MM``. The close of P at
cutoff T bills

* its own month's events received at or before T (usage lines, P's plan), and
* earlier months' events received after the previous cutoff and at or before T
  (adjustment lines, each under the plan of the month the usage belongs to).

All closed periods are computed in one pass. Each event gets the period that bills it: the
later of its own month and the period whose cutoff interval (previous cutoff, cutoff] holds
its arrival, kept only when that period is closed. One aggregate by (customer, meter, usage
month, billing period) then yields usage (equal months), late usage (earlier usage month) and,
with a running sum, what each late month had already been billed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import ascii_json
from ledgerloom.operators.pricing import version_months
from ledgerloom.operators.rating import QTY, cell_lines, charge, with_rating

_PERIOD_SHAPE = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def billing_calendar(periods: DataFrame) -> DataFrame:
    """``period, start, end, cutoff, prev_cutoff, violation`` per billing_periods row.

    violation is the first of malformed, gap, early_cutoff, cutoff_not_rising, else null.
    The window runs over the whole calendar, which holds one row per month."""
    in_order = Window.orderBy("period")
    period = F.col("period")
    start = F.when(period.rlike(_PERIOD_SHAPE), F.try_to_date(F.concat(period, F.lit("-01")), "yyyy-MM-dd"))
    cal = (periods.select("period", F.col("closed_at").alias("cutoff"))
           .withColumn("start", start)
           .withColumn("end", F.add_months("start", 1))
           .withColumn("prev_period", F.lag("period").over(in_order))
           .withColumn("prev_cutoff", F.lag("cutoff").over(in_order)))
    violation = (
        F.when(F.col("start").isNull(), F.lit("malformed"))
        .when(F.col("prev_period").isNotNull()
              & (F.col("prev_period") != F.date_format(F.add_months("start", -1), "yyyy-MM")), F.lit("gap"))
        .when(F.col("cutoff") < F.col("end").cast("timestamp"), F.lit("early_cutoff"))
        .when(F.col("prev_cutoff").isNotNull() & (F.col("cutoff") <= F.col("prev_cutoff")),
              F.lit("cutoff_not_rising")))
    return cal.select("period", "start", "end", "cutoff", "prev_cutoff", violation.alias("violation"))


def calendar_rows(calendar: DataFrame) -> list:
    """The calendar's rows, one per closed month."""
    return calendar.select("period", "cutoff", "prev_cutoff").collect()


def last_period(calendar: DataFrame, rows: list | None = None) -> str | None:
    """The newest calendar period (from ``rows`` of :func:`calendar_rows` when given)."""
    return max((r["period"] for r in (rows if rows is not None else calendar_rows(calendar))), default=None)


def arrival_intervals(calendar: DataFrame) -> DataFrame:
    """Each period's arrival interval (previous cutoff, cutoff], once per UTC month it touches
    (``_key``): an event finds its interval by an equi-join on its arrival month instead of
    being compared with every period. About two rows per period."""
    lo = F.coalesce(F.date_trunc("month", "prev_cutoff"), F.date_trunc("month", "cutoff"))
    hi = F.date_trunc("month", "cutoff")
    keys = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    return (calendar.select(F.col("start").cast("timestamp").alias("_interval"), "cutoff", "prev_cutoff")
            .withColumn("_key", F.explode(keys)))


def with_billing_month(events: DataFrame, calendar: DataFrame, rows: list | None = None) -> DataFrame:
    """Events with ``_usage``, the month they occurred in, and ``_billing``, the month whose close
    bills them (null while none has), both as the month's first instant.

    Per event only timestamp arithmetic and one broadcast hash probe run: its arrival month
    (arrivals before the first cutoff's month count as that month) finds the one or two
    intervals touching that month, the bounds pick the interval, and the later of usage month
    and interval month is the billing period, if that one is closed."""
    rows = rows if rows is not None else calendar_rows(calendar)
    events = events.withColumn("_usage", F.date_trunc("month", "occurred_at"))
    firsts = [r["cutoff"] for r in rows if r["prev_cutoff"] is None]
    if not firsts:
        return events.withColumn("_billing", F.lit(None).cast("timestamp"))
    floor = F.date_trunc("month", F.lit(min(firsts)).cast("timestamp"))
    intervals = F.broadcast(arrival_intervals(calendar))
    closed = F.broadcast(calendar.select(F.col("start").cast("timestamp").alias("_billing")))
    within = (F.greatest(F.date_trunc("month", "received_at"), floor) == F.col("_key")) & (
        F.col("received_at") <= F.col("cutoff")) & (
        F.col("prev_cutoff").isNull() | (F.col("received_at") > F.col("prev_cutoff")))
    due = F.when(F.col("_interval").isNotNull(), F.greatest("_usage", "_interval"))
    return events.join(intervals, within, "left").join(closed, due == F.col("_billing"), "left").select(*events.columns, "_billing")


def _month(start: str) -> Column:
    return F.date_format(start, "yyyy-MM")


def billed_usage(events: DataFrame, calendar: DataFrame, rows: list | None = None) -> DataFrame:
    """``customer_id, meter, usage_period, period, quantity, events``: every event with a
    closed billing period, summed per (customer, meter, usage month, billing period).

    Month text is formatted once per aggregated group. The aggregate is partial on the map
    side, so a customer holding a third of all events still ships one row per cell and task."""
    billed = with_billing_month(events, calendar, rows).where(F.col("_billing").isNotNull())
    summed = billed.groupBy("customer_id", "meter", "_usage", "_billing").agg(
        F.sum("quantity").cast(QTY).alias("quantity"), F.count(F.lit(1)).alias("events"))
    return summed.select("customer_id", "meter", _month("_usage").alias("usage_period"), _month("_billing").alias("period"),
                         "quantity", "events")


def trace_billed_events(events: DataFrame, calendar: DataFrame, lines: DataFrame, rows: list | None = None) -> DataFrame:
    """Each event with the close that billed it (``billed_period``, ``kind``; null while none has)
    and the invoice that has a line for its meter and usage month, if there is one."""
    located = with_billing_month(events, calendar, rows).select(
        "event_id", "customer_id", "meter", _month("_usage").alias("usage_period"), "quantity", _month("_billing").alias("billed_period"))
    kind = F.when(F.col("billed_period") == F.col("usage_period"), F.lit("usage")).when(F.col("billed_period").isNotNull(), F.lit("adjustment"))
    cell = ["customer_id", "meter", "usage_period", "billed_period"]
    charged = lines.withColumnRenamed("period", "billed_period").select(*cell, "invoice_id").distinct()
    return located.withColumn("kind", kind).join(charged, cell, "left").select(
        "event_id", "customer_id", "meter", "usage_period", "quantity", "billed_period", "kind", "invoice_id")


def without_usage(billed: DataFrame, removed: DataFrame) -> DataFrame:
    """Billed cells as if the events summed in ``removed`` (cells of the same kind) had never arrived."""
    cell = ["customer_id", "meter", "usage_period", "period"]
    less = removed.select(*cell, F.col("quantity").alias("_quantity"), F.col("events").alias("_events"))
    return billed.join(less, cell, "left").select(
        *cell, (F.col("quantity") - F.coalesce("_quantity", F.lit(0))).cast(QTY).alias("quantity"),
        (F.col("events") - F.coalesce("_events", F.lit(0))).alias("events")).where("events > 0")


def overcharges(billed: DataFrame, corrected: DataFrame, repeats: DataFrame) -> DataFrame:
    """Per invoice id in ``billed`` or ``corrected``: both totals, their difference, and how many
    repeated events (summed in the cells ``repeats``) its period billed to the customer."""
    ids = ["id", "customer_id", "period"]
    old = billed.select(*ids, F.col("total_cents").alias("billed_cents"))
    new = corrected.select(*ids, F.col("total_cents").alias("corrected_cents"))
    counted = repeats.groupBy("customer_id", "period").agg(F.sum("events").alias("repeats"))
    both = old.join(new, ids, "full_outer").join(counted, ["customer_id", "period"], "left").fillna(0)
    return both.select(*ids, "billed_cents", "corrected_cents",
                       (F.col("billed_cents") - F.col("corrected_cents")).alias("overcharge_cents"), "repeats")


def period_usage(billed: DataFrame) -> DataFrame:
    return billed.filter(F.col("usage_period") == F.col("period")).select(
        "customer_id", "meter", "period", "quantity")


def late_usage(billed: DataFrame) -> DataFrame:
    return billed.filter(F.col("usage_period") < F.col("period")).select(
        "customer_id", "meter", "period", "usage_period", F.col("quantity").alias("late_qty"))


def previously_billed(billed: DataFrame) -> DataFrame:
    """Late rows with ``billed_qty``: the usage month's quantity billed by earlier closes, that
    is received at or before this period's previous cutoff. Per (customer, meter, usage month)
    there is at most one row per closed period, so the window is calendar-sized."""
    earlier = (Window.partitionBy("customer_id", "meter", "usage_period").orderBy("period")
               .rowsBetween(Window.unboundedPreceding, -1))
    with_prior = billed.withColumn(
        "billed_qty", F.coalesce(F.sum("quantity").over(earlier), F.lit(0)).cast(QTY))
    return with_prior.filter(F.col("usage_period") < F.col("period")).select(
        "customer_id", "meter", "period", "usage_period", F.col("quantity").alias("late_qty"), "billed_qty")


def _require_plan(priced: DataFrame, what: str) -> DataFrame:
    """Stop the job when a billed cell has no applicable plan: billing must never charge $0."""
    failure = F.raise_error(F.concat(F.lit(f"no price plan for {what}: meter "), F.col("meter"),
                                     F.lit(" in "), F.col("month")))
    return priced.filter(F.when(F.col("plan_id").isNull(), failure).otherwise(F.lit(True)))


def plan_months(versions: DataFrame, through: str | None) -> DataFrame:
    """The version that applies per (meter, month) up to ``through``: one small table that
    every billed cell finds its plan in by an equi-join."""
    return version_months(versions, through or "1970-01")


def _with_plan(cells: DataFrame, months: DataFrame) -> DataFrame:
    keys = ["meter", "month", "period"] if "period" in months.columns else ["meter", "month"]
    plan = months.select(*keys, "plan_id", "min_commit_cents", "tier_list")
    return cells.join(plan, keys, "left")


def late_adjustments(billed: DataFrame, months: DataFrame) -> DataFrame:
    """One adjustment line per late row, priced under the usage month's plan:
    charge(billed + late) - charge(billed). Zero-cent lines are kept. ``months`` is
    :func:`plan_months`."""
    late = previously_billed(billed).withColumn("month", F.col("usage_period"))
    priced = _require_plan(_with_plan(late, months), "late usage")
    before = charge(F.col("billed_qty"))
    after = charge((F.col("billed_qty") + F.col("late_qty")).cast(QTY))
    return priced.select(
        "customer_id", "period", "usage_period", "meter", F.lit("adjustment").alias("kind"),
        F.concat(F.col("meter"), F.lit(": late usage for "), F.col("usage_period")).alias("description"),
        F.col("late_qty").alias("quantity"), F.lit(None).cast("decimal(20,6)").alias("unit_price"),
        (after - before).alias("amount_cents"))


def invoice_id(customer: Column, period: Column) -> Column:
    return F.concat(F.lit("inv_"), period, F.lit("_"), customer)


def invoice_lines(billed: DataFrame, months: DataFrame) -> DataFrame:
    """Every invoice line of every closed period, numbered as the ledger stores them: meters
    ascending, each meter's tiers then its minimum, then adjustments by (usage month, meter).
    ``months`` is :func:`plan_months` up to the newest closed period."""
    usage = period_usage(billed).withColumn("month", F.col("period"))
    priced = _require_plan(_with_plan(usage, months), "billed usage")
    usage_lines = cell_lines(with_rating(priced)).select(
        "customer_id", "period", "kind", "meter", F.col("period").alias("usage_period"), "description",
        F.col("line_quantity").alias("quantity"), F.col("line_unit_price").alias("unit_price"), "amount_cents",
        F.lit(0).alias("_section"), F.col("meter").alias("_k1"), F.lit("").alias("_k2"),
        F.col("cell_line_no").alias("_k3"))
    adjustments = late_adjustments(billed, months).select(
        "customer_id", "period", "kind", "meter", "usage_period", "description", "quantity", "unit_price",
        "amount_cents", F.lit(1).alias("_section"), F.col("usage_period").alias("_k1"),
        F.col("meter").alias("_k2"), F.lit(0).alias("_k3"))
    lines = usage_lines.unionByName(adjustments).withColumn(
        "invoice_id", invoice_id(F.col("customer_id"), F.col("period")))
    order = Window.partitionBy("invoice_id").orderBy("_section", "_k1", "_k2", "_k3")
    return lines.withColumn("line_no", F.row_number().over(order).cast("int")).select(
        "invoice_id", "line_no", "customer_id", "period", "kind", "meter", "usage_period", "description",
        F.col("quantity").cast(QTY).alias("quantity"), F.col("unit_price").cast("decimal(20,6)").alias("unit_price"),
        F.col("amount_cents").cast("bigint").alias("amount_cents"))


def _document_line() -> Column:
    """A line's canonical JSON fields, in sorted key order."""
    return F.struct(
        F.col("amount_cents").alias("amount_cents"), F.col("description").alias("description"),
        F.col("kind").alias("kind"), F.col("line_no").alias("line_no"), F.col("meter").alias("meter"),
        F.col("quantity").cast("decimal(38,6)").cast("string").alias("quantity"),
        F.col("unit_price").cast("decimal(38,6)").cast("string").alias("unit_price"),
        F.col("usage_period").alias("usage_period"))


def _document(customer: Column, invoice: Column, lines: Column, period: Column, total: Column) -> Column:
    """The canonical JSON of an invoice. Keys are sorted at every level, decimals are six-place
    strings, null is written ``null``, there is no white space, and the text is ASCII."""
    document = F.struct(F.lit("USD").alias("currency"), customer.alias("customer_id"), invoice.alias("id"), lines.alias("lines"),
                        period.alias("period"), total.alias("total_cents"))
    return ascii_json(F.to_json(document, {"ignoreNullFields": "false"}))


def audit_hashes(invoice_table: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices whose stored hash isn't that of the document built from their stored lines:
    ``id, period, stored_hash, actual_hash``.

    Lines are taken in the order of their numbers and numbered afresh; the total is their sum. An
    invoice without lines has an empty document."""
    by_invoice = lines.groupBy(F.col("invoice_id").alias("id")).agg(
        F.sum("amount_cents").alias("_total"),
        F.array_sort(F.collect_list(F.struct(F.col("line_no").alias("k"), _document_line().alias("v")))).alias("_doc"))
    numbered = F.transform("_doc", lambda x, at: x["v"].withField("line_no", at + 1))
    rebuilt = invoice_table.join(by_invoice, "id", "left").select(
        "id", "customer_id", "period", F.col("content_hash").alias("stored_hash"),
        F.coalesce(numbered, F.array()).alias("_lines"), F.coalesce("_total", F.lit(0)).alias("_total"))
    document = _document(F.col("customer_id"), F.col("id"), F.col("_lines"), F.col("period"), F.col("_total"))
    return rebuilt.select("id", "period", "stored_hash", F.sha2(document, 256).alias("actual_hash")).where(
        ~F.col("stored_hash").eqNullSafe(F.col("actual_hash")))


def invoices(lines: DataFrame) -> DataFrame:
    """One row per invoice: totals, line count and the canonical JSON with its SHA-256. An invoice's lines are bounded by its meters, tiers and late
    months, so gathering them per invoice is bounded too."""
    grouped = lines.groupBy("invoice_id").agg(
        F.first("customer_id").alias("customer_id"), F.first("period").alias("period"),
        F.sum("amount_cents").cast("bigint").alias("total_cents"), F.count(F.lit(1)).cast("int").alias("lines"),
        F.array_sort(F.collect_list(F.struct(F.col("line_no").alias("k"), _document_line().alias("v")))).alias("_doc"))
    canonical = _document(F.col("customer_id"), F.col("invoice_id"), F.transform("_doc", lambda x: x["v"]), F.col("period"), F.col("total_cents"))
    return grouped.select(
        F.col("invoice_id").alias("id"), "customer_id", "period", F.lit("finalized").alias("status"),
        F.lit("USD").alias("currency"), "total_cents", "lines", canonical.alias("canonical_json"),
        F.sha2(canonical, 256).alias("content_hash"))


def invoice_totals(invoice_table: DataFrame) -> DataFrame:
    return invoice_table.select("id", "customer_id", "period", "status", "currency", "total_cents", "lines")


def invoice_documents(invoice_table: DataFrame) -> DataFrame:
    return invoice_table.select("id", "canonical_json", "content_hash")


def explain_changes(calendar: DataFrame, billed: DataFrame, lines: DataFrame, months: DataFrame) -> DataFrame:
    """Why invoices differ from those of the month before, per closed period but the first, customer and
    meter: ``old_cents`` and ``new_cents``, and of their difference what late adjustments
    (``adjustment_cents``) and other prices (``price_cents``) explain; the rest is usage.

    The price effect is what the period's usage costs under its own plan less what it would have cost under
    the month before's; none without usage or without such a plan. Everything here is billed cells and lines,
    never events."""
    key = ["period", "customer_id", "meter"]
    pairs = F.broadcast(calendar.select("period", F.date_format(F.add_months("start", -1), "yyyy-MM").alias("_before"))
                        .join(calendar.select(F.col("period").alias("_before")), "_before"))
    sums = lines.groupBy(*key).agg(F.sum("amount_cents").alias("cents"), F.sum(F.when(F.col("kind") == "adjustment", F.col("amount_cents")).otherwise(0)).alias("late"))
    new = sums.join(pairs.select("period"), "period").select(*key, F.col("cents").alias("new_cents"), F.col("late").alias("_new_late"))
    old = sums.withColumnRenamed("period", "_before").join(pairs, "_before").select(*key, F.col("cents").alias("old_cents"), F.col("late").alias("_old_late"))

    def price(month: str, name: str) -> DataFrame:
        cells = period_usage(billed).join(pairs, "period").withColumn("month", F.col(month))
        rated = with_rating(_with_plan(cells, months).where("plan_id is not null"))
        return rated.select(*key, (F.col("rated_cents") + F.col("shortfall_cents")).alias(name))

    effect = price("period", "_now").join(price("_before", "_then"), key).select(*key, (F.col("_now") - F.col("_then")).alias("price_cents"))
    both = new.join(old, key, "full_outer").join(effect, key, "left").fillna(0)
    adjustment = F.col("_new_late") - F.col("_old_late")
    return both.select(*key, "old_cents", "new_cents", (F.col("new_cents") - F.col("old_cents") - adjustment - F.col("price_cents")).alias("usage_cents"),
                       F.col("price_cents").cast("bigint").alias("price_cents"), adjustment.alias("adjustment_cents"))


def close_summary(calendar: DataFrame, invoice_table: DataFrame, lines: DataFrame) -> DataFrame:
    """Per billing period: cutoff, invoice count, total billed and adjustment line count."""
    per_period = invoice_table.groupBy("period").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total_cents").cast("bigint").alias("total_cents"))
    adjustments = lines.filter(F.col("kind") == "adjustment").groupBy("period").agg(
        F.count(F.lit(1)).alias("adjustment_lines"))
    return (calendar.select("period", F.col("cutoff").alias("closed_at"))
            .join(per_period, "period", "left").join(adjustments, "period", "left")
            .select("period", "closed_at",
                    F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
                    F.coalesce("total_cents", F.lit(0)).cast("bigint").alias("total_cents"),
                    F.coalesce("adjustment_lines", F.lit(0)).cast("bigint").alias("adjustment_lines")))
