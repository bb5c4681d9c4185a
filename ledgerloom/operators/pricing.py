"""Price plans: validation, the effective catalogue, tiers and the plan that applies per month.

Plans are per meter. A submission is a new version; a (meter, effective_from) pair is never
edited once it exists. A version starting mid-month first applies from the next month.
The catalogue holds one row per version, so it grows with plan submissions, not with usage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import plain_decimal

PRICE = "decimal(20,6)"
# A price or bound: plain decimal text, no sign, no exponent.
_PRICE_SHAPE = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def price_text_valid(text: Column) -> Column:
    """Decimal text that is finite, at least 0, with at most 14 digits before the point and
    6 after it, trailing zeros ignored. NaN, signs and exponents fail."""
    int_digits = F.length(F.regexp_extract(text, r"^0*([0-9]*)", 1))
    frac_digits = F.length(F.regexp_extract(text, r"\.([0-9]*?)0*$", 1))
    return (
        text.isNotNull()
        & text.rlike(_PRICE_SHAPE)
        & (int_digits <= 14)
        & (frac_digits <= 6)
    )


def _price(text: Column) -> Column:
    return F.when(price_text_valid(text), text.try_cast(PRICE))


def validate_plans(price_plans: DataFrame) -> DataFrame:
    """One row per submitted plan: ``plan_id, valid, reason`` (reason null when valid)."""
    tiers = F.col("tiers")
    n = F.size(tiers)
    bounded = F.slice(tiers, 1, F.greatest(n - 1, F.lit(0)))
    bounds = F.transform(bounded, lambda t: t["up_to"])
    bound_values = F.transform(bounds, lambda b: _price(b))
    rising = F.forall(
        F.zip_with(F.slice(bound_values, 1, F.greatest(n - 2, F.lit(0))),
                   F.slice(bound_values, 2, F.greatest(n - 2, F.lit(0))),
                   lambda a, b: b > a),
        lambda ok: ok,
    )
    model = F.col("model")
    reason = (
        F.when(~model.isin("flat", "graduated") | model.isNull(), F.lit("unknown model"))
        .when((model == "flat") & ~price_text_valid(F.col("unit_price")), F.lit("invalid unit price"))
        .when((model == "flat") & tiers.isNotNull(), F.lit("flat plan with tiers"))
        .when((model == "graduated") & F.col("unit_price").isNotNull(), F.lit("graduated plan with unit price"))
        .when((model == "graduated") & (tiers.isNull() | (n == 0)), F.lit("no tiers"))
        .when((model == "graduated") & ~F.forall(tiers, lambda t: price_text_valid(t["unit_price"])),
              F.lit("invalid tier price"))
        .when((model == "graduated") & F.element_at(tiers, -1)["up_to"].isNotNull(),
              F.lit("last tier is bounded"))
        .when((model == "graduated") & F.exists(bounds, lambda b: b.isNull()),
              F.lit("a tier before the last has no bound"))
        .when((model == "graduated") & ~F.forall(bounds, lambda b: price_text_valid(b) & (_price(b) > 0)),
              F.lit("tier bound must be a price above 0"))
        .when((model == "graduated") & ~rising, F.lit("tier bounds must rise strictly"))
        .when(F.col("min_commit_cents").isNull() | (F.col("min_commit_cents") < 0),
              F.lit("negative minimum commit"))
    )
    return price_plans.select("plan_id", reason.isNull().alias("valid"), reason.alias("reason"))


def plan_catalogue(price_plans: DataFrame) -> DataFrame:
    """Valid versions only; per (meter, effective_from) the first submission by (created_at, plan_id)."""
    checked = validate_plans(price_plans).filter("valid").select("plan_id")
    valid = price_plans.join(checked, "plan_id", "left_semi")
    first = Window.partitionBy("meter", "effective_from").orderBy("created_at", "plan_id")
    kept = valid.withColumn("_rank", F.row_number().over(first)).filter("_rank = 1").drop("_rank")
    return kept.select(
        "meter", "effective_from", "plan_id", "model",
        F.when(F.col("model") == "flat", F.col("unit_price").try_cast(PRICE)).alias("unit_price"),
        F.when(F.col("model") == "flat", F.lit(1)).otherwise(F.size("tiers")).cast("int").alias("tiers"),
        "min_commit_cents", "created_at",
        # kept for the tier list below; dropped by the public projection
        F.col("tiers").alias("_tiers"),
    )


def _tier_list(catalogue: DataFrame) -> Column:
    """The version's tiers as ``array<struct<tier_no, lower, upper, unit_price, label>>``."""
    raw = F.col("_tiers")

    def tier(t: Column, i: Column) -> Column:
        lower = F.when(i == 0, F.lit(0).cast(PRICE)).otherwise(
            F.try_element_at(raw, i)["up_to"].try_cast(PRICE))
        upper = t["up_to"].try_cast(PRICE)
        label = F.concat(F.lit("tier ("), plain_decimal(lower), F.lit(", "),
                         F.coalesce(plain_decimal(upper), F.lit("inf")), F.lit("]"))
        return F.struct(
            (i + 1).cast("int").alias("tier_no"), lower.alias("lower"), upper.alias("upper"),
            t["unit_price"].try_cast(PRICE).alias("unit_price"), label.alias("label"))

    flat = F.array(F.struct(
        F.lit(1).alias("tier_no"), F.lit(0).cast(PRICE).alias("lower"), F.lit(None).cast(PRICE).alias("upper"),
        F.col("unit_price").alias("unit_price"), F.lit("flat").alias("label")))
    return F.when(F.col("model") == "flat", flat).otherwise(F.transform(raw, tier))


def plan_versions(price_plans: DataFrame) -> DataFrame:
    """Catalogue versions with their tiers as an array: the compact form rating joins to."""
    cat = plan_catalogue(price_plans)
    return cat.select("meter", "effective_from", "plan_id", "model", "min_commit_cents", "created_at",
                      _tier_list(cat).alias("tier_list"))


def submission_outcomes(price_plans: DataFrame, submitted: DataFrame) -> DataFrame:
    """What becomes of each submitted version: ``plan_id, meter, effective_from, outcome``.

    ``invalid`` versions are refused; one whose (meter, effective_from) the catalogue or an earlier
    valid version of the submission has already ``exists``, whatever its prices; the others are
    ``added``. Both sides have the ``price_plans`` columns."""
    keys = ["meter", "effective_from"]
    taken = plan_catalogue(price_plans).select(*keys, F.lit(True).alias("_taken"))
    checked = submitted.join(validate_plans(submitted).select("plan_id", "valid"), "plan_id").join(taken, keys, "left")
    nth = F.row_number().over(Window.partitionBy(*keys, "valid").orderBy("created_at", "plan_id"))
    outcome = (F.when(~F.col("valid"), F.lit("invalid")).when(F.col("_taken") | (F.col("_nth") > 1), F.lit("exists"))
               .otherwise(F.lit("added")))
    return checked.withColumn("_nth", nth).select("plan_id", *keys, outcome.alias("outcome"))


def add_plan_versions(price_plans: DataFrame, submitted: DataFrame) -> DataFrame:
    """``price_plans`` with the submitted versions that are new (see :func:`submission_outcomes`)."""
    added = submission_outcomes(price_plans, submitted).where("outcome = 'added'").select("plan_id")
    return price_plans.unionByName(submitted.join(added, "plan_id", "left_semi").select(*price_plans.columns))


def public_catalogue(price_plans: DataFrame) -> DataFrame:
    return plan_catalogue(price_plans).drop("_tiers")


def plan_tiers(price_plans: DataFrame) -> DataFrame:
    """One row per tier of each catalogue version, with its (lower, upper] bounds and label."""
    versions = plan_versions(price_plans)
    return versions.select("meter", "effective_from", F.inline("tier_list")).select(
        "meter", "effective_from", "tier_no", "lower", "upper", "unit_price", "label")


def month_start(month: Column) -> Column:
    return F.to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd")


def versions_known_at(versions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Versions as each close knew them: per calendar ``period``, the versions created at or
    before its cutoff. Versions x periods, both small; the calendar side is broadcast."""
    cal = F.broadcast(calendar.select("period", "cutoff"))
    return versions.join(cal, F.col("created_at") <= F.col("cutoff")).drop("cutoff")


def version_spans(versions: DataFrame) -> DataFrame:
    """Versions with the first month each applies to, ``_from``, and the first one it no longer does,
    ``_until`` (null for the newest), both as month text.

    A version applies from the first month starting on or after its effective_from until the next
    version's first month; a later version starting in the same month leaves it none."""
    keys = ["meter", "period"] if "period" in versions.columns else ["meter"]
    start = F.col("effective_from")
    first = F.when(F.dayofmonth(start) == 1, start).otherwise(F.add_months(F.trunc(start, "month"), 1))
    dated = versions.withColumn("_from", F.date_format(first, "yyyy-MM"))
    return dated.withColumn("_until", F.lead("_from").over(Window.partitionBy(*keys).orderBy("effective_from"))).where(
        F.col("_until").isNull() | (F.col("_from") < F.col("_until")))


def version_months(versions: DataFrame, last_month: str) -> DataFrame:
    """Every (meter, month) from a version's first month up to ``last_month`` with the version that
    applies. The result grows with meters x months, never with usage."""
    spans = version_spans(versions)
    stop = F.least(F.coalesce(F.add_months(month_start(F.col("_until")), -1), month_start(F.lit(last_month))), month_start(F.lit(last_month)))
    start = month_start(F.col("_from"))
    months = F.when(stop >= start, F.sequence(start, stop, F.expr("INTERVAL 1 MONTH")))
    return spans.withColumn("_m", F.explode(months)).withColumn("month", F.date_format("_m", "yyyy-MM")).drop("_from", "_until", "_m")


def plans_as_of(price_plans: DataFrame, months: DataFrame, last_month: str) -> DataFrame:
    """``meter, period, plan_id, effective_from`` for every catalogue meter and each month of
    ``months`` (column ``month``, none after ``last_month``) that has an applicable version."""
    applicable = version_months(plan_versions(price_plans), last_month)
    return (applicable.join(months.select("month").distinct(), "month", "left_semi")
            .select("meter", F.col("month").alias("period"), "plan_id", "effective_from"))


def usage_cells(events: DataFrame) -> DataFrame:
    """``customer_id, meter, month, quantity, events`` over all events, arrival ignored."""
    return (events.groupBy("customer_id", "meter",
                           F.date_format("occurred_at", "yyyy-MM").alias("month"))
            .agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("events")))


def attach_plans(cells: DataFrame, versions: DataFrame, how: str = "left") -> DataFrame:
    """Attach to each (meter, month) cell the version that applies; unpriced cells get nulls
    (``how='left'``), are dropped (``'inner'``) or are all that stays (``'left_anti'``).

    A cell meets the few versions of its meter and at most one of them holds its month, so cells are
    read once. Plan versions are few: adaptive execution broadcasts them."""
    spans = version_spans(versions).drop("created_at").withColumnRenamed("meter", "_meter")
    holds = (F.col("meter") == F.col("_meter")) & (F.col("month") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("month") < F.col("_until")))
    return cells.join(spans, holds, how).drop("_meter", "_from", "_until")


def unpriced_usage(events: DataFrame, price_plans: DataFrame) -> DataFrame:
    """Usage cells with no applicable plan. Billing must stop on these rather than charge zero."""
    return attach_plans(usage_cells(events), plan_versions(price_plans), "left_anti").select("customer_id", "meter", "month", "quantity", "events")
