"""Rating: usage quantities to priced lines, flat or graduated, with a monthly minimum.

Rating runs on aggregated cells (customer, meter, month) that already carry their plan
version, so it never shuffles: each cell's tiers are priced with higher-order functions over
the version's tier array, inside the same task that produced the cell.

Rules: a line is the exact product of quantity and price, rounded half-up once; each tier
line rounds on its own; a graduated tier covers (lower, upper]; a cell whose rounded lines
total less than the version's minimum gets a shortfall line. ``charge`` is 0 for a zero
quantity (no usage, no minimum) and otherwise the larger of the rated total and the minimum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import cents_half_up, cents_to_dollars_decimal

QTY = "decimal(30,6)"
PRICE = "decimal(20,6)"


def tier_parts(quantity: Column) -> Column:
    """``array<struct<tier_no, label, unit_price, part, amount_cents>>`` for ``quantity``
    under the row's ``tier_list``; zero parts included."""
    def part(t: Column) -> Column:
        upper = F.coalesce(t["upper"], quantity)
        value = F.greatest(F.lit(0).cast(QTY), F.least(quantity, upper) - t["lower"]).cast(QTY)
        return F.struct(t["tier_no"].alias("tier_no"), t["label"].alias("label"),
                        t["unit_price"].alias("unit_price"), value.alias("part"))

    priced = F.transform(F.col("tier_list"), part)
    return F.transform(priced, lambda p: p.withField("amount_cents", cents_half_up(p["part"], p["unit_price"])))


def rated_cents(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0).cast("bigint"), lambda acc, p: acc + p["amount_cents"])


def charge(quantity: Column) -> Column:
    """0 when quantity is 0, otherwise max(rated, minimum) under the row's version."""
    rated = rated_cents(tier_parts(quantity))
    return F.when(quantity == 0, F.lit(0).cast("bigint")).otherwise(
        F.greatest(rated, F.col("min_commit_cents")))


def with_rating(cells: DataFrame, quantity: str = "quantity") -> DataFrame:
    """Add ``_parts``, ``rated_cents``, ``shortfall_cents`` and ``charge_cents`` to priced cells."""
    q = F.col(quantity).cast(QTY)
    return (cells.withColumn("_parts", tier_parts(q))
            .withColumn("rated_cents", rated_cents(F.col("_parts")))
            .withColumn("shortfall_cents", F.greatest(F.col("min_commit_cents") - F.col("rated_cents"), F.lit(0)))
            .withColumn("charge_cents", F.when(q == 0, F.lit(0).cast("bigint"))
                        .otherwise(F.col("rated_cents") + F.col("shortfall_cents"))))


def cell_lines(rated: DataFrame) -> DataFrame:
    """Explode rated cells into their lines in order: tiers with a positive part, then any
    shortfall. Adds ``cell_line_no`` (from 1), ``kind``, ``tier_no``, ``description``,
    ``line_quantity``, ``line_unit_price`` and ``amount_cents``."""
    prefix = F.concat(F.col("meter"), F.lit(": "))
    usage = F.transform(
        F.filter(F.col("_parts"), lambda p: p["part"] > 0),
        lambda p: F.struct(F.lit("usage").alias("kind"), p["tier_no"].alias("tier_no"),
                           F.concat(prefix, p["label"]).alias("description"),
                           p["part"].alias("line_quantity"), p["unit_price"].alias("line_unit_price"),
                           p["amount_cents"].alias("amount_cents")))
    minimum = F.struct(F.lit("minimum").alias("kind"), F.lit(None).cast("int").alias("tier_no"),
                       F.concat(prefix, F.lit("minimum commit shortfall")).alias("description"),
                       F.lit(1).cast(QTY).alias("line_quantity"),
                       cents_to_dollars_decimal(F.col("shortfall_cents")).alias("line_unit_price"),
                       F.col("shortfall_cents").alias("amount_cents"))
    shortfall = F.filter(F.array(minimum), lambda _: F.col("shortfall_cents") > 0)
    lines = F.concat(usage, shortfall)
    return (rated.select("*", F.posexplode(lines).alias("_pos", "_line"))
            .select("*", (F.col("_pos") + 1).cast("int").alias("cell_line_no"), "_line.*")
            .drop("_pos", "_line", "amount_cents_dup"))


def rate_flat(priced: DataFrame) -> DataFrame:
    """Flat-plan cells with quantity above 0: one line, quantity x price rounded half-up once."""
    rated = with_rating(priced.filter((F.col("model") == "flat") & (F.col("quantity") > 0)))
    return rated.select(
        "customer_id", "meter", "month", F.col("quantity").cast(QTY).alias("quantity"),
        F.col("_parts")[0]["unit_price"].alias("unit_price"),
        F.col("_parts")[0]["amount_cents"].alias("amount_cents"),
        F.concat(F.col("meter"), F.lit(": flat")).alias("description"))


def tier_split(priced: DataFrame) -> DataFrame:
    """Graduated-plan cells: one row per tier, zero parts included."""
    rated = priced.filter(F.col("model") == "graduated").withColumn(
        "_parts", tier_parts(F.col("quantity").cast(QTY)))
    return rated.select("customer_id", "meter", "month", F.inline("_parts")).select(
        "customer_id", "meter", "month", "tier_no", F.col("part").cast(QTY).alias("part"))


def rate_graduated(priced: DataFrame) -> DataFrame:
    """Graduated-plan cells: one line per tier with a positive part, each rounded on its own."""
    rated = priced.filter(F.col("model") == "graduated").withColumn(
        "_parts", tier_parts(F.col("quantity").cast(QTY)))
    return (rated.select("customer_id", "meter", "month", F.inline("_parts"))
            .filter(F.col("part") > 0)
            .select("customer_id", "meter", "month", "tier_no", F.col("part").alias("quantity"),
                    "unit_price", "amount_cents",
                    F.concat(F.col("meter"), F.lit(": "), F.col("label")).alias("description")))


def minimum_commit(priced: DataFrame) -> DataFrame:
    """Cells whose rated lines fall short of the version's minimum, zero-quantity cells included."""
    rated = with_rating(priced).filter(F.col("shortfall_cents") > 0)
    return rated.select(
        "customer_id", "meter", "month", "rated_cents", "shortfall_cents",
        F.lit(1).cast(PRICE).alias("quantity"),
        cents_to_dollars_decimal(F.col("shortfall_cents")).alias("unit_price"),
        F.concat(F.col("meter"), F.lit(": minimum commit shortfall")).alias("description"))


def rate_usage(priced: DataFrame) -> DataFrame:
    """All lines of every priced cell: tier or flat lines, then the shortfall, numbered per cell."""
    lines = cell_lines(with_rating(priced))
    return lines.select(
        "customer_id", "meter", "month", F.col("cell_line_no").alias("line_no"), "kind", "description",
        F.col("line_quantity").alias("quantity"), F.col("line_unit_price").alias("unit_price"), "amount_cents")


def charge_usage(cells_with_plans: DataFrame) -> DataFrame:
    """Every cell with its charge in cents; null for an unpriced cell."""
    q = F.col("quantity").cast(QTY)
    return cells_with_plans.select(
        "customer_id", "meter", "month", q.alias("quantity"),
        F.when(F.col("plan_id").isNotNull(), charge(q)).alias("charge_cents"))
