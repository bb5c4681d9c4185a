"""Exact money arithmetic as Spark column expressions.

Amounts are integer cents. A line amount is the exact product quantity x unit price in
dollars, rounded half-up to whole cents once. Spark's own decimal(30,6) x decimal(20,6)
product keeps only six decimals, which would round twice (4999.999999 x 0.000001 would give
one cent instead of zero). So both factors become whole millionths, their integer product is
rounded half-up at the 10^10 place (one cent is 10^10 square millionths) and then divided
exactly. With ANSI mode on, an overflow raises instead of returning a wrong amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICRO = 1_000_000
_SQUARE_MICRO_PER_CENT = 10**10


def cents_half_up(quantity: Column, unit_price: Column) -> Column:
    """``round_half_up(quantity * unit_price * 100)`` as bigint, exact for non-negative inputs."""
    q_micro = (quantity * F.lit(_MICRO)).cast("decimal(38,0)")
    p_micro = (unit_price * F.lit(_MICRO)).cast("decimal(38,0)")
    rounded = F.round(q_micro * p_micro, -10)
    return (rounded / F.lit(_SQUARE_MICRO_PER_CENT)).cast("bigint")


def cents_to_dollars_decimal(cents: Column) -> Column:
    """Cents as a decimal(20,6) dollar amount (exact)."""
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,6)")


def _dollars(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)")


def dollars_text(cents: Column) -> Column:
    """Cents as dollars with two decimals and no separators: 1234.56, 0.00, -1.50."""
    return _dollars(cents).cast("string")


def dollars_display(cents: Column) -> Column:
    """Cents for display: $1,234,567.89, $0.05, -$1.50."""
    body = F.concat(F.lit("$"), F.format_number(_dollars(F.abs(cents)), 2))
    return F.when(cents < 0, F.concat(F.lit("-"), body)).otherwise(body)
