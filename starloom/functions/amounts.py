"""Expressions that check and enforce the sales line rule: amount = quantity x price.

All arithmetic is 64-bit because multiplying two 32-bit values can overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_null_or_non_positive(value: Column) -> Column:
    """Return whether a quantity or monetary value is null, zero or negative."""
    return value.isNull() | (value <= 0)


def repaired_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``quantity * abs(price)``, falling back to a positive ``amount`` if that is null."""
    return F.coalesce(quantity * F.abs(price.cast("long")), F.when(amount > 0, amount))


def derived_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``price`` if positive, otherwise ``amount / quantity`` truncated toward zero."""
    implied_price = F.call_function(
        "div", amount.cast("long"), F.nullif(quantity, F.lit(0))
    )
    return F.when(price > 0, price).otherwise(implied_price)


def violates_amount_rule(amount: Column, quantity: Column, price: Column) -> Column:
    """Return whether any value is null or non-positive, or ``amount != quantity * price``."""
    is_mismatch = ~amount.eqNullSafe(F.try_multiply(quantity.cast("long"), price))
    return (
        is_null_or_non_positive(amount)
        | is_null_or_non_positive(quantity)
        | is_null_or_non_positive(price)
        | is_mismatch
    )


def margin(amount: Column, quantity: Column, unit_cost: Column) -> Column:
    """Return the gross margin, ``amount - quantity * unit_cost``, or null if any input is null."""
    return amount - quantity.cast("long") * unit_cost
