"""Scalar scoring expressions: age, per-90 rates, bonuses and the weighted sum."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentscan.config import Weights

DateLike = dt.date | str


def as_date(value: DateLike) -> Column:
    """A run date as a literal date column."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def days_between(start: Column, end: Column) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(end, start)


def age_at(born: Column, on: Column) -> Column:
    """Age in whole 365.25-day years, so a birthday can lag by a day."""
    return F.floor(days_between(born, on) / F.lit(365.25))


def per_90(total: Column, minutes: Column) -> Column:
    """``total / minutes * 90``; NULL (never an error) on zero or NULL minutes."""
    return F.try_divide(total, minutes) * F.lit(90)


def flag(condition: Column) -> Column:
    """1.0 when the condition holds, else 0.0 (NULL counts as false)."""
    return F.when(condition, F.lit(1.0)).otherwise(F.lit(0.0))


def euro_bonus(european_appearances: Column, at_least: int) -> Column:
    """1.0 for at least ``at_least`` European appearances."""
    return flag(european_appearances >= at_least)


def ambi_bonus(foot: Column) -> Column:
    """1.0 for a player whose foot is exactly 'both'."""
    return flag(foot == "both")


def height_bonus(sub_position: Column, height: Column, over: int, wingers: Iterable[str]) -> Column:
    """Tall non-wingers. A NULL sub-position earns nothing."""
    return flag(sub_position.isNotNull() & ~sub_position.isin(*wingers) & (height > over))


def contract_bonus(expiry: Column, on: Column, days: int) -> Column:
    """Contracts ending in fewer than ``days`` days, expired ones included."""
    return flag(days_between(on, expiry) < days)


def weighted_score(weights: Weights) -> Column:
    """The sum of feature times weight, added in a fixed order; NULL if any feature is."""
    total: Column | None = None
    for name, weight in weights.items():
        term = F.col(name) * F.lit(float(weight))
        total = term if total is None else total + term
    return total


def null_non_finite(c: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def log_value(c: Column) -> Column:
    """``ln(value + 1)``; NULL at or below -1."""
    return F.when(c > -1, F.log1p(c))
