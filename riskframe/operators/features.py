"""Derived features: ratios, ages and caller-supplied expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def ratio(num: str, den: str) -> Column:
    """``num / den``, NULL when an operand is NULL or the divisor is 0."""
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def years_before(days: str, sentinel: int | None = None) -> Column:
    """A negative day count as years before the reporting date; the sentinel becomes NULL."""
    c = F.col(days)
    value = -c.cast("double") / F.lit(DAYS_PER_YEAR)
    return value if sentinel is None else F.when(c != F.lit(sentinel), value)


def application_features(sentinel: int = 999999) -> dict[str, Column]:
    """The ratio and age features of a loan application."""
    return {
        "credit_income_ratio": ratio("credit_amount", "income"),
        "annuity_income_ratio": ratio("annuity", "income"),
        "credit_term": ratio("credit_amount", "annuity"),
        "goods_credit_ratio": ratio("goods_price", "credit_amount"),
        "age_years": years_before("days_birth"),
        "employed_years": years_before("days_employed", sentinel),
    }


def derive_features(df: DataFrame, exprs: dict[str, Column] | None = None) -> DataFrame:
    """Add named feature expressions in one projection (defaults to the application features)."""
    return df.withColumns(exprs if exprs is not None else application_features())
