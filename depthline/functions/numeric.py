"""Numeric helpers that normalize NaN, infinity and division by zero to null."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BPS_PER_UNIT = 10_000.0


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def exact_col(name: str) -> Column:
    """Reference a column by its literal name, without interpreting special characters."""
    return F.expr(quoted(name))


def finite_or_null(value: Column) -> Column:
    """Return `value` if finite, else null. This covers NaN, which Spark orders above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


@cache
def finite_column(name: str, kind: str = "double") -> Column:
    """Cast the named column to float or double, replacing NaN and infinity with null."""
    return finite_or_null(exact_col(name).cast(kind))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every float and double column."""
    float_columns = [
        (name, dtype) for name, dtype in df.dtypes if dtype in ("float", "double")
    ]
    return df.withColumns(
        {name: finite_column(name, dtype) for name, dtype in float_columns}
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if it is undefined or non-finite."""
    return finite_or_null(F.try_divide(numerator, denominator))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def rounded_bps(fraction: Column) -> Column:
    """Convert a fraction to basis points, rounded half-even to two decimals, normalizing -0.0."""
    return F.rint(fraction * BPS_PER_UNIT * 100) / 100 + 0.0


def pair_count(x: Column, y: Column) -> Column:
    """Count the rows where both values are non-null."""
    return F.count_if(x.isNotNull() & y.isNotNull())


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null.

    Returns null if either column is constant. This is detected by comparing min and max, because
    merging partial moments can leave floating-point error where the variance should be zero.
    """
    paired_x = F.when(y.isNotNull(), x)
    paired_y = F.when(x.isNotNull(), y)
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    stddev_product = F.stddev_pop(paired_x) * F.stddev_pop(paired_y)
    return F.when(both_vary, F.try_divide(F.covar_pop(x, y), stddev_product))
