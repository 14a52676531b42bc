"""Built-in column expressions used across the warehouse.

Everything here is a JVM-side Catalyst expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four event types a clean log keeps, compared exactly (case and blanks matter).
EVENT_TYPES = ("view", "cart", "purchase", "return")
# The event types that make up the sales fact.
SALE_TYPES = ("purchase", "return")

# Money sums are exact decimals; numerators are widened to this type before a
# division so that Spark keeps about 20 fractional digits in the quotient.
_NUMERATOR = "decimal(20,2)"
_DENOMINATOR = "decimal(20,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num: Column | str, den: Column | str, scale: int = 6) -> Column:
    """num / den in exact decimal arithmetic, rounded half up to `scale` places.

    The result is a double holding the rounded decimal.  It is NULL when the
    divisor is 0 or NULL, as the shop's database returned for a zero divisor,
    instead of raising as Spark's ANSI division would.  `den` is a count.
    """
    q = F.try_divide(_col(num).cast(_NUMERATOR), _col(den).cast(_DENOMINATOR))
    return F.round(q, scale).cast("double")


def percent(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """100 * num / den for counts, exact and rounded half up; NULL on a zero divisor."""
    return exact_ratio(F.lit(100) * _col(num), den, scale)


def money_percent(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """100 * part / whole for amounts of money, exact and rounded half up; NULL where `whole` is 0 or NULL."""
    return exact_ratio(F.lit(10_000) * _col(part), F.lit(100) * _col(whole), scale)


def is_type(*types: str) -> Column:
    """True where event_type is exactly one of `types`."""
    if len(types) == 1:
        return F.col("event_type") == F.lit(types[0])
    return F.col("event_type").isin(*types)


def sunday_week(d: Column | str) -> Column:
    """Week of the year, 0 to 53, weeks starting on Sunday.

    Days before the year's first Sunday fall in week 0, so 2024-01-06 is week 0
    and 2024-01-07 week 1.  Spark's weekofyear is the ISO week, which differs.
    """
    d = _col(d)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def day_name(d: Column | str) -> Column:
    """English name of the day, e.g. 'Sunday' (Spark's dayname gives 'Sun')."""
    return F.date_format(_col(d), "EEEE")


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first n rows under `order`, which must end in a unique tie-breaker.

    Spark plans this as TakeOrderedAndProject: each task keeps its own n best
    rows and only those reach the final merge, so no full sort happens.
    """
    return df.orderBy(*order).limit(n)
