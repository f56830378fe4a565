"""Small column-expression helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.schema import ATTACK_LABEL, BENIGN_LABEL

FLOAT_TYPES = (T.FloatType, T.DoubleType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def col(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def float_column_names(df: DataFrame) -> list[str]:
    """The float and double columns of a DataFrame, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, FLOAT_TYPES)]


def is_attack(label: Column, attack_label: str = ATTACK_LABEL) -> Column:
    """Exact, case-sensitive label match; a null label is no attack."""
    return F.coalesce(label == F.lit(attack_label), F.lit(False))


def attack_filter(label: Column, attack_label: str = ATTACK_LABEL) -> Column:
    """Row filter keeping attack rows: a plain equality, so Parquet scans get it as a pushed filter."""
    return label == F.lit(attack_label)


def is_benign(label: Column) -> Column:
    return F.coalesce(label == F.lit(BENIGN_LABEL), F.lit(False))


def normalized_label(label: Column) -> Column:
    """A label trimmed of surrounding white space and lower-cased (null stays null)."""
    return F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))


def is_finite(value: Column) -> Column:
    """True for finite numbers, false for +-Infinity, NaN and null."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def ratio_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator rounded half up (ties away from zero) to `places` decimals.

    Uses exact integer arithmetic, floor((2 * 10^p * |n| + d) / (2 * d)), so a tie
    such as 57/800 = 0.07125 rounds up whatever its binary double spelling, and
    large sums lose no digits. The denominator must be positive.
    """
    scale = 10 ** places
    n = F.abs(numerator).cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    q = F.call_function("div", n * F.lit(2 * scale) + d, d * F.lit(2)).cast("decimal(38,0)")
    signed = F.when(numerator < 0, -q).otherwise(q)
    # Divide in decimal and convert once, so the result is the double nearest the rounded value.
    return F.when(denominator > 0, (signed / F.lit(scale).cast("decimal(38,0)")).cast("double"))


def exact_sum(value: Column) -> Column:
    """Aggregate: exact sum of an integer column as decimal(38,0).

    Adds up the low, middle and high 22 bits as long integers, which are cheaper
    per row than decimals and cannot overflow below 2^41 rows.
    """
    whole, mask = value.cast("bigint"), F.lit((1 << 22) - 1)
    parts = (whole.bitwiseAND(mask), F.shiftright(whole, 22).bitwiseAND(mask), F.shiftright(whole, 44))
    low, middle, high = (F.sum(p).cast("decimal(20,0)") for p in parts)
    return (low + middle * F.lit(1 << 22) + high * F.lit(1 << 44)).cast("decimal(38,0)")


def mean_half_up(value: Column, places: int) -> Column:
    """Aggregate: exact mean of an integer column's non-null values, rounded half up."""
    return ratio_half_up(exact_sum(value), F.count(value), places)


def count_where(condition: Column) -> Column:
    """Rows where a condition holds; 0, not null, when there are none."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def _floor_seconds(ts: Column, seconds: int) -> Column:
    epoch = F.unix_seconds(ts)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def utc_minute(ts: Column) -> Column:
    """Start of the tumbling UTC minute holding ts, whatever the session time zone."""
    return _floor_seconds(ts, 60)


def utc_hour(ts: Column) -> Column:
    return _floor_seconds(ts, 3600)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
