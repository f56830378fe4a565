"""Bronze and silver cleaning: drop ID columns, null non-finite doubles, impute means, deduplicate.

All steps are DataFrame -> DataFrame functions and stay lazy, except that
imputation runs its one small means aggregation when called. Cleaning keys off
the schema: every float or double column is a cleaning target, every other
column passes through untouched.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.functions.columns import col, finite_or_null, float_column_names
from flowlake.schema import ID_COLUMNS, NON_FEATURE_COLUMNS


def drop_columns(df: DataFrame, names: Iterable[str] = ID_COLUMNS) -> DataFrame:
    """Drop the listed columns that exist, matching names exactly (case-sensitive).

    Names that match no column are ignored, so `FLOW_ID` leaves `flow_id` in place.
    """
    drop = set(names)
    return df.select(*[col(f.name) for f in df.schema.fields if f.name not in drop])


def to_bronze(flows: DataFrame) -> DataFrame:
    """Bronze flow rows: the typed flow table without file id, export index and flow id."""
    return drop_columns(flows, NON_FEATURE_COLUMNS)


def float_columns(df: DataFrame) -> DataFrame:
    """The float and double columns of df: column_name, 1-based position, data_type.

    Depends on the schema only; no job runs over the data.
    """
    rows = [
        (f.name, i + 1, "float" if isinstance(f.dataType, T.FloatType) else "double")
        for i, f in enumerate(df.schema.fields)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType))
    ]
    return df.sparkSession.createDataFrame(rows, "column_name string, position int, data_type string")


def _targets(df: DataFrame, columns: Iterable[str] | None) -> list[str]:
    return float_column_names(df) if columns is None else list(columns)


def null_non_finite(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """+Infinity, -Infinity and NaN become null in every floating-point column; all rows kept."""
    targets = set(_targets(df, columns))
    return df.select(*[
        finite_or_null(col(f.name)).alias(f.name) if f.name in targets else col(f.name)
        for f in df.schema.fields
    ])


def column_means(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row: mean_<column> of every floating-point column over its finite values.

    One pass with partial aggregation; a column with no finite value gives null.
    """
    targets = _targets(df, columns)
    return df.agg(*[F.avg(finite_or_null(col(c))).alias("mean_" + c) for c in targets])


def impute_means(df: DataFrame, columns: Iterable[str] | None = None,
                 means_from: DataFrame | None = None) -> DataFrame:
    """Fill nulls in each floating-point column with that column's global mean.

    Non-finite values are nulled first, so they are filled too. The means are
    one aggregation pass (partial per task), whose single row of numbers
    becomes literals in the fill expressions; this runs when the function is
    called. With no floating-point column the input is returned as it is and
    no means job runs. `means_from` may name a cheaper DataFrame with the same
    floating-point values (for example the input before a join that only
    changes other columns) to take means from.
    """
    targets = _targets(df, columns)
    cleaned = null_non_finite(df, targets)
    if not targets:
        return cleaned
    means = column_means(means_from if means_from is not None else cleaned, targets).first()
    types = {f.name: f.dataType for f in df.schema.fields}
    return cleaned.select(*[
        F.coalesce(col(f.name), F.lit(means["mean_" + f.name]).cast(types[f.name])).alias(f.name)
        if f.name in targets else col(f.name)
        for f in df.schema.fields
    ])


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per set of identical rows: all columns compared, null = null, NaN = NaN, 0.0 = -0.0.

    Runs as a hash aggregate on all columns, so duplicates are merged map-side
    before the shuffle.
    """
    return df.distinct()


def clean_to_silver(bronze: DataFrame, means_from: DataFrame | None = None) -> DataFrame:
    """Silver rows from bronze: non-finite to null, means imputed, exact duplicates removed.

    Means are taken before deduplication, over every bronze row (or over
    `means_from`, which must hold the same floating-point values).
    """
    return deduplicate(impute_means(bronze, means_from=means_from))


def silver_from_flows(flows: DataFrame) -> DataFrame:
    """Silver from the typed flow table."""
    return clean_to_silver(to_bronze(flows))
