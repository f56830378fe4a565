"""Data-quality profiles of the flow table: nulls, non-finite values, label spellings, duplicates.

Column-wise profiles run as one aggregation pass and then turn the single
result row into one row per column, so the table is scanned once however
many columns it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.columns import col, float_column_names, is_attack, normalized_label
from flowlake.schema import NON_FEATURE_COLUMNS


def _rows_per_column(one_row: DataFrame, names: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn an aggregate row with columns `<i>_<stat>` into one row per original column."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), *[F.col(f"c{i}_{s}").alias(s) for s in fields])
        for i, name in enumerate(names)
    ]
    exploded = one_row.select(F.explode(F.array(*structs)).alias("r"))
    return exploded.select("r.column_name", *[F.col("r." + s).cast(t).alias(s) for s, t in fields.items()])


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: nulls (NaN is not null) and null_share, nulls over the row count."""
    names = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(col(c).isNull()).alias(f"c{i}_nulls") for i, c in enumerate(names)],
    )
    for i in range(len(names)):
        agg = agg.withColumn(f"c{i}_null_share", F.try_divide(F.col(f"c{i}_nulls"), F.col("_n")))
    return _rows_per_column(agg, names, {"nulls": "bigint", "null_share": "double"})


def non_finite_profile(df: DataFrame) -> DataFrame:
    """Per floating-point column: counts of +Infinity, -Infinity, NaN, null and finite values."""
    names = float_column_names(df)
    inf = F.lit(float("inf"))
    exprs = []
    for i, c in enumerate(names):
        v = col(c)
        exprs += [
            F.count_if(v == inf).alias(f"c{i}_pos_inf"),
            F.count_if(v == -inf).alias(f"c{i}_neg_inf"),
            F.count_if(F.isnan(v)).alias(f"c{i}_nan"),
            F.count_if(v.isNull()).alias(f"c{i}_nulls"),
            F.count_if(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != inf)).alias(f"c{i}_finite"),
        ]
    if not names:
        return df.sparkSession.createDataFrame(
            [], "column_name string, pos_inf bigint, neg_inf bigint, nan bigint, nulls bigint, finite bigint")
    agg = df.agg(*exprs)
    stats = ("pos_inf", "neg_inf", "nan", "nulls", "finite")
    return _rows_per_column(agg, names, {s: "bigint" for s in stats})


def label_variants(flows: DataFrame, label: str = "label") -> DataFrame:
    """Per stored label spelling: flows, its trimmed lower-case form and whether it counts as attack."""
    per = flows.groupBy(col(label)).agg(F.count(F.lit(1)).alias("flows"))
    return per.select(
        col(label).alias("label"), "flows",
        normalized_label(col(label)).alias("normalized"),
        is_attack(col(label)).alias("counted_as_attack"),
    )


def duplicate_report(flows: DataFrame, label: str = "label") -> DataFrame:
    """Per label: bronze rows, distinct bronze rows, rows deduplication removes, verbatim repeats.

    Verbatim repeats compare every column, IDs included. Two aggregations
    nest: identical full rows first, then identical bronze rows, so each level
    shuffles already-merged rows.
    """
    all_cols = [col(c) for c in flows.columns]
    bronze_cols = [c for c in flows.columns if c not in NON_FEATURE_COLUMNS]
    full = flows.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_copies"))
    bronze = full.groupBy(*[col(c) for c in bronze_cols]).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_full_distinct"))
    per = bronze.groupBy(col(label)).agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("_full_distinct").alias("_full_distinct"),
    )
    return per.select(
        col(label).alias("label"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("removed"),
        (F.col("rows") - F.col("_full_distinct")).cast("bigint").alias("verbatim_repeats"),
    )


def flow_id_reuse(flows: DataFrame) -> DataFrame:
    """Distinct feature rows seen under more than one distinct flow_id (null is an id value).

    Returns src_ip, dst_ip, flow_start, label, flow_ids and rows.
    """
    bronze_cols = [col(c) for c in flows.columns if c not in NON_FEATURE_COLUMNS]
    per_id = flows.groupBy(*bronze_cols, col("flow_id")).agg(F.count(F.lit(1)).alias("_rows"))
    per_features = per_id.groupBy(*bronze_cols).agg(
        F.count(F.lit(1)).alias("flow_ids"), F.sum("_rows").alias("rows"))
    return per_features.where(F.col("flow_ids") > 1).select(
        "src_ip", "dst_ip", "flow_start", "label",
        F.col("flow_ids").cast("bigint"), F.col("rows").cast("bigint"))
