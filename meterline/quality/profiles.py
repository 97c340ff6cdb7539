"""Data profiling of raw records, used to choose cleaning rules and detect input drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterline.functions.columns import any_of, column, get_float_columns
from meterline.operators.cleaning import SPARSE_COLUMNS, nan_to_null, clean_values
from meterline.quality.duplicates import count_copies
from meterline.schema import (
    DROPOFF_TIME,
    MEASURE_COLUMNS,
    PICKUP_TIME,
    TRIP_COLUMNS,
    build_schema,
)
from meterline.sources.tables import constant_rows, constant_table, read_table

CATEGORY_COLUMNS = tuple(
    name
    for name in TRIP_COLUMNS
    if name not in (*MEASURE_COLUMNS, PICKUP_TIME, DROPOFF_TIME)
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and statistics for string and double columns."""
    value, row_count = F.col("value"), F.col("rows")
    numeric_columns = get_float_columns(df)
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    most_frequent = F.min_by(
        value, F.when(value.isNotNull(), F.struct(-row_count, value))
    )
    numeric_profiles_df = _profile_same_type_columns(
        nan_to_null(df),
        numeric_columns,
        _count_rows_where(value < 0).alias("negatives"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.try_divide(
            F.sum(value * row_count), _count_rows_where(value.isNotNull())
        ).alias("mean_value"),
        most_frequent.alias("top_number"),
    )
    string_profiles_df = _profile_same_type_columns(
        df,
        string_columns,
        F.max(F.length(value)).alias("max_length"),
        most_frequent.alias("top_text"),
    )
    return numeric_profiles_df.fillna({"negatives": 0}).unionByName(
        string_profiles_df, allowMissingColumns=True
    )


def _profile_same_type_columns(
    df: DataFrame, column_names: list[str], *metrics: Column
) -> DataFrame:
    """Profile columns of one type by aggregating their value counts (`rows` per `value`)."""
    count_exprs = [
        _count_rows_where(F.col("value").isNull()).alias("missing"),
        F.count("value").alias("distinct_values"),
    ]
    profiles_df = (
        df.unpivot([], list(map(column, column_names)), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("column_name")
        .agg(*count_exprs, *metrics)
    )
    name_rows = constant_rows(
        [(name,) for name in column_names], build_schema(column_name=StringType())
    )
    all_profiles_df = constant_table(df.sparkSession, name_rows).join(
        profiles_df, "column_name", "left"
    )
    return all_profiles_df.fillna({"missing": 0, "distinct_values": 0})


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))


def compare_categories(stored_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    """Return the row count and share of every `CATEGORY_COLUMNS` value in each input."""
    sources = {"stored": stored_df, "arrived": arrivals_df}
    tagged_dfs = [
        df.select(*CATEGORY_COLUMNS, F.lit(name).alias("side"))
        for name, df in sources.items()
    ]
    return (
        tagged_dfs[0]
        .union(tagged_dfs[1])
        .unpivot("side", list(CATEGORY_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            *[
                F.count_if(F.col("side") == name).alias(f"{name}_rows")
                for name in sources
            ]
        )
        .withColumns(
            {
                f"{name}_share": F.try_divide(
                    f"{name}_rows", df.agg(F.count("*")).scalar()
                )
                for name, df in sources.items()
            }
        )
    )


def count_cleaning_changes(raw_df: DataFrame) -> DataFrame:
    """Count per vendor the records that cleaning drops, repairs, imputes or makes identical."""
    audit_flags = {
        "sign_repaired": any_of(column(name) < 0 for name in get_float_columns(raw_df)),
        "passengers_imputed": F.col("passenger_count").isNull(),
        "extras_imputed": F.col("extra").isNull(),
    }
    return (
        clean_values(count_copies(raw_df).withColumns(audit_flags))
        .groupBy(
            *[column(name) for name in raw_df.columns if name not in SPARSE_COLUMNS]
        )
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count("*").alias("cleaned_rows"),
            *[F.count_if(name).alias(name) for name in audit_flags],
        )
        .groupBy("vendor")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("raw_rows", "cleaned_rows", *audit_flags)
            ],
            F.sum(F.col("cleaned_rows") - 1).alias("made_equal"),
        )
    )


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw trip column for missing values, negatives and summary statistics."""
    return profile_columns(read_table(spark, data_dir, "raw_trips"))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category distributions between the feed and the raw trips to detect drift."""
    raw_df = read_table(spark, data_dir, "raw_trips")
    return compare_categories(raw_df, read_table(spark, data_dir, "trip_arrivals"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit per vendor how cleaning changes the raw trips, which the code table does not show."""
    return count_cleaning_changes(read_table(spark, data_dir, "raw_trips"))
