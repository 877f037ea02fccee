"""Data profiling for any flat table, used to inspect an input before loading it."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampNTZType, TimestampType

from farelake.functions.exact import finite
from farelake.operators.joins import create_label_df, union_all
from farelake.schema import quoted


def describe_input(df: DataFrame) -> DataFrame:
    """Return one row per column with its position and type, plus total row and column counts."""
    column_info = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    shape = df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.schema)).alias("n_columns")
    )
    return shape.select(F.inline(F.array(*column_info)), "n_rows", "n_columns")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, NaN and exact distinct counts, and the value range, for every column.

    Columns of the same type are unpivoted together, so each is read once. Counts are partially
    aggregated and then shuffled by value, so neither a dominant value nor a high-cardinality
    column skews the work onto a single task.
    """
    cols_by_type = defaultdict(list)
    for field in df.schema:
        cols_by_type[field.dataType].append(field.name)
    value_counts = union_all(
        _count_values(df, col_names, data_type)
        for data_type, col_names in cols_by_type.items()
    )

    # Add a placeholder row per column so that every column is profiled, even in an empty table.
    placeholders = create_label_df(df.sparkSession, "column_name", df.columns)
    is_null = F.col("is_null")
    is_nan = F.isnan("number")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("n_null"),
            F.sum(F.when(is_nan, F.col("count")).otherwise(0)).alias("n_nan"),
            F.count_if(~is_null & ~is_nan).alias("n_distinct"),
            F.min(finite(F.col("number"))).alias("min_number"),
            F.max(finite(F.col("number"))).alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
    )


def _count_values(
    df: DataFrame, col_names: list[str], data_type: DataType
) -> DataFrame:
    """Count each distinct value of each column in `col_names`, all of which have type `data_type`."""
    stack_args = [
        expr
        for position, name in enumerate(col_names)
        for expr in (F.lit(position), quoted(name))
    ]
    unpivoted = df.select(
        F.stack(F.lit(len(col_names)), *stack_args).alias("position", "value")
    )
    value_counts = unpivoted.groupBy("position", "value").count()

    value = F.col("value")
    numeric_value = value if isinstance(data_type, NumericType) else F.lit(None)
    timestamp_value = (
        value
        if isinstance(data_type, TimestampNTZType | TimestampType)
        else F.lit(None)
    )
    return value_counts.select(
        F.get(F.lit(col_names), "position").alias("column_name"),
        "count",
        value.isNull().alias("is_null"),
        numeric_value.cast("double").alias("number"),
        timestamp_value.cast("timestamp_ntz").alias("time"),
    )
