"""Schema drift handling: conform inputs with differing columns, casing and types to one schema."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from farelake.schema import quoted


def _fields_by_name(schema: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in schema}


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge `schemas` by case-insensitive column name. Earlier schemas take precedence."""
    fields: dict[str, StructField] = {}
    for schema in schemas:
        for key, field in _fields_by_name(schema).items():
            fields.setdefault(key, StructField(field.name, field.dataType))
    return StructType(list(fields.values()))


def safe_cast(field: StructField, target_type: DataType) -> Column:
    """Cast a column to `target_type`. Values that do not fit, e.g. 1.5 passengers, become null."""
    value = F.col(quoted(field.name))
    if field.dataType == target_type:
        return value
    if isinstance(field.dataType, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        # The cast alone would truncate fractions and clamp 2**63 to the maximum bigint.
        value = F.when((value % 1 == 0) & (value < 2.0**63), value)
    return value.try_cast(target_type)


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of `target_schema`, filling missing ones with null."""
    if df.schema.simpleString() == target_schema.simpleString():
        return df
    source_fields = _fields_by_name(df.schema)

    def conform_column(target_field: StructField) -> Column | str:
        field = source_fields.get(target_field.name.lower())
        if field is None:
            return F.lit(None).cast(target_field.dataType).alias(target_field.name)
        if (field.name, field.dataType) == (target_field.name, target_field.dataType):
            return quoted(field.name)
        return safe_cast(field, target_field.dataType).alias(target_field.name)

    return df.select(*map(conform_column, target_schema))


def union_conformed(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union `dfs` under a merged schema. Names and types in earlier inputs take precedence."""
    target_schema = merge_schemas(df.schema for df in dfs)
    return reduce(DataFrame.union, (conform_to_schema(df, target_schema) for df in dfs))


def differences(schema: StructType, target_schema: StructType) -> list[str]:
    """List the missing columns and case or type mismatches relative to `target_schema`."""
    source_fields = _fields_by_name(schema)
    messages = []
    for target_field in target_schema:
        field = source_fields.get(target_field.name.lower())
        if field is None:
            messages.append(f"{target_field.name}: missing")
            continue
        if field.name != target_field.name:
            messages.append(f"{target_field.name}: spelled {field.name}")
        if field.dataType != target_field.dataType:
            types = field.dataType.simpleString(), target_field.dataType.simpleString()
            messages.append(f"{target_field.name}: {types[0]} instead of {types[1]}")
    return messages


def cast_failure_aggs(schema: StructType, target_schema: StructType) -> list[Column]:
    """Build one aggregate per type mismatch, counting values `conform_to_schema` casts to null."""
    source_fields = _fields_by_name(schema)
    agg_exprs = []
    for target_field in target_schema:
        field = source_fields.get(target_field.name.lower())
        if field is not None and field.dataType != target_field.dataType:
            cast_failed = (
                F.col(quoted(field.name)).isNotNull()
                & safe_cast(field, target_field.dataType).isNull()
            )
            agg_exprs.append(F.count_if(cast_failed).alias(target_field.name))
    return agg_exprs
