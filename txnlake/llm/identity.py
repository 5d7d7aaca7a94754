"""Prepare document tables for operators by deduplicating ids and avoiding column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, max_by, struct, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from txnlake.functions.names import find_missing_names, column, columns
from txnlake.operators.skew import broadcast_if_small
from txnlake.sources.scratch import materialize


def deduplicate_by_id(
    df: DataFrame, id_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return ``id_column`` and ``value_columns`` with one row per id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest ``value_columns``
    is kept; columns that Spark cannot order, such as maps, are compared as JSON. Only the ids are
    shuffled to detect duplicates, so a table with unique ids is returned as a plain scan.
    """
    value_columns = [name for name in dict.fromkeys(value_columns) if name != id_column]
    valid_df = df.select(id_column, *columns(value_columns)).where(
        col(id_column).isNotNull()
    )
    duplicate_ids = (
        valid_df.groupBy(id_column)
        .agg(count("*").alias("rows"))
        .where("rows > 1")
        .select(id_column)
    )
    duplicate_id_count = duplicate_ids.count()
    if not duplicate_id_count:
        return valid_df
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids), duplicate_id_count)
    ordering = struct(*map(_sort_key, valid_df.schema.fields[1:]))
    deduplicated_df = (
        valid_df.join(duplicate_ids, id_column, "left_semi")
        .groupBy(id_column)
        .agg(max_by(struct(*columns(value_columns)), ordering).alias("greatest"))
        .select(id_column, "greatest.*")
    )
    return valid_df.join(duplicate_ids, id_column, "left_anti").unionByName(
        materialize(deduplicated_df)
    )


def nest_other_columns(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting all but ``text`` in ``others`` to avoid name collisions."""
    other_columns = columns(find_missing_names(documents.columns, ["text"]))
    return documents.select("doc_id", "text", struct(*other_columns).alias("others"))


def unnest_other_columns(
    nested_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Reverse :func:`nest_other_columns`, returning ``column_names`` in the given order."""
    other_columns = {
        name: col("others")[name] for name in find_missing_names(column_names, ["text"])
    }
    return nested_df.select(
        *(other_columns.get(name, col("text")).alias(name) for name in column_names)
    )


def _sort_key(field: StructField) -> Column:
    return (
        column(field.name)
        if _is_orderable(field.dataType)
        else to_json(column(field.name))
    )


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
