"""Handle schema drift by conforming nested values to a declared type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from meteolake.functions.json_text import STRICT_JSON_OPTIONS

_NUMERIC_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def conform_to_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Convert ``value`` from ``source_type`` to ``target_type``.

    Fields are matched by name. Extra fields are dropped; missing fields and unconvertible values become null.
    """
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        source_field_types = {field.name: field.dataType for field in source_type}
        fields = [
            (
                conform_to_type(
                    value[field.name], source_field_types[field.name], field.dataType
                ).alias(field.name)
                if field.name in source_field_types
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in target_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return F.transform(
            value,
            lambda element: conform_to_type(
                element, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, StringType) and isinstance(target_type, NumericType):
        number = conform_to_type(
            F.when(value.rlike(_NUMERIC_PATTERN), value).try_cast("double"),
            DoubleType(),
            target_type,
        )
        # Try a direct cast first, since large integers lose precision when cast through double.
        return (
            F.coalesce(value.try_cast(target_type), number)
            if isinstance(target_type, IntegralType)
            else number
        )
    if isinstance(source_type, StringType) and isinstance(
        target_type, (StructType, ArrayType)
    ):
        # Schema inference falls back to a JSON string when a field's structure differs between files.
        lenient_type = with_string_leaves(target_type)
        opening_bracket = "{" if isinstance(target_type, StructType) else "["
        parsed = F.from_json(
            F.when(value.startswith(opening_bracket), value),
            lenient_type,
            STRICT_JSON_OPTIONS,
        )
        return conform_to_type(parsed, lenient_type, target_type)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.when(value % 1 == 0, value.try_cast(target_type))
    if isinstance(source_type, NumericType) and isinstance(
        target_type, (NumericType, StringType)
    ):
        return value.try_cast(target_type)
    return F.lit(None).cast(target_type)


def prune_schema(source_type: DataType, target_type: DataType) -> DataType:
    """Drop fields that are not in ``target_type`` (case-sensitive). Mismatched structs and arrays become strings."""
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        common_fields = [
            (field, target_type[field.name])
            for field in source_type
            if field.name in target_type.names
        ]
        return StructType(
            [
                StructField(src.name, prune_schema(src.dataType, tgt.dataType))
                for src, tgt in common_fields
            ]
        )
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return ArrayType(prune_schema(source_type.elementType, target_type.elementType))
    return (
        StringType()
        if isinstance(source_type, (StructType, ArrayType))
        else source_type
    )


def with_string_leaves(data_type: DataType) -> DataType:
    """Replace every leaf type with string, preserving the nesting, so quoted JSON numbers can be parsed."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(with_string_leaves(data_type.elementType))
    return StringType()
