"""Typed records: a dataclass describes the columns, Spark enforces them."""

from __future__ import annotations

import dataclasses
import datetime as dt
import typing

from pyspark.sql import DataFrame
from pyspark.sql.types import (BinaryType, BooleanType, DataType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

_PRIMITIVES: dict = {str: StringType(), int: LongType(), float: DoubleType(), bool: BooleanType(),
                     bytes: BinaryType(), dt.datetime: TimestampType()}

# integer widths that a field can ask for explicitly with typing.Annotated[int, "int32"]
_ANNOTATED = {"int32": IntegerType(), "int64": LongType()}


def _spark_type(hint) -> tuple[DataType, bool]:
    origin = typing.get_origin(hint)
    if origin is typing.Union:
        args = [a for a in typing.get_args(hint) if a is not type(None)]
        return _spark_type(args[0])[0], True
    if origin is typing.Annotated:
        base, *meta = typing.get_args(hint)
        for m in meta:
            if m in _ANNOTATED:
                return _ANNOTATED[m], False
        return _spark_type(base)
    return _PRIMITIVES[hint], False


def schema_of(record_cls) -> StructType:
    """The ``StructType`` of a dataclass: field order, names, types; ``Optional`` fields are nullable."""
    hints = typing.get_type_hints(record_cls, include_extras=True)
    fields = []
    for f in dataclasses.fields(record_cls):
        data_type, optional = _spark_type(hints[f.name])
        fields.append(StructField(f.name, data_type, optional))
    return StructType(fields)


def as_records(df: DataFrame, record_cls) -> DataFrame:
    """``df`` reshaped to the record's schema: columns matched by name, cast, extra ones dropped.

    Source columns usually carry no not-null guarantee, so every field is accepted as nullable
    here; ``schema_of`` keeps the strict form for writers that declare it.
    """
    strict = schema_of(record_cls)
    return df.to(StructType([StructField(f.name, f.dataType, True) for f in strict.fields]))
