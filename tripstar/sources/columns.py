"""Columns of files that come, go, change their type or their spelling from month to month."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
_BINARY = [T.FloatType(), T.DoubleType()]
_TIMES = [T.DateType(), T.TimestampNTZType()]


def spelt_like(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` with the given spelling of every column that differs from one of ``names`` only in case."""
    spelling = {name.lower(): name for name in names}
    return df.toDF(*(spelling.get(c.lower(), c) for c in df.columns))


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds a column which some files store as ``a`` and others as ``b``.

    Whole numbers take the larger type, any other two kinds of numbers become doubles, dates become
    timestamps, and whatever has no common kind becomes text.
    """
    if a == b or b == T.NullType():
        return a
    if a == T.NullType():
        return b
    for ladder in (_WHOLE, _BINARY, _TIMES):
        if a in ladder and b in ladder:
            return max(a, b, key=ladder.index)
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        return T.DoubleType()
    return T.StringType()


def common_schema(schemas: Iterable[T.StructType]) -> T.StructType:
    """Every column of any of the schemas, in order of first appearance, with a type that fits all."""
    found: dict[str, T.StructField] = {}
    for schema in schemas:
        for field in schema.fields:
            known = found.setdefault(field.name.lower(), field)
            found[field.name.lower()] = T.StructField(known.name, wider_type(known.dataType, field.dataType))
    return T.StructType(list(found.values()))


def with_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly the columns of ``schema``; those that it lacks are NULL."""
    df = spelt_like(df, schema.names)
    return df.select(*((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields))


def stack_tables(tables: list[DataFrame]) -> DataFrame:
    """All rows of the tables, with the columns of :func:`common_schema`."""
    schema = common_schema(t.schema for t in tables)
    return reduce(DataFrame.unionByName, (with_schema(t, schema) for t in tables))
