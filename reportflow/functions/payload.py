"""The declared report schema and typed serialization of report payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportflow.functions.jsonx import as_array, get_member, json_type

ACCOUNT_TYPE = T.StructType(
    [
        T.StructField("acct_no", T.StringType()),
        T.StructField("org", T.StringType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("overdue_months", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

REPORT_TYPE = T.StructType(
    [
        T.StructField("report_no", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("grade", T.StringType()),
        T.StructField("accounts", T.ArrayType(ACCOUNT_TYPE)),
        T.StructField("inquiries", T.ArrayType(T.StringType())),
        T.StructField("remark", T.StringType()),
        T.StructField("updated", T.StringType()),
    ]
)


def _typed(value: Column, dtype: T.DataType) -> Column:
    """A variant read as ``dtype``; a value that does not fit becomes null."""
    if isinstance(dtype, T.StructType):
        fields = [_typed(get_member(value, f.name), f.dataType).alias(f.name) for f in dtype.fields]
        obj = F.try_variant_get(value, "$", "map<string,variant>")
        return F.when(obj.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(as_array(value), lambda e: _typed(e, dtype.elementType))
    read = F.try_variant_get(value, "$", dtype.simpleString())
    if isinstance(dtype, T.StringType):
        return read
    fits = json_type(value) == "number"
    if isinstance(dtype, T.IntegerType):
        exact = F.try_variant_get(value, "$", "double")
        fits &= exact == F.floor(exact)
    return F.when(fits, read)


def _empty_strings(value: Column, dtype: T.DataType) -> Column:
    """Replace null strings by empty strings, recursively; null structs and arrays stay null."""
    if isinstance(dtype, T.StringType):
        return F.coalesce(value, F.lit(""))
    if isinstance(dtype, T.StructType):
        fields = [_empty_strings(value.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.StringType, T.StructType)):
        return F.transform(value, lambda e: _empty_strings(e, dtype.elementType))
    return value


def typed_payload(doc: Column, schema: T.StructType = REPORT_TYPE) -> Column:
    """Read a variant payload with ``schema``: extra members dropped, misfits null."""
    return _typed(doc, schema)


def serialize_typed(doc: Column, schema: T.StructType = REPORT_TYPE) -> Column:
    """JSON text of a payload read with ``schema``.

    Every schema member is written; null or absent string members become ``""`` (also inside
    arrays and nested records), other nulls stay null. An absent, null or non-object payload
    gives the text ``null``.
    """
    typed = _empty_strings(typed_payload(doc, schema), schema)
    text = F.to_json(typed, {"ignoreNullFields": "false"})
    return F.coalesce(text, F.lit("null"))
