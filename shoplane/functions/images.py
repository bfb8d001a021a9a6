"""Decoding logged row images (JSON payloads of the change log) into typed rows.

A payload is parsed once into a variant; each declared column is extracted
with its type. A payload *decodes* when it is a JSON object and every present,
non-null field converts to its column's type; absent keys and JSON nulls give
null columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.functions import json as J
from shoplane.functions.columns import round_to_second
from shoplane.schemas import SHOP_TABLES, TableSpec


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return J.timestamp_text(F.try_variant_get(value, "$", "string"))
    if isinstance(dtype, T.StringType):
        return F.try_variant_get(value, "$", "string")
    return F.try_variant_get(value, "$", dtype.simpleString())


def field_values(variant: Column, spec: TableSpec) -> dict[str, Column]:
    return {f.name: _typed(J.field(variant, f.name), f.dataType) for f in spec.schema.fields}


def decodes(variant: Column, spec: TableSpec) -> Column:
    """True when the payload is an object whose present, non-null fields all convert."""
    ok = J.is_object(variant)
    for f in spec.schema.fields:
        value = J.field(variant, f.name)
        bad = value.isNotNull() & ~F.is_variant_null(value) & _typed(value, f.dataType).isNull()
        ok = ok & ~F.coalesce(bad, F.lit(False))
    return ok


def decoded_columns(variant: Column, spec: TableSpec) -> list[Column]:
    """The spec's columns decoded from a parsed payload, as stored at the source.

    Parse the payload into its own column first (``J.parse``) and pass that
    column, so the JSON text is parsed once per row, not once per field.
    """
    return [col.alias(name) for name, col in field_values(variant, spec).items()]


def replica_form(spec: TableSpec) -> list[Column]:
    """Project decoded source columns to the replica's form.

    Tier and status are lower-cased, timestamps rounded half up to whole
    seconds; money already has the replica's ``decimal(10,2)``.
    """
    out = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        if f.name in spec.domains:
            c = F.lower(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = round_to_second(c)
        out.append(c.cast(f.dataType).alias(f.name))
    return out


def key_of(table_name: Column, payload_variant: Column) -> Column:
    """The logged table's key column read from a parsed payload, as bigint."""
    expr = F.lit(None).cast("bigint")
    for name, spec in SHOP_TABLES.items():
        expr = F.when(table_name == name, F.try_variant_get(J.field(payload_variant, spec.key), "$", "bigint")).otherwise(expr)
    return expr
