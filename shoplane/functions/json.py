"""JSON column functions built on Spark's variant type.

``try_parse_json`` turns JSON text into a variant once per row; field access,
JSON kinds and typed extraction then run as JVM expressions inside whole-stage
codegen. Unlike ``from_json`` this tells an absent key from a JSON null and a
JSON string ``"4"`` from the integer ``4``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
DIGITS = r"^[+-]?[0-9]+\z"
# Timestamp text accepted from payloads: date, 'T' or space, time, optional 1-6 digit fraction.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


_END = "~ end of value ~"


def parse(text: Column) -> Column:
    """Variant of JSON text; null when the text is not one JSON value and nothing else.

    Spark's parser stops after the first value and ignores what follows. So the
    text is read as the first element of an array that a known last element
    closes: anything after the value breaks the array or shifts that element.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    closed = F.try_variant_get(wrapped, "$[1]", "string") == _END
    return F.when(closed & F.variant_get(wrapped, "$[2]", "variant").isNull(), F.variant_get(wrapped, "$[0]", "variant"))


def is_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def field(variant: Column, name: str) -> Column:
    """The variant at top-level key ``name``; SQL null when the key is absent."""
    return F.variant_get(variant, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """JSON kind of a variant field: missing, null, string, integer, number, boolean, object, array."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit("missing"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema.isin(*INTEGER_KINDS), F.lit("integer"))
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def as_string(value: Column) -> Column:
    """The text of a JSON string field, else null."""
    return F.when(kind(value) == "string", F.try_variant_get(value, "$", "string"))


def as_json_text(value: Column) -> Column:
    """A field as text: strings as their content, other values as JSON, null for JSON null."""
    k = kind(value)
    return (
        F.when(k == "string", F.try_variant_get(value, "$", "string"))
        .when(k.isin("missing", "null"), F.lit(None).cast("string"))
        .otherwise(F.to_json(value))
    )


def as_integer(value: Column) -> Column:
    """A JSON integer, or a string of an optional sign and digits, as bigint; else null."""
    k = kind(value)
    text = F.try_variant_get(value, "$", "string")
    from_text = F.when(text.rlike(DIGITS), text.try_cast("bigint"))
    return (
        F.when(k == "integer", F.try_variant_get(value, "$", "bigint"))
        .when(k == "string", from_text)
        .otherwise(F.lit(None).cast("bigint"))
    )


def timestamp_text(text: Column) -> Column:
    """Parse payload timestamp text of the accepted form to ``timestamp_ntz``; else null."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def inferred_schema(df, column: str) -> str:
    """The schema Spark infers over every JSON text in ``column`` (merged across rows), as DDL.

    The merge runs as a distributed aggregate (``schema_of_variant_agg``);
    only the one-row result, a schema string, reaches the driver.
    """
    row = df.select(F.schema_of_variant_agg(F.try_parse_json(F.col(column))).alias("s")).first()
    return row["s"] if row and row["s"] else "OBJECT<>"


def inferred_table(df, column: str):
    """Decode JSON texts in ``column`` into typed columns using the schema inferred over all of them."""
    schema = inferred_schema(df, column)
    if not schema.startswith("OBJECT<"):
        raise ValueError(f"payloads are not JSON objects: {schema}")
    ddl = schema[len("OBJECT<"):-1]
    if not ddl:
        return df.select(F.lit(None).alias("_empty")).limit(0)
    variant = F.try_parse_json(F.col(column))
    return df.select(F.try_variant_get(variant, "$", f"struct<{ddl}>").alias("_row")).select("_row.*")
