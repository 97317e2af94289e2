"""Column expressions for the change envelope and the transport record.

A change value is JSON text ``{"payload": {"before": ROW, "after": ROW, "op": OP, "ts_ms": MS}}``,
sometimes with extra top-level objects (``schema``, ``payload.source``) that are ignored.  ROW is
parsed with the table's declared schema, so undeclared fields are dropped and a mistyped field
reads as null: the key, declared ``int``, is null unless it is a JSON integer within 32 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.spec import TableSpec

# Operations a change may carry: snapshot read, create, update, delete.
VALID_OPS = ("c", "r", "u", "d")
UPSERT_OPS = ("c", "r", "u")

# Columns that identify one delivered record; rows equal in these are copies of each other.
POSITION = ("topic", "partition", "offset")

# The Kafka row shape of a delivered record.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def envelope_schema(row_schema: T.StructType) -> T.StructType:
    payload = T.StructType(
        [
            T.StructField("before", row_schema),
            T.StructField("after", row_schema),
            T.StructField("op", T.VariantType()),
            T.StructField("ts_ms", T.LongType()),
        ]
    )
    return T.StructType([T.StructField("payload", payload)])


def utf8_text(col: str | Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def table_of_topic(topic: str | Column = "topic") -> Column:
    """Third part of a topic with exactly three dot-separated parts, else null."""
    t = F.col(topic) if isinstance(topic, str) else topic
    parts = F.split(t, r"\.", -1)
    return F.when(F.size(parts) == 3, F.element_at(parts, 3))


def parse_envelopes(row_schema: T.StructType, text: str | Column = "str_data") -> Column:
    """The envelopes in a change value: exactly one, unless the value is not a single JSON object.

    The operation and declared text fields are read as variants, which still tell text from numbers, and text such as
    "NaN" is no number.
    """
    t = F.col(text) if isinstance(text, str) else text
    loose = T.StructType([T.StructField(f.name, T.VariantType() if f.dataType == T.StringType() else f.dataType) for f in row_schema])
    return F.from_json(F.concat(F.lit("["), t, F.lit("]")), T.ArrayType(envelope_schema(loose)), {"allowNonNumericNumbers": "false"})


def _text_only(value: Column) -> Column:
    """The text that a variant holds, null if it holds anything else."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def payload_of(envelopes: Column, row_schema: T.StructType) -> Column:
    """The payload struct, null unless the value is an object with an object payload; mistyped fields are null."""
    payload = F.when(F.size(envelopes) == 1, F.get(envelopes, F.lit(0)).getField("payload"))

    def image(side: str) -> Column:
        row, fields = payload.getField(side), []
        for f in row_schema:
            value = row.getField(f.name)
            if f.dataType == T.StringType():
                value = _text_only(value)
            fields.append(value.alias(f.name))
        return F.when(row.isNotNull(), F.struct(*fields)).alias(side)

    op, ts_ms = _text_only(payload.getField("op")).alias("op"), payload.getField("ts_ms").alias("ts_ms")
    return F.when(payload.isNotNull(), F.struct(image("before"), image("after"), op, ts_ms))


def image_of(payload: Column) -> Column:
    """The row image a change applies: ``before`` for a delete, ``after`` for every other op."""
    return F.when(payload.getField("op") == F.lit("d"), payload.getField("before")).otherwise(
        payload.getField("after")
    )


def reject_reason(spec: TableSpec, payload: Column, image: Column) -> Column:
    """The first reason a parsed change cannot be applied, or null for a valid change."""
    op = payload.getField("op")
    missing_required = F.lit(False)
    for name in spec.required:
        missing_required = missing_required | image.getField(name).isNull()
    return (
        F.when(payload.isNull(), F.lit("parse"))
        .when(op.isNull() | ~op.isin(*VALID_OPS), F.lit("op"))
        .when(image.isNull(), F.lit("image"))
        .when(image.getField(spec.key).isNull(), F.lit("id"))
        .when(op.isin(*UPSERT_OPS) & missing_required, F.lit("not_null"))
    )


def order_key(ts: str = "ts_ms", partition: str = "partition", offset: str = "offset") -> Column:
    """Winner ordering: greatest ``ts`` (null lowest), then transport partition, then offset."""
    return F.struct(
        F.col(ts).isNotNull().alias("has_ts"),
        F.col(ts).alias("ts"),
        F.col(partition).alias("p"),
        F.col(offset).alias("o"),
    )
