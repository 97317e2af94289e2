"""Builders for small change feeds made up for the tests (not real data)."""

from __future__ import annotations

import datetime as dt
import json

from changeflow.spec import TableSpec

PRODUCTS = TableSpec(
    name="products",
    topic="shop.public.products",
    key="id",
    partition_by="name",
    fields=(("id", "int", False), ("name", "string", False), ("description", "string", True), ("weight", "double", True)),
)
CUSTOMERS = TableSpec(
    name="customers",
    topic="shop.public.customers",
    key="id",
    partition_by="first_name",
    fields=(("id", "int", False), ("first_name", "string", False), ("last_name", "string", True), ("email", "string", True)),
)
SPECS = {"products": PRODUCTS, "customers": CUSTOMERS}
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def envelope(op, after=None, before=None, ts_ms=1000, **extra) -> str:
    payload = {"before": before, "after": after, "op": op, "ts_ms": ts_ms}
    payload.update(extra)
    return json.dumps({"payload": payload})


def records(spark, rows):
    """rows: (topic, partition, offset, value text or None[, minutes after T0])."""
    out = []
    for r in rows:
        topic, partition, offset, value = r[:4]
        minutes = r[4] if len(r) > 4 else offset
        key = None if value is None else b'{"id":0}'
        data = None if value is None else value.encode("utf-8")
        out.append((key, data, topic, partition, offset, T0 + dt.timedelta(minutes=minutes), 0))
    return spark.createDataFrame(
        out,
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )


def product(i, name, description=None, weight=None, **extra):
    row = {"id": i, "name": name, "description": description, "weight": weight}
    row.update(extra)
    return row
