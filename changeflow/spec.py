"""Table definitions: which topic feeds which mirrored table, its schema, key, partition and order."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Field type names a table definition may use, and their Spark types.
FIELD_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}

# Column names the change rows add next to the source columns.
RESERVED_COLUMNS = ("op", "ts_ms", "_is_deleted")


@dataclass(frozen=True)
class TableSpec:
    """One mirrored table.

    ``fields`` holds ``(name, type, nullable)`` triples in declared order.  ``key`` identifies a
    record, ``partition_by`` names the directory column ("" for none), ``order_by`` the change
    ordering column (``ts_ms`` is the envelope's own).  ``key_scope`` is ``"global"`` (a changed
    partition value moves the row) or ``"partition"`` (keys are unique only within a partition).
    """

    name: str
    topic: str
    key: str
    partition_by: str
    fields: tuple[tuple[str, str, bool], ...]
    order_by: str = "ts_ms"
    mode: str = "cow"
    key_scope: str = "global"
    buckets: int = 2
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def columns(self) -> list[str]:
        return [f[0] for f in self.fields]

    @property
    def row_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, FIELD_TYPES[t], True) for n, t, _ in self.fields])

    @property
    def required(self) -> list[str]:
        """Declared NOT NULL columns other than the key, checked on every upsert."""
        return [n for n, _, nullable in self.fields if not nullable and n != self.key]

    @property
    def identity(self) -> list[str]:
        if self.key_scope == "partition" and self.partition_by:
            return [self.key, self.partition_by]
        return [self.key]

    def spark_type(self, column: str) -> T.DataType:
        for n, t, _ in self.fields:
            if n == column:
                return FIELD_TYPES[t]
        raise KeyError(column)


def spec_from_row(row) -> TableSpec:
    fields = tuple((f["name"], f["type"], bool(f["nullable"])) for f in row["fields"])
    return TableSpec(
        name=row["table_name"],
        topic=row["topic"],
        key=row["record_key"],
        partition_by=row["partition_key"] or "",
        order_by=row["precombine_key"],
        mode=row["table_type"].lower() if "table_type" in row else "cow",
        fields=fields,
    )


def succeeding(old: TableSpec | None, new: TableSpec) -> TableSpec:
    """The definition that stores changes of both: the new one, with fields that only the old one had."""
    dropped = tuple((n, t, True) for n, t, _ in old.fields if n not in new.columns) if old else ()
    return replace(new, fields=new.fields + dropped)


def load_specs(specs_df: DataFrame, validate: bool = True) -> dict[str, TableSpec]:
    """Read the table definitions (a small configuration table) into ``TableSpec`` objects.

    With ``validate`` only definitions without problems are returned (see
    ``operators.specs.spec_problems``), so a stream never starts on a broken definition.
    """
    if validate:
        from changeflow.operators.specs import spec_problems

        specs_df = spec_problems(specs_df).where("valid")
    specs = {}
    for row in specs_df.collect():
        spec = spec_from_row(row)
        specs[spec.name] = spec
    return specs
