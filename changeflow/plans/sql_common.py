"""SQL fragments shared by the reference queries that tests run in DuckDB against the jobs.

The fragments restate the decoding rules independently of the Spark code: a value counts when it
is valid JSON whose payload is an object; the key must be a JSON integer within 32 bits; a
mistyped field reads as null.  DuckDB is only used to check results, never by the jobs.
"""

from __future__ import annotations

# Declared columns of the two mirrored tables: name, DuckDB type, NOT NULL.
PRODUCT_COLUMNS = (("id", "INTEGER", True), ("name", "VARCHAR", True), ("description", "VARCHAR", False), ("weight", "DOUBLE", False))
CUSTOMER_COLUMNS = (("id", "INTEGER", True), ("first_name", "VARCHAR", True), ("last_name", "VARCHAR", False), ("email", "VARCHAR", False))
TABLES = {
    "products": ("shop.public.products", PRODUCT_COLUMNS),
    "customers": ("shop.public.customers", CUSTOMER_COLUMNS),
    # The same tables, and one more, as defined later.
    "products_next": ("shop.public.products", (("id", "BIGINT", True), *PRODUCT_COLUMNS[1:], ("sku", "VARCHAR", False))),
    "customers_next": ("shop.public.customers", tuple((c, t, c == "id") for c, t, _ in CUSTOMER_COLUMNS)),
    "orders_next": ("shop.public.orders", (("id", "BIGINT", True), ("customer_id", "BIGINT", False), ("total", "DOUBLE", False))),
}


def _field(img: str, name: str, typ: str) -> str:
    path = f"'$.{name}'"
    if typ in ("INTEGER", "BIGINT"):
        return (
            f"CASE WHEN json_type({img}, {path}) IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({img}, {path}) AS {typ}) END"
        )
    if typ == "DOUBLE":
        return (
            f"CASE WHEN json_type({img}, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({img}, {path}) AS DOUBLE) END"
        )
    return f"CASE WHEN json_type({img}, {path}) = 'VARCHAR' THEN json_extract_string({img}, {path}) END"


def decoded_cte(table: str, name: str | None = None, distinct: bool = True) -> str:
    """CTE ``<name>`` with one row per position of the table's topic: envelope fields, image, reason."""
    topic, columns = TABLES[table]
    name = name or f"{table}_changes"
    fields = ",\n       ".join(f"{_field('img', c, t)} AS {c}" for c, t, _ in columns)
    required = " OR ".join(f"{c} IS NULL" for c, _, nn in columns if nn and c != "id") or "false"
    sel = "DISTINCT " if distinct else ""
    return f"""{name}_rec AS (
  SELECT {sel}topic, "partition", "offset", "timestamp", decode(value) AS s
  FROM cdc_records WHERE value IS NOT NULL AND topic = '{topic}'
), {name}_p AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(s, '$.payload') = 'OBJECT'
                 THEN json_extract(s, '$.payload') END AS p
  FROM {name}_rec
), {name}_o AS (
  SELECT *, CASE WHEN json_type(p, '$.op') = 'VARCHAR' THEN json_extract_string(p, '$.op') END AS op,
         CASE WHEN json_type(p, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(p, '$.ts_ms') AS BIGINT) END AS ts_ms
  FROM {name}_p
), {name}_i AS (
  SELECT *, CASE WHEN op = 'd' THEN json_extract(p, '$.before') ELSE json_extract(p, '$.after') END AS img
  FROM {name}_o
), {name}_f AS (
  SELECT *, coalesce(json_type(img) = 'OBJECT', false) AS img_ok,
       {fields}
  FROM {name}_i
), {name} AS (
  SELECT *, '{table}' AS table_name,
         CASE WHEN p IS NULL THEN 'parse'
              WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd') THEN 'op'
              WHEN NOT img_ok THEN 'image'
              WHEN id IS NULL THEN 'id'
              WHEN op IN ('c', 'r', 'u') AND ({required}) THEN 'not_null' END AS reason,
         coalesce(op = 'd', false) AS _is_deleted
  FROM {name}_f
)"""


def valid_cte(table: str, name: str | None = None) -> str:
    """CTE ``<name>`` (default ``<table>_valid``) of valid changes, one row per position."""
    name = name or f"{table}_valid"
    return decoded_cte(table, f"{name}_all") + f""", {name} AS (
  SELECT * FROM {name}_all WHERE reason IS NULL
)"""


def ranked_cte(table: str, name: str | None = None, source: str | None = None, partition_by: str = "id") -> str:
    """CTE ``<name>`` of valid changes ranked per key: ``rn = 1`` is the winner."""
    name = name or f"{table}_ranked"
    src = source or f"{table}_valid"
    prefix = "" if source else valid_cte(table) + ", "
    return prefix + f"""{name} AS (
  SELECT *, row_number() OVER (PARTITION BY {partition_by}
                               ORDER BY ts_ms DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn
  FROM {src}
)"""
