"""Declared schemas of the raw ERP tables and the platform export.

Each raw table has a primary key, columns declared NOT NULL and declared
text lengths.  Spark does not enforce them on load, so the quality checks
report breaches instead of rejecting rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    nullable: tuple[str, ...]
    # Declared maximum length of each text column, in characters.
    lengths: tuple[tuple[str, int], ...]

    @property
    def not_null(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields if f.name not in self.nullable)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, I, S, TS, D = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType(), T.DoubleType()

CITIES = TableSpec(
    "cities", _schema(("city_code", L), ("state", S), ("city", S)),
    key=("city_code", "state"), nullable=(), lengths=(("state", 2), ("city", 100)))
CUSTOMER_GROUPS = TableSpec(
    "customer_groups", _schema(("group_id", L), ("group_name", S)),
    key=("group_id",), nullable=(), lengths=(("group_name", 100),))
SUPERVISORS = TableSpec(
    "supervisors", _schema(("supervisor_id", L), ("supervisor_name", S)),
    key=("supervisor_id",), nullable=(), lengths=(("supervisor_name", 100),))
SELLERS = TableSpec(
    "sellers", _schema(("seller_id", L), ("seller_name", S), ("blocked", I), ("supervisor_id", L)),
    key=("seller_id",), nullable=("blocked", "supervisor_id"), lengths=(("seller_name", 60),))
CUSTOMERS = TableSpec(
    "customers", _schema(("customer_id", L), ("tax_id", S), ("legal_name", S), ("trade_name", S),
                         ("city_code", L), ("state", S), ("blocked", I), ("registered_at", TS),
                         ("group_id", L)),
    key=("customer_id",), nullable=("trade_name", "city_code", "state", "blocked", "group_id"),
    lengths=(("tax_id", 14), ("legal_name", 120), ("trade_name", 100), ("state", 2)))
SELLER_LINKS = TableSpec(
    "seller_links", _schema(("customer_id", L), ("branch_id", I), ("seller_id", L)),
    key=("customer_id", "branch_id"), nullable=(), lengths=())
MOVEMENTS = TableSpec(
    "movements", _schema(("invoice_no", L), ("issued_at", TS), ("customer_id", L), ("branch_id", I),
                         ("layout", S), ("amount", D), ("seller_id", L), ("kind", S),
                         ("cancelled_at", TS)),
    key=("invoice_no",), nullable=("issued_at", "layout", "cancelled_at"),
    lengths=(("layout", 100), ("kind", 1)))

ERP_TABLES: tuple[TableSpec, ...] = (
    CITIES, CUSTOMER_GROUPS, SUPERVISORS, SELLERS, CUSTOMERS, SELLER_LINKS, MOVEMENTS)
ERP_BY_NAME = {t.name: t for t in ERP_TABLES}

# Platform user export: all text, no key.
PLATFORM_USERS = _schema(("raw_tax_id", S), ("platform_name", S), ("platform_city", S),
                         ("platform_state", S), ("on_platform", S), ("integrated", S),
                         ("source_file", S))
# Workbook header of each platform column, as the exports write it.
PLATFORM_HEADERS = (("CNPJ", "raw_tax_id"), ("Nome", "platform_name"),
                    ("Município", "platform_city"), ("UF", "platform_state"),
                    ("Portal B2B", "on_platform"), ("Integração", "integrated"))
