"""Small hand-built raw tables for rule tests.  All values are made up."""

from __future__ import annotations

import datetime as dt

from adoptlens.sources.schemas import (CITIES, CUSTOMER_GROUPS, CUSTOMERS, MOVEMENTS,
                                       PLATFORM_USERS, SELLER_LINKS, SELLERS, SUPERVISORS)

T0 = dt.datetime(2020, 1, 1, 9, 0)


def movements(spark, rows):
    """Rows as dicts; missing columns get harmless defaults."""
    full = []
    for i, r in enumerate(rows):
        d = dict(invoice_no=1000 + i, issued_at=T0, customer_id=1, branch_id=1, layout="EDI",
                 amount=10.0, seller_id=1, kind="V", cancelled_at=None)
        d.update(r)
        full.append(tuple(d[f.name] for f in MOVEMENTS.schema.fields))
    return spark.createDataFrame(full, MOVEMENTS.schema)


def customers(spark, rows):
    full = []
    for r in rows:
        d = dict(customer_id=1, tax_id="11222333000181", legal_name="ACME", trade_name=None,
                 city_code=1, state="MG", blocked=0, registered_at=T0, group_id=10)
        d.update(r)
        full.append(tuple(d[f.name] for f in CUSTOMERS.schema.fields))
    return spark.createDataFrame(full, CUSTOMERS.schema)


def links(spark, rows):
    return spark.createDataFrame([(r["customer_id"], r["branch_id"], r.get("seller_id", 1))
                                  for r in rows], SELLER_LINKS.schema)


def sellers(spark, rows):
    return spark.createDataFrame([(r["seller_id"], r.get("seller_name", "S"), r.get("blocked", 0),
                                   r.get("supervisor_id")) for r in rows], SELLERS.schema)


def supervisors(spark, rows):
    return spark.createDataFrame([(r["supervisor_id"], r.get("supervisor_name", "P")) for r in rows],
                                 SUPERVISORS.schema)


def cities(spark, rows):
    return spark.createDataFrame([(r["city_code"], r["state"], r.get("city", "C")) for r in rows],
                                 CITIES.schema)


def groups(spark, rows):
    return spark.createDataFrame([(r["group_id"], r.get("group_name", "G")) for r in rows],
                                 CUSTOMER_GROUPS.schema)


def platform(spark, rows):
    full = []
    for r in rows:
        d = dict(raw_tax_id="11.222.333/0001-81", platform_name="ACME", platform_city="X",
                 platform_state="MG", on_platform="Sim", integrated="Sim", source_file="a.xlsx")
        d.update(r)
        full.append(tuple(d[f.name] for f in PLATFORM_USERS.fields))
    return spark.createDataFrame(full, PLATFORM_USERS)
