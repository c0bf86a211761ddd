"""Small hand-built marketplace tables for rule checks.

All ids, names, dates and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.sources.tables import SCHEMAS, from_frames


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def marketplace(spark, **tables):
    """A Marketplace whose missing tables are empty."""
    frames = {}
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        frames[name] = spark.createDataFrame(rows, schema)
    return from_frames(spark, frames)


def customer(cid, person, city="Cidade A", state="SP", zip_code=1000):
    return (cid, person, zip_code, city, state)


def order(oid, cid, purchase, status="delivered", delivered=None, estimated="2018-01-20", carrier=None):
    return (oid, cid, status, ts(purchase), None, ts(carrier) if carrier else None,
            ts(delivered) if delivered else None, ts(estimated))


def item(oid, n, pid, sid, price, freight=0):
    return (oid, n, pid, sid, ts("2018-01-05"), money(price), money(freight))


def payment(oid, seq, kind, value, installments=1):
    return (oid, seq, kind, installments, money(value))


def review(rid, oid, score, created="2018-01-15", title=None, message=None):
    return (rid, oid, score, title, message, ts(created), ts(created))


def product(pid, category="cat_a", weight=100, length=10, height=10, width=10):
    return (pid, category, weight, length, height, width, 1)


def seller(sid, state="SP", zip_code=2000):
    return (sid, zip_code, "Cidade S", state)
