"""Exact round trips: exported order documents parse back to the stored rows,
and conforming an older table keeps every present value."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from dropyard.plans.export import conform_schema
from dropyard.schemas import SHOP_ORDERS
from dropyard.sources.export import order_documents
from dropyard.sources.tables import Tables


def _plain(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _parsed(v, field_type: str):
    if v is None:
        return None
    if field_type == "timestamp":
        return dt.datetime.fromisoformat(v).astimezone(dt.timezone.utc)
    return v


def test_documents_round_trip(spark, root):
    t = Tables(spark, f"{root}/odd")
    docs = {r["order_id"]: json.loads(r["document"]) for r in order_documents(t.shop_orders, t.order_lines, t.purchase_tasks).collect()}
    orders = t.shop_orders.collect()
    assert len(docs) == len({r["order_id"] for r in orders})
    types = {f.name: f.dataType.simpleString() for f in SHOP_ORDERS.fields}
    lines_per_order: dict = {}
    for r in t.order_lines.collect():
        lines_per_order.setdefault(r["order_id"], []).append(r["line_id"])
    for o in orders:
        d = docs[o["order_id"]]
        for name in SHOP_ORDERS.fieldNames():
            want = _plain(o[name])
            got = _parsed(d[name], types[name])
            assert got == want, (o["order_id"], name, got, want)
        assert [i["line_id"] for i in d["items"]] == sorted(lines_per_order.get(o["order_id"], []))


def test_conform_schema_keeps_values_and_fills_defaults(spark, root):
    orders = Tables(spark, f"{root}/odd").shop_orders
    older = orders.drop("tags", "item_count", "currency", "created_day")
    out = conform_schema(older)
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in SHOP_ORDERS.fields]
    joined = out.alias("n").join(orders.alias("o"), "order_id")
    bad = joined.where(
        ~F.col("n.total_price").eqNullSafe(F.col("o.total_price"))
        | ~F.col("n.customer_name").eqNullSafe(F.col("o.customer_name"))
        | (F.size("n.tags") != 0)
        | (F.col("n.item_count") != 0)
        | F.col("n.currency").isNotNull()
        | F.col("n.created_day").isNotNull()
    )
    assert bad.count() == 0
    assert out.count() == orders.count()
