"""Changes and history of orders against a walk over all versions in plain Python,
and purchases at a loss against made-up rows."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dropyard.operators import ingest as I
from dropyard.operators import versions as V
from dropyard.sources.tables import Tables
from tests.builders import table, ts, webhook


def _walk(spark, folder):
    """Per order key: its stored row (or None) and its versions by arrival."""
    t = Tables(spark, folder)
    stored = {r["order_key"]: r.asDict(recursive=True) for r in t.shop_orders.collect()}
    versions = defaultdict(list)
    for r in I.order_versions(t.order_webhooks, t.order_pages).drop("lines").collect():
        versions[r["order_key"]].append(r.asDict(recursive=True))
    for rows in versions.values():
        rows.sort(key=lambda r: (r["seq"], r["position"]))
    return stored, versions


def _value(row, field):
    if field == "shipping_address":
        return row[field] or dict.fromkeys(V.ADDRESS.fieldNames())
    return row[field]


def test_changes_compute_each_version_once(spark):
    hooks = table(spark, "order_webhooks", [webhook(n, {"id": 1, "email": f"{n}@shop.example"}) for n in (1, 2, 3)])
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(key):
        computed.add(1)
        return key

    versions = I.order_versions(hooks, None).withColumn("order_key", counted("order_key"))
    changes = V.order_version_diff(table(spark, "shop_orders", [{"order_id": 1, "order_key": "1"}]), versions)
    assert changes.where(F.array_contains("changed_fields", "customer_email")).count() == 3
    assert computed.value == 3
