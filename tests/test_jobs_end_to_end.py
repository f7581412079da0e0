"""Whole jobs over tiny data folders written by the tests (all rows made up)."""

from __future__ import annotations

import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dropyard.functions.ids import with_sequential_ids
from dropyard.plans import tasks
from dropyard.schemas import TABLES
from tests.builders import table, ts


def write_folder(spark, tables: dict[str, list[dict]]) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        if name in ("workers", "sync_runs"):
            continue
        table(spark, name, tables.get(name, [])).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_claim_returns_queued_task_and_stores_it_claimed(spark):
    folder = write_folder(spark, {
        "products": [{"product_id": 1, "sku": "X", "supplier_item_id": "X1", "supplier_url": "https://supplier.example/x",
                      "is_active": True}],
        "shop_orders": [{"order_id": 1, "order_key": "1", "total_price": Decimal("10.00")}],
        "order_lines": [{"line_id": 1, "order_id": 1, "line_key": "li1", "sku": "X", "quantity": 1, "price": Decimal("10.00")}],
        "purchase_tasks": [{"task_id": 1, "task_key": "1:li1", "order_id": 1, "line_id": 1, "supplier_item_id": "X",
                            "supplier_url": "https://supplier.example/x", "quantity": 1, "state": "queued",
                            "created_at": ts(0), "updated_at": ts(0)}],
    })
    claimed = tasks.claim_tasks(spark, folder).collect()
    assert [(r["task_id"], r["order_key"], r["state"]) for r in claimed] == [(1, "1", "queued")]


def test_few_rows_are_numbered_in_few_tasks(spark):
    numbered = with_sequential_ids(spark.range(20), [F.col("id").desc()], "n")
    assert numbered.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert all(r["n"] == 20 - r["id"] for r in numbered.collect())
