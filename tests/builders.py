"""Builders of small input tables for tests. All names, keys and payloads here
are made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import hmac
import json

from dropyard.schemas import TABLES

SECRET = b"whsec-demo-3f9c2a71e8b4"
T0 = dt.datetime(2026, 7, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def sign(body: bytes, secret: bytes = SECRET) -> str:
    return base64.b64encode(hmac.new(secret, body, hashlib.sha256).digest()).decode()


def table(spark, name: str, rows: list[dict]):
    schema = TABLES[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def empty(spark, name: str):
    return spark.createDataFrame([], TABLES[name])


def webhook(seq: int, order: dict | str | bytes, minutes: float = 0, signature: str | None = "auto") -> dict:
    if isinstance(order, dict):
        body = json.dumps(order).encode()
    elif isinstance(order, str):
        body = order.encode()
    else:
        body = order
    sig = sign(body) if signature == "auto" else signature
    return {"seq": seq, "received_at": ts(minutes), "topic": "orders/create", "shop_domain": "shop.example",
            "body": bytearray(body), "signature": sig}


def page(seq: int, run_id: int, page_no: int, nodes: list[dict] | None, has_next: bool, minutes: float = 0,
         errors: list | None = None, raw: str | None = None) -> dict:
    if raw is None:
        payload = {"data": {"orders": {"nodes": nodes or [], "pageInfo": {"hasNextPage": has_next, "endCursor": "c"}}}}
        if errors is not None:
            payload["errors"] = errors
        raw = json.dumps(payload)
    return {"seq": seq, "received_at": ts(minutes), "run_id": run_id, "page_no": page_no, "search_query": None,
            "body": raw}
