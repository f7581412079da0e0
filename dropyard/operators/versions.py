"""What each order version changed, and the periods in which an order's state held.

The stored row of an order and its later versions form one sequence. It is numbered
over sorted ranges, and each row finds its neighbour by number, so an order with
very many versions is spread over tasks like any others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropyard.functions.ids import with_sequential_ids
from dropyard.schemas import ADDRESS, SHOP_ORDERS
from dropyard.sources.store import materialize

#: Columns that name an order or say when a row was written, not what the order is.
NOT_COMPARED = ("order_id", "order_key", "updated_at", "synced_at")
COMPARED = sorted(set(SHOP_ORDERS.fieldNames()) - set(NOT_COMPARED))
#: What the order history keeps.
TRACKED = ("financial_status", "fulfillment_status", "delivery_status", "current_total_price", "refunds_total", "cancelled_at")


def _neighbour(numbered: DataFrame, step: int, fields: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the given fields of the same order's row ``step`` numbers away, null if there is none."""
    other = numbered.select((F.col("_at") - step).alias("_at"), "order_key", F.struct(*fields).alias(name))
    return numbered.join(other, ["_at", "order_key"], "left")


def _states(orders: DataFrame, versions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Each order's stored row and then its versions by arrival, each with the row before it (``_before``)."""
    stored = orders.select(
        "order_key", F.lit(False).alias("_landed"), F.lit(None).cast("long").alias("seq"), F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("feed"), "updated_at", *fields,
    )
    landed = versions.select("order_key", F.lit(True).alias("_landed"), "seq", "position", "feed", "updated_at", *fields)
    rows = materialize(stored.unionByName(landed))
    numbered = with_sequential_ids(rows, ["order_key", "_landed", "seq", "position"], "_at")
    return _neighbour(numbered, -1, fields, "_before")


def _differs(field: str) -> Column:
    if field == "shipping_address":  # a missing address equals one without any entry
        same = [F.col(f"{field}.{f}").eqNullSafe(F.col(f"_before.{field}.{f}")) for f in ADDRESS.fieldNames()]
        return ~F.forall(F.array(*same), lambda x: x)
    return ~F.col(field).eqNullSafe(F.col(f"_before.{field}"))


def order_version_diff(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Per order version, the stored columns whose values differ from the order's state just before it.

    The state before an order's first version is its stored row; without one, the
    version created the order and lists no changes.
    """
    versions = materialize(versions.select("order_key", "seq", "position", "feed", "updated_at", *COMPARED))  # read twice
    known = orders.join(versions.select("order_key"), "order_key", "left_semi")
    created = F.col("_before").isNull()
    names = F.array_compact(F.array(*[F.when(_differs(f), F.lit(f)) for f in COMPARED]))
    return _states(known, versions, COMPARED).where("_landed").select(
        "seq", "position", "feed", "order_key", created.alias("created"),
        F.when(created, F.array().cast("array<string>")).otherwise(names).alias("changed_fields"),
    )


def order_history(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """The periods in which an order's statuses and amounts stayed the same, numbered from 1 per order."""
    changed = F.col("_before").isNull() | F.exists(F.array(*map(_differs, TRACKED)), lambda x: x)
    begun = _states(orders, versions, TRACKED).where(changed).select("order_key", F.col("_at").alias("_row"), F.col("updated_at").alias("valid_from"), *TRACKED)
    numbered = with_sequential_ids(begun, ["_row"], "_at")
    first = numbered.groupBy("order_key").agg(F.min("_at").alias("_first"))
    return _neighbour(numbered, 1, ["valid_from"], "_next").join(first, "order_key").select(
        "order_key", (F.col("_at") - F.col("_first") + 1).cast("int").alias("period"), "valid_from",
        F.col("_next.valid_from").alias("valid_to"), *TRACKED,
    )
