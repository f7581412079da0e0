"""One streaming job that keeps the store's tables current from its landed logs.

The order webhooks, pull pages and worker task reports are read as file streams
with explicit schemas and unioned into one envelope. Everything about an order lies
in one bucket, by a hash of its order key: its versions, lines, tasks, reports and
alerts. A micro-batch adds its rows to their buckets, and there works out the tables
anew, from the rows that the data folder gave and all that has landed. So the tables
do not depend on how the logs were split or in which order their files came, copies
change nothing, and buckets that a batch doesn't touch keep their files.

A late page can show that a pull had stopped before a page that was taken already;
the orders of that page are then worked out again without it.
"""

from __future__ import annotations

from collections.abc import Collection
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructType, TimestampType

from dropyard.functions.columns import DEFAULT_AS_OF
from dropyard.functions.ids import Ids, arrival_ranks
from dropyard.functions.variant import parse_json
from dropyard.operators import catalog as C
from dropyard.operators import ingest as I
from dropyard.operators import notifications as N
from dropyard.operators import reports as R
from dropyard.operators import updates as U
from dropyard.plans.arrivals import PAGE_FLAGS
from dropyard.plans.ingest import batch_summary
from dropyard.schemas import (
    NOTIFICATIONS,
    ORDER_LINES,
    ORDER_PAGES,
    ORDER_WEBHOOKS,
    PURCHASE_TASKS,
    SHOP_ORDERS,
    TASK_UPDATES,
)
from dropyard.sources.live import LiveStore, bucket_of
from dropyard.sources.store import materialize
from dropyard.sources.tables import read_table, stream_log


def _plus(schema: StructType, *fields: tuple) -> StructType:
    out = StructType(list(schema.fields))
    for name, kind in fields:
        out = out.add(name, kind)
    return out


KEY = ("order_key", StringType())
ARRIVAL = (("seq", LongType()), ("position", IntegerType()), ("received_at", TimestampType()))
#: Tables of the stream. ``given_`` tables hold the data folder's rows, the others those of now.
STATE = {
    "shop_orders": _plus(SHOP_ORDERS, ("versions", IntegerType()), ("created", BooleanType())),
    "order_lines": _plus(ORDER_LINES, KEY),
    "purchase_tasks": _plus(PURCHASE_TASKS, KEY, ("created", BooleanType())),
    "notifications": _plus(NOTIFICATIONS, KEY),
    "order_versions": _plus(StructType([f for f in SHOP_ORDERS.fields if f.name != "order_id"]), *ARRIVAL, ("cancelled_flag", BooleanType())),
    "line_versions": _plus(
        StructType([f for f in ORDER_LINES.fields if f.name not in ("line_id", "order_id")]), KEY, *ARRIVAL, ("line_position", IntegerType())
    ),
    "task_reports": _plus(TASK_UPDATES, KEY),
    "order_events": StructType().add("order_id", "long").add("event_key", "string").add(*KEY),
    "delivered": StructType().add("event_key", "string").add(*KEY),
}
#: The highest id in use, by table.
HIGHEST = {"shop_orders": "order_id", "order_lines": "line_id", "purchase_tasks": "task_id", "notifications": "notification_id"}
ENVELOPE_COLUMNS = (
    [f.name for f in ORDER_WEBHOOKS.fields]
    + [f.name for f in ORDER_PAGES.fields if f.name not in ("seq", "received_at", "body")]
    + ["page_body"]
    + [f.name for f in TASK_UPDATES.fields if f.name not in ("seq", "received_at")]
)


def _envelope(df: DataFrame, feed: str) -> DataFrame:
    """Bring one log to the shared envelope (absent columns are NULL)."""
    if feed == "pull":
        df = df.withColumnRenamed("body", "page_body")
    schema = {**{f.name: f.dataType for f in ORDER_WEBHOOKS.fields}, **{f.name: f.dataType for f in ORDER_PAGES.fields},
              **{f.name: f.dataType for f in TASK_UPDATES.fields}, "page_body": StringType()}
    cols = [F.lit(feed).alias("feed")]
    for c in ENVELOPE_COLUMNS:
        cols.append(F.col(c) if c in df.columns else F.lit(None).cast(schema[c]).alias(c))
    return df.select(*cols)


class StoreStream:
    """The shared micro-batch job over the order feeds and/or the task reports.

    ``deliver`` hands out every new alert once; ``dashboard`` keeps a row of headline numbers.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str,
        orders: bool = True,
        updates: bool = True,
        sources: dict[str, str] | None = None,
        max_files_per_trigger: int | None = None,
        as_of: str = DEFAULT_AS_OF,
        dashboard: bool = False,
        deliver: bool = False,
        buckets: int = 32,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root.rstrip("/")
        self.orders = orders
        self.updates = updates
        self.sources = sources or {}
        self.max_files = max_files_per_trigger
        self.as_of = as_of
        self.dashboard = dashboard
        self.deliver = deliver
        self.buckets = buckets

    def store(self) -> LiveStore:
        """The tables as the last complete batch left them."""
        return LiveStore(self.spark, self.data_dir, f"{self.root}/store", self.buckets)

    # ------------------------------------------------------------------ batch

    def process(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store()
        if not store.run:
            self._take_over(store)
        if store.run > batch_id + 1:  # committed before a restart
            return
        new: dict[str, DataFrame] = {}
        touched: set[int] = set()
        gone = None
        if self.orders:
            versions, gone = self._new_versions(store, batch)
            new["order_versions"] = versions.select(*STATE["order_versions"].fieldNames())
            new["line_versions"] = I.explode_line_items(versions).select(*STATE["line_versions"].fieldNames())
            touched |= self._buckets_of(versions)
            if gone is not None:
                touched |= self._buckets_of(store.read("order_versions", STATE["order_versions"]).join(gone, "seq", "left_semi"))
        if self.updates:
            new["task_reports"] = self._new_reports(store, batch)
            touched |= self._buckets_of(new["task_reports"])
        if touched:
            self._work_out(store, sorted(touched), new, gone)
        store.commit()

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        return {r[0] for r in rows.select(bucket_of("order_key", self.buckets)).distinct().collect()}

    def _take_over(self, store: LiveStore) -> None:
        """Deal the data folder's tables into buckets, each row to those of its order."""
        every = range(self.buckets)
        orders = store.shop_orders.withColumns({"versions": F.lit(0), "created": F.lit(False)})
        keys = orders.select("order_id", "order_key")
        tasks = store.purchase_tasks.join(keys, "order_id", "left").withColumn("created", F.lit(False))
        event = F.col("event_key")
        notes = (
            store.notifications.withColumn("_task", F.regexp_extract(event, r"^task:(-?[0-9]+):", 1).try_cast("bigint"))
            .join(tasks.select(F.col("task_id").alias("_task"), F.col("order_key").alias("_of_task")), "_task", "left")
            .join(keys.withColumnRenamed("order_key", "_of_order"), "order_id", "left")
            .withColumn(
                "order_key",
                F.coalesce(F.nullif(F.regexp_extract(event, "^order:(.*):[^:]*$", 1), F.lit("")), "_of_task", "_of_order", self._task_key(F.col("_task")), event),
            )
        )
        tables = {"shop_orders": orders, "order_lines": store.order_lines.join(keys, "order_id", "left"), "purchase_tasks": tasks, "notifications": notes}
        for name, rows in tables.items():
            store.write(name, rows.select(*STATE[name].fieldNames()), every)
            store.copy(name, f"given_{name}")
        highest = [rows.agg(F.lit(name).alias("name"), F.max(HIGHEST[name]).alias("id")) for name, rows in tables.items()]
        store.write("highest_ids", highest[0].union(highest[1]).union(highest[2]).union(highest[3]))
        if self.dashboard:
            store.write("dashboard", self._measures(orders, tasks))
        store.commit()

    @staticmethod
    def _task_key(task_id):
        """Stands for the order of a task that the store doesn't know."""
        return F.concat(F.lit("task:"), task_id.cast("string"))

    def _new_versions(self, store: LiveStore, batch: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Order versions that the batch brings, and the seqs of earlier pages that its pages put behind a stop."""
        webhooks = batch.where(F.col("feed") == "webhook").select(*ORDER_WEBHOOKS.fieldNames())
        checked = materialize(I._webhook_checks(webhooks, I.DEFAULT_SECRET))
        store.append("webhooks_quarantine", checked.where("not accepted").select(*ORDER_WEBHOOKS.fieldNames(), "reason"))
        pages = batch.where(F.col("feed") == "pull").withColumn("body", F.col("page_body")).select(*ORDER_PAGES.fieldNames())
        earlier = store.read("page_flags", PAGE_FLAGS)
        pages = I._dedupe(pages).join(earlier.select("seq"), "seq", "left_anti")
        flags = store.append("page_flags", I.page_flags(pages).select(*[F.col(f.name).cast(f.dataType) for f in PAGE_FLAGS]))
        before = earlier.join(flags.select("run_id").distinct(), "run_id", "left_semi")
        taken = materialize(I.walk_flags(before.unionByName(flags)).where("taken").select("seq"))
        gone = None
        if "page_flags" in store.paths:
            gone = materialize(I.walk_flags(before).where("taken").select("seq").join(taken, "seq", "left_anti"))
            gone = None if gone.isEmpty() else gone
        nodes = I.page_node_versions(pages.join(taken, "seq", "left_semi").withColumn("_v", parse_json("body")))
        return materialize(I.with_keys(I.normalize_webhook_versions(None, checked=checked).unionByName(nodes))), gone

    def _new_reports(self, store: LiveStore, batch: DataFrame) -> DataFrame:
        """The batch's reports with the order key of their task; those without a state or a known task are noted."""
        reports = U.distinct_updates(batch.where(F.col("feed") == "update").select(*TASK_UPDATES.fieldNames()))
        tasks = store.read("purchase_tasks", STATE["purchase_tasks"]).select("task_id", F.col("order_key").alias("_known"))
        routed = materialize(
            reports.join(tasks, "task_id", "left")
            .withColumn("reason", F.when(~U.accepted(), "state_required").when(F.col("_known").isNull(), "unknown_task"))
            .withColumn("order_key", F.coalesce("_known", self._task_key(F.col("task_id"))))
        )
        store.append("task_updates_quarantine", routed.where("reason is not null").select("seq", "task_id", "reason"))
        return routed.where(U.accepted()).select(*STATE["task_reports"].fieldNames())

    def _work_out(self, store: LiveStore, touched: list[int], new: dict[str, DataFrame], gone: DataFrame | None) -> None:
        """Write the tables of the touched buckets anew, from given rows and everything landed."""

        def now(name: str) -> DataFrame:
            return store.read(name, STATE[name], touched)

        def given(name: str) -> DataFrame:
            return store.read(f"given_{name}", STATE[name], touched)

        def landed(name: str, *key: str) -> DataFrame:
            rows = now(name)
            if name not in new:
                return rows
            if gone is not None and name != "task_reports":
                rows = rows.join(gone, "seq", "left_anti")
            return store.write(name, rows.unionByName(new[name]).dropDuplicates(list(key)), touched)

        highest = dict(store.read("highest_ids", StructType().add("name", "string").add("id", "long")).collect())

        def ids(name: str, ranks: DataFrame | None = None) -> Ids:
            return Ids(ranks, now(name), highest[name] or 0)

        versions = landed("order_versions", "order_key", "seq", "position")
        line_versions = landed("line_versions", "order_key", "seq", "position", "line_position")
        reports = landed("task_reports", "seq")
        ranks = arrival_ranks(versions)
        orders = store.write("shop_orders", I.upsert_orders(given("shop_orders"), versions, ids("shop_orders", ranks)), touched)
        lines = store.write(
            "order_lines", I.upsert_line_items(given("order_lines"), orders, line_versions, ids("order_lines", ranks)), touched
        )
        created = I.create_tasks(given("purchase_tasks"), lines, store.products, line_versions, ids=ids("purchase_tasks", ranks))
        tasks = materialize(
            given("purchase_tasks").unionByName(
                created.join(orders.select("order_id", "order_key"), "order_id").withColumn("created", F.lit(True))
            )
        )
        order_events = N.order_notifications(versions, orders, given("shop_orders")).select(*N.EVENT_COLUMNS, "order_key")
        task_events = N.task_notifications(reports, tasks, orders, lines).join(reports.select("seq", "order_key"), "seq")
        events = materialize(order_events.unionByName(task_events.select(*order_events.columns)))
        store.write("order_events", events.where("task_id is null").select(*STATE["order_events"].fieldNames()), touched)
        after = store.write("purchase_tasks", C.apply_task_changes(tasks, U.apply_task_updates(tasks, reports)), touched)
        merged = materialize(N.upsert_notifications(given("notifications"), events, ids("notifications")))
        owners = given("notifications").select("event_key", "order_key").union(events.select("event_key", "order_key")).dropDuplicates(["event_key"])
        notes = N.apply_resolutions(merged, N.resolve_notifications(merged, events)).join(owners, "event_key")
        notes = store.write("notifications", notes.select(*STATE["notifications"].fieldNames()), touched)
        if self.deliver:
            delivered = now("delivered")
            fresh = materialize(
                notes.join(given("notifications"), "event_key", "left_anti").join(delivered, "event_key", "left_anti")
                .select("event_key", "order_key", "event_type", "order_id", "created_at")
            )
            store.write("delivered", delivered.unionByName(fresh.select("event_key", "order_key")), touched)
            store.append("deliveries", fresh.drop("order_key"))
        if self.dashboard:
            self._refresh_dashboard(store, (now("shop_orders"), now("purchase_tasks")), (orders, after))
        used = [rows.agg(F.lit(name).alias("name"), F.max(HIGHEST[name]).alias("id")) for name, rows in
                {"shop_orders": orders, "order_lines": lines, "purchase_tasks": after, "notifications": notes}.items()]
        most = used[0].union(used[1]).union(used[2]).union(used[3]).collect()
        store.write("highest_ids", self.spark.createDataFrame(
            [(name, max(top or 0, highest[name] or 0)) for name, top in most], "name string, id long").coalesce(1))

    # ------------------------------------------------------------------ dashboard

    def _measures(self, orders: DataFrame, tasks: DataFrame) -> DataFrame:
        hidden = read_table(self.spark, self.data_dir, "hidden_entries")
        return R.order_kpis(orders, hidden, self.as_of).crossJoin(R.visible_task_counts(tasks, hidden))

    def _refresh_dashboard(self, store: LiveStore, old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> None:
        """Take the touched buckets' old rows out of the headline numbers and put the new ones in."""
        added = self._measures(*new)
        row = store.read("dashboard", added.schema)
        parts = [row, self._measures(*old).select(*[(-F.col(c)).alias(c) for c in row.columns]), added]
        total = parts[0].union(parts[1]).union(parts[2]).agg(*[F.sum(c).cast(added.schema[c].dataType).alias(c) for c in row.columns])
        store.append("dashboard_history", store.write("dashboard", total).withColumn("batch", F.lit(store.run)))

    # ------------------------------------------------------------------ stream

    def source(self, name: str, schema: StructType) -> DataFrame:
        path = self.sources.get(name, f"{self.data_dir.rstrip('/')}/{name}.parquet")
        return stream_log(self.spark, path, schema, self.max_files)

    def stream(self) -> DataFrame:
        parts = []
        if self.orders:
            parts.append(_envelope(self.source("order_webhooks", ORDER_WEBHOOKS), "webhook"))
            parts.append(_envelope(self.source("order_pages", ORDER_PAGES), "pull"))
        if self.updates:
            parts.append(_envelope(self.source("task_updates", TASK_UPDATES), "update"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def run(self) -> None:
        """Process everything available, then stop (resumable from the checkpoint)."""
        q = (
            self.stream()
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.root + "/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    # ------------------------------------------------------------------ results

    def final(self, name: str) -> DataFrame:
        return self.store().read(name, STATE[name])

    def order_summary(self) -> DataFrame:
        """Per order key with a version: versions, created, lines, new tasks, alerts."""
        return batch_summary(SimpleNamespace(
            orders=self.final("shop_orders"),
            lines=self.final("order_lines"),
            new_tasks=self.final("purchase_tasks").where("created"),
            events=self.final("order_events"),
        ))

    def task_update_result(self) -> DataFrame:
        """The last report on each task that the data folder holds."""
        return U.apply_task_updates(read_table(self.spark, self.data_dir, "purchase_tasks"), self.final("task_reports"))

    def deliveries(self) -> DataFrame:
        """Every alert handed out, once, as it is now."""
        keys = self.store().read("deliveries", StructType().add("event_key", "string"))
        return keys.join(self.final("notifications"), "event_key").select("event_key", "event_type", "order_id", "created_at")

    def dashboard_row(self) -> DataFrame:
        store = self.store()
        return store.read("dashboard", self._measures(store.shop_orders, store.purchase_tasks).schema)
