"""Order-preserving surrogate ids without a single-partition sort.

New orders, lines, tasks, products and notifications need ids that follow first
arrival, because id order drives "latest", queue tie-breaks and "first lines".
``monotonically_increasing_id`` alone is not dense and depends on partitioning,
and a global ``row_number()`` window runs in one task. Instead the rows are
range-partitioned on the ordering (sampled, so hot ranges are split), numbered
within each partition, and shifted by the running size of earlier partitions.
Only one row per partition (a few thousand at most) is combined on one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropyard.sources.store import materialize


def with_sequential_ids(
    df: DataFrame,
    order_by: list[Column | str],
    id_col: str,
    start: Column | int = 0,
) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order_by`` (which must be unique).

    ``start`` may be a literal or a one-row-derived column such as the current
    maximum id. The input is materialized once so that the numbering is stable.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranked = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranked = materialize(ranked)
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_m0"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_off", "_m0")
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (start_col + F.col("_off") + (F.col("_mono") - F.col("_m0")) + 1).cast("bigint"))
        .drop("_part", "_mono", "_off", "_m0")
    )


def arrival_ranks(arrivals: DataFrame) -> DataFrame:
    """``rank`` 1, 2, ... of every distinct (``seq``, ``position``), in order of arrival."""
    return with_sequential_ids(arrivals.select("seq", "position").distinct(), ["seq", "position"], "rank")


class Ids(NamedTuple):
    """What is known about a table's ids before new ones are given."""

    ranks: DataFrame | None = None  # of the batch's arrivals, if several tables share them
    given: DataFrame | None = None  # keys with the ids that earlier batches gave them
    taken: int | None = None  # the highest id, if the stored rows at hand are not all


def with_arrival_ids(
    new: DataFrame,
    key: list[str],
    id_col: str,
    stored: DataFrame,
    arrivals: DataFrame,
    part: Column | None = None,
    parts: int = 1,
    ids: Ids = Ids(),
) -> DataFrame:
    """Add ``id_col`` to rows that first arrived at ``_first``: above all ids in use, in order of arrival.

    Only the narrow (``seq``, ``position``) of the batch's ``arrivals`` are numbered. Rows with
    one (``seq``, ``position``) are told apart by ``part``, from 0 to ``parts`` - 1, so ids may
    skip numbers.
    """
    known = None
    if ids.given is not None:
        matched = new.join(ids.given.select(*key, id_col), key, "left")
        known, new = matched.where(F.col(id_col).isNotNull()), matched.where(F.col(id_col).isNull()).drop(id_col)
    taken = ids.taken if ids.taken is not None else stored.agg(F.max(id_col)).first()[0] or 0
    ranks = (ids.ranks or arrival_ranks(arrivals)).select(F.col("seq").alias("_s"), F.col("position").alias("_p"), "rank")
    number = (F.col("rank") - 1) * parts + (part if part is not None else F.lit(0))
    numbered = (
        new.join(ranks, (F.col("_first.seq") == F.col("_s")) & (F.col("_first.position") == F.col("_p")))
        .withColumn(id_col, (F.lit(taken) + number + 1).cast("bigint"))
        .drop("_s", "_p", "rank")
    )
    return numbered if known is None else numbered.unionByName(known)
