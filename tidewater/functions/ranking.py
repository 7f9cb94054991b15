"""Positions in a sorted order without sending a whole group to one task.

``row_number().over(Window.partitionBy(g).orderBy(k))`` puts every row of a
group in one task; with a group holding a third of the table that task does
a third of the work. Here the rows are range-partitioned on (group, order)
so a large group spans many tasks; each task sorts and numbers its rows, a
tiny table of per-(partition, group) counts gives each partition its offset,
and the offset is added back. Rows move between tasks once, and work stays
proportional to rows per task.

The range-partitioned rows are checkpointed once before they are used by
both the local numbering and the count table: range boundaries come from a
sample, and a sample of rows arriving from a shuffle can differ between two
evaluations, so both branches must read one materialised partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.joins import small_lookup
from tidewater.session import checkpoint_root


def positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    name: str = "position",
    num_partitions: int | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group by ``order_cols``.

    ``order_cols`` must make the order total (end with a unique column) so
    the numbering is deterministic. ``keep`` stores the sorted rows and returns
    them, in place of a checkpoint.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order_cols)
    checkpoint_root(spark)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumns({"_pid": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    ranged = keep(ranged) if keep else ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid", *group_cols).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group_cols, (F.coalesce(F.sum("_cnt").over(before), F.lit(0)) - F.col("_first") + 1).alias("_off"))
    offsets = small_lookup(offsets.checkpoint(eager=True)) if group_cols else F.broadcast(offsets)
    joined = ranged.join(offsets, ["_pid", *group_cols])
    return joined.withColumn(name, (F.col("_at") + F.col("_off")).cast("long")).drop("_pid", "_at", "_off")


def running_sums(df: DataFrame, order_cols: list[Column], value_cols: list[str], prefix: str = "cum_",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``cum_<v>`` = sum of ``v`` over all rows up to and including this one in ``order_cols`` order.

    Same scheme as :func:`positions`: range partitions, local running sums,
    and per-partition totals turned into offsets from a tiny table.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({f"_l_{v}": F.sum(v).over(local_w) for v in value_cols})
    totals = local.groupBy("_pid").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    out = local.join(F.broadcast(offsets), "_pid")
    out = out.withColumns({f"{prefix}{v}": F.col(f"_l_{v}") + F.col(f"_o_{v}") for v in value_cols})
    return out.drop("_pid", *[f"_l_{v}" for v in value_cols], *[f"_o_{v}" for v in value_cols])


def along_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    carry: list[str] = (),
    following: dict[str, str] | None = None,
    position: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Values that depend on the rows before or after, within groups of any size.

    ``carry`` columns take the last value that isn't null up to each row.
    ``following`` maps a new column to the one whose value in the next row it
    takes (null in the last row). ``position`` names a column for the 1-based
    place in the group.

    Group columns hold no nulls and ``order_cols`` make the order total. A
    group that spans several tasks is put together from one row for each task
    and group at a border, so at most two for each task are broadcast.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    following, keys = following or {}, ["_pid", *group_cols]
    checkpoint_root(spark)
    ranged = df.repartitionByRange(n, *[F.col(g).asc() for g in group_cols], *order_cols).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    in_order = Window.partitionBy(*keys).orderBy(*order_cols)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)

    def within(rows: DataFrame) -> DataFrame:
        return rows.withColumns({
            "_place": F.row_number().over(in_order), "_last": F.lead(F.lit(1)).over(in_order).isNull(),
            **{f"_l_{c}": F.last(c, ignorenulls=True).over(so_far) for c in carry},
            **{f"_f_{new}": F.lead(c).over(in_order) for new, c in following.items()},
        })

    group = F.struct(*group_cols)
    borders = ranged.groupBy("_pid").agg(F.array_distinct(F.array(F.min(group), F.max(group))).alias("g")).select("_pid", F.explode("g").alias("g")).select("_pid", "g.*")
    at_border = within(ranged.join(F.broadcast(borders), keys, "left_semi"))
    by_task = Window.partitionBy(*group_cols).orderBy("_pid")
    earlier = by_task.rowsBetween(Window.unboundedPreceding, -1)
    before = at_border.filter("_last").select(
        *keys, F.coalesce(F.sum("_place").over(earlier), F.lit(0)).alias("_n"), *[F.last(f"_l_{c}", ignorenulls=True).over(earlier).alias(f"_b_{c}") for c in carry]
    )
    after = at_border.filter("_place = 1").select(*keys, *[F.lead(c).over(by_task).alias(f"_a_{new}") for new, c in following.items()])
    out = within(ranged).join(F.broadcast(before.join(after, keys)), keys, "left")
    found = {c: F.coalesce(F.col(f"_l_{c}"), F.col(f"_b_{c}")) for c in carry}
    found |= {new: F.when(F.col("_last"), F.col(f"_a_{new}")).otherwise(F.col(f"_f_{new}")) for new in following}
    if position:
        found[position] = (F.col("_place") + F.coalesce(F.col("_n"), F.lit(0))).cast("long")
    rest = [F.col(c) for c in df.columns if c not in found]
    return out.select(*rest, *[value.alias(name) for name, value in found.items()])
