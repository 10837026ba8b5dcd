"""Ordered numbering and running totals that stay parallel under skew.

``Window.partitionBy(g).orderBy(o)`` puts a whole group into one task, and an
unpartitioned ``row_number()`` puts the whole table into one task.  Shoppers
and products follow power laws, so one group can hold a large share of all
rows.  ``running_total`` computes the same result without that bottleneck:

1. Range-partition on (group, order).  The range boundaries are sampled from
   the data, so a hot group is split over several partitions, and every
   partition holds a contiguous slice of the global order.  Adaptive
   execution sizes the partitions from the data.
2. Sort each partition and scan it once with an Arrow-batched pandas function
   that keeps a per-group running total inside the partition.
3. Write the scanned rows to the shared folder, so the partition boundaries
   and positions are fixed for everything that reads them.  They are columns
   of compressed files, and the shuffle files behind them are deleted.
4. Summarize each partition by its first and last group and the total of its
   last group: one row per partition.  A window over that small table gives,
   for a group that started in an earlier partition, the total carried into
   the current one.  The carry table has at most one row per partition, which
   bounds what is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislerec.llm.workspace import Workspace

_GROUP = "_rt_group"
_PID = "_rt_pid"
_POS = "_rt_pos"
_RUN = "_rt_run"
_HEAD = "_rt_head"
_VALUE = "_rt_value"


def _partition_scanner(group_cols: Sequence[str], value_name: str, pid_name: str,
                       pos_name: str, run_name: str, head_name: str):
    """Build the per-partition scan used by ``mapInPandas``.

    Rows arrive sorted by (group, order).  For each row it emits the
    partition id, the row's position in the partition, the inclusive running
    total of the value column within its group inside this partition, and
    whether the row belongs to the partition's first group.  The function is
    self-contained so executors need nothing but numpy and pandas.
    """
    cols = list(group_cols)

    def scan(batches):
        import numpy as np
        import pandas as pd
        from pyspark import TaskContext

        def same_as_previous(pdf):
            same = np.ones(len(pdf), dtype=bool)
            for name in cols:
                cur = pdf[name]
                prev = cur.shift(1)
                cur_na = cur.isna().to_numpy()
                prev_na = prev.isna().to_numpy()
                equal = cur.to_numpy(dtype=object) == prev.to_numpy(dtype=object)
                same &= np.where(cur_na | prev_na, cur_na & prev_na, equal)
            return same

        def row_key(pdf, index):
            out = []
            for name in cols:
                value = pdf[name].iloc[index]
                out.append(None if pd.isna(value) else value)
            return tuple(out)

        pid = TaskContext.get().partitionId()
        position = 0
        carry_key = None
        carry_total = 0
        head_open = True
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            same = same_as_previous(pdf)
            if carry_key is None:
                same[0] = False
            else:
                same[0] = row_key(pdf, 0) == carry_key
            group_no = np.cumsum(~same)
            values = pdf[value_name].to_numpy(dtype=np.int64)
            running = pd.Series(values).groupby(group_no).cumsum().to_numpy(dtype=np.int64)
            running = np.where(group_no == 0, running + carry_total, running)
            if carry_key is None:
                head = group_no == group_no[0]
            elif head_open:
                head = group_no == 0
            else:
                head = np.zeros(n, dtype=bool)
            head_open = head_open and bool(head.all())
            carry_key = row_key(pdf, n - 1)
            carry_total = int(running[-1])
            out = pdf.copy()
            out[pid_name] = np.int32(pid)
            out[pos_name] = np.arange(position, position + n, dtype=np.int64)
            out[run_name] = running
            out[head_name] = head
            position += n
            yield out

    return scan


def running_total(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str],
                  out_col: str, value: Column | str | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the inclusive running total of ``value`` per group.

    With ``value=None`` the total counts rows, which numbers each group's rows
    1, 2, ... in ``order_by`` order.  With no ``group_cols`` the whole table
    is one group (a global numbering).  ``order_by`` should be unique within
    a group; ties are numbered in an arbitrary but fixed order.
    """
    groups = list(group_cols)
    work = df
    if not groups:
        work = work.withColumn(_GROUP, F.lit(0))
        groups = [_GROUP]
    work = work.withColumn(_VALUE, F.lit(1).cast("bigint") if value is None
                           else F.coalesce(F.col(value) if isinstance(value, str) else value,
                                           F.lit(0)).cast("bigint"))
    orders = [F.col(c).asc_nulls_first() for c in groups] + [
        F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order_by]
    # Range partitioning first samples its input in a separate job; caching
    # the input keeps that job from computing the upstream plan twice.
    work = work.persist()
    # Without an explicit count, adaptive execution sizes the range
    # partitions from the data (merging only adjacent ranges), so partitions
    # stay contiguous and ordered at any scale.
    ranged = (work.repartitionByRange(num_partitions, *orders) if num_partitions
              else work.repartitionByRange(*orders)).sortWithinPartitions(*orders)
    schema = T.StructType(ranged.schema.fields + [
        T.StructField(_PID, T.IntegerType(), False),
        T.StructField(_POS, T.LongType(), False),
        T.StructField(_RUN, T.LongType(), False),
        T.StructField(_HEAD, T.BooleanType(), False),
    ])
    scanner = _partition_scanner(groups, _VALUE, _PID, _POS, _RUN, _HEAD)
    scanned = Workspace(df.sparkSession, "numbering").keep(ranged.mapInPandas(scanner, schema))
    work.unpersist()

    key = F.struct(*[F.col(c) for c in groups])
    summary = scanned.groupBy(_PID).agg(
        F.min_by(key, F.col(_POS)).alias("_first"),
        F.max_by(key, F.col(_POS)).alias("_last"),
        F.max_by(F.col(_RUN), F.col(_POS)).alias("_tail"))
    by_pid = Window.orderBy(_PID)
    by_last = Window.partitionBy("_last").orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carries = (summary
               .withColumn("_cum", F.sum("_tail").over(by_last))
               .select(_PID, F.when(F.lag("_last").over(by_pid).eqNullSafe(F.col("_first")),
                                    F.lag("_cum").over(by_pid)).otherwise(F.lit(0))
                       .alias("_carry")))
    result = (scanned.join(F.broadcast(carries), _PID)
              .withColumn(out_col, F.col(_RUN) + F.when(F.col(_HEAD), F.col("_carry"))
                          .otherwise(F.lit(0))))
    drop = [_PID, _POS, _RUN, _HEAD, _VALUE, "_carry"]
    if _GROUP in result.columns:
        drop.append(_GROUP)
    return result.drop(*drop)


def number_rows(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str],
                out_col: str, num_partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each group (or globally) in order."""
    return running_total(df, group_cols, order_by, out_col, None, num_partitions)
