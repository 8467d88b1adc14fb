"""Grouped picks and ranks that no single task has to do for a whole group.

The link graph is heavily skewed: one popular article receives about a tenth of
all links and one maintenance category holds about a tenth of all memberships.
Joins on such keys are split by adaptive execution, which the entry points
switch on together with its skew-join handling.  It doesn't split windows, so
they are never partitioned by a skewed key:

* :func:`best_per_group` picks one row per group with a ``max`` over a struct,
  which Spark aggregates partially on the map side, so a hot group is reduced
  before it is shuffled.
* :func:`dense_rank_desc` ranks within groups after a range-partitioned sort,
  which spreads a hot group over many tasks, and stitches the partition-local
  ranks together with per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.session import materialize
from linkgraph.functions.shipping import ship_by_value

ship_by_value(__name__)


def best_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    tie_col: str,
    payload: Sequence[str] = (),
    largest: bool = True,
) -> DataFrame:
    """One row per group: the largest (or smallest) ``score``, ties to the lowest ``tie_col``.

    ``tie_col`` must be numeric.  Implemented as a ``max`` over a struct, which
    is combined partially before the shuffle, so the size of a group never
    lands on a single task.
    """
    group_cols = list(group_cols)
    payload = [c for c in payload if c not in (score, tie_col)]
    key = F.col(score) if largest else -F.col(score)
    best = F.max(
        F.struct(
            key.alias("_k"),
            (-F.col(tie_col)).alias("_t"),
            F.col(score).alias(score),
            F.col(tie_col).alias(tie_col),
            *[F.col(c).alias(c) for c in payload],
        )
    ).alias("_best")
    out = df.where(F.col(score).isNotNull()).groupBy(*group_cols).agg(best)
    return out.select(*group_cols, *[F.col(f"_best.{c}").alias(c) for c in [score, tie_col, *payload]])


def _local_dense_rank(group: str, score: str):
    """Partition-local dense rank over rows already sorted by group and score."""

    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        last = last_group = last_rank = None
        for pdf in batches:
            if pdf.empty:
                continue
            groups, scores = pdf[group].to_numpy(), pdf[score].to_numpy()
            new_group = np.append(groups[0] != last_group, groups[1:] != groups[:-1])
            new_score = new_group | np.append(scores[0] != last, scores[1:] != scores[:-1])
            steps = np.cumsum(new_score)
            before = np.maximum.accumulate(np.where(new_group, steps - 1, 0))
            rank = steps - before
            if not new_group[0]:
                rank[before == 0] += last_rank
            last_group, last, last_rank = groups[-1], scores[-1], int(rank[-1])
            yield pdf.assign(_pid=pid, _local=rank.astype("int64"))

    return run


def dense_rank_desc(
    df: DataFrame,
    group: str,
    score: str,
    tie: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``rnk``, the dense rank of ``score`` within ``group``, largest first.

    Rows without a group or score are left out.  The rows are range-partitioned
    on ``(group, score desc, tie)``, so neither a large group nor a score that
    many rows share lands on one task.  Each task ranks its slice; a group that
    spans partitions then adds the number of its distinct scores in earlier
    partitions, less one wherever a score goes on from one partition to the next.
    Only groups that span partitions have such offsets, at most two for each
    partition, and they are broadcast.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(group), F.col(score).desc(), F.col(tie)
    ordered = df.where(F.col(group).isNotNull() & F.col(score).isNotNull()).repartitionByRange(n, *order).sortWithinPartitions(*order)
    schema = T.StructType(
        [*ordered.schema.fields, T.StructField("_pid", T.IntegerType()), T.StructField("_local", T.LongType())]
    )
    local = materialize(ordered.mapInPandas(_local_dense_rank(group, score), schema))
    spans = local.groupBy("_pid", group).agg(F.max("_local").alias("_n"), F.max(score).alias("_first"), F.min(score).alias("_last"))
    in_order = Window.partitionBy(group).orderBy("_pid")
    goes_on = F.coalesce((F.lag("_last").over(in_order) == F.col("_first")).cast("int"), F.lit(0))
    offsets = (
        spans.withColumn("_parts", F.count(F.lit(1)).over(Window.partitionBy(group)))
        .where(F.col("_parts") > 1)
        .withColumn("_goes_on", goes_on)
        .withColumn("_offset", F.sum(F.col("_n") - F.col("_goes_on")).over(in_order) - F.col("_n"))
        .select("_pid", group, "_offset")
    )
    ranked = local.join(F.broadcast(offsets), ["_pid", group], "left")
    return ranked.select(*df.columns, (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int").alias("rnk"))
