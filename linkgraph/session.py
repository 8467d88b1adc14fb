"""Session settings and lineage cutting.

Timestamps in the wiki dumps are UTC.  Parsing and time differences in this
package never depend on the session zone, but formatting does, so the entry
points pin ``spark.sql.session.timeZone`` to UTC.

Iterative jobs (the snapshot-by-snapshot merge, graph walks) cut their lineage
with reliable checkpoints.  They go to the shared folder the cluster names in
``spark.checkpoint.dir``; only a local-mode session, which has no executors to
lose, gets a fresh folder when none is set.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
MB = 2**20
#: Link rows are ids and repeated titles, which a shuffle packs about twentyfold: a task that reads
#: 64 MB of them, Spark's default, sorts and hashes more than a gigabyte and spills.
SHUFFLE_SIZES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 12 * MB,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 24 * MB,
}
#: Pieces a shuffle is dealt into before small ones are joined up to the size above.  Pieces are never
#: split again, so with Spark's default of 200 they, and the tasks' memory, grow with the tables.
SHUFFLE_PIECES = 1000
INITIAL_PIECES = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and enable adaptive execution, with tasks that fit in memory.

    Smaller shuffle sizes that the session has already are kept.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    for setting, most in SHUFFLE_SIZES.items():
        if _in_bytes(spark.conf.get(setting)) > most:
            spark.conf.set(setting, f"{most}b")
    if int(spark.conf.get(INITIAL_PIECES, None) or 0) < SHUFFLE_PIECES:
        spark.conf.set(INITIAL_PIECES, max(SHUFFLE_PIECES, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return spark


def _in_bytes(size: str) -> int:
    """The bytes of a Spark size setting such as ``64MB`` or ``16m``."""
    number, unit = re.fullmatch(r"(\d+)\s*([a-z]*)", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit[:1].replace("b", " ") or " ")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``SparkContext.setCheckpointDir`` or from the
    ``spark.checkpoint.dir`` setting.  On a cluster a job that needs one fails
    clearly when neither is set, because a machine-local folder would not
    survive the loss of an executor; only a local-mode session gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        # A single-machine session has no shared folder to lose; a fresh local one will do.
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
