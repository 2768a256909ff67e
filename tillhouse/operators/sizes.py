"""Size checks used to decide whether to broadcast or collect a DataFrame."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import HadoopFileSystem


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the files and checkpoints that ``df`` reads, without running a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_leaf_bytes(df.sparkSession, leaves.apply(i))
        for i in range(leaves.size())
    )


def _estimate_leaf_bytes(spark: SparkSession, leaf: JavaObject) -> int:
    # For a checkpoint, Spark only retains the original plan's size estimate, so measure its files instead.
    if leaf.nodeName() == "LogicalRDD" and leaf.rdd().getCheckpointFile().isDefined():
        checkpoint_dir = leaf.rdd().getCheckpointFile().get()
        return HadoopFileSystem(spark, checkpoint_dir).size(checkpoint_dir)
    return int(str(leaf.computeStats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` fit within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_source_bytes(df) <= threshold


def collect_if_small(df: DataFrame, limit: int) -> list | None:
    """Collect the values of a single-column DataFrame, or return None if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    return [row[0] for row in rows] if len(rows) <= limit else None
