"""Where jobs keep their durable intermediate and output tables.

Jobs cut lineage and publish results in the shared folder the cluster names
in ``spark.checkpoint.dir``.  The setting is read from the running session;
the library never sets it.  Without it, the session's warehouse folder is
used for written tables and small intermediates are cached instead of
checkpointed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """A shared folder for job outputs: the checkpoint folder, else the warehouse."""
    return checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of one job over one input location.

    The input location is part of the name, so jobs over different inputs
    never share checkpoints or outputs.
    """
    tag = re.sub(r"[^A-Za-z0-9._-]+", "_", source.strip("/")) or "root"
    return f"{shared_root(spark).rstrip('/')}/sieveworks/{job}/{tag}"


# Per-filter tables (one row per class) up to this many rows are brought to
# the driver once and reused as local relations; larger ones are checkpointed.
SMALL_TABLE_ROWS = 100_000


def small_table(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS):
    """Compute a small per-filter table once: (its rows, or None when it is large; a DataFrame of it).

    See :func:`materialize_small`; the rows let the caller summarise the
    table on the driver without reading it again.
    """
    spark = df.sparkSession
    rows = df.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        return rows, spark.createDataFrame(rows, df.schema)
    if spark.sparkContext.getCheckpointDir() is not None:
        return None, df.checkpoint(eager=True)
    out = df.cache()
    out.count()
    return None, out


def materialize_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Compute a small per-filter table once and cut its lineage.

    Such tables (class counts, filter params) have one row per class, not per
    input row.  Up to ``max_rows`` rows they are collected once and reused as
    a local relation: later stages neither recompute them nor launch jobs to
    read them, and the optimizer knows their size, so joins to them
    broadcast.  A larger table is checkpointed to the shared checkpoint
    folder (cached when the session names none).
    """
    return small_table(df, max_rows)[1]


def spread(df: DataFrame) -> DataFrame:
    """Spread a thinly partitioned input over the cluster before per-row work.

    A table stored as a few large row groups reads as a few partitions, so
    parsing, hashing and probing would run in a few tasks.  Such an input is
    redistributed round-robin to the session's default parallelism; an input
    already split at least that finely (any large table) is left as it is,
    with no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
