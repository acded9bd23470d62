"""Session set-up and the shared folders that jobs write to.

Jobs never pick a machine-local folder on a cluster: checkpoints and outputs live under
``spark.checkpoint.dir`` (or ``hubscope.output.dir`` for outputs), which a cluster names
as a shared location. Only a local session without that setting gets a fresh temporary
folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "hubscope.output.dir"

# Settings a job relies on: UTC for every day and year boundary, adaptive execution for
# skewed joins and partition coalescing, and a broadcast ceiling for the small sides.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "hubscope", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, read from the session.

    When ``spark.checkpoint.dir`` is unset, a local session gets a new temporary folder;
    a cluster session must name one, since a local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("hubscope.local.checkpoint.root", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="hubscope-ckpt-")
        spark.conf.set("hubscope.local.checkpoint.root", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and reports."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_root(spark), "hubscope-output")


def output_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(output_root(spark), *parts)


def run_path(spark: SparkSession, job: str, *parts: str) -> str:
    """Folder of one run of a job.

    Results are read lazily from what a job wrote, so no later run may replace those files.
    """
    return output_path(spark, job, uuid.uuid4().hex, *parts)


def kept_path(spark: SparkSession, state: str, source: str) -> str:
    """Folder of what is kept between runs over the same ``source`` folder of tables."""
    return output_path(spark, state, hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return the re-read frame.

    Reliable checkpoints survive lost executors, unlike cached blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path below the session's checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and return the table read back.

    The work behind ``df`` then runs once, later steps prune its columns, and a lost executor costs a
    read instead of everything before it.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
