"""Session helpers: where jobs keep their working tables and how iterative jobs cut lineage.

Every iterative algorithm in this library (connected components, hop search, label
propagation, Louvain) materialises its state once per round, with a reliable
``DataFrame.checkpoint()`` or as a table in the checkpoint folder.  The checkpoint folder is the shared folder the cluster
names in ``spark.checkpoint.dir``; it is read from the running session.  Only a
local-mode session (tests, a laptop) without that setting gets a fresh private
folder, because a machine-local folder would not survive the loss of an executor
on a cluster.

Job outputs (score tables, dictionaries, saved models, reports) go under a
warehouse root: ``spark.audience_engine.warehouse`` when set, otherwise the cluster's
``spark.sql.warehouse.dir``.  Only local sessions keep them beside the checkpoints.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.audience_engine.warehouse"
LAYOUT_VERSION = "v1"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only for local sessions."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current is not None:
        return configured or os.path.dirname(current.rstrip("/"))
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared, reliable folder on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="audience-engine-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and models."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit
    if not spark.sparkContext.master.startswith("local"):
        shared = spark.sparkContext.getConf().get("spark.sql.warehouse.dir", None)
        if not shared:
            raise RuntimeError(f"set {WAREHOUSE_CONF} or spark.sql.warehouse.dir to a lasting shared folder")
        return os.path.join(shared, "audience_engine")
    return os.path.join(checkpoint_root(spark), "audience_engine_warehouse")


def dataset_warehouse(spark: SparkSession, tables_dir: str) -> str:
    """Warehouse folder for the outputs derived from one input folder.

    Outputs of different input folders never mix, and a change of on-disk layout
    gets a fresh folder rather than reading artefacts written by older code.  Addresses
    with a scheme name the same folder from any working folder.
    """
    folder = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    return os.path.join(warehouse_root(spark), LAYOUT_VERSION, digest)


def output_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    return os.path.join(dataset_warehouse(spark, tables_dir), *parts)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iterative state with a reliable checkpoint.

    The checkpoint keeps the output partitioning, so a state that was hash
    partitioned on its key stays co-partitioned with inputs partitioned the same way.
    """
    checkpoint_root(df.sparkSession)
    # A reliable checkpoint writes its files in a second job; caching first keeps that
    # job from recomputing the whole round.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    result = cached.checkpoint(eager=True)
    cached.unpersist(blocking=False)
    return result


def store(df: DataFrame) -> DataFrame:
    """Cut the lineage with a table in the shared checkpoint folder.

    Parquet is a fraction of a checkpoint's size, and later joins know how large the table
    is.  The partitioning is lost, so use ``materialize`` where later steps rely on it.
    """
    path = os.path.join(checkpoint_root(df.sparkSession), f"stored-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
