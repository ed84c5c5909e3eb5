"""Session-level helpers: table paths and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Parts a table is cut into for each core, where tasks should end together.
PARTS_PER_CORE = 4


def table_path(root: str, name: str) -> str:
    """Location of a stored table `name` under the folder `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored Parquet table."""
    return spark.read.parquet(table_path(root, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    It is the folder named by `spark.checkpoint.dir`. Only a local session that names
    none gets a fresh folder; on a cluster its machines could not share one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="tallyhouse-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tallyhouse/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def even_reads(spark: SparkSession) -> Iterator[None]:
    """Tables that jobs read inside this block are cut into several parts for each core.

    Spark cuts a table into about one part for each core, often one or two more. Where the work on
    each row is long, all other cores then wait for these. A number set for the session is kept.
    """
    setting = "spark.sql.files.minPartitionNum"
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, str(PARTS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(setting)
