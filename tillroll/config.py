"""Session-level settings the library reads, and shared-folder helpers.

Settings are ordinary Spark configuration keys, so they can be given with
``--conf`` at submit time like any other Spark setting.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest location dimension (rows) the library broadcasts to the fact scans.
# A dimension row carries a code, a key and a few short attributes, so the
# default keeps the broadcast relation far below executor memory. Larger
# dimensions fall back to a shuffle join, where adaptive execution splits
# skewed code partitions.
BROADCAST_MAX_ROWS_KEY = "spark.tillroll.broadcastMaxRows"
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_ROWS_KEY, str(DEFAULT_BROADCAST_MAX_ROWS)))


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The count stops reading after ``max_rows + 1`` rows, so the check costs
    little even when the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, ok: bool) -> DataFrame:
    """Hint a broadcast only when the caller has proven the size bound."""
    return F.broadcast(df) if ok else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and lineage cuts go here, because every
    executor and the driver can reach it. A session that runs in one process
    (master ``local[...]``) gets a new folder when none is set; on a cluster a
    machine-local folder would lose data with the machine, so the job fails.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the shared folder."""
    return f"{checkpoint_root(spark)}/tillroll/{job}/{uuid.uuid4().hex}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
