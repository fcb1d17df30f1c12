"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared checkpoint directory, creating it if needed.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if shared_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(shared_dir or _create_temp_dir())
    return sc.getCheckpointDir()


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tripflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory."""
    return f"{get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_app_scratch_dir(df.sparkSession)
    return df.checkpoint()
