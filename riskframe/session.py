"""Where jobs put tables they write and stage.

On a cluster the shared folder comes from the session setting
``spark.checkpoint.dir``.  Outputs of the jobs go below
``riskframe.output.dir`` when set, else below that shared folder.  Only in
local mode, and only when neither is set, a fresh private folder is created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_OUTPUT_KEY = "riskframe.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``checkpoint()``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = _conf(spark, _CHECKPOINT_KEY)
    if path is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="riskframe-checkpoint-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a job's written table ``name``; stable across reruns."""
    root = _conf(spark, _OUTPUT_KEY)
    if root is None:
        # The configured shared folder, not the per-application subfolder that
        # checkpoint() uses, so that a rerun replaces the earlier output.
        base = _conf(spark, _CHECKPOINT_KEY) or checkpoint_dir(spark)
        root = base.rstrip("/") + "/riskframe-output"
        spark.conf.set(_OUTPUT_KEY, root)
    return f"{root.rstrip('/')}/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of a job, never shared with another run."""
    return output_dir(spark, f"_runs/{name}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame, name: str = "staged") -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Used where several actions would otherwise recompute an expensive prefix
    (the deduplicating shuffle, the quantile passes).  Each later pass reads only
    its own columns, a lost executor rereads the files, and the planner knows
    the table's real size, so it broadcasts a small one by its ordinary rule.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
