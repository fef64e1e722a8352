"""Session settings and the shared folder for intermediate tables.

Jobs never pick a machine-local folder on a cluster: intermediate tables go under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a fresh temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed for. AQE re-plans joins from measured sizes (a broadcast is only
# chosen when the materialised side is under the threshold) and splits skewed join partitions.
# The code-generation limit matches the JVM's own: generated methods above 8,000 bytes of
# bytecode are never JIT-compiled and run interpreted, several times slower per row (the wide
# typed projections of the CSV parser hit this); above the limit Spark uses per-expression code.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Spark's built-in value of the code-generation limit, which :func:`tune_session` replaces.
_SPARK_DEFAULT_HUGE_METHOD_LIMIT = "65535"


def tune_session(spark: SparkSession) -> None:
    """Apply the code-generation limit above to a session still using Spark's default value."""
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key, _SPARK_DEFAULT_HUGE_METHOD_LIMIT) == _SPARK_DEFAULT_HUGE_METHOD_LIMIT:
        spark.conf.set(key, RECOMMENDED_CONF[key])


def build_session(master: str = "local[*]", app_name: str = "staylake", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries override them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {"spark.ui.enabled": "false", **RECOMMENDED_CONF, **conf}
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the session runs in
    local mode, a fresh temporary folder is created and set; on a cluster it must be set.
    """
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None)
    if not conf_dir:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            conf_dir = jdir.get()
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="staylake-shared-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one job's tables."""
    return os.path.join(shared_dir(spark), "staylake", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return the written table.

    Whatever reads it later sees the same rows without computing them again, and Spark knows the
    table's true size when it plans a join with it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
