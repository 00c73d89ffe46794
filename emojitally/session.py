"""Session and storage helpers.

Jobs never pick a machine-local folder for intermediate data: lineage is cut
by writing to the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "emojitally",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the operators assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails loudly when none is configured."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for intermediate tables")
    spark.sparkContext.setCheckpointDir(path)
    return path


def staging_root(spark: SparkSession) -> str:
    """Where intermediate tables go: the cluster's checkpoint folder, else the warehouse folder.

    Both are shared storage on a cluster; neither is a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_staging"


def stage(df: DataFrame) -> DataFrame:
    """Settle an intermediate result that several later steps read.

    The result is written once as a Parquet table under the staging root and
    read back. Lineage is cut, so a lost executor does not replay earlier
    steps, and the plans of later steps stay small instead of repeating the
    whole history of every input.
    """
    spark = df.sparkSession
    path = f"{staging_root(spark)}/stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
