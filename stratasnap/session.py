"""Session settings the jobs rely on, and the checkpoint folder."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings the plans are designed for: adaptive execution re-plans joins as
# broadcasts only when the measured shuffle side is small, coalesces small
# partitions and splits skewed ones; timestamps carry no zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[8]", app: str = "stratasnap",
                  shuffle_partitions: int = 8, conf: dict[str, str] | None = None
                  ) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    if master.startswith("local"):
        settings["spark.driver.memory"] = "16g"
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the row numbering of data exports "
            "materialises its sorted input there, so set it to shared storage")
    return found


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` below the checkpoint folder and read it back.

    Later steps scan the stored columns they need, however often they do, and
    a lost executor costs no more than its own tasks.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_all(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Store independent DataFrames side by side, so that small ones don't queue."""
    with ThreadPoolExecutor(len(frames)) as pool:
        return dict(zip(frames, pool.map(store, frames.values()), strict=True))
