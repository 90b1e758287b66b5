"""Log events produced by operators alongside their results.

An operator that must warn returns ``Logged(result, events)``; ``events``
is a DataFrame with the columns of ``EVENT_SCHEMA``. Plans union the events
of their steps and append them to the run log (see ``operators.audit``).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_SCHEMA = "log_level string, source string, database_name string, message string"

SOURCE_JOB = "T-SQL"
SOURCE_WRITER = "Writer"


class Logged(NamedTuple):
    result: DataFrame
    events: DataFrame


def event_columns(level: str | Column, database: Column | None, message: Column,
                  source: str = SOURCE_JOB) -> list[Column]:
    lv = F.lit(level) if isinstance(level, str) else level
    db = database if database is not None else F.lit(None).cast("string")
    return [
        lv.cast("string").alias("log_level"),
        F.lit(source).alias("source"),
        db.cast("string").alias("database_name"),
        message.cast("string").alias("message"),
    ]


def to_events(df: DataFrame, level: str | Column, database: Column | None, message: Column,
              source: str = SOURCE_JOB) -> DataFrame:
    return df.select(*event_columns(level, database, message, source))


def no_events(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], EVENT_SCHEMA)


def union_events(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
