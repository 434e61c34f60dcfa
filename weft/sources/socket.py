"""Lines from a TCP socket (no replay after a failure; for demonstrations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    return (spark.readStream.format("socket").option("host", host)
            .option("port", str(port)).load())
