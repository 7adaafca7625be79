"""Readers for the input tables, stored in one directory as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``schemas.TABLES`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_fleet(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the status logs and the device registry, the inputs to most jobs."""
    return read_table(spark, data_dir, "device_logs"), read_table(
        spark, data_dir, "device_info"
    )
