"""Readers for the corpus tables in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents (``doc_id``, ``text``, ``lang`` and any additional columns)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages (``page_id``, ``url``, ``html``)."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")
