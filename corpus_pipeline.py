"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output. All but
the last filter ``documents``. The last returns the position of each document chunk in a sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathcredit.llm import corpus, tables
from pathcredit.llm.decontamination import decontaminate
from pathcredit.llm.exact_dedup import drop_exact_duplicates
from pathcredit.llm.jaccard_join import drop_near_duplicates
from pathcredit.llm.language import fit_language_model, filter_by_language
from pathcredit.llm.queries import packing_plan


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or do not confidently match a labelled language."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs, keep_largest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return decontaminate(docs, tables.benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the plan for packing all remaining documents into 2,048-token sequences."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    docs = tables.documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with corpus.working_tables(spark) as save:
        for _, stage in filter_stages:
            docs = save(stage(spark, docs, sf_dir))
        return corpus.stored(final_stage(spark, docs, sf_dir))
