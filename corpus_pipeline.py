"""A training corpus from raw documents, in five stages.

Low-quality documents go first, then near copies but one, then documents that
hold benchmark passages.  What is left is mixed to the sources' weights and dealt
out to shards.  Each stage takes the documents that the one before kept, and all
but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstar.llm.decontamination import drop_contaminated
from clickstar.llm.line_crf import drop_low_quality, fit_line_field
from clickstar.llm.mixing import sample_mix
from clickstar.llm.ngram_join import drop_near_duplicates
from clickstar.llm.queries import GOOD, SHARDS, WEIGHTS
from clickstar.llm.sharding import assign_shards
from clickstar.sources.store import materialize


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose lines a field trained on the labels finds good."""
    return drop_low_quality(docs, fit_line_field(docs, spark.read.parquet(f"{source_dir}/labels.parquet")), GOOD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a ten-word window of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return sample_mix(docs, WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with their shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of `source_dir`."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
