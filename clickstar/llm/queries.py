"""Reports on a corpus: each applies one operator to the whole of its tables.

`source_dir` holds documents (doc_id, text, source, ...), benchmark (item_id,
text), labels (doc_id, quality) and conversations as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.decontamination import benchmark_overlap
from clickstar.llm.license_rules import find_licenses
from clickstar.llm.line_crf import fit_line_field, score_quality
from clickstar.llm.line_rules import judge_documents
from clickstar.llm.mixing import mix_sources
from clickstar.llm.ngram_join import similar_documents
from clickstar.llm.passage_dedup import cut_repeated_passages
from clickstar.llm.personal_data import KINDS, fit_tags, redact_personal_data
from clickstar.llm.resampling import score_resemblance
from clickstar.llm.sharding import assign_shards, number_slots
from clickstar.llm.token_counts import count_section_tokens
from clickstar.llm.word_runs import collapse_runs

#: Words of the mix per source, in code-point order of the sources, repeating.
WEIGHTS = (5, 2, 1)
SHARDS = 40
#: Documents that score less are of low quality.
GOOD = 0.3


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _held_out(key: str = "doc_id"):
    """One document in five, by the checksum of its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with their components of texts that share nine tenths of their three-word shingles."""
    return similar_documents(_table(spark, source_dir, "documents"), n=3, percent=90)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores from a line field that never saw the labels of held-out documents."""
    docs = _table(spark, source_dir, "documents")
    field = fit_line_field(docs, _table(spark, source_dir, "labels").where(~_held_out()))
    return score_quality(docs, field).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    mixed = mix_sources(_table(spark, source_dir, "documents"), WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold, and what was cut."""
    return cut_repeated_passages(_table(spark, source_dir, "documents")).select("doc_id", "text", "n_cut_words", "cuts")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's place in forty shards of nearly equal bytes, equal texts together."""
    placed = assign_shards(_table(spark, source_dir, "documents"), SHARDS).select("doc_id", "size", "text_crc32", "shard")
    return number_slots(placed).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )


def section_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document; the vocabulary's folder defaults to TOKENIZER_DIR."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return count_section_tokens(_table(spark, source_dir, "documents"), ranks)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document inside ten-word windows of benchmark items, with a digest of the items' ids."""
    found = benchmark_overlap(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule measures of each document and whether it is kept, lines common to its source taken out."""
    return judge_documents(_table(spark, source_dir, "documents")).drop("text")


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that each document names."""
    return find_licenses(_table(spark, source_dir, "documents"))


def benchmark_resemblance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each document reads like the benchmark, and the twentieth of them that is drawn for it."""
    found = score_resemblance(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: how many, the one that repeats most often, and digests of all and of the rest.

    Of runs that repeat equally often, the first counts.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    oftener = lambda x, best: best.isNull() | (x.length * best.period > best.length * x.period)
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    best = F.aggregate("runs", none, lambda best, x: F.when(oftener(x, best), x).otherwise(best))
    lines = F.transform("runs", lambda x: F.concat_ws(",", x.start, x.length, x.period))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"),
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of each document: counts and a digest of its regular forms, and the places of all that was found."""
    found = redact_personal_data(_table(spark, source_dir, "documents").select("doc_id", "text"), fit_tags())
    regular = F.filter("found", lambda x: x.regular)
    count = lambda kind: F.size(F.filter(regular, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    return found.select("doc_id", *map(count, KINDS), F.sha2(places(regular), 256).alias("base_sha256"), places("found").alias("spans"))
