"""Dimensions under a case- and accent-insensitive comparison.

The shop's original database compared text ignoring case and accents, so
'Café', 'CAFE' and 'café' (composed or decomposed) were one brand there.
The star compares text exactly; these dimensions give the other reading,
using Spark's ICU collation, which folds case, accents and Unicode forms in
the JVM (no Python per row).  Blanks still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.operators.keys import with_surrogate_key
from clickstar.sources.store import materialize

INSENSITIVE = "UNICODE_CI_AI"


def folded_dimension(clean: DataFrame, column: str, key_name: str, collation: str = INSENSITIVE) -> DataFrame:
    """One row per value of `column` under `collation`, NULL included.

    Columns: the key (1 to N in collation order, NULL first), the value
    (the smallest spelling in binary order, as representative) and the number
    of distinct exact spellings folded into it.
    """
    # Exact spellings are few next to rows: store them first (a cheap binary
    # distinct, partially aggregated per task), then fold only those.  Unless
    # they are stored, Spark drops the distinct below the grouping.
    spellings = materialize(clean.select(F.col(column).alias("_raw")).distinct(), f"spellings-{column}")
    folded = spellings.select(F.collate(F.col("_raw"), collation).alias("_folded"), "_raw")
    groups = folded.groupBy("_folded").agg(
        F.min("_raw").alias(column), F.count_distinct("_raw").alias("variants")
    )
    keyed = with_surrogate_key(groups, ["_folded"], key_name, f"folded_{column}")
    return keyed.select(key_name, column, "variants")


def dimensions_case_insensitive(clean: DataFrame, collation: str = INSENSITIVE) -> DataFrame:
    """Brand and category dimensions under `collation`, stacked: (dimension, key, value, variants)."""
    brands = folded_dimension(clean, "brand", "key", collation).select(
        F.lit("brand").alias("dimension"), "key", F.col("brand").alias("value"), "variants"
    )
    codes = folded_dimension(clean, "category_code", "key", collation).select(
        F.lit("category").alias("dimension"), "key", F.col("category_code").alias("value"), "variants"
    )
    return brands.unionByName(codes)
