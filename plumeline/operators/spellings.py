"""Canonicalization of strings that differ only in case and leading or trailing spaces."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, struct, trim

from plumeline.functions.columns import all_not_null
from plumeline.operators.rows import union_with_label
from plumeline.operators.skew import broadcast_if_small, lookup
from plumeline.session import checkpoint

SPELLING_COLUMNS = ("plant", "type", "tag", "status")


def find_misspellings(tables: Mapping[str, DataFrame], plants: DataFrame) -> DataFrame:
    """Return each non-canonical ``spelling`` with its ``replacement`` and ``row_count``, per table and column.

    Spellings are trimmed and grouped case-insensitively. The canonical one is the most frequent across all
    ``tables``, with ties going to the first in sort order. A name in ``plants`` always takes precedence.
    """
    unpivoted = {
        name: df.unpivot([], _get_spelling_columns(df), "column_name", "spelling")
        for name, df in tables.items()
    }
    counts = checkpoint(
        union_with_label("table_name", **unpivoted)
        .dropna()
        .groupBy("table_name", "column_name", "spelling")
        .agg(count("*").alias("row_count"))
    )
    candidate = trim("spelling").alias("candidate")
    ranked_candidates = counts.groupBy("column_name", candidate).agg(
        (-F.sum("row_count")).alias("rank")
    )
    # A null rank sorts first, so official plant names take precedence regardless of frequency.
    official_names = plants.select(lit("plant"), "plant", lit(None))
    canonical = (
        ranked_candidates.union(official_names)
        .groupBy("column_name", lower(trim("candidate")).alias("folded"))
        .agg(F.min(struct("rank", "candidate"))["candidate"].alias("replacement"))
    )
    joined = lookup(
        counts.withColumn("folded", lower(trim("spelling"))),
        canonical,
        ["column_name", "folded"],
    )
    return joined.where(col("spelling") != col("replacement")).drop("folded")


class SpellingCorrector:
    """Applies the replacements from :func:`find_misspellings`, avoiding a shuffle if they can be broadcast."""

    def __init__(self, misspellings: DataFrame):
        replacements = misspellings.select("column_name", "spelling", "replacement")
        self._replacements = broadcast_if_small(replacements.distinct())

    def repair(self, df: DataFrame) -> DataFrame:
        """Replace non-canonical spellings in ``df`` and add a ``repaired`` flag that marks the changed rows."""
        result = df.withColumn("repaired", lit(False))
        for name in _get_spelling_columns(df):
            mapping_df = (
                self._replacements.where(col("column_name") == name)
                .drop("column_name")
                .toDF(name, "replacement")
            )
            updates = {
                name: coalesce("replacement", name),
                "repaired": col("repaired") | all_not_null("replacement"),
            }
            result = (
                lookup(result, mapping_df, [name], "left")
                .withColumns(updates)
                .drop("replacement")
            )
        return result.select(*df.columns, "repaired")


def _get_spelling_columns(df: DataFrame) -> list[str]:
    return [name for name in SPELLING_COLUMNS if name in df.columns]
