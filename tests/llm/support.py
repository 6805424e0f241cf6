"""Helpers for building small corpora for the text operator tests. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "doc_key",
    "kept",
    "count",
    "name",
    "position",
    "identity",
    "fingerprint",
    "root",
    "host",
    "path",
    "score",
    "label",
    "term",
    "kind",
    "value",
    "start",
    "length",
    "token",
    "rule",
    "payload",
    "size",
    "removed",
    "a.b c",
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def make_corpus(spark: SparkSession, rows) -> DataFrame:
    """Build a corpus from ``(doc_id, text)`` pairs, adding extra columns to test for name collisions."""
    return with_clashing_columns(
        make_df(spark, list(rows), "doc_id long, text string").coalesce(2)
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = "an er in on th re ed es st nd ti ou ble ing ly wé".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))
