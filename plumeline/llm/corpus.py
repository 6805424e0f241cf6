"""Document conventions and shared helpers for the text operators.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. IDs should be unique, but no
operator relies on that. Unless an operator's docstring says otherwise:

- Null text is treated as an empty string. Text is never truncated.
- A document is identified by its ``doc_key``: its ID and a hash of its text. Rows that match on both are the
  same document, while rows that share only the ID are different documents.
- A null ID is valid and sorts before all other IDs.
- Other columns are ignored, regardless of their names. Filters pass them through unchanged.
- An empty corpus produces an empty result with the usual schema.
"""

import string
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from plumeline.functions.columns import ColumnOrName, as_column
from plumeline.operators import skew
from plumeline.session import checkpoint, get_shuffle_partitions

ARROW_BATCH_BYTES = 4 << 20

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(as_column(text).cast("string"), lit(""))


def document_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(null_to_empty("text")).alias("text_hash"),
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and ``text`` for each row, replacing null text with an empty string."""
    return docs.select(
        document_key().alias("doc_key"), null_to_empty("text").alias("text")
    )


def deduplicate_by_doc_key(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_key``, keeping the duplicate whose non-text columns sort first as JSON.

    Only rows with a duplicate ID are compared, and each task deduplicates its own rows before the shuffle.
    """
    doc_id = col("doc_id").cast("long")
    id_col = _unique_name()
    row_number_col = _unique_name()
    id_counts = docs.groupBy(doc_id.alias(id_col)).count()
    duplicate_ids = skew.broadcast_if_small(
        id_counts.where(col("count") > 1).select(id_col)
    )
    unique, duplicates = (
        docs.join(duplicate_ids, doc_id.eqNullSafe(col(id_col)), how)
        for how in ("anti", "semi")
    )
    window = Window.partitionBy(document_key()).orderBy(
        to_json(struct(docs.colRegex("`(?!text$).*`")))
    )
    return unique.union(
        duplicates.withColumn(row_number_col, row_number().over(window))
        .where(f"{row_number_col} = 1")
        .drop(row_number_col)
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_key`` is not in ``excluded``.

    A small key set is broadcast to avoid shuffling the text. A larger one uses a shuffle hash join if the keys
    per partition fit within the broadcast limit, so the text is streamed instead of being sorted and spilled.
    """
    key_col = _unique_name()
    keys = checkpoint(excluded.select(col("doc_key").alias(key_col)).distinct())
    key_count = keys.count()
    if key_count <= skew.MAX_BROADCAST_ROWS:
        keys = broadcast(keys)
    elif key_count <= skew.MAX_BROADCAST_ROWS * get_shuffle_partitions(
        docs.sparkSession
    ):
        keys = keys.hint("shuffle_hash")
    return docs.join(keys, document_key() == col(key_col), "left_anti")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which is equivalent and much faster than ``translate``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Spark would re-evaluate it for each array element."""
    return transform(array(value), body)[0]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. The JVM and Python worker each hold several copies."""
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def apply_text_udf(
    function: Callable[[bytes], object], result_type: str, text: ColumnOrName = "text"
) -> Column:
    """Apply ``function`` to the UTF-8 bytes of each text, in Arrow batches."""
    limit_arrow_batches(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in texts], arrow_type)

    return apply(null_to_empty(text).cast("binary"))


def _unique_name() -> str:
    return f"_{uuid.uuid4().hex}"
