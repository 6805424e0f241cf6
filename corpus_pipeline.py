"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Each result is written to shared cluster storage and read back, so losing an executor recomputes
at most part of one stage. Stages can also run independently: each processes texts of any length
without truncation, sorts null ids first, and returns empty output for empty input. Extra columns
are passed through until the last stage, regardless of their names.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plumeline.llm.corpus import read_table
from plumeline.llm.decontamination import drop_contaminated
from plumeline.llm.exact_dedup import drop_exact_duplicates
from plumeline.llm.packing import assemble_sequences, pack_documents
from plumeline.llm.quality import drop_low_quality, fit_classifier
from plumeline.llm.queries import packing_manifest
from plumeline.llm.simhash import drop_near_duplicates
from plumeline.session import build_session, new_scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on their ``labels``.

    Null and blank texts are dropped. A null ``source`` or ``lang`` is treated as an empty string.
    Duplicates are either all kept or all dropped.
    """
    return drop_low_quality(
        docs, fit_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    Null text is treated as an empty string. Only one copy of a duplicate row is kept.
    """
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and blank texts form a single cluster. Only one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps ``benchmark`` passages.

    Null and blank texts are kept. Duplicates are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence.

    Null or empty text produces only the end-of-text token. Duplicate rows are packed separately.
    """
    return packing_manifest(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_dissimilar),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    return _apply_stages(STAGES, spark, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Clean a corpus and write its padded training sequences, token ids and all."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences as Parquet"
    )
    parser.add_argument(
        "--tokenizer",
        help="a tokenizers file (default: the byte-level one in $TOKENIZER_DIR)",
    )
    args = parser.parse_args(argv)
    clean_docs = _apply_stages(
        STAGES[:-1],
        SparkSession.getActiveSession() or build_session("corpus"),
        args.data,
    )
    assemble_sequences(pack_documents(clean_docs, args.tokenizer)).write.parquet(
        args.output
    )


def _apply_stages(
    stages: Sequence[tuple], spark: SparkSession, sf_dir: str
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    main()
