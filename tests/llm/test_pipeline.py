import pytest

import corpus_pipeline
from plumeline.llm.corpus import read_table
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import make_df, collect_sorted

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(**tables):
        for name, schema in SCHEMAS.items():
            df = make_df(spark, tables.get(name, []), schema)
            with_clashing_columns(df).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_each_stage_drops_only_expected_documents(spark, write_tables):
    clean_texts = {i: generate_text(i, 100 + 100 * i) for i in range(20)}
    # Synthetic low-quality text.
    junk_texts = {
        100 + i: generate_text(100 + i, 100 + 200 * i).upper().replace(" ", "!! ")
        for i in range(10)
    }
    benchmark_text = generate_text(500, 30)
    injected_texts = {
        200: None,
        201: "",
        -1: clean_texts[3].replace("a", "A", 1),
        300: clean_texts[19] + " Again.",
    }
    injected_texts[400] = benchmark_text + generate_text(9, 90)
    rows = [
        *(clean_texts | junk_texts | injected_texts).items(),
        (5, clean_texts[5]),
        (None, generate_text(600, 80)),
    ]
    data_dir = write_tables(
        documents=[(*row, None, "web") for row in rows],
        labels=[(i, 1) for i in list(clean_texts)[::2]]
        + [(i, 0) for i in list(junk_texts)[::2]],
        benchmark=[(1, benchmark_text), (2, None)],
    )
    dropped_ids = {
        "quality": [*junk_texts, 200, 201],
        "exact_dedup": [-1, 5],
        "near_dedup": [300],
        "decontamination": [400],
    }

    docs = read_table(spark, data_dir, "documents")
    columns = docs.columns
    remaining_ids = [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        for doc_id in dropped_ids[name]:
            remaining_ids.remove(doc_id)
        assert (
            docs.columns,
            [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")],
        ) == (columns, remaining_ids), name
    assert {segment.doc_id for segment in pack(spark, docs, data_dir).collect()} == {
        None,
        *clean_texts,
    }


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality", [None, 3, 3, 4]),
        ("exact_dedup", [2, 3, 4]),
        ("near_dedup", [None, 1, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, write_tables, name, kept_ids
):
    rows = [
        (1, None),
        (2, ""),
        (3, "Twice."),
        (3, "Twice."),
        (None, "Twice."),
        (4, generate_text(1, 3000)),
    ]
    data_dir = write_tables(
        documents=[(*row, None, None) for row in rows],
        labels=[(None, 1), (3, None)],
        benchmark=[(None, None)],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    per_document_df = result_df.where("start = 0") if name == "packing" else result_df
    assert [
        doc_id for (doc_id,) in collect_sorted(per_document_df, "doc_id")
    ] == kept_ids


def test_empty_tables(spark, write_tables):
    assert collect_sorted(corpus_pipeline.run_pipeline(spark, write_tables())) == []


def test_cli_writes_token_ids(spark, write_tables):
    data_dir = write_tables(
        documents=[(1, "a a a", "en", "web"), (2, "a a a", "en", "web")]
    )
    corpus_pipeline.main(["--data", data_dir, "--output", f"{data_dir}/sequences"])
    assert collect_sorted(
        spark.read.parquet(f"{data_dir}/sequences").selectExpr("tokens", "length(ids)")
    ) == [(4, 16)]
