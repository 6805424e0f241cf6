import pytest

from plumeline.llm.corpus import deduplicate_by_doc_key, keyed_texts, exclude_documents
from plumeline.operators import skew
from tests.llm.support import make_corpus, with_clashing_columns
from tests.support import make_df, collect_sorted, session_settings


@pytest.fixture(params=["broadcast", "shuffled"])
def both_plans(request, spark, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_deduplicates_and_excludes_by_id_and_text(spark, both_plans):
    rows = [
        (1, "a", "z"),
        (1, "a", "y"),
        (1, "b", "x"),
        (1, "gone", "x"),
        (2, "a", None),
        (3, "gone", "x"),
    ]
    rows += [(None, None, "w"), (None, "gone", "w")] * 200
    docs = with_clashing_columns(
        make_df(spark, rows, "doc_id long, text string, source string").coalesce(2)
    )
    filtered_docs = exclude_documents(
        deduplicate_by_doc_key(docs), keyed_texts(docs).where("text = 'gone'")
    )
    assert filtered_docs.columns == docs.columns
    assert collect_sorted(filtered_docs, *docs.columns[:3]) == [
        (None, None, "w"),
        (1, "a", "y"),
        (1, "b", "x"),
        (2, "a", None),
    ]


def test_partially_deduplicates_before_shuffle(spark, both_plans, capsys):
    docs = make_corpus(spark, [(1, "a"), (1, "a"), (2, "b")]).repartition(2)
    exclude_documents(
        deduplicate_by_doc_key(docs), keyed_texts(docs).where("text = 'b'")
    ).explain()
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in capsys.readouterr().out.splitlines()
    )


@pytest.mark.parametrize(
    ("dropped", "join"),
    [(2, "BroadcastHashJoin"), (6, "ShuffledHashJoin"), (7, "SortMergeJoin")],
)
def test_uses_sort_merge_join_only_when_keys_exceed_hash_join_limit(
    spark, monkeypatch, capsys, dropped, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
    docs = make_corpus(spark, [(i, "a") for i in range(9)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_docs = exclude_documents(
            docs, keyed_texts(docs).where(f"doc_key.doc_id < {dropped}")
        )
        filtered_docs.explain()
        assert join in capsys.readouterr().out
        assert collect_sorted(filtered_docs, "doc_id") == [
            (i,) for i in range(dropped, 9)
        ]
