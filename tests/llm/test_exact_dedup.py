import random
from collections import defaultdict

from pyspark.sql.functions import lit, pmod, xxhash64

from plumeline.llm import exact_dedup, queries
from plumeline.llm.crosschecks import EXACT_DUPLICATES_SQL
from plumeline.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.support import make_corpus, generate_text, run_sql
from tests.support import assert_same_rows, data_folder, collect_sorted

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    )


def generate_similar_texts(count):
    """Generate texts from a small alphabet, where many are prefixes of each other and a third are identical."""
    rng = random.Random(1)
    base_texts = ["".join(rng.choices("aAbéÉ\0", k=12)) for _ in range(8)]
    return [
        (
            i,
            (
                base_texts[0]
                if i % 3 == 0
                else rng.choice(base_texts)[: rng.randint(0, 12)]
            ),
        )
        for i in range(count)
    ]


def test_matches_brute_force_with_small_blocks_and_skew(spark):
    rows = generate_similar_texts(1500)
    assert collect_sorted(
        exact_duplicates(make_corpus(spark, rows), block_bytes=3), *RESULT_COLUMNS
    ) == brute_force(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_bucket", lambda *cols: pmod(xxhash64(*cols), lit(2))
    )
    rows = generate_similar_texts(200)
    assert collect_sorted(
        exact_duplicates(make_corpus(spark, rows), block_bytes=6), *RESULT_COLUMNS
    ) == brute_force(rows)


def test_edge_cases(spark):
    long_text = generate_text(1, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + "!"),
        (5, long_text),
        (6, "x"),
        (6, "x"),
        (6, "y"),
        (None, "X"),
    ]
    assert collect_sorted(
        exact_duplicates(make_corpus(spark, rows), block_bytes=65_536), *RESULT_COLUMNS
    ) == [
        (None, 6, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 5, 2, False),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (6, 6, 2, True),
    ]


def test_drop_exact_duplicates_preserves_columns_and_keeps_one_copy(spark):
    docs = make_corpus(
        spark, [(1, "a"), (2, "A"), (3, "b"), (3, "b"), (None, "c"), (0, "a")]
    )
    deduped_docs = drop_exact_duplicates(docs, fold_case=False)
    assert deduped_docs.columns == docs.columns
    assert collect_sorted(deduped_docs, "doc_id", "kept") == [
        (None, "extra"),
        (1, "extra"),
        (2, "extra"),
        (3, "extra"),
    ]


def test_empty_table(spark):
    assert (
        collect_sorted(exact_duplicates(make_corpus(spark, [])), *RESULT_COLUMNS) == []
    )


def test_query_matches_reference_sql(spark):
    folder = data_folder("sf0.001")
    assert_same_rows(
        queries.exact_duplicates(spark, folder).toArrow(),
        run_sql(EXACT_DUPLICATES_SQL, folder),
    )
