import random
import re

import numpy as np
import pytest

from plumeline.llm import decontamination, queries
from plumeline.llm.crosschecks import BENCHMARK_OVERLAP_SQL
from plumeline.llm.decontamination import score_contamination, drop_contaminated
from tests.llm.support import make_corpus, generate_text, run_sql, with_clashing_columns
from tests.support import assert_same_rows, data_folder, make_df, collect_sorted

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def make_benchmark(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "item_id long, text string"))


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(rows, items, size):
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for item_id, item in items:
            item = tokenize(item)
            for ngram in (
                item[i : i + size] for i in range(max(1, len(item) - size + 1)) if item
            ):
                for start in (
                    i for i in range(len(words)) if words[i : i + len(ngram)] == ngram
                ):
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_matches_brute_force(spark, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(
            decontamination,
            "_word_hashes",
            lambda words: np.zeros(len(words), np.uint64),
        )
    rng = random.Random(1)

    def random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "b", "b", "É"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(num_words)
        )

    items = [(i, random_text(i % 10 + 3)) for i in range(14)] + [
        (20, "É É"),
        (21, "solo"),
        (22, "?!"),
        (23, None),
    ]
    rows = [(i, random_text(rng.randint(0, 40))) for i in range(80)] + [
        (80, "Solo."),
        (81, items[9][1]),
    ]
    scores = score_contamination(
        make_corpus(spark, rows), make_benchmark(spark, items), window_words=6
    )
    assert collect_sorted(scores, *RESULT_COLUMNS) == list(brute_force(rows, items, 6))


def test_edge_cases_and_contamination_threshold(spark):
    item = " ".join(f"w{n}" for n in range(13))
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(1, 247)} {item}"),
        (4, f"{item} {generate_text(1, 248)}"),
    ]
    rows += [
        (5, f"{generate_text(2, 100_000)} {item}"),
        (6, item[3:]),
        (6, item[3:]),
        (None, item),
        (None, item),
    ]
    docs = make_corpus(spark, rows)
    items = make_benchmark(spark, [(7, item), (7, item), (None, item.upper())])
    assert collect_sorted(
        score_contamination(docs, items),
        "doc_id",
        "n_words",
        "n_hit",
        "contaminated",
        "item_ids",
    ) == [
        *[(None, 13, 13, True, [None, 7])] * 2,
        (1, 0, 0, False, []),
        (2, 0, 0, False, []),
        (3, 260, 13, True, [None, 7]),
        (4, 261, 13, False, [None, 7]),
        (5, 100_013, 13, False, [None, 7]),
        *[(6, 12, 0, False, [])] * 2,
    ]
    clean_docs = drop_contaminated(docs, items)
    assert (clean_docs.columns, collect_sorted(clean_docs, "doc_id")) == (
        docs.columns,
        [(1,), (2,), (4,), (5,), (6,), (6,)],
    )


def test_empty_tables(spark):
    assert collect_sorted(
        score_contamination(
            make_corpus(spark, [(1, "a b")]), make_benchmark(spark, [])
        ),
        *RESULT_COLUMNS,
    ) == [(1, 2, 0, [], False)]
    assert (
        collect_sorted(
            score_contamination(
                make_corpus(spark, []), make_benchmark(spark, [(1, "a b")])
            )
        )
        == []
    )


def test_query_matches_reference_sql(spark):
    folder = data_folder("sf0.01")
    expected = run_sql(BENCHMARK_OVERLAP_SQL, folder)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, folder).toArrow(), expected)
