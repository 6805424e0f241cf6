import itertools
import random

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64

from plumeline.llm import line_chunks, queries
from plumeline.llm.corpus import read_table
from plumeline.llm.line_chunks import remove_repeated_chunks
from tests.llm.support import make_corpus, generate_text
from tests.support import data_folder, collect_sorted, session_settings


def reference_chunks(lines):
    hashes = [0] + [xxh64(line.encode(), seed=42).intdigest() for line in lines]
    unsigned_hashes = [
        (curr ^ (prev << 1 | prev >> 63)) % (1 << 64)
        for prev, curr in itertools.pairwise(hashes)
    ]
    rolling_hashes = [value - (value >> 63 << 64) for value in unsigned_hashes]
    boundaries = [
        i
        for i in range(2, len(lines) - 1)
        if rolling_hashes[i - 1] > rolling_hashes[i] <= rolling_hashes[i + 1]
    ]
    chunks = itertools.starmap(range, itertools.pairwise([0, *boundaries, len(lines)]))
    return [chunk for chunk in chunks if sum(bool(lines[i].strip()) for i in chunk) > 1]


def reference_paragraphs(lines, words):
    for start in (i for i, line in enumerate(lines) if line.split()):
        running_totals = enumerate(
            itertools.accumulate(len(line.split()) for line in lines[start:]), start + 1
        )
        yield from itertools.islice(
            (range(start, end) for end, total in running_totals if total > words), 1
        )


def brute_force(rows, words=50):
    seen_chunks = set()
    seen_paragraphs = set()
    results = []
    for doc_id, text in sorted(rows):
        lines = text.split("\n") if text else []
        removed_indices = find_duplicate_lines(
            lines, reference_chunks(lines), seen_chunks
        )
        remaining_spans = [
            span
            for span in reference_paragraphs(lines, words)
            if not removed_indices.issuperset(span)
        ]
        removed_indices |= find_duplicate_lines(lines, remaining_spans, seen_paragraphs)
        deduped_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results.append(
            (doc_id, "\n".join(deduped_lines), len(lines), len(removed_indices))
        )
    return results


def find_duplicate_lines(lines, spans, seen):
    duplicate_indices = set()
    for span in spans:
        content = tuple(lines[i] for i in span)
        duplicate_indices.update(span if content in seen else ())
        seen.add(content)
    return duplicate_indices


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_matches_brute_force(spark, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(line_chunks, "_chunk_hash", lambda lines: lit(0))
    rng = random.Random(1)
    lines = ["", " ", "a", "A", "b\r", "c é", "d"]
    rows = [
        (i, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for i in range(150)
    ]
    expected = brute_force(rows)
    assert sum(num_removed for *_, num_removed in expected) > 100
    assert collect_sorted(remove_repeated_chunks(make_corpus(spark, rows))) == expected


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_short_paragraphs_match_brute_force(spark, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(line_chunks, "_chunk_hash", lambda lines: lit(0))
    rng = random.Random(2)
    lines = ["", " ", "a", "b c\r", "d\te é", "f g h i j k"]
    rows = [
        (i, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for i in range(150)
    ]
    assert brute_force(rows, words=4) != brute_force(rows)
    assert collect_sorted(
        remove_repeated_chunks(make_corpus(spark, rows), paragraph_words=4)
    ) == brute_force(rows, words=4)


def test_removes_short_duplicate_passages_regardless_of_chunk_boundaries(spark):
    passages = [
        "\n".join(
            generate_text(10 * num_lines + n, 50 // num_lines + 1)
            for n in range(num_lines)
        )
        for num_lines in range(2, 7)
    ]
    rows = [(i, f"before {i}\n{passages[i % 5]}\nafter {i}") for i in range(40)]
    expected = rows[:5] + [(i, f"before {i}\nafter {i}") for i in range(5, 40)]
    assert (
        collect_sorted(
            remove_repeated_chunks(make_corpus(spark, rows)), "doc_id", "text"
        )
        == expected
    )


def test_detects_duplicate_passage_at_any_offset_and_preserves_other_lines(spark):
    passage = [generate_text(seed, 6) for seed in range(60)]
    prefix_lines = {
        i: [f"own line {i} {n}" for n in range(i)] + ["one shared line"]
        for i in range(1, 7)
    }
    rows = [
        (i, "\n".join([*lines, f"before {i}", *passage, f"after {i}"]))
        for i, lines in prefix_lines.items()
    ]
    first_doc, *later_docs = collect_sorted(
        remove_repeated_chunks(make_corpus(spark, rows))
    )
    assert first_doc[1] == rows[0][1]
    for doc_id, text, _, num_removed in later_docs:
        assert num_removed >= 48
        assert text.split("\n")[: doc_id + 1] == prefix_lines[doc_id] and text.endswith(
            f"after {doc_id}"
        )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_removes_duplicate_paragraph_regardless_of_context(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(line_chunks, "_chunk_hash", lambda lines: lit(0))
    paragraph = generate_text(1, 51)
    short_paragraph = f" {generate_text(2, 50)} "
    rows = [
        (1, f"a\n{paragraph}\n{short_paragraph}"),
        (2, f"{short_paragraph}\nb\n{paragraph}\nc\n{paragraph}"),
        (3, f"d\n{paragraph}!"),
        (4, f"a\n{paragraph}\n{short_paragraph}"),
        (5, paragraph),
    ]
    assert collect_sorted(remove_repeated_chunks(make_corpus(spark, rows))) == [
        (*rows[0], 3, 0),
        (2, f"{short_paragraph}\nb\nc", 5, 2),
        (*rows[2], 2, 0),
        (4, "", 3, 3),
        (5, "", 1, 1),
    ]


def test_scans_input_once_with_auto_broadcast_disabled(spark, capsys):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        queries.deduplicated_lines(spark, data_folder("sf0.001")).explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1


def test_edge_cases(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
        (5, "a\nb"),
        (5, "a\nb"),
        (None, "c\nd"),
        (6, "c\nd"),
    ]
    assert collect_sorted(remove_repeated_chunks(make_corpus(spark, rows))) == [
        (None, "c\nd", 2, 0),
        (1, "", 0, 0),
        (2, "", 0, 0),
        (3, long_text, 30_000, 0),
        (4, "", 30_000, 30_000),
        (5, "a\nb", 2, 0),
        (5, "a\nb", 2, 0),
        (6, "", 2, 2),
    ]


def test_empty_table(spark):
    assert collect_sorted(remove_repeated_chunks(make_corpus(spark, []))) == []


def test_query_matches_brute_force(spark):
    folder = data_folder("sf0.001")
    rows = collect_sorted(read_table(spark, folder, "documents"), "doc_id", "text")
    assert collect_sorted(queries.deduplicated_lines(spark, folder)) == brute_force(
        rows
    )
