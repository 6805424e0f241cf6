"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest

from plumeline.llm import pii, queries
from plumeline.llm.pii import DisclosurePolicy, revealing_terms, sanitise
from plumeline.operators import skew
from tests.llm.support import make_corpus, generate_text
from tests.support import collect_sorted

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(entity_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if entity_type == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if entity_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return entity_type == "email" or 9 <= len(digits) <= 15


def reference_summary(text):
    spans = [
        [
            f"{entity_type}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text)
            if is_valid(entity_type, match[0])
        ]
        for entity_type, pattern in REFERENCE_PATTERNS.items()
    ]
    return (
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_detected_entities_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "a@b.c",
        "_x@y.z",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "256",
        "0000000000007",
        "1.2.3.4",
        "😀",
        "é",
        "\n",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-9999",
        "+12",
        "x",
        "%",
    ]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 14)))) for i in range(1500)]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    summary_df = queries.pii_summary(spark, str(tmp_path)).drop("spans")
    assert collect_sorted(summary_df) == [
        (doc_id, *reference_summary(text)) for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def letters(spark):
    """Build a corpus where "Zorbel" always co-occurs with one email, "Quillam" usually does, and "Dear" is common."""
    signed_rows = [
        (i, f"Dear 😀 note{i} Zorbel Quillam, Zorbel@mail.example") for i in range(6)
    ]
    duplicate_rows = [(10 + i, "Dear Vexmoor at other@mail.example") for i in range(6)]
    other_rows = [
        (20, "Quillam and Quillams"),
        (21, f"Zorbel {generate_text(0, 30)} Zorbel@mail.example"),
    ]
    return make_corpus(
        spark,
        signed_rows
        + duplicate_rows
        + other_rows
        + [(100 + i, f"Dear {generate_text(i, 30)}") for i in range(286)],
    )


def test_disclosure_is_pmi_divided_by_entity_information_content(letters):
    actual = collect_sorted(
        revealing_terms(letters, DisclosurePolicy(generalise_from=0.5)),
        "term",
        "disclosure",
    )
    expected = math.log((6 / 7) / (7 / 300)) / math.log(300 / 7)
    assert actual == [
        ("Quillam", pytest.approx(expected)),
        ("Zorbel", pytest.approx(1)),
    ]


@pytest.mark.parametrize("too_many_to_broadcast", [False, True])
def test_scores_terms_regardless_of_distance_from_entity(
    spark, monkeypatch, too_many_to_broadcast
):
    if too_many_to_broadcast:
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(pii, "_COMMON_TERMS", 0)
    boilerplate = generate_text(0, 30)
    signed_rows = [
        (i, f"Zorbel Quillam {boilerplate} note{i} {boilerplate} desk@mail.example")
        for i in range(3)
    ]
    duplicate_rows = [
        (10 + i, f"Vexmoor {boilerplate} draft{i % 2} desk@mail.example")
        for i in range(6)
    ]
    docs = make_corpus(
        spark,
        [
            *signed_rows,
            signed_rows[0],
            *duplicate_rows,
            (20, "Quillam"),
            *((100 + i, boilerplate) for i in range(989)),
        ],
    )
    expected = math.log((4 / 5) / (10 / 1000)) / math.log(1000 / 10)
    assert collect_sorted(revealing_terms(docs), "term", "disclosure", "kind") == [
        ("Quillam", pytest.approx(expected), "generalised"),
        ("Zorbel", pytest.approx(1), "removed"),
    ]


@pytest.mark.parametrize("too_many_to_broadcast", [False, True])
def test_removes_or_generalises_all_occurrences_of_revealing_terms(
    letters, monkeypatch, too_many_to_broadcast
):
    if too_many_to_broadcast:
        monkeypatch.setattr(pii, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(pii, "_SAMPLED_SHARE", 1.0)
    docs = letters.where("doc_id != 21")
    result = {row.doc_id: row for row in sanitise(docs).collect()}
    assert result[0].text == "Dear 😀 note0  [email-related], [email]"
    assert [span[:3] for span in result[0].spans] == [
        (13, 19, "removed"),
        (20, 27, "generalised"),
        (29, 48, "email"),
    ]
    assert result[10].text == "Dear Vexmoor at [email]"
    assert result[20].text == "[email-related] and Quillams"
    assert not any(result[100 + i].spans for i in range(286))


@pytest.mark.parametrize(
    "entity", ["desk@mail.example", "paid 25 by 4111 1111 1111 1111"]
)
def test_counts_distinct_contexts_within_one_document(spark, entity):
    varied_text = " ".join(f"{generate_text(i, 20)} Zorbel {entity}" for i in range(3))
    repeated_text = (
        f"{generate_text(3, 20)} Vexmoor other@mail.example {generate_text(4, 20)} " * 3
    )
    other_rows = [
        (100 + i, f"{generate_text(i % 5, 20)} paid 25 by") for i in range(50)
    ]
    docs = make_corpus(spark, [(1, varied_text), (2, repeated_text), *other_rows])
    assert collect_sorted(revealing_terms(docs), "term", "disclosure") == [
        ("Zorbel", pytest.approx(1))
    ]


def test_edge_cases(spark):
    pathological_text = "a" * 200_000 + " @ " + "1" * 200_000 + " x@y" + ".z" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, pathological_text),
        (4, "é 1.1.1.1," * 5000),
        (5, "a@b.c"),
        (5, "a@b.c"),
        (5, "none"),
    ]
    rows += [(None, "\ufeffcall +1 10.20.30.40\ufeff now")]
    assert collect_sorted(
        sanitise(make_corpus(spark, rows)).selectExpr("doc_id", "text", "size(spans)")
    ) == [
        (None, "\ufeffcall [phone]\ufeff now", 2),
        (1, "", 0),
        (2, "", 0),
        (3, pathological_text[: pathological_text.index("x@")] + "[email]", 1),
        (4, "é [ip]," * 5000, 5000),
        (5, "[email]", 1),
        (5, "[email]", 1),
        (5, "none", 0),
    ]


def test_empty_table(spark):
    assert collect_sorted(sanitise(make_corpus(spark, []))) == []
