import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumeline.llm import queries, tokens
from plumeline.llm.corpus import read_table
from plumeline.llm.cutting_stock import choose_patterns, fractional_patterns
from plumeline.llm.packing import assemble_sequences, pack_documents
from plumeline.llm.tokens import BatchEncoder, load_tokenizer_definition
from tests.llm.support import make_corpus, generate_text
from tests.support import data_folder, collect_sorted


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(load_tokenizer_definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def check_and_count_tokens(pieces, sequence_length):
    """Assert that sequences have no gaps, overlaps or overflow, and return the token count of each."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= sequence_length
    )
    return token_counts


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100_000)
    definition = load_tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    encoder = BatchEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    rng = random.Random(1)
    parts = [*"  \n\t\0\x1c\x85\u00a0\u2003\u3000'.<|1é×я中😀\u0301"]
    parts += ["the", "'s", "'ll", "s", "End", "<|endoftext|>"]
    for _ in range(4):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(600)]
        ids, offsets = encoder.encode(pa.array(texts)[1:])
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts[1:], add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_cutting_stock_solver_reaches_known_optimum():
    demand = {45: 97_000, 36: 610_000, 31: 395_000, 14: 211_000}
    assert sum(fractional_patterns(demand, 100, tolerance=0).values()) == pytest.approx(
        452_250, abs=1
    )
    assert sum(choose_patterns(demand, 100, tolerance=0).values()) <= 452_253


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 40), st.one_of(st.integers(0, 9), st.integers(0, 10**11))
    )
)
def test_patterns_satisfy_demand_exactly(demand):
    packed_counts = Counter()
    for pattern, count in choose_patterns(demand, 40).items():
        assert count > 0 and sum(pattern) <= 40
        for length in pattern:
            packed_counts[length] += count
    assert packed_counts == +Counter(demand)


def test_packing_round_trips_edge_cases_and_skewed_lengths(spark, plain_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 5000)),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    rows += [
        (i, generate_text(i, i % 40) if i % 3 else "one of many copies")
        for i in range(10, 300)
    ]
    packed_df = pack_documents(make_corpus(spark, rows), sequence_length=48)
    pieces = packed_df.collect()
    token_counts = check_and_count_tokens(pieces, 48)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, 48, 9).collect()
    }
    actual = Counter(
        (piece.doc_id, piece.start + i, sequences[piece.sequence_id][piece.offset + i])
        for piece in pieces
        for i in range(piece.length)
    )
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(plain_ids(text))
    )
    assert all(
        set(ids[token_counts[sequence_id] :]) <= {9}
        for sequence_id, ids in sequences.items()
    )


def test_splits_remainders_only_to_avoid_excessive_padding(spark):
    poorly_fitting_rows = [(i, " a" * 39) for i in range(600)]
    pieces = pack_documents(
        make_corpus(spark, poorly_fitting_rows), sequence_length=64
    ).collect()
    token_counts = check_and_count_tokens(pieces, 64)
    assert sum(token_counts.values()) == 600 * 40 > 0.99 * 64 * len(token_counts)
    assert (
        len(
            {
                (piece.doc_id, piece.start + i)
                for piece in pieces
                for i in range(piece.length)
            }
        )
        == 600 * 40
    )
    filler_rows = [(600 + i, " a" * 23) for i in range(600)]
    assert (
        pack_documents(
            make_corpus(spark, poorly_fitting_rows + filler_rows), sequence_length=64
        ).count()
        == 1200
    )


@pytest.mark.parametrize(("text", "padded"), [("a b c", 4), ("a b c d", 1024)])
def test_pads_sequence_unless_length_is_power_of_two(spark, text, padded):
    assert (
        len(
            assemble_sequences(pack_documents(make_corpus(spark, [(1, text)])))
            .first()
            .ids
        )
        == 4 * padded
    )


def test_empty_table(spark):
    assert collect_sorted(pack_documents(make_corpus(spark, []))) == []


def test_query_covers_every_token_with_little_padding(spark, plain_ids):
    folder = data_folder("sf0.001")
    tokens_by_doc = {
        row.doc_id: plain_ids(row.text)
        for row in read_table(spark, folder, "documents").collect()
    }
    pieces = queries.packed_pieces(spark, folder).orderBy("start").collect()
    packed_counts = Counter()
    for piece in pieces:
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.98 * 1024 * len(
        check_and_count_tokens(pieces, 1024)
    )
