import itertools
import random
import re

import pytest
from xxhash import xxh64

from plumeline.llm import queries, simhash
from plumeline.llm.corpus import read_table
from plumeline.llm.simhash import drop_near_duplicates, near_duplicates, spanning_edges
from tests.llm.support import make_corpus, generate_text
from tests.support import data_folder, make_df, collect_sorted

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text, size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
        if words
        else []
    )
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in itertools.combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def collect_spanning_links(spark, fingerprints, *args):
    signed_df = make_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    return [
        (a & UINT64_MASK, b & UINT64_MASK)
        for a, b in spanning_edges(signed_df, *args).collect()
    ]


@pytest.mark.parametrize("size", [1, 2, 4, 5])
def test_fingerprint_is_independent_of_chunk_boundaries(monkeypatch, size):
    monkeypatch.setattr(simhash, "_STRETCH", re.compile(rb".{1,3}\S*", re.DOTALL))
    rng = random.Random(size)
    for text in (
        "".join(rng.choices("aBé \n\t", k=rng.randint(0, 40))) for _ in range(500)
    ):
        assert simhash._fingerprint(
            text.encode(), size
        ) & UINT64_MASK == reference_fingerprint(text, size), text


@pytest.mark.parametrize(
    ("max_distance", "narrowed"), [(1, False), (4, False), (4, True), (5, False)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, max_distance, narrowed
):
    rng = random.Random(max_distance)
    fingerprints = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(500):
        flipped_bits = rng.sample(
            range(64), rng.randint(max_distance - 1, max_distance + 1)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    actual = reference_components(
        fingerprints,
        collect_spanning_links(spark, fingerprints, max_distance, 3, narrowed),
    )
    assert actual == reference_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    rng = random.Random(0)
    fingerprints = {
        sum(1 << bit for bit in range(0, 64, 6) if rng.random() < 0.5)
        for _ in range(3000)
    }
    edges = collect_spanning_links(spark, fingerprints)
    assert len(set(reference_components(fingerprints, edges).values())) == 1
    assert len(edges) < len(find_close_pairs(fingerprints, 4)) / 20


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 20_000)
    texts = [
        None,
        "",
        " \t\v",
        "One",
        "oNE",
        "É one\u00a0two",
        long_text,
        long_text + " more",
        "a b c d a b c d",
    ]
    rows = [*enumerate(texts), (3, "One"), (None, "quite another text")]
    docs = make_corpus(spark, rows)
    actual = collect_sorted(
        near_duplicates(docs), "doc_id", "fingerprint", "component_id"
    )
    assert {doc_id: value & UINT64_MASK for doc_id, value, _ in actual} == {
        i: reference_fingerprint(text) for i, text in rows
    }
    assert [component for *_, component in actual] == [
        None,
        0,
        0,
        0,
        3,
        3,
        3,
        5,
        6,
        6,
        8,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert (deduplicated_df.columns, collect_sorted(deduplicated_df, "doc_id")) == (
        docs.columns,
        [(None,), (0,), (3,), (5,), (6,), (8,)],
    )


def test_empty_table(spark):
    assert collect_sorted(near_duplicates(make_corpus(spark, []))) == []


def test_query_matches_brute_force(spark):
    data_dir = data_folder("sf0.001")
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in read_table(spark, data_dir, "documents").collect()
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints, edges).items()
    ]
    assert collect_sorted(queries.near_duplicates(spark, data_dir)) == sorted(expected)
