import gzip
import random

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from plumeline.llm import queries
from plumeline.llm.crosschecks import WARC_RECORDS_SQL
from plumeline.llm.page_archive import archive_pages, read_responses, with_revisits
from plumeline.llm.warc_format import RecordScanner, encode_record
from plumeline.llm.warc_source import SCHEMA, WarcReader, read_warc, write_warc
from tests.llm.support import run_sql, with_clashing_columns
from tests.support import assert_same_rows, data_folder, make_df, collect_sorted

# Synthetic archive mimicking a third-party tool: WARC 1.0, nonstandard casing, and folded and repeated headers.
THIRD_PARTY_ARCHIVE = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\nNote: three\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http; msgtype=response\r\nContent-Length: 29\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\nWARC/1.0\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: http://b.example/\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def make_pages(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "page_id long, url string, html string").coalesce(2)
    )


def scan(path, columns, *filters, **reader_options):
    reader = WarcReader(
        str(path), StructType([SCHEMA[name] for name in columns]), **reader_options
    )
    assert not reader.pushFilters(list(filters))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.fixture(params=["foreign.warc", "foreign.warc.gz"])
def foreign(request, tmp_path):
    path = tmp_path / request.param
    path.write_bytes(
        gzip.compress(THIRD_PARTY_ARCHIVE)
        if path.suffix == ".gz"
        else THIRD_PARTY_ARCHIVE
    )
    return path


def test_reads_third_party_archive(foreign):
    assert scan(foreign, ["record_type", "other_headers", "http_head", "payload"]) == [
        ("warcinfo", [("note", "one two, three")], None, b"info"),
        ("response", [], b"HTTP/1.0 200 OK\r\n\r\n", b"WARC/1.0\r\n"),
        ("request", [], None, b""),
    ]


def test_pruned_and_filtered_payloads_are_not_read(foreign, monkeypatch):
    read_calls = []
    read_block = RecordScanner.read_block
    monkeypatch.setattr(
        RecordScanner,
        "read_block",
        lambda scanner: read_calls.append(1) or read_block(scanner),
    )
    assert len(scan(foreign, ["record_type"])) == 3 and not read_calls
    assert (
        scan(foreign, ["payload"], ds.EqualTo(("record_type",), "warcinfo"))
        == [(b"info",)]
        and len(read_calls) == 1
    )


def test_filters_use_sql_null_semantics_for_missing_headers(foreign):
    uri = ("target_uri",)
    assert scan(
        foreign, ["record_type"], ds.Not(ds.StringStartsWith(uri, "http://a"))
    ) == [("request",)]
    assert scan(foreign, ["record_type"], ds.IsNull(uri)) == [("warcinfo",)]
    assert scan(foreign, ["record_type"], ds.Not(ds.In(uri, ("x", None)))) == []
    assert scan(
        foreign,
        ["record_type"],
        ds.IsNotNull(uri),
        ds.GreaterThan(("content_length",), 3),
    ) == [("response",)]


@pytest.mark.parametrize("columns", [["record_type"], ["payload"]])
def test_truncated_archive_raises(tmp_path, columns):
    (tmp_path / "cut.warc").write_bytes(
        encode_record({}, b"x" * 50_000, compress=False)[:-10]
    )
    with pytest.raises(ValueError, match="cut short"):
        scan(tmp_path, columns)


def test_small_files_share_partition_and_in_progress_files_are_ignored(tmp_path):
    for name, size in {
        "a.warc": 900,
        "b.warc": 400,
        "c.warc.gz": 300,
        "d.warc": 200,
        "e.warc.gz.open": 10,
    }.items():
        (tmp_path / name).write_bytes(b"x" * size)
    partitions = WarcReader(str(tmp_path), SCHEMA, partition_bytes=1000).partitions()
    assert [
        [file_split.path.split("/")[-1][0] for file_split in partition.value]
        for partition in partitions
    ] == [["a"], list("bcd")]


@pytest.mark.parametrize("name", ["large.warc", "large.warc.gz"])
@pytest.mark.parametrize("range_bytes", [1, 97, 3000])
def test_split_read_returns_each_record_exactly_once(tmp_path, name, range_bytes):
    rng = random.Random(1)
    # Synthetic payloads whose prefix mimics the start of a WARC record or gzip member.
    payloads = [
        b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08" + rng.randbytes(rng.choice([0, 20, 900]))
        for _ in range(20)
    ]
    (tmp_path / name).write_bytes(
        b"".join(
            encode_record({}, payload, name.endswith(".gz")) for payload in payloads
        )
    )
    actual = scan(tmp_path, ["payload"], partition_bytes=range_bytes, split_bytes=0)
    assert sorted(payload for (payload,) in actual) == sorted(payloads)


def test_split_read_matches_full_read_even_when_records_share_gzip_member(foreign):
    columns = ["record_type", "payload"]
    assert scan(foreign, columns, partition_bytes=10, split_bytes=0) == scan(
        foreign, columns
    )


@pytest.mark.parametrize("name", ["nested.warc", "nested.warc.gz"])
def test_split_inside_nested_archive_raises(tmp_path, name):
    compress = name.endswith(".gz")
    inner = encode_record({}, b"inner", compress) * 50
    outer = encode_record({}, inner, compress=False)
    (tmp_path / name).write_bytes(
        gzip.compress(outer, compresslevel=0) if compress else outer
    )
    reader = WarcReader(
        str(tmp_path), StructType([SCHEMA["file"]]), partition_bytes=500, split_bytes=0
    )
    with pytest.raises((ValueError, OSError), match="cut short|Truncated"):
        list(reader.read(reader.partitions()[0]))
    assert scan(tmp_path, ["payload"]) == [(inner,)]


def test_oversized_file_is_read_by_multiple_tasks(spark, tmp_path):
    records = (
        encode_record({}, b"%03d" % number, compress=True) for number in range(200)
    )
    (tmp_path / "large.warc.gz").write_bytes(b"".join(records))
    actual = collect_sorted(
        read_warc(spark, str(tmp_path), split_bytes=0).select(
            "payload", spark_partition_id()
        )
    )
    assert [int(payload) for payload, _ in actual] == list(range(200))
    assert (
        len({partition_id for _, partition_id in actual})
        == spark.sparkContext.defaultParallelism
    )


def test_spark_pushes_down_header_filters_and_applies_residual_filters(
    spark, tmp_path, capsys
):
    records = [
        ("resource" if i % 2 else "metadata", b"%d" % (i % 3)) for i in range(12)
    ]
    write_warc(
        make_df(spark, records, "record_type string, payload binary").coalesce(1),
        str(tmp_path),
        False,
        200,
    )
    assert len(list(tmp_path.glob("*.warc"))) > 1
    filtered_df = read_warc(
        spark, str(tmp_path), where="record_type = 'resource' AND payload = X'30'"
    )
    assert (
        collect_sorted(filtered_df, "record_type", "payload")
        == [("resource", b"0")] * 2
    )
    filtered_df.explain()
    (residual_filter,) = [
        line for line in capsys.readouterr().out.splitlines() if " Filter " in line
    ]
    assert "payload" in residual_filter and "record_type" not in residual_filter


def test_source_is_reusable_with_different_filters(spark, tmp_path):
    (tmp_path / "foreign.warc").write_bytes(THIRD_PARTY_ARCHIVE)
    records = read_warc(spark, str(tmp_path), ["record_type"])
    requests, responses = (
        records.where(records.record_type == record_type)
        for record_type in ("request", "response")
    )
    assert collect_sorted(requests.union(responses)) == [("request",), ("response",)]
    assert records.count() == 3


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "\r\n\r\nWARC/1.1\r\n" * 200_000
    rows = [
        (1, "http://a/", large_html),
        (2, None, large_html),
        (3, "http://c/\r\nA: b", large_html),
        (3, "http://c/\r\nA: b", large_html),
    ]
    rows += [
        (4, "u", small_html),
        (5, "u", small_html),
        (6, "u", None),
        (7, "u", ""),
        (8, "u", huge_html),
        (None, "u", large_html),
    ]
    archive_pages(make_pages(spark, rows), str(tmp_path))
    result_df = with_revisits(read_responses(spark, str(tmp_path)), str(tmp_path))
    assert collect_sorted(
        result_df, "page_id", "url", "record_type", "refers_to", "payload"
    ) == [
        (None, "u", "revisit", 3, large_html.encode()),
        (1, "http://a/", "revisit", 3, large_html.encode()),
        (2, None, "revisit", 3, large_html.encode()),
        *[(3, "http://c/%0D%0AA: b", "response", None, large_html.encode())] * 2,
        *[
            (i, "u", "response", None, html.encode())
            for i, html in enumerate([small_html, small_html, "", "", huge_html], 4)
        ],
    ]


def test_empty_table(spark, tmp_path):
    make_pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted(queries.warc_round_trip(spark, str(tmp_path))) == []


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.001")
    assert_same_rows(
        queries.warc_round_trip(spark, data_dir).toArrow(),
        run_sql(WARC_RECORDS_SQL, data_dir),
    )
