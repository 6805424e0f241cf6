"""Tests for URL filtering. All URLs are synthetic."""

import itertools
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plumeline.llm import queries
from plumeline.llm.url_filter import (
    BLOCK,
    UNWANTED_HOST_WORDS,
    GlobAutomaton,
    classify_urls,
    site_rules,
)
from tests.llm.support import with_clashing_columns
from tests.support import make_df, collect_sorted


def make_pages(spark, rows):
    return with_clashing_columns(make_df(spark, list(rows), "page_id long, url string"))


def glob_to_regex(glob):
    host, slash, path = glob.partition("/")
    return (
        host.replace("*", "[^/]*").replace("?", "[^/]")
        + slash
        + path.replace("*", ".*").replace("?", ".")
    )


def reference_verdict(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_sites = [
        site
        for site in queries.SITE_VERDICTS
        if f".{host}".endswith("." + site[: site.index("/")])
        and path.startswith(site[site.index("/") :])
    ]
    if matching_sites:
        return (
            host,
            path,
            max(matching_sites, key=len),
            queries.SITE_VERDICTS[max(matching_sites, key=len)],
            None,
        )
    blocked_word = next(
        (word for word in UNWANTED_HOST_WORDS if word in re.split("[.-]", host)[:-1]),
        None,
    )
    return host, path, None, "block" if blocked_word else "allow", blocked_word


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(st.text("ab/é*?", max_size=6), max_size=60),
    st.lists(st.text("ab/é€", max_size=7), max_size=20),
)
def test_glob_automaton_matches_regex_reference(globs, texts):
    expected = [
        next(
            (i for i, g in enumerate(globs) if re.fullmatch(glob_to_regex(g), t)),
            len(globs),
        )
        for t in texts
    ]
    assert (
        GlobAutomaton(globs).first_match(pa.array(texts, pa.string())).tolist()
        == expected
    )


def test_handles_globs_spanning_machine_words_and_escaped_wildcards():
    globs = [f"*{'x' * 70}{n}" for n in range(40)] + [r"a\*"]
    texts = pa.array([f"y{'x' * 75}39", f"{'x' * 69}3", "a*", "ab"])
    assert GlobAutomaton(globs).first_match(texts).tolist() == [39, 41, 40, 41]


def test_query_matches_reference_implementation(spark, tmp_path):
    hosts = [
        "example.org",
        "A.Example.ORG",
        "notexample.org",
        "org",
        "borg",
        "x.com",
        "x.com:80",
        "É.com",
        "",
    ]
    hosts += ["free-bets.x.com", "casino.x.org", "roads.net", "ads.net"]
    paths = [
        "",
        "/",
        "/es/",
        "/ES/1",
        "/en/12?a",
        "/en/2",
        "/fr/#x",
        "/de/x.org/",
        "?/de/",
        "#/de/",
        "/de",
        "/\n/",
    ]
    urls = [f"http://{host}{path}" for host, path in itertools.product(hosts, paths)]
    urls += [
        None,
        "",
        "example.org/es/",
        "://org/",
        "x?y=http://a.com/de/://b.org/",
        "ftp://a.com/de/" + "y" * 20_000,
    ]
    make_pages(spark, enumerate(urls)).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [(page_id, *reference_verdict(url)) for page_id, url in enumerate(urls)]
    assert collect_sorted(queries.url_verdicts(spark, str(tmp_path))) == expected


def test_handles_duplicates_null_ids_empty_rules_and_empty_input(spark):
    rows = [(None, "http://a.net"), (1, "http://b.net/"), (1, "http://b.net/")]
    rules = site_rules({"a.net": BLOCK})
    classified_df = classify_urls(make_pages(spark, rows), rules)
    assert collect_sorted(classified_df, "page_id", "verdict") == [
        (None, "block"),
        (1, "allow"),
        (1, "allow"),
    ]
    assert (
        collect_sorted(
            classify_urls(make_pages(spark, rows), [], default=BLOCK), "rule", "verdict"
        )
        == [(None, "block")] * 3
    )
    assert collect_sorted(classify_urls(make_pages(spark, []), rules)) == []
