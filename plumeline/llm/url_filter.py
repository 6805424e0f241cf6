"""Classify URLs against all glob rules in a single pass with a bit-parallel Shift-And automaton.

Each glob symbol is one bit of a state vector that spans as many 64-bit words as needed. Each input byte
shifts and masks the state, and a wildcard is a bit with a self-loop (Navarro and Raffinot, "Flexible
Pattern Matching in Strings", 2002). The cost is the URL length times the number of words, with no
backtracking and no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit, regexp_extract

from plumeline.functions.columns import ColumnOrName
from plumeline.llm.buffers import to_byte_buffer
from plumeline.llm.corpus import let, lower_ascii, null_to_empty

ALLOW, BLOCK = "allow", "block"

# Keywords that identify gambling, adult, pill-selling, spam and advertising hosts.
UNWANTED_HOST_WORDS = (
    "casino",
    "casinos",
    "bets",
    "betting",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
)

_STATE_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Rule:
    """A verdict for the URLs that match any of ``globs``.

    A glob must match the entire canonical URL: a dot, the host and the path, as in ``.www.example.org/a``.
    ``*`` matches any sequence of characters, ``?`` matches one, and a backslash escapes the next character.
    Wildcards before a glob's first slash match only within the host.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]


def site_rules(verdicts: dict[str, str]) -> list[Rule]:
    """Build rules matching a host, its subdomains and a path prefix (e.g. ``example.org/docs/``), longest first."""
    rules = []
    for site in sorted(verdicts, key=len, reverse=True):
        host, slash, path = re.sub(r"([*?\\])", r"\\\1", site).partition("/")
        host_only_globs = () if slash else (f"*.{host}",)
        rules.append(
            Rule(site, verdicts[site], (f"*.{host}/{path}*", *host_only_globs))
        )
    return rules


def host_word_rules(words: Sequence[str] = UNWANTED_HOST_WORDS) -> list[Rule]:
    """Build block rules for dot- or hyphen-delimited host words: ``ads`` matches ``ads-x.com``, not ``roads.com``."""
    templates = [
        f"*{before}{{}}{after}*{path}"
        for before in ".-"
        for after in ".-"
        for path in ("", "/*")
    ]
    return [
        Rule(word, BLOCK, tuple(template.format(word) for template in templates))
        for word in words
    ]


def url_host(url: ColumnOrName) -> Column:
    """Extract the host (after the first ``://``, up to a slash, ``?`` or ``#``) and lowercase its ASCII letters."""
    return let(regexp_extract(null_to_empty(url), r"://([^/?#]*)", 1), lower_ascii)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path (after the host, up to a ``?`` or ``#``)."""
    return regexp_extract(null_to_empty(url), r"://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    The first matching rule applies; if none matches, ``rule`` is null and the verdict is ``default``.
    A ``url`` that is null or lacks ``://`` has an empty host and path. URLs are never truncated,
    duplicate rows and null ids pass through, extra columns are ignored and empty input returns no rows.
    """
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    outcomes = [(rule.name, rule.verdict) for rule in rules for _ in rule.globs] + [
        (None, default)
    ]
    outcomes = pa.array(
        outcomes, pa.struct({"rule": pa.string(), "verdict": pa.string()})
    )

    @arrow_udf("struct<rule: string, verdict: string>")
    def match_rules(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_match(urls))

    return (
        pages.select(
            "page_id", url_host("url").alias("host"), url_path("url").alias("path")
        )
        .withColumn("outcome", match_rules(concat(lit("."), "host", "path")))
        .select("page_id", "host", "path", "outcome.*")
    )


class GlobAutomaton:
    """Matches many globs against many texts. Each glob uses a start bit and one bit per literal byte or ``?``."""

    def __init__(self, globs: Sequence[str]):
        states, start_states, accept_states = [], [], []
        for glob in globs:
            start_states.append(len(states))
            states += _compile_glob(glob)
            accept_states.append(len(states) - 1)
        self._words = len(states) // 64 + 1
        self._enter = self._pack([entry_mask for entry_mask, _ in states], 256)
        self._stay = self._pack([loop_mask for _, loop_mask in states], 256)
        self._start = self._pack(np.isin(np.arange(len(states)), start_states), 1)
        self._accept = self._pack(np.isin(np.arange(len(states)), accept_states), 1)
        self._ends = np.array(accept_states, np.int64)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each text, or the number of globs if none matches."""
        data, offsets = to_byte_buffer(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int64)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // self._words)
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            matches[rows] = self._first_accepted(
                self._run(data, offsets[rows], lengths[rows])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Advance all texts one byte at a time. They are sorted longest first, so the active rows form a prefix."""
        states = np.repeat(self._start, len(starts), axis=0)
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            symbols = data[starts[:num_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = (shifted & self._enter[symbols]) | (state & self._stay[symbols])
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accept
        word_index = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(accepted)), word_index]
        lowest_bit = 64 * word_index + np.bitwise_count(~word & (word - 1))
        return np.where(
            word != 0, np.searchsorted(self._ends, lowest_bit), len(self._ends)
        )

    def _pack(self, state_masks: Sequence, num_rows: int) -> np.ndarray:
        bits = np.zeros((num_rows, 64 * self._words), bool)
        bits[:, : len(state_masks)] = np.reshape(state_masks, (-1, num_rows)).T
        return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def _compile_glob(glob: str) -> list[np.ndarray]:
    """Return two byte masks per glob state: the transition from the previous state, and the self-loop."""
    byte_values = np.arange(256)
    empty_mask = byte_values < 0
    is_continuation = byte_values >> 6 == 0b10
    wildcard_mask = byte_values != ord("/")
    states = [np.stack([empty_mask, empty_mask])]
    for symbol in re.findall(r"\\?.", glob, re.DOTALL):
        if symbol == "*":
            states[-1][1] |= wildcard_mask
        elif symbol == "?":
            states.append(np.stack([wildcard_mask & ~is_continuation, is_continuation]))
        else:
            states += [
                np.stack([byte_values == value, empty_mask])
                for value in symbol[-1].encode()
            ]
            wildcard_mask = wildcard_mask | symbol.endswith("/")
    return states
