"""Batch tokenization that encodes each distinct word only once.

Byte-level BPE never merges across pre-tokenizer boundaries. Texts are split at boundaries that can be
detected from the raw bytes, the distinct segments are tokenized, and the ids are gathered in the original
order. The output is identical to the tokenizer's and several times faster to compute. Other tokenizer
types fall back to encoding whole texts.
"""

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from plumeline.llm.buffers import from_byte_buffer, to_byte_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ID_LISTS = pa.large_list(pa.uint32())
_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 64

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Latin or Cyrillic letters with an optional leading space, which the pre-tokenizer never splits.
_PLAIN_WORD = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{481}]+$"

# The NUL byte and its token in a byte-level vocabulary.
_SEPARATOR, _SEPARATOR_TOKEN = "\0", "Ā"


def load_tokenizer_definition(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        return file.read()


class BatchEncoder:
    """Encodes texts without adding special tokens, keeping a size-limited segment cache across batches."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_tokenizer = Tokenizer(self._tokenizer.model)
        self._word_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _ID_LISTS)

        config = json.loads(definition)
        self._can_cut = _is_plain_byte_level(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._letters = set(string.ascii_letters.encode())
        self._after_letters = set(range(0x80)).difference(self._letters, *added_tokens)
        self._after_space = set(range(0x21, 0x100)).difference(
            _MULTIBYTE_SPACE_LEAD_BYTES, (token[0] for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the ``len(texts) + 1`` offsets that delimit them."""
        if not self._can_cut:
            ids = self._encode_each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = to_byte_buffer(texts)
        boundaries = self._borders(data, offsets)
        segments = from_byte_buffer(data, boundaries).dictionary_encode()
        ids = self._ids_of(segments.dictionary.cast(pa.large_string())).take(
            segments.indices
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _borders(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the split offsets: at text boundaries, after a run of letters and before a word's leading space."""

        def byte_mask(byte_values: set[int]) -> np.ndarray:
            return np.frombuffer(
                data.tobytes().translate(
                    bytes(byte in byte_values for byte in range(256))
                ),
                bool,
            )

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            byte_mask(self._letters)[:-1] & byte_mask(self._after_letters)[1:]
        )
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & byte_mask(self._after_space)[1:]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        cache_indices = (
            pc.index_in(segments, self._known).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(segments.take(misses), _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = segments.take(misses[is_word])
        non_words = segments.take(misses[~is_word])
        cache_indices[np.append(misses[is_word], misses[~is_word])] = len(
            self._known
        ) + np.arange(len(misses))
        cache_keys = pa.concat_arrays([self._known, words, non_words])
        cache_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(words), self._encode_each(non_words)]
        )
        if cache_keys.nbytes + cache_ids.nbytes <= _REMEMBERED_BYTES:
            self._known, self._known_ids = cache_keys, cache_ids
        return cache_ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [_encode_text(self._tokenizer, text) for text in texts.to_pylist()],
            _ID_LISTS,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words in batches, terminating each with a byte that never merges. They need no splitting."""
        words = words.to_numpy(zero_copy_only=False)
        batches = (
            _SEPARATOR.join(words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [
                np.empty(0, np.uint32),
                *(
                    _encode_text(self._word_tokenizer, batch + _SEPARATOR)
                    for batch in batches
                ),
            ]
        )
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR_TOKEN))
        return pa.LargeListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, np.uint32)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_are_plain = not any(
        token["content"].isalpha()
        or " " in token["content"]
        or any(map(token.get, ["lstrip", "rstrip", "single_word"]))
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and config["normalizer"] is None
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                [
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ],
            )
        )
        and [token for token in model["vocab"] if _SEPARATOR_TOKEN in token]
        == [_SEPARATOR_TOKEN]
        and added_tokens_are_plain
    )
