"""Byte-level BPE token ids for batches of texts, tokenising each distinct word only once."""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from hoopmart.llm.arrays import (
    TextBuffer,
    binary_array,
    lengths_to_offsets,
    slice_texts_by_size,
)

# The pre-tokenisation pattern that a byte-level BPE tokenizer applies before merging bytes.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A space or newline followed by a word in Latin, Greek or Cyrillic script. All regex engines
# classify these characters the same way.
_PLAIN_WORD = r"^[ \n][!-~\x{a1}-\x{4ff}][\n -~\x{a1}-\x{4ff}]*$"
_PLAIN_WORD_BYTES = 100

# UTF-8 lead bytes that never start a whitespace character. Non-ASCII whitespace starts with one
# of the four bytes excluded here.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [b > 32 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)]
)


def read_tokenizer(path: str) -> tuple[str, dict[bytes, int]]:
    """Read a ``tokenizers`` file and return its JSON text and a mapping of token bytes to ids.

    The tokenizer must be a plain byte-level BPE whose ids follow the order of its merges.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # The vocabulary stores visible Latin-1 bytes as is and maps the others to U+0100 onwards.
    remapped_bytes = [
        b for b in range(256) if b == ord(" ") or not chr(b).isprintable()
    ]
    to_latin_1 = dict(enumerate(remapped_bytes, start=256))
    added_ids = {token["id"] for token in config["added_tokens"]}
    return tokenizer_json, {
        token.translate(to_latin_1).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id not in added_ids
    }


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if pre_tokenizer.get("type") != "ByteLevel" or model["type"] != "BPE":
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(merge_ids) and not (
        pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
        or any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


class WordwiseTokenizer:
    """Produces the same ids as ``tokenizers`` with no special tokens added, about 10x faster.

    Byte-level BPE never merges across the space or newline before a word, so texts can be split
    there and the words deduplicated, leaving far fewer to encode. Plain words are encoded by
    ``tiktoken`` with the same vocabulary, and everything else falls back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str, ids: dict[bytes, int]):
        self._general = Tokenizer.from_str(tokenizer_json)
        self._plain = tiktoken.Encoding(
            "plain", pat_str=_SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={}
        )
        added_tokens = self._general.get_added_tokens_decoder()
        self._added = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        ids = ids | {
            content.encode(): token_id for content, token_id in self._added.items()
        }
        self._token_bytes = np.zeros(max(ids.values()) + 1, np.int32)
        self._token_bytes[list(ids.values())] = list(map(len, ids))
        self.id_type = np.dtype("<u2" if len(self._token_bytes) <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield concatenated token ids and per-text offsets for consecutive slices of ``texts``."""
        word_chunks = [
            _split_into_words(TextBuffer(texts[chunk]))
            for chunk in slice_texts_by_size(texts)
        ]
        dict_encoded = pa.concat_arrays(
            [words for words, _ in word_chunks]
        ).dictionary_encode()
        ids_by_word = self._encode_words(dict_encoded.dictionary.cast(pa.string()))
        offset = 0
        for words, first_word_idx in word_chunks:
            ids = TextBuffer(
                ids_by_word.take(dict_encoded.indices[offset : offset + len(words)])
            )
            yield ids.data.view(self.id_type), ids.offsets[
                first_word_idx
            ] // self.id_type.itemsize
            offset += len(words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, packed as bytes."""
        encoded = [pa.array([], pa.binary())]
        for chunk in slice_texts_by_size(words):
            is_plain = self._is_plain(words[chunk])
            plain_words = words[chunk].filter(is_plain)
            fallback_words = words[chunk].filter(~is_plain)
            ids = self._plain.encode_to_numpy(
                TextBuffer(plain_words).data.tobytes().decode()
            )
            fallback_encoding = self._general.encode(
                fallback_words.to_pylist(),
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.append(ids, np.array(fallback_encoding.ids, ids.dtype)).astype(
                self.id_type
            )
            word_offsets = TextBuffer(
                pa.concat_arrays([plain_words, fallback_words])
            ).offsets
            token_offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), word_offsets
            )
            inverse_order = np.argsort(
                np.argsort(~is_plain, kind="stable"), kind="stable"
            )
            encoded.append(
                binary_array(ids, token_offsets * self.id_type.itemsize).take(
                    inverse_order
                )
            )
        return pa.concat_arrays(encoded)

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        masks = [
            pc.match_substring_regex(words, _PLAIN_WORD),
            pc.less_equal(pc.binary_length(words), _PLAIN_WORD_BYTES),
            *[pc.invert(pc.match_substring(words, content)) for content in self._added],
        ]
        return np.all([mask.to_numpy(zero_copy_only=False) for mask in masks], axis=0)


def _split_into_words(texts: TextBuffer) -> tuple[pa.Array, np.ndarray]:
    """Return all words, each with its leading separator, and each text's first word index."""
    separator_idx = np.flatnonzero(
        (texts.data[:-1] == ord(" ")) | (texts.data[:-1] == ord("\n"))
    )
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[
        separator_idx[_IS_NON_SPACE_LEAD_BYTE[texts.data[separator_idx + 1]]]
    ] = True
    # A separator at the end of a text never starts a word, regardless of how the next text begins.
    is_boundary[texts.offsets[texts.offsets > 0] - 1] = False
    is_boundary[texts.offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return binary_array(texts.data, word_offsets), np.searchsorted(
        word_offsets, texts.offsets
    )
