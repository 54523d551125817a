"""A fast path for standard byte-level BPE that produces the same token ids as the original tokenizer.

No token spans a word and the space after it, so each distinct word in a batch is encoded only once. Latin-script
words are encoded by tiktoken with the same vocabulary; all others fall back to the original tokenizer.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfworth.llm.texts import byte_class, offsets

# The byte-level pre-tokenization regex, and the bytes that map to themselves in the byte-to-Unicode table.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# These characters are classified identically by all Unicode versions and by both libraries.
_SHORT_LATIN_PATTERN = re.compile(r"[\t\n\r -~\xa1-ɏ]{0,1000}")
_WORDS_PER_RUN = 16

_BREAK = byte_class(rb"[ \n]")
_VISIBLE = byte_class(rb"[^\x00- ]")
# These classes cover the last two UTF-8 bytes of every non-ASCII whitespace character.
_WIDE_SPACE_MIDDLE = byte_class(rb"[\x80\x81\x9a\xc2]")
_WIDE_SPACE_END = byte_class(rb"[\x80-\x8a\x9f\xa0\xa8\xa9\xaf]")


def get_mergeable_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return None if the fast path could differ from ``tokenizer``.

    Merging by lowest id is equivalent to the merge list if ids follow merge order and every token encodes to itself.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    bpe = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    is_supported = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(bpe, models.BPE)
        and not (
            bpe.dropout
            or bpe.continuing_subword_prefix
            or bpe.end_of_word_suffix
            or bpe.ignore_merges
        )
        and all(re.fullmatch("[!-~]+", token.content) for token in added)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
    )
    if not is_supported:
        return None
    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    byte_decoder = dict(enumerate(non_printable, 256))
    merged = [
        "".join(pair) for pair in json.loads(tokenizer.to_str())["model"]["merges"]
    ]
    tokens = [*map(chr, [*_PRINTABLE, *byte_decoder]), *merged]
    ids = [tokenizer.token_to_id(token) for token in tokens]
    if (
        None in ids
        or ids[256:] != sorted(set(ids[256:]))
        or any(len(bpe.tokenize(token)) > 1 for token in merged)
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in zip(tokens, ids)
    }


class WordEncoder:
    """Fast-path encoder for ``tokenizer``, using the ``ranks`` returned by ``get_mergeable_ranks``."""

    def __init__(self, tokenizer: Tokenizer, ranks: dict[bytes, int]) -> None:
        self._model = tokenizer
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        added = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._added = list(added)
        self._token_bytes = np.zeros(
            max(chain(ranks.values(), added.values())) + 1, np.int32
        )
        for vocab in (ranks, added):
            self._token_bytes[list(vocab.values())] = [len(token) for token in vocab]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and each text's offsets into them."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        raw = b"".join(encoded)
        text_offsets = offsets([len(text) for text in encoded])
        is_boundary = _word_end_mask(raw)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_string_array(raw, word_offsets).dictionary_encode()
        token_ids = self._encode_words(words.dictionary).take(words.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in runs that end wherever a token could span two words, then split the ids by byte length."""
        _, word_offsets, raw = words.buffers()
        word_offsets = np.frombuffer(word_offsets, np.int32, len(words) + 1)
        raw = raw.to_pybytes()
        is_run_boundary = ~_word_end_mask(raw)[word_offsets]
        is_run_boundary[::_WORDS_PER_RUN] = True
        runs = _to_string_array(raw, word_offsets[is_run_boundary]).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._encode_run, runs)), np.uint32)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(offsets(self._token_bytes[ids]), word_offsets), ids
        )

    def _encode_run(self, run: str) -> list[int]:
        if _SHORT_LATIN_PATTERN.fullmatch(run) and not any(
            token in run for token in self._added
        ):
            return self._merger.encode_ordinary(run)
        return self._model.encode_batch_fast([run], add_special_tokens=False)[0].ids


def _word_end_mask(raw: bytes) -> np.ndarray:
    """Return a mask of length ``len(raw) + 1`` marking each space or line feed that follows a visible character."""
    data = np.frombuffer(raw, np.uint8)

    def in_class(lookup_table: bytes, positions: np.ndarray) -> np.ndarray:
        return np.frombuffer(lookup_table, bool)[data[np.maximum(positions, 0)]]

    mask = np.append(np.frombuffer(raw.translate(_BREAK), bool), False)
    breaks = np.flatnonzero(mask)
    after_unicode_space = in_class(_WIDE_SPACE_END, breaks - 1) & in_class(
        _WIDE_SPACE_MIDDLE, breaks - 2
    )
    mask[breaks] = in_class(_VISIBLE, breaks - 1) & ~after_unicode_space
    return mask


def _to_string_array(raw: bytes, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw)
    )
