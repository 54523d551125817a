"""Run SentencePiece and Hugging Face tokenizers inside Spark tasks."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from shelfworth.llm.byte_bpe import WordEncoder, get_mergeable_ranks
from shelfworth.llm.texts import offsets, iter_row_slices


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the job so that all tasks use the same version."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, filename: str, tokenizer_dir: str | None = None) -> Vocabulary:
        """Read a SentencePiece ``.model`` or Hugging Face ``.json`` file, from TOKENIZER_DIR by default."""
        path = (
            Path(filename)
            if os.path.isabs(filename)
            else Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
        )
        if path.suffix not in (".model", ".json"):
            raise ValueError(
                f"{path.name} is neither a .model nor a .json tokenizer file"
            )
        return cls(path.read_bytes(), path.suffix == ".model")

    @property
    def version(self) -> str:
        """A digest of everything that determines the token ids: file contents, library name and library version."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.content
        ).hexdigest()


class Encoder:
    """Encodes texts as token ids, without added special tokens, truncation or padding.

    It is created on the driver and serialized to the tasks, each of which loads the tokenizer lazily.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._ranks = (
            None if vocabulary.is_sentencepiece else get_mergeable_ranks(self._load())
        )
        self._model = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat array of token ids and each text's offsets into it."""
        if self._model is None:
            self._model = (
                WordEncoder(self._load(), self._ranks) if self._ranks else self._load()
            )
        if self._ranks:
            return self._model.encode(texts)
        encoded = [
            np.array(ids, np.uint32)
            for row_slice in iter_row_slices(texts)
            for ids in self._encode(texts[row_slice].to_pylist())
        ]
        return np.concatenate([np.empty(0, np.uint32), *encoded]), offsets(
            [len(ids) for ids in encoded]
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        if self._vocabulary.is_sentencepiece:
            return self._model.encode(texts, num_threads=1)
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _load(self) -> sentencepiece.SentencePieceProcessor | tokenizers.Tokenizer:
        if self._vocabulary.is_sentencepiece:
            return sentencepiece.SentencePieceProcessor(
                model_proto=self._vocabulary.content
            )
        # Avoid CPU oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._vocabulary.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
