"""Batch-encode texts with a ``tokenizers`` file, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from salesmart.llm.arrays import to_binary_array, flatten_bytes

_MAX_CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_BYTES = 64
_PUNCTUATION = ".,"

# A word of Latin letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, filename)


def _chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte-level pre-tokenizer boundaries where the text can be split without changing its tokens."""
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    two_byte_lead = data == 0xC2
    three_byte_lead = (data >= 0xE1) & (data <= 0xE3)
    ends_non_space = data > 0x20
    starts_non_space = ends_non_space & ~two_byte_lead & ~three_byte_lead
    ends_non_space[1:] &= ~two_byte_lead[:-1]
    ends_non_space[2:] &= ~three_byte_lead[:-2]
    is_newline = data == 0x0A
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = np.logical_or.reduce([data == ord(char) for char in _PUNCTUATION])

    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (ends_non_space[:-1] & (is_newline | (data == 0x20))[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    starts[2:-1] |= ends_non_space[:-2] & is_newline[1:-1] & starts_non_space[2:]
    return starts


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without padding or truncation.

    Plain byte-level tokenizers encode each word independently, so texts are split into roughly word-sized chunks whose
    token ids are cached. All other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenize_word = tokenizer.model.tokenize
        self._cache: dict[bytes, bytes] = {}
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                t.lstrip or t.rstrip or re.search(rf"[\s{_PUNCTUATION}]", t.content)
                for t in added_tokens
            )
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if self._by_words and _PLAIN_WORD.fullmatch(text):
            ids = [
                token.id
                for token in self._tokenize_word(
                    chunk.decode("latin-1").translate(_BYTE_TO_UNICODE)
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        encoded = array("I", ids).tobytes()
        if (
            len(self._cache) < _MAX_CACHED_CHUNKS
            and len(chunk) <= _MAX_CACHED_CHUNK_BYTES
        ):
            self._cache[chunk] = encoded
        return encoded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        starts = (
            _chunk_starts(data) if self._by_words else np.zeros(len(data) + 1, bool)
        )
        starts[offsets] = True
        chunk_offsets = np.flatnonzero(starts)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        get_cached = self._cache.get
        encoded = [
            get_cached(chunk) or self._encode_chunk(chunk)
            for chunk in chunks.dictionary.to_numpy(False)
        ]
        ids, id_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(chunk_offsets, offsets)] // 4,
        )
