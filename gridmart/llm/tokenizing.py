"""Tokenize full texts, with a per-worker cache to avoid re-encoding repeated words.

Token ids are stored as *packed ids*: a binary value of little-endian unsigned 32-bit integers, which
is much cheaper for Spark to transfer and checksum than an array.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridmart.llm.batches import (
    bounded_slices,
    concat_by_offsets,
    lengths_to_offsets,
    pack,
    unpack,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 48 << 20
BYTES_PER_CALL = 64 << 10

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_IS_SEPARATOR = np.isin(np.arange(256), list(b" \n"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-.'))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PROBE_TEXT = (
    "It's 12 345  of the.\n\nNew York,\nx \n y  é ;\t- (z) e.g. well-known C++ no! \n"
)


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizers`` JSON file, serialized with the tasks that use it."""

    content: str = field(repr=False)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read the file from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"))


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words with their leading space; return the chunks and per-text offsets.

    Splits occur before a space or line feed that starts a run of whitespace, and before a
    punctuation mark that follows a letter. With common pre-tokenizers, no token spans a split.
    """
    data, offsets = unpack(texts, np.uint8)
    positions = np.flatnonzero(data[1:-1] < ord("/")) + 1
    prev, curr = data[positions - 1], data[positions]
    after_word = np.where(prev < 0x80, prev > 0x20, ~_MAY_BE_SPACE[data[positions - 2]])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = (_IS_SEPARATOR[curr] & after_word) | (
        _IS_PUNCTUATION[curr] & _IS_LETTER[prev]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(data, boundaries), np.searchsorted(boundaries, offsets)


def is_chunk_safe(token: str) -> bool:
    """Return whether ``split_chunks`` keeps the token intact at any position in a text."""
    return (
        token.split() == [token] and len(split_chunks(pa.array([token + "x"]))[0]) == 1
    )


class ChunkCache:
    """Encodes texts chunk by chunk, caching up to ``CACHE_BYTES`` of chunks and ids."""

    def __init__(self, encode_new: Callable[[list[str]], pa.Array]):
        self._encode_new = encode_new
        # One array per call with cache misses, so the cache grows without copying.
        self._chunks: list[pa.Array] = []
        self._ids: list[pa.Array] = []

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed ids of each text."""
        chunks, offsets = split_chunks(texts)
        encoded = chunks.dictionary_encode()
        return concat_by_offsets(
            self._ids_of(encoded.dictionary).take(encoded.indices), offsets
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        # Build the hash table on the batch, which is the smaller side, and probe it with the cache.
        hits = pc.index_in(pa.chunked_array(self._chunks, pa.binary()), distinct_chunks)
        hit_indices = hits.drop_null().to_numpy()
        id_arrays = (
            pa.chunked_array(self._ids, pa.binary()).filter(hits.is_valid()).chunks
        )
        miss_indices = np.delete(np.arange(len(distinct_chunks)), hit_indices)
        miss_indices = miss_indices[
            pc.sort_indices(distinct_chunks.take(miss_indices)).to_numpy()
        ]
        if len(miss_indices):
            id_arrays.append(self._learn(distinct_chunks.take(miss_indices)))
        ids = pa.chunked_array(id_arrays, pa.binary()).combine_chunks()
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _learn(self, chunks: pa.Array) -> pa.Array:
        words = chunks.cast(pa.string()).to_numpy(zero_copy_only=False)
        batches = (
            words[rows].tolist() for rows in bounded_slices(chunks, BYTES_PER_CALL)
        )
        ids = pa.concat_arrays(list(map(self._encode_new, batches)))
        self._chunks.append(chunks)
        self._ids.append(ids)
        while sum(array.nbytes for array in self._chunks + self._ids) > CACHE_BYTES:
            # Evict the newest arrays first, since frequent words tend to be cached early.
            n_retained = len(self._ids) * 3 // 4
            del self._chunks[n_retained:], self._ids[n_retained:]
        return ids


def encode_with_eos(texts: pa.Array, tokenizer: TokenizerFile, end_id: int) -> pa.Array:
    """Encode each text as packed ids and append ``end_id``. No other special tokens are added."""
    eos_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    return pc.binary_join_element_wise(_get_encoder(tokenizer)(texts), eos_bytes, b"")


def token_id_upper_bound(tokenizer: TokenizerFile) -> int:
    """Return the highest token id plus one."""
    return max(Tokenizer.from_str(tokenizer.content).get_vocab().values()) + 1


@lru_cache(maxsize=1)
def _get_encoder(tokenizer: TokenizerFile) -> Callable[[pa.Array], pa.Array]:
    """Return a caching chunk encoder, or a whole-text encoder if tokens span chunk boundaries."""
    library = Tokenizer.from_str(tokenizer.content)
    library.no_truncation()
    library.no_padding()

    def encode_whole(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_encode_separately(library, [text]) for text in texts.to_pylist()]
        )

    encode_chunks = ChunkCache(partial(_encode_separately, library)).encode
    probe = pa.array([_PROBE_TEXT])
    added_tokens_need_context = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or not is_chunk_safe(token.content)
        for token in library.get_added_tokens_decoder().values()
    )
    if added_tokens_need_context or encode_chunks(probe) != encode_whole(probe):
        return encode_whole
    return encode_chunks


def _encode_separately(library: Tokenizer, texts: list[str]) -> pa.Array:
    encoding = library.encode(texts, is_pretokenized=True, add_special_tokens=False)
    lengths = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(texts))
    return pack(np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_offsets(lengths))
