"""Byte-level BPE encoding and decoding. Encoding uses a depth-first traversal of a word trie.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix. Storing the
last token of each trie node's prefix is therefore enough to encode every word, and shared prefixes
are processed once. That token is the only suffix token of the prefix with no merge across its
boundary with the previous token (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).

Each task builds tries of the words its worker has not seen yet, so no shuffle is needed. The output
matches the ``tokenizers`` library, of which only the pre-tokenizer is used.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers.pre_tokenizers import ByteLevel

from gridmart.llm.batches import concat_by_offsets, map_slices, unpack
from gridmart.llm.corpus import select_id_and_text
from gridmart.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    ChunkCache,
    TokenizerFile,
    is_chunk_safe,
)

MAX_CACHE_ENTRIES = 1 << 17

# Byte-level vocabularies map these bytes to the same code point, and the rest to U+0100 and above.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))
_WORD_END = ""


def encode_documents(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id`` and the packed token ``ids``.

    No special tokens are added, but any that appear in the text are encoded to their ids. Null text
    is treated as empty and produces no ids. Null and duplicate ``doc_id`` values pass through,
    other columns are ignored, and empty input produces empty output.
    """

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = _get_codec(tokenizer).encode(batch["text"])
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return map_slices(
        select_id_and_text(docs), "text", encode_batch, "doc_id bigint, ids binary"
    )


def decode_documents(encoded: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode each row's packed ``ids``, returning ``doc_id`` and ``text`` with special tokens kept.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 bytes become
    replacement characters.
    """

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = _get_codec(tokenizer).decode(batch["ids"])
        return pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    df = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return map_slices(df, "ids", decode_batch, "doc_id bigint, text string")


def encode_and_decode(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return the ``encode_documents`` output plus the round-tripped ``text``, in a single pass."""

    def round_trip_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = _get_codec(tokenizer)
        ids = codec.encode(batch["text"])
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "text": codec.decode(ids)}
        )

    schema = "doc_id bigint, ids binary, text string"
    return map_slices(select_id_and_text(docs), "text", round_trip_batch, schema)


class MergeTable:
    """Ranked BPE merge rules, used to find the last token of each prefix of a text."""

    def __init__(self, pairs: Iterable[tuple[str, str]]):
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._origins = {char: (-1, "", "") for char in ByteLevel.alphabet()}
        for (left, right), rank in self._ranks.items():
            if (
                left in self._origins
                and right in self._origins
                and self._apart(left, right, rank)
            ):
                self._origins[left + right] = (rank, left, right)
        self._starts = {
            token[: n + 1] for token in self._origins for n in range(len(token))
        }
        self._stay_apart = lru_cache(MAX_CACHE_ENTRIES)(self._apart)
        self._endings = lru_cache(MAX_CACHE_ENTRIES)(self._find_endings)

    def extend(self, last_tokens: list[str], suffix: str, chars: str) -> str:
        """Extend the prefix by ``chars``, appending to ``last_tokens``, and return the new suffix.

        ``last_tokens[n]`` is the last token of the prefix of length n. ``suffix`` is the longest
        suffix of the current prefix that is also the start of a token.
        """
        for char in chars:
            suffix, candidates = self._endings(suffix + char)
            for token in candidates:
                prev_token = last_tokens[-len(token)]
                if not prev_token or self._stay_apart(prev_token, token):
                    last_tokens.append(token)
                    break
            else:
                raise ValueError("A merge uses a token that only a later merge makes")
        return suffix

    def _find_endings(self, text: str) -> tuple[str, tuple[str, ...]]:
        suffixes = [
            text[start:] for start in range(len(text)) if text[start:] in self._starts
        ]
        return suffixes[0], tuple(
            suffix for suffix in suffixes if suffix in self._origins
        )

    def _apart(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoes each token's merges in reverse order to check every pair that was adjacent at the
        boundary. When two merges have the same rank, the leftmost is applied first.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def build_trie(words: Iterable[str]) -> dict:
    """Build a radix trie whose nodes map an edge's first character to ``(edge label, child)``."""
    root: dict = {}
    for word in words:
        node, remaining = root, word
        while remaining:
            edge, child = node.get(remaining[0]) or node.setdefault(
                remaining[0], (remaining, {})
            )
            if not remaining.startswith(edge):
                prefix = commonprefix((edge, remaining))
                suffix = edge[len(prefix) :]
                edge, child = node[remaining[0]] = prefix, {suffix[0]: (suffix, child)}
            node, remaining = child, remaining[len(edge) :]
        node[_WORD_END] = (word, None)
    return root


def encode_trie(root: dict, merges: MergeTable) -> Iterator[tuple[str, list[str]]]:
    """Yield each word in the trie with its tokens, visiting each character of the trie once."""
    last_tokens = [""]
    stack = [(0, "", *branch) for branch in root.values()]
    while stack:
        depth, suffix, label, node = stack.pop()
        if node is None:
            tokens = []
            while depth:
                tokens.append(last_tokens[depth])
                depth -= len(last_tokens[depth])
            yield label, tokens[::-1]
        else:
            del last_tokens[depth + 1 :]
            suffix = merges.extend(last_tokens, suffix, label)
            stack += [(depth + len(label), suffix, *branch) for branch in node.values()]


class Codec:
    """Converts between Arrow string arrays and packed token ids."""

    def __init__(self, tokenizer: TokenizerFile):
        spec = json.loads(tokenizer.content)
        _validate_byte_level_bpe(spec)
        vocabulary = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._merges = MergeTable(map(tuple, pairs))
        self._packed = {
            token: n.to_bytes(4, "little") for token, n in (vocabulary | added).items()
        }
        alternatives = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        self._added = re.compile(f"({alternatives or '(?!)'})")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cache = ChunkCache(self._encode_chunks)
        id_to_bytes = {n: token.encode() for token, n in added.items()}
        for token, n in vocabulary.items():
            if n not in id_to_bytes:
                id_to_bytes[n] = token.translate(_TO_BYTE).encode("latin-1")
        self._unknown = max(id_to_bytes) + 1
        self._bytes = pa.array(
            [id_to_bytes.get(n, b"") for n in range(self._unknown + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return self._cache.encode(texts)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        ids, offsets = unpack(packed_ids, TOKEN_ID_DTYPE)
        texts = concat_by_offsets(
            self._bytes.take(ids.clip(max=self._unknown)), offsets
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        chunk_words = [self._split(chunk) for chunk in chunks]
        trie = build_trie(
            {word for word in chain.from_iterable(chunk_words) if isinstance(word, str)}
        )
        packed = {
            word: b"".join(map(self._packed.get, tokens))
            for word, tokens in encode_trie(trie, self._merges)
        }
        return pa.array(
            [b"".join(map(packed.get, words, words)) for words in chunk_words],
            pa.binary(),
        )

    def _split(self, chunk: str) -> list[str | bytes]:
        """Pre-tokenize a chunk into byte-level words, with added tokens as packed ids."""
        words: list[str | bytes] = []
        for index, part in enumerate(self._added.split(chunk)):
            if index % 2:
                words.append(self._packed[part])
            else:
                words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
        return words


@lru_cache(maxsize=1)
def _get_codec(tokenizer: TokenizerFile) -> Codec:
    return Codec(tokenizer)


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        or not all(is_chunk_safe(token["content"]) for token in spec["added_tokens"])
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
