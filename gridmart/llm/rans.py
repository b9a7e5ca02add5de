"""Static range asymmetric numeral system (rANS) codec for blocks of token ids.

Ids are assigned round-robin to interleaved coders (lanes), which share one stream of 32-bit words
and are vectorized with numpy (Giesen, "Interleaved entropy coders", 2014). Decoding a block requires
only the frequency table, and each checkpoint allows one segment to be decoded independently.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

from gridmart.llm.tokenizing import TOKEN_ID_DTYPE

SCALE_BITS = 20
MAX_LANES = 1024
STEPS_PER_SEGMENT = 512

_WORD, _STATE = np.dtype("<u4"), np.dtype("<i8")
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum validation."""


class Checkpoint(NamedTuple):
    """A segment's word offset, initial decoder states, token count and checksum."""

    first_word: int
    states: bytes
    n_tokens: int
    crc32: int


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to sum to ``2 ** SCALE_BITS``, giving each observed id at least 1."""
    is_observed = counts > 0
    free_slots = (1 << SCALE_BITS) - int(is_observed.sum())
    if free_slots < 0:
        raise ValueError(f"At most {1 << SCALE_BITS} different ids can be encoded")
    frequencies = (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    ) + is_observed
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


class FrequencyTable:
    """Encodes and decodes blocks using the frequencies from ``scaled_frequencies``."""

    def __init__(self, frequencies: np.ndarray):
        self._widths = frequencies
        self._starts = np.cumsum(frequencies) - frequencies
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=TOKEN_ID_DTYPE), frequencies
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Encode a block into a word stream and checkpoints, in reverse because rANS is LIFO."""
        n_lanes = min(len(ids) // STEPS_PER_SEGMENT + 1, MAX_LANES)
        segment_size = n_lanes * STEPS_PER_SEGMENT
        states = np.full(n_lanes, _STATE_LOWER_BOUND, _STATE)
        segments = []
        for start in reversed(range(0, len(ids), segment_size)):
            segment = ids[start : start + segment_size].astype(TOKEN_ID_DTYPE)
            words = self._encode_segment(segment, states)
            segments.append(
                (words, states.tobytes(), len(segment), zlib.crc32(segment))
            )
        stream, checkpoints = bytearray(), []
        for words, *metadata in reversed(segments):
            checkpoints.append(Checkpoint(len(stream) // _WORD.itemsize, *metadata))
            stream += words
        return bytes(stream), checkpoints

    def decode(self, stream: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode one segment's token ids and verify their checksum."""
        words = np.frombuffer(stream, _WORD)
        cursor = checkpoint.first_word
        states = np.frombuffer(checkpoint.states, _STATE)
        ids = np.empty(checkpoint.n_tokens, TOKEN_ID_DTYPE)
        for start in range(0, len(ids), len(states)):
            states = states[: len(ids) - start]
            slots = states & ((1 << SCALE_BITS) - 1)
            step_ids = ids[start : start + len(states)] = self._id_of_slot.take(slots)
            states = self._widths.take(step_ids) * (states >> SCALE_BITS)
            states += slots - self._starts.take(step_ids)
            (underflow,) = (states < _STATE_LOWER_BOUND).nonzero()
            if cursor + len(underflow) > len(words):
                raise CorruptBlockError("The block ends before its last id")
            states[underflow] = (states[underflow] << 32) | words[
                cursor : cursor + len(underflow)
            ]
            cursor += len(underflow)
        if zlib.crc32(ids) != checkpoint.crc32:
            raise CorruptBlockError("The decoded ids do not match their checksum")
        return ids

    def _encode_segment(self, ids: np.ndarray, states: np.ndarray) -> bytes:
        widths = self._widths.take(ids)
        starts = self._starts.take(ids)
        if not widths.all():
            raise ValueError("An id is missing from the frequency table")
        words = []
        for offset in reversed(range(0, len(ids), len(states))):
            lane_widths = widths[offset : offset + len(states)]
            lanes = states[: len(lane_widths)]
            (overflow,) = (lanes >> (63 - SCALE_BITS) >= lane_widths).nonzero()
            words.append(lanes[overflow])
            lanes[overflow] >>= 32
            quotient, remainder = np.divmod(lanes, lane_widths)
            lanes[:] = (
                (quotient << SCALE_BITS)
                + remainder
                + starts[offset : offset + len(states)]
            )
        return np.concatenate(words[::-1]).astype(_WORD).tobytes()
