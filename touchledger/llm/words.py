"""Vectorised word splitting and hashing for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters. ASCII letters are lowercased.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from touchledger.llm.ragged import Ragged, concat_ranges

# Maps word bytes to lowercase and all other bytes to 0.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_SCRAMBLE = 0xBF58476D1CE4E5B9
_SCRAMBLE_AGAIN = 0x94D049BB133111EB


@dataclass(frozen=True)
class Words:
    """The start offsets and lengths of each text's words in a case-folded byte buffer."""

    folded: bytes
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split each text into words. `texts` must not contain nulls."""
        raw = Ragged.from_bytes(texts)
        delimited = np.insert(raw.values, raw.offsets[:-1], 0)
        folded = delimited.tobytes().translate(_NORMALIZATION_TABLE) + bytes(8)
        in_word = np.frombuffer(folded, np.uint8) != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        offsets = np.searchsorted(starts, raw.offsets + np.arange(len(raw) + 1))
        return cls(folded, Ragged(starts, offsets), ends - starts)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, grouped by text."""
        hashes = mix64(self._load(self.starts.values, self.lengths))
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, extra_chunks)
        chunks = self._load(
            self.starts.values[word_idx] + chunk_offsets,
            self.lengths[word_idx] - chunk_offsets,
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
        )
        return self.starts.with_values(hashes.view(np.int64))

    def stem_hashes(self, stem_bytes: int) -> Ragged:
        """Hash each word's `stem_bytes` prefix (1 to 8) apart from word hashes; skip shorter words."""
        starts = self.starts.where(self.lengths >= stem_bytes)
        return starts.with_values(
            mix64(~self._load(starts.values, stem_bytes)).view(np.int64)
        )

    def _load(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        return uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]


def count_shingles(word_counts: np.ndarray, width: int) -> np.ndarray:
    """Count each text's `width`-word shingles. A non-empty text with fewer words has one."""
    return np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))


def hash_shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Return a 64-bit hash of each `width`-word shingle, grouped by text."""
    starts = word_hashes.offsets[:-1] + width * np.arange(len(word_hashes))
    padded = np.zeros(
        len(word_hashes.values) + width * (len(word_hashes) + 1), np.uint64
    )
    padded[concat_ranges(starts, word_hashes.sizes)] = word_hashes.values.view(
        np.uint64
    )
    rolling_hash = padded[:-width].copy()
    for offset in range(1, width):
        rolling_hash *= np.uint64(_GOLDEN)
        rolling_hash += padded[offset : offset - width]
    counts = count_shingles(word_hashes.sizes, width)
    return Ragged.of_sizes(
        mix64(rolling_hash[concat_ranges(starts, counts)]).view(np.int64), counts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_SCRAMBLE)
    values = (values ^ (values >> 27)) * np.uint64(_SCRAMBLE_AGAIN)
    return values ^ (values >> 31)
