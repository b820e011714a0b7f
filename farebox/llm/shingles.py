"""Represent texts as sets of 64-bit word shingle hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from farebox.llm.arrays import split_lowercase_words, lengths_to_offsets, concat_ranges

_MIXER = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


@dataclass(frozen=True)
class ShingleSets:
    """The sorted shingle sets of a batch of texts, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build shingles of ``shingle_size`` lowercased words. Shorter texts give one shingle, or none without words."""
        words, text_ids = split_lowercase_words(texts)
        vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        n_words = np.bincount(text_ids, minlength=len(texts))
        starts = lengths_to_offsets(np.maximum(n_words, shingle_size))
        padded_hashes = np.zeros(starts[-1], np.uint64)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        padded_hashes[concat_ranges(starts[:-1], n_words)] = word_hashes[
            words.indices.to_numpy()
        ]

        n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
        shingle_starts = concat_ranges(starts[:-1], n_shingles)
        offsets = lengths_to_offsets(n_shingles)
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for i in range(shingle_size):
            hashes = (hashes + padded_hashes[shingle_starts + i]) * _MIXER
            hashes ^= hashes >> _HALF
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()

        is_first_occurrence = np.ones(len(hashes) + 1, bool)
        is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
        is_first_occurrence[offsets] = True
        return cls(hashes, offsets).where(is_first_occurrence[:-1])

    def where(self, mask: np.ndarray) -> "ShingleSets":
        return ShingleSets(self.hashes[mask], lengths_to_offsets(mask)[self.offsets])

    def lowest(self, fraction: float) -> "ShingleSets":
        """Keep shingles in the lowest ``fraction`` of the hash space, so sampling is consistent across texts."""
        return self.where(
            self.hashes <= np.uint64(min(int(fraction * 2**64), 2**64 - 1))
        )

    def keys(self) -> np.ndarray:
        """Return one hash per shingle set."""
        digests = (
            xxh3_64_intdigest(self.hashes[start:end])
            for start, end in zip(self.offsets, self.offsets[1:])
        )
        return np.fromiter(digests, np.uint64, len(self.offsets) - 1).view(np.int64)

    def lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.hashes.view(np.int64))
