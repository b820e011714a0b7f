"""Find approximate matches of many passages in a text, using a q-gram filter to skip most alignments.

By the q-gram lemma, a passage of ``n`` characters shares at least ``n + 1 - q * (k + 1)`` of its q-grams with any
text within ``k`` edits of it, and these lie on ``k + 1`` adjacent diagonals. Shared q-grams are counted in
half-overlapping diagonal bands, and only bands with enough hits are verified by banded alignment (Rasmussen et al.,
"Efficient q-Gram Filters for Finding All ε-Matches over a Given Length", 2006). There are no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from farebox.llm.arrays import (
    code_points,
    lengths_to_offsets,
    concat_ranges,
    chunk_spans,
)

_SPACE, _GAP = ord(" "), 0
_CASED_PLANES_END = 0x20000
_HASH_FACTOR = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 1 << 20
_ALIGNMENTS_AT_ONCE = 1 << 13


@dataclass(frozen=True)
class MatchConfig:
    """Sliding window and edit distance settings for approximate matching.

    Each item is split into windows of ``window`` characters, ``stride`` apart, with the last aligned to its end.
    A window may match with up to ``edit_percent`` edits per 100 characters, capped so that at least one q-gram
    stays intact. A shorter item is a single window, and one shorter than ``exact_below`` must match exactly.
    Only items shorter than a q-gram, such as "Yes", are skipped as uninformative. The default window is about
    thirteen words, which unrelated texts rarely share.
    """

    window: int = 80
    stride: int = 10
    edit_percent: int = 10
    q: int = 8
    exact_below: int = 30

    def __post_init__(self):
        if not (
            0 < self.q <= self.window and self.stride > 0 and self.edit_percent >= 0
        ):
            raise ValueError(
                "Need 0 < q <= window, a positive stride and no negative edits."
            )

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(length * self.edit_percent // 100, length // self.q - 1) * (
            length >= self.exact_below
        )


class PassageIndex:
    """An index of item q-grams and windows. Case is ignored and non-alphanumeric runs collapse to one space."""

    def __init__(self, items: Sequence[str], config: MatchConfig):
        self._q, self._window = config.q, config.window
        self._half_band = int(config.edits(config.window)) + 1
        self._folding = np.arange(0x110000, dtype=np.uint32)
        self._folding[:_CASED_PLANES_END] = [
            ord(char.lower()[0]) if char.isalnum() else _SPACE
            for char in map(chr, range(_CASED_PLANES_END))
        ]
        self._chars, source_positions, item_starts = self._fold(items)
        alnum_positions = np.flatnonzero(self._chars > _SPACE)
        bounds = np.searchsorted(source_positions[alnum_positions], item_starts)
        valid_items = np.flatnonzero(np.diff(bounds))
        starts = alnum_positions[bounds[valid_items]]
        lengths = alnum_positions[bounds[valid_items + 1] - 1] + 1 - starts
        valid_items, starts, lengths = (
            values[lengths >= self._q] for values in (valid_items, starts, lengths)
        )
        self.too_short = np.setdiff1d(np.arange(len(items)), valid_items).tolist()

        widths = np.minimum(lengths, self._window)
        n_windows = -(-(lengths - widths) // config.stride) + 1
        item_indices = np.repeat(np.arange(len(valid_items)), n_windows)
        window_offsets = np.minimum(
            concat_ranges(0, n_windows) * config.stride,
            (lengths - widths)[item_indices],
        )
        self._items = valid_items[item_indices]
        self._starts = starts[item_indices] + window_offsets
        self._widths = widths[item_indices]
        self._budgets = config.edits(self._widths)

        qgram_starts = concat_ranges(starts, lengths - self._q + 1)
        self._needed = np.zeros(len(self._chars), np.int32)
        self._needed[qgram_starts] = np.repeat(
            widths + 1 - self._q * (config.edits(widths) + 1), lengths - self._q + 1
        )
        hashes = self._hashes(self._chars)[qgram_starts]
        self._postings = qgram_starts[np.argsort(hashes)]
        self._keys, counts = np.unique(hashes, return_counts=True)
        self._posting_starts = lengths_to_offsets(counts)
        self._shift = np.uint32(32 - min(len(self._keys).bit_length() + 5, 24))
        self._maybe = np.zeros(1 << (32 - int(self._shift)), bool)
        self._maybe[self._keys >> self._shift] = True

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text, item, start, end, edits) for every matching window. Overlapping matches are not merged."""
        chars, source_positions, text_starts = self._fold(texts)
        for bands, windows in self._candidates(chars):
            for batch_start in range(0, len(bands), _ALIGNMENTS_AT_ONCE):
                batch = slice(batch_start, batch_start + _ALIGNMENTS_AT_ONCE)
                matched, starts, ends, edits = self._align(
                    chars, bands[batch], windows[batch]
                )
                # Edits can extend a match into the padding between texts, but its midpoint is inside its own text.
                text_ids = (
                    np.searchsorted(
                        text_starts, source_positions[(starts + ends) // 2], "right"
                    )
                    - 1
                )
                starts, ends = (
                    source_positions.take(index, mode="clip") - text_starts[text_ids]
                    for index in (starts, ends - 1)
                )
                ends = np.minimum(
                    ends + 1, np.diff(text_starts)[text_ids] - self._half_band
                )
                yield from zip(
                    *(
                        x.tolist()
                        for x in (
                            text_ids,
                            self._items[matched],
                            starts.clip(0),
                            ends,
                            edits,
                        )
                    )
                )

    def _fold(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalize and concatenate texts, with padding too wide for a match to cross.

        Return the normalized characters, their positions before collapsing spaces, and each text's start offset.
        """
        padding = " " * self._half_band
        chars = self._folding[code_points(padding.join(["", *texts, ""]))]
        starts = lengths_to_offsets([len(text) + len(padding) for text in texts]) + len(
            padding
        )
        chars[
            concat_ranges(starts - len(padding), np.full(len(starts), len(padding)))
        ] = _GAP
        keep_mask = chars != _SPACE
        keep_mask[1:] |= keep_mask[:-1]
        source_positions = np.flatnonzero(keep_mask)
        return chars[source_positions], source_positions, starts

    def _hashes(self, chars: np.ndarray) -> np.ndarray:
        """Hash each q-gram. Collisions only add false positives, which the alignment rejects."""
        hashes = np.zeros(max(len(chars) - self._q + 1, 0), np.uint32)
        for offset in range(self._q):
            hashes += chars[offset : offset + len(hashes)]
            hashes *= _HASH_FACTOR
        return hashes

    def _candidates(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (bands, windows) that share enough q-grams to satisfy the q-gram lemma."""
        hashes = self._hashes(chars)
        positions = np.flatnonzero(self._maybe[hashes >> self._shift])
        key_indices = np.searchsorted(self._keys, hashes[positions]).clip(
            max=len(self._keys) - 1
        )
        is_indexed = self._keys[key_indices] == hashes[positions]
        positions = positions[is_indexed]
        key_indices = key_indices[is_indexed]
        posting_starts = self._posting_starts[key_indices]
        counts = self._posting_starts[key_indices + 1] - posting_starts
        band_stride = len(self._chars) + self._window

        for low, high in chunk_spans(counts, _HITS_AT_ONCE):
            batch = slice(
                np.searchsorted(
                    positions, positions[low] - self._window - self._half_band
                ),
                high,
            )
            item_positions = self._postings[
                concat_ranges(posting_starts[batch], counts[batch])
            ]
            bands = (
                np.repeat(positions[batch], counts[batch]) - item_positions
            ) // self._half_band
            hits = np.sort(
                np.concatenate(
                    [
                        bands * band_stride + item_positions,
                        (bands - 1) * band_stride + item_positions,
                    ]
                )
            )

            last_hits = np.arange(len(hits)) + self._needed[hits % band_stride] - 1
            spans = hits[last_hits.clip(max=len(hits) - 1)] - hits
            has_enough_hits = (last_hits < len(hits)) & (
                spans <= self._window - self._q
            )
            bands, span_starts = np.divmod(hits[has_enough_hits], band_stride)
            first_windows = np.searchsorted(
                self._starts + self._widths,
                span_starts + spans[has_enough_hits] + self._q,
            )
            n_windows = (
                np.searchsorted(self._starts, span_starts, "right") - first_windows
            ).clip(0)
            pairs = np.unique(
                np.repeat(bands, n_windows) * len(self._starts)
                + concat_ranges(first_windows, n_windows)
            )
            yield np.divmod(pairs, len(self._starts))

    def _align(
        self, chars: np.ndarray, bands: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute each window's edit distance to the closest substring within its band, one DP row at a time.

        Each cell packs its edit count and its path's starting diagonal as ``edits * band_width + diagonal``.
        """
        band_width = 2 * self._half_band
        diagonals = np.arange(band_width)[:, None]
        origins = self._starts[windows] + bands * self._half_band
        cells = np.tile(diagonals, len(windows))
        results = []
        for row in range(self._window):
            text_chars = chars.take(origins + row + diagonals, mode="clip")
            next_cells = cells + band_width * (
                text_chars != self._chars[self._starts[windows] + row]
            )
            np.minimum(next_cells[:-1], cells[1:] + band_width, out=next_cells[:-1])
            cells = (
                np.minimum.accumulate(next_cells - band_width * diagonals)
                + band_width * diagonals
            )

            edits, start_diagonals = np.divmod(cells.min(0), band_width)
            within_budget = edits <= self._budgets[windows]
            is_match = within_budget & (self._widths[windows] == row + 1)
            ends = origins[is_match] + row + 1 + cells[:, is_match].argmin(0)
            results.append(
                (
                    windows[is_match],
                    origins[is_match] + start_diagonals[is_match],
                    ends,
                    edits[is_match],
                )
            )
            is_active = within_budget & ~is_match
            if not is_active.any():
                break
            windows = windows[is_active]
            origins = origins[is_active]
            cells = cells[:, is_active]
        return tuple(map(np.concatenate, zip(*results)))
