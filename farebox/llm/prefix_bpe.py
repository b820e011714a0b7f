"""Count the byte-level BPE tokens in every prefix of a text using dynamic programming.

Removing the last token from a BPE encoding gives the encoding of the remaining text, so only the last token of
each prefix is needed: ``count[i] = count[i - len(last[i])] + 1``. That token starts as the final byte and is
extended leftwards. As merges are applied, its left neighbour is successively each token on the right spine of the
merge tree of ``last[j]``. It merges with the first one whose rule applies before another merge consumes that token.

Token IDs follow merge rank: the 256 bytes come first, then one ID per merge rule.
"""

import json
import re
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
from tokenizers.pre_tokenizers import ByteLevel

from farebox.llm.arrays import (
    byte_view,
    code_points,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    chunk_spans,
)

BYTES = 256

# Bytes that map to themselves in a byte-level vocabulary; the others map to code points from 256 up.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Contraction suffixes that the pre-tokenizer keeps attached to the leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# A pre-tokenized piece never spans a letter followed by a space, so long texts can be split there safely.
_SAFE_CUT = re.compile(r"(?<=[^\W_]) ")
_SEGMENT_CHARS = 1 << 20
# Below this many active pieces, a Python loop is faster than vectorized operations.
_FEW_PIECES = 48


class BpeMerges:
    """BPE merge rules and the token count recurrence over the prefixes of pre-tokenized pieces."""

    def __init__(self, rules: list[tuple[str, str]]):
        unused_code_points = count(BYTES)
        token_ids = {
            chr(byte if byte in _PRINTABLE else next(unused_code_points)): byte
            for byte in range(BYTES)
        }
        for left, right in rules:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError(
                    f"The rule {left!r} + {right!r} must make a new token out of earlier ones."
                )
            token_ids[left + right] = len(token_ids)
        self.never = len(token_ids)
        self.length = np.array([len(token) for token in token_ids])
        self.right_part = np.array(
            [*range(BYTES), *(token_ids[right] for _, right in rules)]
        )
        self.rules = pd.Index(
            [token_ids[left] * self.never + token_ids[right] for left, right in rules],
            dtype=np.int64,
        )

    def prefix_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte in ``data``, the token count of its piece up to and including that byte."""
        last = data.astype(np.int64)
        counts = np.ones(len(data), np.int32)
        starts, ends = offsets[:-1], offsets[1:]
        for step in count(1):
            is_active = starts + step < ends
            starts, ends = starts[is_active], ends[is_active]
            if len(starts) < _FEW_PIECES:
                self._finish(last, counts, starts, ends, step)
                return counts
            positions = starts + step
            max_lengths = np.full(len(starts), step)
            while len(positions):
                prev_positions = positions - self.length[last[positions]]
                counts[positions] = counts[prev_positions] + 1
                merged = self._first_merge(last[prev_positions], last[positions])
                has_merge = merged < self.never
                positions = positions[has_merge]
                merged = merged[has_merge]
                max_lengths = max_lengths[has_merge]
                last[positions], counts[positions] = merged, 1
                can_extend = self.length[merged] <= max_lengths
                positions = positions[can_extend]
                max_lengths = max_lengths[can_extend]

    def _first_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the earliest merge of ``right`` with a not yet consumed token on the right spine of ``left``."""
        first_merge = np.full(len(left), self.never)
        parent_ids = self.never
        indices = np.arange(len(left))
        while len(indices):
            merged_ids = self.rules.get_indexer(left * self.never + right) + BYTES
            is_valid = (merged_ids >= BYTES) & (merged_ids < parent_ids)
            first_merge[indices[is_valid]] = merged_ids[is_valid]
            to_descend = np.flatnonzero(left > np.maximum(right, BYTES - 1))
            indices = indices[to_descend]
            parent_ids = left[to_descend]
            right = right[to_descend]
            left = self.right_part[parent_ids]
        return first_merge

    def _finish(
        self,
        last: np.ndarray,
        counts: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        step: int,
    ) -> None:
        """Finish the longest pieces in a scalar loop. Merges are memoized because long runs repeat token pairs."""
        merge_cache: dict[tuple[int, int], int] = {}
        for start, end in zip(starts.tolist(), ends.tolist()):
            tokens = last[start:end].tolist()
            piece_counts = counts[start:end].tolist()
            for pos in range(step, end - start):
                while (prev_pos := pos - int(self.length[tokens[pos]])) >= 0:
                    pair = tokens[prev_pos], tokens[pos]
                    if pair not in merge_cache:
                        merge_cache[pair] = int(
                            self._first_merge(*np.array(pair)[:, None])[0]
                        )
                    if merge_cache[pair] == self.never:
                        break
                    tokens[pos] = merge_cache[pair]
                piece_counts[pos] = piece_counts[prev_pos] + 1 if prev_pos >= 0 else 1
            counts[start:end] = piece_counts


class PrefixTokenCounter:
    """Build prefix tables for a tokenizer, where entry ``i`` is the token count of the first ``i`` characters."""

    def __init__(self, tokenizer_path: str):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        rules = config["model"]["merges"]
        self._merges = BpeMerges(
            [rule.split(" ") if isinstance(rule, str) else rule for rule in rules]
        )
        self._special = next(
            (token["content"] for token in config["added_tokens"]), None
        )
        self._kinds = np.zeros(0, np.uint8)

    def tables(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Yield each text's prefix table. Counts are not monotonic: an extra character can merge two tokens."""
        segmented_texts = [list(self._segments(text)) for text in texts]
        segments = [
            segment for text_segments in segmented_texts for segment, _ in text_segments
        ]
        lengths = np.array([len(segment) for segment in segments])
        segment_counts = (
            counts
            for start, end in chunk_spans(lengths, 2 * _SEGMENT_CHARS)
            for counts in self._count(segments[start:end])
        )
        for text_segments in segmented_texts:
            parts = [np.zeros(1, np.int32)]
            for (segment, precedes_special), counts in zip(
                text_segments, segment_counts
            ):
                base = parts[-1][-1]
                if segment:
                    parts.append(counts + base)
                if precedes_special:
                    plain_length = len(segment) - len(self._special) + 1
                    parts.append(
                        np.array(
                            [
                                base
                                + (counts[plain_length - 1] if plain_length else 0)
                                + 1
                            ],
                            np.int32,
                        )
                    )
            yield np.concatenate(parts)

    def _segments(self, text: str) -> Iterator[tuple[str, bool]]:
        """Yield independently encoded segments, each with whether a special token's last character follows it.

        The rest of the special token stays in the segment, because an incomplete one is encoded as plain text.
        """
        *leading_parts, tail = text.split(self._special) if self._special else [text]
        for part, precedes_special in (
            *((part, True) for part in leading_parts),
            (tail, False),
        ):
            start = 0
            while boundary := _SAFE_CUT.search(part, start + _SEGMENT_CHARS):
                yield part[start : boundary.start()], False
                start = boundary.start()
            yield part[start:] + (
                self._special[:-1] if precedes_special else ""
            ), precedes_special

    def _count(self, segments: list[str]) -> list[np.ndarray]:
        """Return, for each character of each segment, the segment's token count up to and including it."""
        joined = "".join(segments)
        segment_offsets = lengths_to_offsets([len(segment) for segment in segments])
        if not joined:
            return [np.zeros(0, np.int32) for _ in segments]
        data = np.frombuffer(joined.encode(), np.uint8)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        piece_offsets, split_spaces, split_contractions = self._pieces(
            code_points(joined), segment_offsets
        )

        piece_counts, shift = self._distinct_counts(data, byte_offsets[piece_offsets])
        token_offsets = lengths_to_offsets(
            piece_counts[byte_offsets[piece_offsets[1:]] - 1 + shift]
        ).astype(np.int32)
        widths = np.diff(piece_offsets)
        counts = (
            np.repeat(token_offsets[:-1], widths)
            + piece_counts[byte_offsets[1:] + np.repeat(shift - 1, widths)]
        )

        # A prefix ending in whitespace keeps the run as one piece; one ending inside 'll splits off the apostrophe.
        if len(split_spaces):
            run_indices = np.searchsorted(piece_offsets, split_spaces) - 1
            sizes = (
                byte_offsets[split_spaces + 1]
                - byte_offsets[piece_offsets[run_indices]]
            )
            offsets = lengths_to_offsets(sizes)
            piece_counts, shift = self._distinct_counts(
                data[concat_ranges(byte_offsets[piece_offsets[run_indices]], sizes)],
                offsets,
            )
            counts[split_spaces] = (
                token_offsets[run_indices] + piece_counts[offsets[1:] - 1 + shift]
            )
        counts[split_contractions] = counts[split_contractions - 1] + 1

        base_counts = token_offsets[np.searchsorted(piece_offsets, segment_offsets)]
        return [
            counts[start:end] - base
            for start, end, base in zip(
                segment_offsets, segment_offsets[1:], base_counts
            )
        ]

    def _distinct_counts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute counts once per distinct piece. Byte ``i`` of ``data``, in piece ``p``, is at ``i + shift[p]``."""
        pieces = from_bytes(data, offsets).dictionary_encode()
        distinct, starts = byte_view(pieces.dictionary)
        return (
            self._merges.prefix_counts(distinct, starts),
            starts[pieces.indices.to_numpy()] - offsets[:-1],
        )

    def _pieces(
        self, chars: np.ndarray, segment_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pre-tokenizer's boundaries and the positions where a prefix splits differently from the text."""
        classes = self._classify(chars)
        in_same_segment = np.ones(len(chars) + 3, bool)
        in_same_segment[segment_offsets] = in_same_segment[len(chars) :] = False
        is_boundary = ~in_same_segment[: len(chars) + 1]
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE)
            & is_boundary[1:-1]
            & in_same_segment[1 : len(chars)]
        )
        split_spaces = last_spaces[~is_boundary[last_spaces]]
        is_boundary[last_spaces] = True
        is_boundary[last_spaces[chars[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((chars == ord("'")) & is_boundary[:-1])
        split_contractions = []
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[in_same_segment[matches + offset]]
                matches = matches[chars[matches + offset] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + len(suffix) + 1] = (
                False,
                True,
            )
            if len(suffix) > 1:
                split_contractions.append(matches + 1)
        return (
            np.flatnonzero(is_boundary),
            split_spaces,
            np.concatenate(split_contractions),
        )

    def _classify(self, chars: np.ndarray) -> np.ndarray:
        """Return each character's class, probed once from the tokenizers library to match its Unicode version."""
        if chars.max() >= len(self._kinds):
            self._kinds = np.pad(
                self._kinds, (0, int(chars.max()) + 1 - len(self._kinds))
            )
        classes = self._kinds[chars]
        if classes.all():
            return classes
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for char in np.unique(chars[classes == _UNSEEN]):
            probes = (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER))
            self._kinds[char] = next(
                (
                    char_class
                    for probe, char_class in probes
                    if len(split(probe + chr(char))) == 1
                ),
                _SPACE,
            )
        return self._kinds[chars]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[key]
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip")
        ),
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or len(added_tokens) > 1
        or any(unsupported_options)
    ):
        raise ValueError(
            "Prefix counts need a plain byte-level BPE tokenizer with at most one special token."
        )
