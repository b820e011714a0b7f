"""The token ids of a batch of texts, as the ``tokenizers`` library gives them, with each word encoded only once."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from farebox.llm.arrays import (
    byte_view,
    decode_texts,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
)

# The bytes that can begin a white-space character in UTF-8.
_WHITESPACE_LEAD_BYTES = (*range(ord(" ") + 1), 0xC2, 0xE1, 0xE2, 0xE3)
_BEFORE, _BETWEEN = 1, 2
# A run of letters is a single piece. Up to the end of Cyrillic, all versions of Unicode in use agree on what is one.
_SINGLE_PIECE_PATTERN = f"^ ?[{''.join(filter(str.isalpha, map(chr, range(0x530))))}]+$"
# No UTF-8 text has this byte, so no merge reaches across it.
_SEPARATOR_BYTE = 0xFF

_SLICE_BYTES = 1 << 20
_PIECES_IN_A_ROW, _TEXTS_AT_ONCE = 32, 128


class BatchEncoder:
    """A tokenizer file's encoding, without added special tokens, truncation or padding. It can be sent to tasks.

    A byte-level pre-tokenizer starts a new piece after a run of letters, and at the last character of a run of white
    space. Its texts are cut into words there, and the library sees each different word of a batch once. Any other
    tokenizer is given whole texts, which is several times slower.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._alphabet = _byte_alphabet()
        self._cuts = _build_safe_split_table(json.loads(self._definition))
        self.by_words = bool(self._cuts.any())
        self.vocabulary_size = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some texts at a time: their ids end to end, and the offsets where they start and end. Null is empty."""
        words, first_words = zip(*map(self._words, slice_by_bytes(texts, _SLICE_BYTES)))
        numbered = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids, starts, counts = self._encode_distinct(numbered.dictionary)
        parts = np.split(numbered.indices.to_numpy(), np.cumsum(list(map(len, words))))
        for which, firsts in zip(parts, first_words):
            yield ids[concat_ranges(starts[which], counts[which])], lengths_to_offsets(
                counts[which]
            )[firsts]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, and the offsets among them at which the texts start and end."""
        data, text_offsets = byte_view(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        allowed = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_cut[1:-1] = allowed & _BETWEEN
        is_cut[:-2] |= (allowed & _BEFORE).view(bool)
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        return from_bytes(data, cuts).cast(pa.binary()), np.searchsorted(
            cuts, text_offsets
        )

    def _encode_distinct(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, and for each word where its own start and how many they are."""
        is_piece = (
            pc.match_substring_regex(
                words.view(pa.string()), _SINGLE_PIECE_PATTERN
            ).to_numpy(False)
            & self.by_words
        )
        counts, starts = np.zeros((2, len(words)), np.int64)
        ids, counts[~is_piece] = _encode_with_tokenizer(
            self._tokenizer, decode_texts(words.filter(~is_piece))
        )
        if is_piece.any():
            merged, counts[is_piece] = self._merge(words.filter(is_piece))
            ids = np.concatenate([ids, merged])
        order = np.argsort(is_piece, kind="stable")
        starts[order] = lengths_to_offsets(counts[order])[:-1]
        return ids, starts, counts

    def _merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Single pieces go straight to the library's model, fenced off in rows, at a fifth of the cost."""
        data, offsets = byte_view(pieces)
        spelled = (
            self._alphabet.take(np.insert(data, offsets[1:], _SEPARATOR_BYTE))
            .tobytes()
            .decode("utf-16-le")
        )
        edges = [
            *(offsets + np.arange(len(offsets)))[::_PIECES_IN_A_ROW].tolist(),
            len(spelled),
        ]
        ids, _ = _encode_with_tokenizer(
            Tokenizer(self._tokenizer.model),
            (spelled[start:end] for start, end in pairwise(edges)),
        )
        is_fence = ids == self._tokenizer.token_to_id(chr(_SEPARATOR_BYTE))
        return ids[~is_fence], np.diff(np.flatnonzero(is_fence), prepend=-1) - 1


def _encode_with_tokenizer(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> tuple[np.ndarray, list[int]]:
    """The ids of all texts end to end, and how many each has."""
    ids, counts = [np.zeros(0, np.uint32)], []
    for some in batched(texts, _TEXTS_AT_ONCE):
        encoded = [
            own.ids
            for own in tokenizer.encode_batch_fast(list(some), add_special_tokens=False)
        ]
        ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        counts += map(len, encoded)
    return np.concatenate(ids), counts


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """For each pair of bytes, whether a text can be cut before or between them without changing its ids."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    obstacles = (
        splitter.get("type") != "ByteLevel",
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
        definition["normalizer"],
        "merges" not in model
        or [token for token in model["vocab"] if chr(_SEPARATOR_BYTE) in token]
        != [chr(_SEPARATOR_BYTE)],
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(
            {" ", "\n"} & set(token["content"]) or token["content"].isalpha()
            for token in added
        ),
    )
    cuts = np.zeros((256, 256), np.uint8)
    if not any(obstacles):
        letters = list(ascii_letters.encode())
        specials = [token["content"].encode() for token in added]
        solid = np.setdiff1d(
            range(256), [*_WHITESPACE_LEAD_BYTES, *(special[0] for special in specials)]
        )
        cuts[np.ix_(letters, np.setdiff1d(range(128), letters))] = _BETWEEN
        cuts[ord(" "), solid], cuts[ord("\n"), solid] = _BEFORE, _BEFORE | _BETWEEN
        for pair in (pair for special in specials for pair in pairwise(special)):
            cuts[pair] = 0
    return cuts


def _byte_alphabet() -> np.ndarray:
    """The code point that a byte-level vocabulary writes for each byte: its own if it can, or the next spare one."""
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    spare = (code for code in alphabet if code >= 256)
    return np.array(
        [byte if byte in alphabet else next(spare) for byte in range(256)], "<u2"
    )
