"""NumPy views of Arrow batches and index arithmetic helpers for executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``byte_view``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the words, with A-Z lowercased, and the index of each word's text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    return (
        tokens.filter(non_empty).dictionary_encode(),
        pc.list_parent_indices(token_lists).filter(non_empty).to_numpy(),
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    for start, end in chunk_spans(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    ):
        yield texts[start:end]
    if not len(texts):
        yield texts


def chunk_spans(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with a total size of at most ``max_size``. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
