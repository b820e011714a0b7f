"""Read and write a tokenized corpus as compact binary files, sorted by document id.

Each token is stored as its frequency rank in the corpus, encoded with :mod:`farebox.llm.stream_vbyte`, so the 256
most frequent tokens take one byte plus two bits. All numbers are little-endian. A corpus folder contains:

``ranks.bin``
    The token id for each rank, as 32-bit integers.
``tokens-<number>.bin``
    Blocks of whole documents. A block header holds the magic bytes ``TKB1``, the document count, token count and
    body size in bytes (32, 64 and 64 bits), and the CRC-32 of the body. The body holds the document ids (64 bits
    each), their token counts (32 bits each), null flags (one byte each, 1 for a null id), and the encoded ranks.
``index``
    A Parquet table with each file's ``start``, the total token count of all preceding files. It is written last,
    so a folder without it is incomplete.
"""

import math
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    xxhash64,
)

from farebox.llm import stream_vbyte
from farebox.llm.arrays import (
    byte_view,
    from_bytes,
    lengths_to_offsets,
    slice_by_bytes,
    chunk_spans,
)
from farebox.llm.columns import make_text_udf
from farebox.llm.stream_vbyte import UINT32
from farebox.llm.token_ids import BatchEncoder
from farebox.session import settings, write_and_reread
from farebox.sources.files import FileSystemClient

RANKS, INDEX = "ranks.bin", "index"

_MAGIC = b"TKB1"
_HEADER = "<4sIQQI"
_HEADER_BYTES = struct.calcsize(_HEADER)
_DOCUMENT_DTYPES = np.dtype("<i8"), UINT32, np.dtype(bool)
_FILE_STATS_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long, first_doc_id long, last_doc_id long"
# Words are deduplicated per batch, so larger batches mean fewer words to tokenize overall.
_BATCH_BYTES = 32 << 20
_SLICE_BYTES = 4 << 20


class DamagedFile(ValueError):
    """Raised when a token file is corrupt or truncated."""


class _BlockHeader(NamedTuple):
    n_documents: int
    n_tokens: int
    n_bytes: int
    checksum: int
    body_at: int


@dataclass(frozen=True)
class Block:
    """A run of consecutive documents. The tokens of ``doc_ids[n]`` are ``tokens[offsets[n]:offsets[n + 1]]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: np.ndarray

    def to_bytes(self, id_to_rank: np.ndarray) -> bytes:
        fields = (
            self.doc_ids.fill_null(0),
            np.diff(self.offsets),
            self.doc_ids.is_null(),
        )
        body = b"".join(
            np.asarray(field).astype(dtype).tobytes()
            for field, dtype in zip(fields, _DOCUMENT_DTYPES)
        )
        body += stream_vbyte.encode(id_to_rank.take(self.tokens))
        return (
            struct.pack(
                _HEADER,
                _MAGIC,
                len(self.doc_ids),
                len(self.tokens),
                len(body),
                zlib.crc32(body),
            )
            + body
        )

    @classmethod
    def from_bytes(
        cls, body: bytes, n_documents: int, n_tokens: int, rank_to_id: np.ndarray
    ) -> "Block":
        field_offsets = lengths_to_offsets(
            [n_documents * dtype.itemsize for dtype in _DOCUMENT_DTYPES]
        )
        doc_ids, counts, null_mask = (
            np.frombuffer(body, dtype, n_documents, offset)
            for dtype, offset in zip(_DOCUMENT_DTYPES, field_offsets)
        )
        if counts.sum() != n_tokens:
            raise ValueError(f"These documents don't have {n_tokens} tokens.")
        ranks = stream_vbyte.decode(memoryview(body)[field_offsets[-1] :], n_tokens)
        return cls(
            pa.array(doc_ids, mask=null_mask),
            lengths_to_offsets(counts),
            rank_to_id.take(ranks),
        )


@dataclass(frozen=True)
class TokenFolder:
    """Reads and writes corpus files from Spark tasks or a training loop. Does not require a Spark session.

    ``location`` is an absolute path available on every machine, or the URI of a filesystem PyArrow can access.
    """

    location: str

    def blocks(self, file: str) -> Iterator[Block]:
        """Yield the documents in a token file, one block at a time."""
        with self._input(file) as source:
            for header in _iter_block_headers(source, file):
                yield self._block(source, file, header)

    @property
    def n_tokens(self) -> int:
        return int(self._index[1][-1])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from ``start`` (inclusive) to ``stop`` (exclusive), across documents and files.

        Only the overlapping blocks are decoded, so a training loop can read sequences in any order and resume
        from any position. Each file's block headers are loaded on first access and cached.
        """
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"A corpus of {self.n_tokens} tokens has none from {start} to {stop}."
            )
        (files, file_offsets), chunks = self._index, [np.zeros(0, UINT32)]
        for file_index, file_slice in _iter_overlaps(file_offsets, slice(start, stop)):
            with self._input(file := files[file_index]) as source:
                if file not in self._known_headers:
                    self._known_headers[file] = list(_iter_block_headers(source, file))
                headers = self._known_headers[file]
                block_offsets = lengths_to_offsets(
                    [header.n_tokens for header in headers]
                )
                if (
                    block_offsets[-1]
                    != file_offsets[file_index + 1] - file_offsets[file_index]
                ):
                    raise DamagedFile(
                        f"{file} doesn't hold the tokens that the index lists."
                    )
                for block_index, block_slice in _iter_overlaps(
                    block_offsets, file_slice
                ):
                    chunks.append(
                        self._block(source, file, headers[block_index]).tokens[
                            block_slice
                        ]
                    )
        return np.concatenate(chunks)

    def write(self, file: str, chunks: Iterable[bytes]) -> int:
        """Write to a hidden temporary file and rename it, so task retries are safe. Return the size in bytes."""
        filesystem, folder = self._open()
        temp_path = f"{folder}/.{file}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            size = sum(map(stream.write, chunks))
        filesystem.move(temp_path, f"{folder}/{file}")
        return size

    @cached_property
    def _id_of(self) -> np.ndarray:
        with self._input(RANKS) as ranks_file:
            return np.frombuffer(ranks_file.read(), UINT32)

    @cached_property
    def _index(self) -> tuple[list[str], np.ndarray]:
        """The sorted token file names and the token offsets of their boundaries."""
        filesystem, folder = self._open()
        index = pq.read_table(
            f"{folder}/{INDEX}", columns=["file", "n_tokens"], filesystem=filesystem
        ).sort_by("file")
        return index["file"].to_pylist(), lengths_to_offsets(
            index["n_tokens"].to_numpy()
        )

    @cached_property
    def _known_headers(self) -> dict[str, list[_BlockHeader]]:
        return {}

    def _block(self, source: pa.NativeFile, file: str, header: _BlockHeader) -> Block:
        body = source.read_at(header.n_bytes, header.body_at)
        if zlib.crc32(body) != header.checksum:
            raise DamagedFile(f"{file} has a block that doesn't match its checksum.")
        try:
            return Block.from_bytes(
                body, header.n_documents, header.n_tokens, self._id_of
            )
        except ValueError as error:
            raise DamagedFile(
                f"{file} has a block that doesn't match its header."
            ) from error

    def _input(self, file: str) -> pa.NativeFile:
        filesystem, folder = self._open()
        return filesystem.open_input_file(f"{folder}/{file}")

    def _open(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.location.removeprefix("file:"))


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 1 << 26,
    tokens_per_block: int = 1 << 18,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, write the token ids to a new folder, and return the index.

    ``tokenizer_path`` is a local file for the ``tokenizers`` library. Files hold about ``tokens_per_file`` tokens, or
    fewer if needed to give each core a file. Ranks are computed over all documents, with ties going to the lower id.

    Null or empty text produces only the end id. Documents are never split, so a very long one gets its own block.
    Null ids sort last. Rows with duplicate ids are all kept, ordered deterministically by their tokens. Other
    columns are ignored. Empty input produces a corpus with no token files.

    The texts are read once and never shuffled: their token ids are materialized, counted, and sorted into files.
    """
    spark = documents_df.sparkSession
    encoder = BatchEncoder(tokenizer_path)
    if (
        not 0 <= end_id <= encoder.vocabulary_size
        or min(tokens_per_file, tokens_per_block) < 1
    ):
        raise ValueError(
            "The end id must be in the vocabulary or next after it, and files and blocks need room."
        )
    fs_client = FileSystemClient(spark)
    if fs_client.names(folder):
        raise FileExistsError(f"{folder} isn't empty.")
    n_ids = max(encoder.vocabulary_size, end_id + 1)
    id_dtype = np.min_scalar_type(n_ids - 1).newbyteorder("<")
    # Token ids are skewed rather than repetitive, so they need a codec with entropy coding.
    with settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        encoded_df = write_and_reread(
            _encode_documents(documents_df, encoder, end_id, id_dtype), "token_ids"
        )

    frequencies = _count_token_frequencies(encoded_df, id_dtype, n_ids)
    rank_to_id = np.argsort(-frequencies, kind="stable").astype(UINT32)
    fs_client.make_folder(folder)
    target = TokenFolder(fs_client.qualified(folder))
    target.write(RANKS, [rank_to_id.tobytes()])

    total_tokens = int(frequencies.sum())
    n_cores = spark.sparkContext.defaultParallelism
    n_files = max(
        math.ceil(total_tokens / tokens_per_file),
        min(n_cores, total_tokens // tokens_per_block),
        1,
    )
    sort_keys = [asc_nulls_last("doc_id"), "content", "copy"]
    sorted_df = encoded_df.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    file_stats_df = _write_partitions(
        sorted_df,
        target,
        np.argsort(rank_to_id).astype(UINT32),
        id_dtype,
        tokens_per_block,
    )

    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    write_and_reread(file_stats_df, "token_files").withColumn(
        "start", start
    ).write.parquet(f"{folder}/{INDEX}")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per token ``file``: document, token and byte counts, first and last ``doc_id``, and ``start``."""
    return spark.read.parquet(f"{folder}/{INDEX}")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its corpus token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, if ``packed``, a binary column of little-endian unsigned 32-bit integers. Each task
    decodes one block at a time and fails if a file is corrupt or truncated.
    """
    source = TokenFolder(FileSystemClient(spark).qualified(folder))
    index_df = read_index(spark, folder)

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            for block in source.blocks(entry["file"]):
                if packed:
                    ids = from_bytes(
                        block.tokens.view(np.uint8), block.offsets * UINT32.itemsize
                    ).cast(pa.binary())
                else:
                    ids = pa.ListArray.from_arrays(
                        block.offsets.astype(np.int32), block.tokens.astype(np.int32)
                    )
                columns = [
                    block.doc_ids,
                    pa.array(start + block.offsets[:-1]),
                    pa.array(np.diff(block.offsets)),
                    ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )
                start += len(block.tokens)
            if start != entry["start"] + entry["n_tokens"]:
                raise DamagedFile(
                    f"{entry['file']} doesn't hold the {entry['n_tokens']} tokens that the index lists."
                )

    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return index_df.repartition(max(index_df.count(), 1)).mapInArrow(
        decode_files, schema
    )


def _iter_block_headers(source: pa.NativeFile, file: str) -> Iterator[_BlockHeader]:
    """Yield block headers without reading the bodies. Headers have no checksum, so their sizes are validated."""
    offset, file_size = 0, source.size()
    while offset < file_size:
        raw_header = source.read_at(_HEADER_BYTES, offset)
        if len(raw_header) < _HEADER_BYTES or not raw_header.startswith(_MAGIC):
            raise DamagedFile(f"{file} has a block without a header.")
        header = _BlockHeader(
            *struct.unpack(_HEADER, raw_header)[1:], offset + _HEADER_BYTES
        )
        offset = header.body_at + header.n_bytes
        if offset > file_size or header.n_tokens > header.n_bytes:
            raise DamagedFile(
                f"{file} has a block that is shorter than its header says."
            )
        yield header


def _iter_overlaps(
    offsets: np.ndarray, requested: slice
) -> Iterator[tuple[int, slice]]:
    """Yield the index and relative slice of each segment between ``offsets`` that overlaps ``requested``."""
    for segment in range(
        np.searchsorted(offsets, requested.start, "right") - 1,
        np.searchsorted(offsets, requested.stop),
    ):
        low, high = offsets[segment : segment + 2]
        yield segment, slice(
            max(requested.start, low) - low, min(requested.stop, high) - low
        )


def _encode_documents(
    documents_df: DataFrame, encoder: BatchEncoder, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize documents into ``ids`` packed as ``id_dtype``. ``content`` and ``copy`` break ties on ``doc_id``."""

    def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
        return from_bytes(
            terminated_ids.view(np.uint8),
            (offsets + np.arange(len(offsets))) * id_dtype.itemsize,
        ).cast(pa.binary())

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pack_ids(*chunk) for chunk in encoder.encode(texts)])

    ids = make_text_udf(encode_batch, "binary", _BATCH_BYTES)("text").alias("ids")
    return documents_df.select(col("doc_id").cast("long"), ids).withColumns(
        {"content": xxhash64("ids"), "copy": monotonically_increasing_id()}
    )


def _count_token_frequencies(
    encoded_df: DataFrame, id_dtype: np.dtype, n_ids: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_ids, np.int64)
        for ids in (
            chunk
            for batch in batches
            for chunk in slice_by_bytes(batch["ids"], _SLICE_BYTES)
        ):
            totals += np.bincount(byte_view(ids)[0].view(id_dtype), minlength=n_ids)
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "tokens": totals[totals > 0]}
        )

    partial_counts_df = encoded_df.select("ids").mapInArrow(
        count_partition, "id long, tokens long"
    )
    counts_by_id = dict(partial_counts_df.groupBy("id").sum("tokens").collect())
    return np.array(
        [counts_by_id.get(token_id, 0) for token_id in range(n_ids)], np.int64
    )


def _write_partitions(
    sorted_df: DataFrame,
    target: TokenFolder,
    id_to_rank: np.ndarray,
    id_dtype: np.dtype,
    tokens_per_block: int,
) -> DataFrame:
    """Write each non-empty partition as one file and return per-file statistics."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        stats = {
            "file": f"tokens-{TaskContext.get().partitionId():07d}.bin",
            "n_documents": 0,
            "n_tokens": 0,
        }
        doc_id_bounds = [first_batch["doc_id"][:1], None]

        def serialize_blocks() -> Iterator[bytes]:
            for batch in chain([first_batch], batches):
                for low, high in chunk_spans(
                    pc.binary_length(batch["ids"]).to_numpy(),
                    tokens_per_block * id_dtype.itemsize,
                ):
                    data, offsets = byte_view(batch["ids"][low:high])
                    block = Block(
                        batch["doc_id"][low:high],
                        offsets // id_dtype.itemsize,
                        data.view(id_dtype),
                    )
                    stats["n_tokens"] += len(block.tokens)
                    yield block.to_bytes(id_to_rank)
                stats["n_documents"] += len(batch)
                doc_id_bounds[1] = batch["doc_id"][-1:]

        stats["n_bytes"] = target.write(stats["file"], serialize_blocks())
        yield pa.record_batch(
            [*([value] for value in stats.values()), *doc_id_bounds],
            [*stats, "first_doc_id", "last_doc_id"],
        )

    return sorted_df.select("doc_id", "ids").mapInArrow(
        write_partition, _FILE_STATS_SCHEMA
    )
