"""Check token files against the tokenizers library and the expected byte layout, using synthetic texts."""

import random
import struct
import zlib
from collections import Counter
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from farebox.llm import plans, stream_vbyte
from farebox.llm.token_files import (
    RANKS,
    DamagedFile,
    TokenFolder,
    read_token_files,
    write_token_files,
)
from farebox.llm.token_ids import BatchEncoder
from tests.llm.support import make_documents_df, generate_text, table, tokenizer_path
from tests.support import assert_same_rows, connect_duckdb, data_dir

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def reference_token_ids(texts, tokenizer_name=BYTE_LEVEL_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def generate_edge_case_texts(count: int) -> list[str | None]:
    rng = random.Random(5)
    whitespace_chars = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        "a",
        "The",
        "'s",
        "'",
        "7",
        "é",
        "😀",
        "か",
        "—",
        "!",
        "\x00",
        "<|endoftext|>",
        *whitespace_chars,
        *[" "] * 20,
    ]
    return [
        None,
        "",
        " ",
        *(
            "".join(rng.choices(fragments, k=rng.choice([1, 2, 5, 30])))
            for _ in range(count)
        ),
    ]


def write(documents_df, output_dir, **options):
    return write_token_files(
        documents_df,
        str(output_dir),
        tokenizer_path(BYTE_LEVEL_TOKENIZER),
        **{"end_id": 0, **options},
    )


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 1001])
def test_stream_vbyte_encodes_control_bytes_then_minimal_data_bytes(count):
    boundary_values = [0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1]
    values = random.Random(count).choices(boundary_values, k=count)
    padded = values + [0] * (-count % 4)
    sizes = [max((value.bit_length() + 7) // 8, 1) for value in padded]
    control_bytes = bytes(
        sum(size - 1 << 2 * n for n, size in enumerate(sizes[start : start + 4]))
        for start in range(0, count, 4)
    )
    encoded = stream_vbyte.encode(np.array(values, np.uint32))
    assert encoded == control_bytes + b"".join(
        value.to_bytes(size, "little") for value, size in zip(padded, sizes)
    )
    assert stream_vbyte.decode(encoded, count).tolist() == values
    with pytest.raises(ValueError, match="aren't the code"):
        stream_vbyte.decode(encoded + b"\x00", count)


@pytest.mark.parametrize(
    ("name", "by_words"), [(BYTE_LEVEL_TOKENIZER, True), ("word_bpe_49k.json", False)]
)
def test_batch_encoder_matches_tokenizers_library(monkeypatch, name, by_words):
    texts = generate_edge_case_texts(5000) + [
        f" a{char}b {char}  {char}x" for char in map(chr, range(0x600))
    ]
    texts += ["a  <|endoftext|>  b", "a\n\n<|endoftext|>it's\n\nso"]
    encoder = BatchEncoder(tokenizer_path(name))
    monkeypatch.setattr("farebox.llm.token_ids._SLICE_BYTES", 1000)
    assert encoder.by_words == by_words
    for batch in (texts, [None, ""], ["word"], []):
        chunks = encoder.encode(pa.array(batch, pa.string()))
        assert [
            ids[start:stop].tolist()
            for ids, offsets in chunks
            for start, stop in pairwise(offsets)
        ] == reference_token_ids(batch, name)


def test_token_files_plan_matches_tokenizers_library_on_sample_corpus(spark):
    doc_ids, texts = zip(
        *connect_duckdb(data_dir("sf0.01"))
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    ids = [
        np.array([*doc_tokens, 0], "<u4") for doc_tokens in reference_token_ids(texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_same_rows(plans.token_files(spark, data_dir("sf0.01")), expected)


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    texts = [*generate_edge_case_texts(300), generate_text(random.Random(1), 5_000)]
    documents = [
        *enumerate(texts, start=-7),
        *[(2**40, "said again")] * 200,
        (None, "no id"),
        (None, "no id"),
    ]
    shuffled_df = table(spark, random.Random(2).sample(documents, len(documents)))
    colliding_columns_df = shuffled_df.withColumns(
        {name: lit("x") for name in ("ids", "copy", "start", "n_tokens")}
    )
    index = write(
        colliding_columns_df,
        tmp_path / "a corpus",
        end_id=50_257,
        tokens_per_file=2000,
        tokens_per_block=100,
    ).collect()

    ids = [
        [*doc_tokens, 50_257]
        for doc_tokens in reference_token_ids(text for _, text in documents)
    ]
    expected = zip(
        (doc_id for doc_id, _ in documents),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    assert_same_rows(read_token_files(spark, str(tmp_path / "a corpus")), expected)
    assert sum(entry.last_doc_id == 2**40 for entry in index) > 1
    assert {entry.file: entry.n_bytes for entry in index} == {
        path.name: path.stat().st_size
        for path in (tmp_path / "a corpus").glob("*tokens-*")
    }


def test_order_of_duplicate_ids_is_independent_of_partitioning(spark, tmp_path):
    rows = [(1, text) for text in generate_edge_case_texts(40)]
    for partitions in (1, 5):
        write(
            table(spark, rows, partitions=partitions),
            tmp_path / str(partitions),
            tokens_per_file=200,
        )
    assert_same_rows(*(read_token_files(spark, str(tmp_path / name)) for name in "15"))


def test_file_stores_frequency_ranks_in_documented_format(spark, tmp_path):
    texts = ["b a a a c", None, " a b"]
    (entry,) = write(make_documents_df(spark, texts), tmp_path).collect()
    ids = [
        token for doc_tokens in reference_token_ids(texts) for token in (*doc_tokens, 0)
    ]
    id_by_rank = np.fromfile(tmp_path / RANKS, "<u4").tolist()
    counts = Counter(ids)
    assert id_by_rank == sorted(
        range(50_257), key=lambda token: (-counts[token], token)
    )

    ranks = bytes(map(id_by_rank.index, ids))
    body = (
        struct.pack("<3q3I3?", 0, 1, 2, 6, 1, 3, False, False, False)
        + bytes(3)
        + ranks
        + bytes(2)
    )
    header = struct.pack("<4sIQQI", b"TKB1", 3, 10, len(body), zlib.crc32(body))
    assert (tmp_path / entry.file).read_bytes() == header + body
    assert [
        block.tokens.tolist() for block in TokenFolder(str(tmp_path)).blocks(entry.file)
    ] == [ids]


@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-1] + b"\xff", lambda data: data[:10], lambda data: b""],
)
def test_reading_corrupt_file_raises(spark, tmp_path, damage):
    (entry,) = write(make_documents_df(spark, ["some text"]), tmp_path).collect()
    (tmp_path / entry.file).write_bytes(damage((tmp_path / entry.file).read_bytes()))
    with pytest.raises(PythonException, match="DamagedFile"):
        read_token_files(spark, str(tmp_path)).collect()


def test_detects_every_single_bit_flip(spark, tmp_path):
    (entry,) = write(
        make_documents_df(spark, ["some text", None, "and some more words"]), tmp_path
    ).collect()
    original = (tmp_path / entry.file).read_bytes()
    for offset, bit in product(range(len(original)), range(8)):
        (tmp_path / entry.file).write_bytes(
            original[:offset]
            + bytes([original[offset] ^ 1 << bit])
            + original[offset + 1 :]
        )
        with pytest.raises(DamagedFile):
            list(TokenFolder(str(tmp_path)).blocks(entry.file))
        with pytest.raises(DamagedFile):
            TokenFolder(str(tmp_path)).tokens(0, 1)


def test_range_reads_decode_only_overlapping_blocks(spark, tmp_path, monkeypatch):
    texts = generate_edge_case_texts(300)
    rng = random.Random(8)
    decode_calls = []
    index = write(
        make_documents_df(spark, texts),
        tmp_path,
        tokens_per_file=600,
        tokens_per_block=100,
    ).collect()
    ids = [
        token for doc_tokens in reference_token_ids(texts) for token in (*doc_tokens, 0)
    ]
    corpus = TokenFolder(str(tmp_path))
    boundaries = [
        len(ids),
        *(entry.start for entry in index),
        *rng.sample(range(len(ids)), 20),
    ]
    assert len(index) > 3 and corpus.n_tokens == len(ids)
    for start, stop in map(sorted, product(boundaries, boundaries)):
        assert corpus.tokens(start, stop).tolist() == ids[start:stop]

    original_decode = stream_vbyte.decode
    monkeypatch.setattr(
        stream_vbyte,
        "decode",
        lambda *args: decode_calls.append(args) or original_decode(*args),
    )
    assert [
        corpus.tokens(offset, offset + 1)[0] for offset in range(len(ids))
    ] == ids and len(decode_calls) == len(ids)
    for invalid_range in ((-1, 0), (2, 1), (0, len(ids) + 1)):
        with pytest.raises(IndexError):
            corpus.tokens(*invalid_range)


def test_task_retry_after_file_write_does_not_duplicate_documents(
    spark, tmp_path, monkeypatch
):
    class FlakyTokenFolder(TokenFolder):
        def write(self, file, chunks):
            size = TokenFolder.write(self, file, chunks)
            task_context = TaskContext.get()
            if task_context and task_context.attemptNumber() == 0:
                raise RuntimeError("This task was lost.")
            return size

    monkeypatch.setattr("farebox.llm.token_files.TokenFolder", FlakyTokenFolder)
    write(make_documents_df(spark, ["a b"] * 30), tmp_path, tokens_per_file=30)
    assert_same_rows(
        read_token_files(spark, str(tmp_path)).select("doc_id", "start"),
        [(n, 3 * n) for n in range(30)],
    )


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(spark, tmp_path):
    assert write(make_documents_df(spark, []), tmp_path).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert TokenFolder(str(tmp_path)).tokens(0, 0).tolist() == []
    with pytest.raises(FileExistsError):
        write(make_documents_df(spark, ["a"]), tmp_path)
