"""Read and write WARC archives (ISO 28500), storing each payload once and duplicate captures as revisit records.

A *record* is a row matching ``RECORD_SCHEMA``. Deduplication and revisit resolution shuffle headers by payload
digest. No payloads are shuffled as long as the table of duplicate digests can be broadcast; above that size,
nearly all unique payloads still avoid the shuffle. Empty input produces empty output.

All I/O uses Spark's built-in readers and output committers, so any file system is supported and retried tasks
leave no partial files.
"""

import gzip
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    isnull,
    lit,
    lpad,
    md5,
    nullif,
    regexp_replace,
    sha1,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

from farebox.functions.basics import ColumnOrName, bind_once
from farebox.llm.columns import null_to_empty, make_text_udf
from farebox.llm.sparse_lookup import sparse_lookup
from farebox.operators.skew import lookup
from farebox.session import write_and_reread
from farebox.sources.files import FileSystemClient

RESPONSE, REVISIT = "response", "revisit"
RECORD_SCHEMA = (
    "page_id long, url string, captured_at string, record_id string, record_type string, payload_digest string, "
    "refers_to_id string, refers_to_url string, refers_to_date string, http_head binary, payload binary"
)

# Maps each column to its WARC header. Page-ID is an extension field.
_HEADER_BY_COLUMN = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "captured_at": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "page_id": "Page-ID",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets used by Spark's ``conv`` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_LINE, _BLANK_LINE = "\r\n", b"\r\n\r\n"
_GZIP_LEVEL = 4
_MAX_CONCURRENT_RENAMES = 32
_SLICE_BYTES = 4 << 20


def payload_digest(payload: ColumnOrName) -> Column:
    """Return the payload's SHA-1 digest, encoded as uppercase Base32."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            lpad(conv(hex_digest.substr(start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return translate(concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)

    return bind_once(sha1(payload), hex_to_base32)


def build_response_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a response record from each row's ``page_id``, ``url`` and ``html``. Other columns are ignored.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Spaces and control
    characters in URLs are percent-encoded so that they can't corrupt the WARC header.
    """
    payload = null_to_empty("html").cast("binary")
    url = array_join(
        transform(
            split("url", r"(?=[\x00-\x20\x7F])|(?<=[\x00-\x20\x7F])"), _percent_encode
        ),
        "",
    )
    head_template = _LINE.join(
        [
            "HTTP/1.1 200 OK",
            "Content-Type: text/html; charset=utf-8",
            "Content-Length: %d",
            "",
            "",
        ]
    )
    records = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif(url, lit("")), lit("about:blank")).alias("url"),
        lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")).alias(
            "captured_at"
        ),
        lit(RESPONSE).alias("record_type"),
        payload_digest(payload).alias("payload_digest"),
        *(
            lit(None).cast("string").alias(f"refers_to_{suffix}")
            for suffix in ("id", "url", "date")
        ),
        format_string(head_template, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )
    return records.withColumn("record_id", _record_id(lit("capture")))


def deduplicate(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Keep the first response for each payload of at least ``min_bytes`` and convert its duplicates to revisits.

    Responses are ordered by ``page_id`` (nulls last), then capture time. Rows whose headers are all identical to
    the first response remain responses. Every record gets a new ID. Existing revisits are updated to reference
    the response that now stores their payload, or keep their reference if there is none.
    """
    records = records.withColumn("record_id", _record_id(lit(uuid.uuid4().hex)))
    is_eligible = (col("record_type") == REVISIT) | (F.length("payload") >= min_bytes)
    headers = _select_headers(
        records.where(is_eligible | (col("record_type") == RESPONSE))
    )
    first_response = col("first")
    is_duplicate = (
        first_response.isNotNull()
        & is_eligible
        & (col("record_id") != first_response["record_id"])
    )
    revisit_values = {
        "record_type": lit(REVISIT),
        "refers_to_id": first_response["record_id"],
        "refers_to_url": first_response["url"],
        "refers_to_date": first_response["captured_at"],
        "payload": lit(b""),
    }
    updates = {
        name: when(is_duplicate, value).otherwise(col(name))
        for name, value in revisit_values.items()
    }
    duplicate_digests = write_and_reread(_first_responses(headers), "warc_repeats")
    return (
        sparse_lookup(records, duplicate_digests, "payload_digest")
        .withColumns(updates)
        .drop("first")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return record headers with the full payload size (``payload_bytes``) and each revisit's ``refers_to`` page ID.

    Both are null for a revisit with no matching response.
    """
    headers = write_and_reread(_select_headers(records), "warc_headers")
    is_revisit = col("record_type") == REVISIT
    first_response = col("first")
    resolved_cols = {
        "payload_bytes": when(is_revisit, first_response["payload_bytes"]).otherwise(
            col("payload_bytes")
        ),
        "refers_to": when(is_revisit, first_response["page_id"]),
    }
    return (
        lookup(headers, _first_responses(headers), ["payload_digest"])
        .withColumns(resolved_cols)
        .drop("first")
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Restore each revisit's payload from the response with the same digest, or set it to null if there is none."""
    revisits = records.where(col("record_type") == REVISIT)
    payloads = records.where(col("record_type") == RESPONSE).select(
        "payload_digest", "payload"
    )
    referenced = payloads.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "semi"
    )
    restored = lookup(
        revisits.drop("payload"),
        referenced.dropDuplicates(["payload_digest"]),
        ["payload_digest"],
    )
    return records.where(col("record_type") != REVISIT).unionByName(restored)


def write_archives(records: DataFrame, output_dir: str) -> None:
    """Write records to a new directory, with one ``.warc.gz`` file per partition and one gzip member per record."""
    fields = {
        **{name: col(name) for name in _HEADER_BY_COLUMN},
        "payload_digest": concat(lit("sha1:"), "payload_digest"),
    }
    block = concat("http_head", "payload")
    warc_header = concat_ws(
        _LINE,
        lit("WARC/1.1"),
        *(
            concat(lit(f"{header}: "), fields[name].cast("string"))
            for name, header in _HEADER_BY_COLUMN.items()
        ),
        when(col("record_type") == REVISIT, f"WARC-Profile: {_REVISIT_PROFILE}"),
        lit("Content-Type: application/http; msgtype=response"),
        concat(lit("Content-Length: "), F.length(block).cast("string")),
    )
    record = concat(
        warc_header.cast("binary"), lit(_BLANK_LINE), block, lit(_BLANK_LINE)
    )
    compress = make_text_udf(
        lambda part: [_gzip_without_last_byte(raw) for raw in part.to_pylist()],
        "binary",
        _SLICE_BYTES,
    )
    records.select(compress(record).cast("string")).write.option("lineSep", "\0").text(
        output_dir
    )

    fs = FileSystemClient(records.sparkSession)
    stems = [
        f"{output_dir}/{name.removesuffix('.txt')}"
        for name in fs.names(output_dir)
        if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(lambda stem: fs.rename(f"{stem}.txt", f"{stem}.warc.gz"), stems))


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from a directory of ``.warc.gz`` files, skipping other record types.

    Each file is streamed by a single task, so files can be any size. Response digests are recomputed from the
    payload rather than trusted from the header. A truncated or non-WARC file fails the job.
    """
    chunks = spark.read.options(
        lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    ).text(input_dir)
    chunks = chunks.select(
        col("_metadata.file_path").alias("file"), col("value").cast("binary")
    )
    parsed = chunks.mapInArrow(
        _parse_batches, "fields map<string,string>, http_head binary, payload binary"
    )

    columns = {
        name: try_element_at("fields", lit(header.lower()))
        for name, header in _HEADER_BY_COLUMN.items()
    }
    header_digest = upper(substring_index(columns["payload_digest"], ":", -1))
    columns["payload_digest"] = when(
        columns["record_type"] == REVISIT, header_digest
    ).otherwise(payload_digest("payload"))
    columns["page_id"] = columns["page_id"].try_cast("long")
    return parsed.withColumns(columns).select(
        *(field.split()[0] for field in RECORD_SCHEMA.split(", "))
    )


def _percent_encode(part: Column) -> Column:
    return when(
        part.rlike(r"\A[\x00-\x20\x7F]"), concat(lit("%"), F.hex(part))
    ).otherwise(part)


def _record_id(salt: Column) -> Column:
    """Derive a deterministic UUID from the salt and record headers, so task retries produce the same ID."""
    hex_digest = md5(
        to_json(
            array(
                salt,
                col("page_id").cast("string"),
                "url",
                "captured_at",
                "payload_digest",
            )
        )
    )
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _select_headers(records: DataFrame) -> DataFrame:
    return records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
        "http_head", "payload"
    )


def _first_responses(headers: DataFrame) -> DataFrame:
    """Return the headers of the ``first`` response for each digest shared by multiple records."""
    sort_key = struct(
        isnull("page_id").alias("no_id"),
        "page_id",
        "captured_at",
        "url",
        "record_id",
        "payload_bytes",
    )
    first_response = F.min(when(col("record_type") == RESPONSE, sort_key))
    by_digest = headers.groupBy("payload_digest").agg(
        first_response.alias("first"), count("*").alias("records")
    )
    return by_digest.where(col("records") > 1).drop("records")


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which the text writer adds back as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is nonzero, an empty
    member is appended so that the output still ends in zero.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "fields": pa.map_(pa.string(), pa.string()),
            "http_head": pa.binary(),
            "payload": pa.binary(),
        }
    )
    chunks = (
        chunk
        for batch in batches
        for start in range(0, len(batch), 256)
        for chunk in zip(
            *(column.to_pylist() for column in batch.slice(start, 256).columns)
        )
    )
    rows, buffered_bytes = [], 0
    for fields, block in _parse_records(chunks):
        if fields.get("warc-type") in (RESPONSE, REVISIT):
            http_head, separator, payload = (
                block.partition(_BLANK_LINE)
                if block.startswith(b"HTTP/")
                else (b"", b"", block)
            )
            rows.append(
                {
                    "fields": list(fields.items()),
                    "http_head": http_head + separator,
                    "payload": payload,
                }
            )
            buffered_bytes += len(block) + 512
        if buffered_bytes >= _SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_records(
    chunks: Iterable[tuple[str, bytes]],
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and blocks, from files cut at blank lines. Only Content-Length says where a block ends."""
    current_file = None
    fields = None
    buffer = bytearray()
    for file, chunk in chunks:
        if file != current_file and fields is not None:
            break
        current_file = file
        buffer += chunk + _BLANK_LINE
        if fields is None:
            version, *lines = buffer.decode(errors="replace").strip().split(_LINE)
            buffer.clear()
            if not version:
                continue
            fields = {
                name.lower(): value.strip(" \t")
                for name, _, value in (line.partition(":") for line in lines)
            }
            if (
                not version.startswith("WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise ValueError(f"{file} has no WARC header where one should be.")
        elif len(buffer) >= (length := int(fields["content-length"])) + 2:
            yield fields, bytes(buffer[:length])
            fields = None
            buffer.clear()
    if fields is not None:
        raise ValueError(f"{current_file} ends in the middle of a record.")
