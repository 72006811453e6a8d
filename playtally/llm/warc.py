"""Read and write WARC 1.1 web archives, with segmented records, chunked HTTP bodies and revisit records.

I/O goes through Spark's built-in file sources, so archives can be stored on any file system that Spark supports,
and task retries leave no duplicate output. The segments of one record may span multiple archives.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.frames import Columns, map_partitions, map_slices, stored
from playtally.operators.lookup import join_lookup
from playtally.sources.folders import Folder

SEGMENT_BYTES = 16 * 2**10
CHUNK_BYTES = 4 * 2**10
ARCHIVE_BYTES = 64 * 2**20
MIN_REVISIT_BYTES = 100

_MAX_SEGMENT_BYTES = 8 * 2**20
_RECORDS_PER_BATCH = 128
_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")

# Record-level columns mapped to their WARC header fields. The page id is an extension field.
_RECORD_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "refers_to_id": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_SEGMENT_FIELDS = {
    "origin_id": "warc-segment-origin-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def unchunked(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, dropping extensions and trailers. Return None if the framing is malformed."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[header.end() : end])
        offset = end + 2
    return None


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_page_records(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    """Yield the header fields and content block of each WARC record for a page."""
    record_id = _make_record_id(page["name"])
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
    }
    first_fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["original"]:
        yield first_fields | {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["original"]),
        }, _HTTP_RESPONSE_HEADER
        return
    block = _HTTP_RESPONSE_HEADER + encode_chunked(page["payload"], chunk_bytes)
    yield first_fields | {
        "WARC-Segment-Number": 1 if len(block) > segment_bytes else None
    }, block[:segment_bytes]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(f"{page['name']}/{segment_number}"),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield fields, block[start : start + segment_bytes]


def _gzip_record(fields: dict, block: bytes) -> bytes:
    """Compress a record as its own gzip member, omitting the zero byte that ends every member under 16 MiB.

    Spark's text writer restores that byte as its line separator.
    """
    fields = fields | {"Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    member = gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block),
        compresslevel=1,
        mtime=0,
    )
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add a record key (`name`) to each page, and mark duplicate payloads with the key of their `original`."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    keyed_pages = (
        pages.select("page_id", "url", payload.alias("payload"))
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn(
            "name", F.sha2(F.to_json(F.struct("page_id", "url", "digest")), 256)
        )
    )
    candidates = keyed_pages.filter(F.octet_length("payload") >= min_revisit_bytes)
    fingerprints = stored(candidates.select("page_id", "name", "digest"))
    original_key = F.min(F.struct(F.col("page_id").isNull(), "page_id", "name"))["name"]
    originals = fingerprints.groupBy("digest").agg(
        original_key.alias("original"), F.count("*").alias("copies")
    )
    revisits = join_lookup(
        fingerprints, stored(originals.filter("copies > 1").drop("copies")), "digest"
    )
    return keyed_pages.join(
        stored(
            revisits.filter("name <> original").select("name", "original").distinct()
        ),
        "name",
        "left",
    )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write each row of `page_id`, `url` and `html` as a record to .warc.gz files in the new directory `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id (nulls last) is
    written as a response and the others as revisits. A response over `segment_bytes` is split into continuation
    records, so no archive holds more than `archive_bytes` of content blocks, regardless of page size. Null html
    becomes an empty payload, a null or empty url becomes about:blank, and duplicate rows produce identical records.
    Other columns are ignored. Empty input writes no records.
    """
    if not 0 < segment_bytes <= min(archive_bytes, _MAX_SEGMENT_BYTES):
        raise ValueError(
            f"A segment must fit in an archive and hold 1 to {_MAX_SEGMENT_BYTES} bytes."
        )
    folder = Folder(pages.sparkSession, path).claim()
    if folder is None:
        raise FileExistsError(f"{path} exists already.")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_pages(batch: pa.RecordBatch) -> Columns:
        records = (
            _build_page_records(page, date, segment_bytes, chunk_bytes)
            for page in batch.to_pylist()
        )
        return [
            [
                _gzip_record(*record)
                for page_records in records
                for record in page_records
            ]
        ]

    lines = map_slices(
        _mark_revisits(pages, min_revisit_bytes), serialize_pages, "line binary"
    )
    writer = lines.select(F.col("line").cast("string")).write.mode("append")
    writer.option("maxRecordsPerFile", archive_bytes // segment_bytes).text(
        path, compression="none", lineSep="\0"
    )
    for name in folder.names():
        folder.move_file(name, folder, name.removesuffix(".txt") + ".warc.gz")


def _parse_archive(content: pa.Buffer) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and block from a plain or gzipped archive."""
    stream: BinaryIO = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a record, not {line[:40]!r}")
        fields, name = {}, ""
        while (field := stream.readline().decode(errors="replace")).strip():
            if field[0] in " \t":
                fields[name] = f"{fields[name]} {field.strip()}".strip()
            else:
                name, _, value = field.partition(":")
                fields[name := name.strip().lower()] = value.strip()
        block = stream.read(length := int(fields["content-length"]))
        if len(block) != length:
            raise ValueError("its last record is cut off")
        yield fields, block


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records from the .warc and .warc.gz files under `path`, without reassembling segments.

    Each task holds one compressed archive in memory at a time. A malformed archive raises an error.
    """
    columns = _RECORD_FIELDS | _SEGMENT_FIELDS

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file_path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            parsed = _parse_archive(content.as_buffer())
            rows = (
                (*map(fields.get, columns.values()), block) for fields, block in parsed
            )
            try:
                yield from (
                    list(zip(*row_batch))
                    for row_batch in batched(rows, _RECORDS_PER_BATCH)
                )
            except (ValueError, KeyError, EOFError, OSError) as error:
                raise ValueError(
                    f"{file_path} is not a readable web archive: {error}"
                ) from error

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = ", ".join([*(f"{column} string" for column in columns), "block binary"])
    records = map_partitions(files.select("path", "content"), parse_archives, schema)
    return records.withColumns(
        {
            n: F.col(n).try_cast("long")
            for n in ("page_id", "segment_number", "total_length")
        }
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Return one row per logical record, with either its complete `block` or a `problem` and a null block.

    Segments are grouped by origin id and sorted by number. They must be numbered contiguously from 1, and their
    lengths must sum to the total declared by the last one. Identical continuations are deduplicated. Only segmented
    records are shuffled, and each group holds a single logical record.
    """
    segment_number = F.col("segment_number")
    segments = F.col("segments")
    # Strings preserve arbitrary bytes and, unlike binaries, an array of them can be concatenated in one step.
    segment = F.struct(
        segment_number, "total_length", F.col("block").cast("string").alias("block")
    )
    grouped = (
        records.filter(segment_number.isNotNull())
        .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(
            F.sort_array(F.collect_set(segment)).alias("segments"),
            F.max(
                F.when(
                    segment_number == 1,
                    F.struct(*_RECORD_FIELDS).dropFields("record_id"),
                )
            ).alias("head"),
            F.greatest(F.count_if(segment_number == 1), F.lit(1)).alias("copies"),
        )
    )
    block = F.concat_ws("", segments["block"]).cast("binary")
    total_length = F.element_at(segments, -1)["total_length"]
    is_contiguous = segments["segment_number"] == F.sequence(
        F.lit(1), F.size(segments).cast("long")
    )
    problem = F.when(
        ~is_contiguous | total_length.isNull(), "missing or conflicting segments"
    )
    problem = problem.when(F.octet_length(block) != total_length, "wrong total length")
    reassembled = grouped.select(
        "record_id",
        "head.*",
        F.when(problem.isNull(), block).alias("block"),
        problem.alias("problem"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
    )
    unsegmented = records.filter(segment_number.isNull()).select(
        *_RECORD_FIELDS, "block"
    )
    return unsegmented.unionByName(reassembled.drop("copy"), allowMissingColumns=True)


def _extract_http_payload(block: bytes) -> bytes | None:
    headers, separator, body = block.partition(b"\r\n\r\n")
    if not separator:
        return None
    return unchunked(body) if _CHUNKED_ENCODING_PATTERN.search(headers) else body


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from the archives under `path`, returning no rows if there are none.

    Columns: `record_id`, `record_type`, `page_id`, `url`, `refers_to_id`, `problem` and `payload`. A response has
    either a problem or a payload, verified against its hex SHA-256 digest if one is declared. For revisits, see
    `resolve_revisits`. Continuations missing their first segment are reported as a problem under their origin id.
    """
    records = reassemble_segments(read_records(spark, path))
    captures = records.filter(
        "record_type IN ('response', 'revisit') OR problem IS NOT NULL"
    ).select(
        *_RECORD_FIELDS,
        "problem",
        F.when(F.col("record_type") == "response", F.col("block")).alias("payload"),
    )

    def decode_payloads(batch: pa.RecordBatch) -> Columns:
        *metadata, blocks = batch.columns
        return *metadata, [
            None if block is None else _extract_http_payload(block)
            for block in blocks.to_pylist()
        ]

    expected_digest = F.regexp_extract(
        F.lower("stated_digest"), "^sha-?256:([0-9a-f]{64})$", 1
    )
    problem = F.coalesce(
        "problem",
        F.when(
            (F.col("record_type") == "response") & F.col("payload").isNull(),
            "broken HTTP framing",
        ),
        F.when(
            (expected_digest != "") & (expected_digest != F.sha2("payload", 256)),
            "wrong digest",
        ),
    )
    validated = map_slices(
        captures, decode_payloads, captures.schema.toDDL()
    ).withColumn("problem", problem)
    return validated.withColumn(
        "payload", F.when(F.col("problem").isNull(), F.col("payload"))
    ).drop("stated_digest")


def resolve_revisits(captures: DataFrame, *inherited_cols: str) -> DataFrame:
    """Join each revisit to its response, copying `inherited_cols` and adding the response's page id as `refers_to`.

    Inherit `payload` to get full pages, or first extract what is needed from it to make the join much smaller.
    A revisit without a valid response gets a `problem`. Skewed join keys (heavily revisited responses) are salted.
    """
    captures = stored(captures)
    is_revisit = F.col("record_type") == "revisit"
    revisits = captures.filter(is_revisit)
    responses = (
        captures.filter("record_type = 'response' AND problem IS NULL")
        .select(
            F.col("record_id").alias("refers_to_id"),
            F.struct("page_id", *inherited_cols).alias("response"),
        )
        .join(revisits.select("refers_to_id").distinct(), "refers_to_id", "left_semi")
    )
    response = F.col("response")
    resolved = join_lookup(
        revisits, stored(responses.dropDuplicates(["refers_to_id"])), "refers_to_id"
    ).withColumns(
        {
            **{name: response[name] for name in inherited_cols},
            "problem": F.coalesce(
                "problem", F.when(response.isNull(), "response not found")
            ),
            "refers_to": response["page_id"],
        }
    )
    non_revisits = captures.filter(~is_revisit.eqNullSafe(True))
    return non_revisits.unionByName(resolved.drop("response"), allowMissingColumns=True)
