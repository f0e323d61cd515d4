"""Read and write web archives (WARC 1.1, ISO 28500), and group their records into captures.

Each task streams its files through Arrow's file systems, so memory use stays low regardless of archive size.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scoreloom.llm.texts import SLICE_BYTES
from scoreloom.operators.lookup import broadcast_if_small, join_lookup_table
from scoreloom.runtime import filesystem
from scoreloom.runtime.workspace import materialize, staging
from scoreloom.sinks.named_files import resolve_arrow_path, write_file_atomically

# A capture consists of one primary record and its companion records.
PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
COMPANION_RECORD_TYPES = ("request", "metadata")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "start_line": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_HOST_AND_PATH_PATTERN = re.compile(r"(?:[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*))?([^#]*)")
_END_OF_HEADERS_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]{1,15}) *(?:;[^\r\n]*)?\r\n")


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write response, request and metadata records for each page (``page_id``, ``url``, ``html``) to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    the response and the others as revisits of it. A null html is treated as empty, a null url as ``about:blank``, and
    a null id sorts lowest. Duplicate rows get the same record ids, other columns are ignored, and empty input produces
    an empty directory. Each task atomically writes one file with a gzip member per record; a retried task overwrites
    its own file.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    uri = filesystem.make_folder(spark, output_dir)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS BINARY) AS payload"
    )
    rows = rows.selectExpr(
        "*", "sha1(payload) AS digest", "xxhash64(payload) AS checksum"
    )
    rows = rows.withColumn(
        "capture", F.md5(F.to_json(F.struct("page_id", "url", "digest", "checksum")))
    )
    originals = rows.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest", "checksum"
    )
    originals = originals.agg(
        F.max(F.struct("page_id", "capture", "url")).alias("original"),
        F.count("*").alias("n"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            fields = {
                "WARC-Date": date,
                "WARC-Filename": name,
                "Content-Type": "application/warc-fields",
            }
            warcinfo = _serialize_record(
                "warcinfo", f"{uri}/{name}", fields, b"format: WARC File Format 1.1\r\n"
            )
            chunks = (
                batch[i : i + 256]
                for batch in chain([first], batches)
                for i in range(0, len(batch), 256)
            )
            captures = (
                _serialize_capture(page, date)
                for chunk in chunks
                for page in chunk.to_pylist()
            )
            write_file_atomically(
                *resolve_arrow_path(uri), name, chain([warcinfo], captures)
            )
            yield pa.record_batch({"file": [name]})

    with staging(spark) as stage:
        with_originals = join_lookup_table(
            rows, stage(originals.where("n > 1").drop("n")), ["digest", "checksum"]
        )
        with_originals.mapInArrow(write_partition, "file STRING").write.format(
            "noop"
        ).mode("append").save()


def _make_record_id(record_type: str, key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type}:{key}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", _URI_SAFE_CHARS)


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _serialize_record(
    record_type: str, key: str, fields: Mapping[str, str], block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(record_type, key),
        **fields,
        "Content-Length": len(block),
    }
    header = "".join(f"{field}: {value}\r\n" for field, value in fields.items())
    return zlib.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", level=3, wbits=31
    )


def _serialize_capture(page: dict, date: str) -> bytes:
    key = page["capture"]
    payload = page["payload"]
    original = page["original"]
    target_uri = _encode_target_uri(page["url"])
    common = {"WARC-Date": date, "WARC-Target-URI": target_uri}
    fields = {
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["digest"])),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    record_type = "revisit" if original and original["capture"] != key else "response"
    if record_type == "revisit":
        payload = b""
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id("response", original["capture"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    primary_record = _serialize_record(
        record_type, key, common | fields, http_header.encode() + payload
    )

    common["WARC-Concurrent-To"] = _make_record_id(record_type, key)
    host, path = _HOST_AND_PATH_PATTERN.match(target_uri).groups("")
    request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    metadata = (
        b"" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n".encode()
    )
    return (
        primary_record
        + _serialize_record(
            "request",
            key,
            common | {"Content-Type": "application/http; msgtype=request"},
            request,
        )
        + _serialize_record(
            "metadata",
            key,
            common | {"Content-Type": "application/warc-fields"},
            metadata,
        )
    )


def read_warc(spark: SparkSession, input_dir: str, strict: bool = True) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a directory into one ``RECORD_SCHEMA`` row per record.

    ``start_line`` and ``headers`` (with lowercase names) are parsed from the HTTP message or WARC fields in the content
    block. ``payload`` is the remainder, with any chunked transfer encoding removed. ``payload_digest`` is its hex
    SHA-1, except for revisits, which use their declared digest. A corrupt file fails the job if ``strict`` is true;
    otherwise its last row has the record type ``damaged``. Each file is read by a single task.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for uri in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            for row in _read_file_records(uri, strict):
                rows.append(row)
                if (
                    batch_bytes := batch_bytes + 1024 + row.get("payload_bytes", 0)
                ) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("_metadata.file_path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _read_file_records(uri: str, strict: bool) -> Iterator[dict]:
    fs, path = resolve_arrow_path(uri)
    with io.BufferedReader(fs.open_input_stream(path)) as stream:
        try:
            for line in stream:
                if line.startswith(b"WARC/"):
                    yield {"file": uri, **_parse_record(stream)}
                elif line.strip():
                    raise ValueError("a record does not begin with a WARC version")
        except (OSError, KeyError, ValueError) as error:
            if strict:
                raise ValueError(f"{uri} is damaged: {error}") from error
            yield {"file": uri, "record_type": "damaged", "start_line": str(error)}


def _fields(raw_headers: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated names with commas."""
    fields, name = {}, None
    for line in raw_headers.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in bounded chunks, so a corrupt length cannot allocate more memory than the file holds."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, SLICE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("a record is cut off, or has a wrong length")
    return b"".join(chunks)


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    A body that is not validly chunked is returned unchanged, because some crawlers decode it but keep the header.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (length := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + length
        chunks.append(body[size_match.end() : offset])
    return body


def _parse_record(stream: BinaryIO) -> dict:
    fields = _fields(b"\n".join(iter(lambda: stream.readline().rstrip(b"\r\n"), b"")))
    length = int(fields["content-length"])
    content_type = fields.get("content-type", "")
    payload = _read_block(stream, length)
    start_line = None
    headers = {}
    if content_type.startswith("application/http"):
        raw_headers, payload = _END_OF_HEADERS_PATTERN.split(payload, maxsplit=1)
        start_line, _, raw_headers = raw_headers.partition(b"\n")
        start_line = start_line.decode(errors="replace").strip()
        headers = _fields(raw_headers)
        if headers.get("transfer-encoding", "").lower().endswith("chunked"):
            payload = _decode_chunked_body(payload)
    elif content_type.startswith("application/warc-fields"):
        headers, payload = _fields(payload), b""
    digest = hashlib.sha1(payload).hexdigest()
    if fields["warc-type"] == "revisit":
        algorithm, _, value = (
            fields.get("warc-payload-digest", "").lower().partition(":")
        )
        digest = (
            None
            if algorithm != "sha1"
            else value if len(value) == 40 else base64.b32decode(value, True).hex()
        )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "date": fields.get("warc-date"),
        "target_uri": fields.get("warc-target-uri"),
        "concurrent_to": re.findall("<[^>]*>", fields.get("warc-concurrent-to", "")),
        "refers_to": fields.get("warc-refers-to"),
        "start_line": start_line,
        "headers": headers,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def assemble_captures(records: DataFrame, companions_per_row: int = 1000) -> DataFrame:
    """Group records into one row per capture: ``capture_id``, ``part``, ``response``, ``requests`` and ``metadata``.

    Records are joined on their concurrent-to ids, in either direction and across files; metadata may also be linked
    through the request. A companion linked to several captures is assigned to the one with the fewest hops, then the
    smallest id. An unlinked companion becomes a capture with a null response. Records are deduplicated by id, and
    those with a null id are dropped. A capture with more than ``companions_per_row`` companions is split across
    additional rows with ``part`` greater than 0.

    ``records`` is scanned several times, so pass a materialized table. All its columns are kept in the nested structs,
    and responses are shuffled only once.
    """
    rows = records.select(
        "record_id", "record_type", "concurrent_to", F.struct("*").alias("record")
    )
    rows = rows.where("record_id IS NOT NULL")
    primaries = rows.where(F.col("record_type").isin(*PRIMARY_RECORD_TYPES))
    primaries = primaries.selectExpr(
        "record_id AS capture_id", "0L AS part", "record AS response"
    )
    companions = rows.where(F.col("record_type").isin(*COMPANION_RECORD_TYPES)).select(
        "record_id", "record"
    )

    references = rows.selectExpr("record_id AS a", "explode(concurrent_to) AS b")
    edges = references.selectExpr("stack(2, a, b, b, a) AS (record_id, other)")
    one_hop = edges.join(
        primaries, F.expr("other = capture_id"), "left_semi"
    ).withColumnRenamed("other", "capture_id")
    one_hop = one_hop.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
    two_hop = edges.join(
        one_hop.withColumnRenamed("record_id", "other"), "other"
    ).where("record_id != capture_id")
    links = one_hop.withColumn("hops", F.lit(1)).union(
        two_hop.selectExpr("record_id", "capture_id", "2")
    )
    links = materialize(
        links.groupBy("record_id").agg(
            F.expr("min(struct(hops, capture_id)).capture_id AS capture_id")
        )
    )

    part_counts = links.groupBy("capture_id").agg(
        F.ceil(F.count("*") / companions_per_row).alias("parts")
    )
    links = links.join(
        broadcast_if_small(materialize(part_counts.where("parts > 1"))),
        "capture_id",
        "left",
    )
    companion_groups = (
        companions.dropDuplicates(["record_id"])
        .join(links, "record_id", "left")
        .groupBy(
            F.coalesce("capture_id", "record_id").alias("capture_id"),
            F.expr("pmod(xxhash64(record_id), coalesce(parts, 1)) AS part"),
        )
        .agg(
            F.expr(
                "array_sort(collect_list(record), (a, b) -> if(a.record_id < b.record_id, -1, 1)) AS companions"
            )
        )
    )
    captures = primaries.dropDuplicates(["capture_id", "part"]).join(
        companion_groups, ["capture_id", "part"], "full"
    )
    filter_by_type = "filter(coalesce(companions, array()), record -> record.record_type = '{}') AS {}".format
    return captures.selectExpr(
        "capture_id",
        "part",
        "response",
        filter_by_type("request", "requests"),
        filter_by_type("metadata", "metadata"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column holding the full row of the capture that each revisit refers to.

    ``captures`` should be a materialized table. Any existing ``original`` column is replaced. The value is null for
    other captures and for revisits whose original is missing. Revisits of the same original are spread across tasks to
    avoid skew. Empty input produces empty output.
    """
    captures = captures.drop("original")
    target = F.when(
        F.col("response.record_type") == "revisit", F.col("response.refers_to")
    )
    revisits = captures.where(target.isNotNull()).select(
        target.alias("target"), F.struct("*").alias("revisit")
    )
    primaries = captures.where("response.record_type IS NOT NULL")
    originals = primaries.selectExpr("capture_id AS target", "struct(*) AS original")
    originals = materialize(
        originals.join(revisits.select("target").distinct(), "target", "left_semi")
    )
    resolved = join_lookup_table(revisits, originals, ["target"]).select(
        "revisit.*", "original"
    )
    return resolved.unionByName(
        captures.where(target.isNull()), allowMissingColumns=True
    )
