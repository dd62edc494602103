"""Convert legacy ARC crawls to WARC files with deduplicated payloads.

The first pass lists every record with its payload digest. Spark then selects one original per digest,
and the second pass rewrites each file, storing duplicates as revisit records. Payloads are never shuffled.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from tillwise.llm.archive_formats import (
    ArcRecord,
    read_arc,
    read_warc,
    sha1_base32,
    split_http,
    encode_warc_record,
)
from tillwise.llm.files import open_stream, write_atomically
from tillwise.llm.frames import (
    arrow_schema,
    skew_join_aggregate,
    materialise,
    to_arrow_table,
)
from tillwise.sources.storage import exists

LISTING_SCHEMA = (
    "path string, record_no long, record_id string, url string, date string, http_head string, "
    "payload_bytes long, payload_digest string, problem string"
)
WARC_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, refers_to string, "
    "payload_digest string, http_head string, payload binary"
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS_PER_BATCH = 256


class ConversionResult(NamedTuple):
    """The output WARC `files` (`path`, `source`) and any `problems` (`path`, `record_no`, `url`, `problem`)."""

    files: DataFrame
    problems: DataFrame


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` of each file in a folder or matching a glob pattern."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def convert_archives(
    archives: DataFrame,
    folder: str,
    precedence: Column | str = "date",
    min_revisit_bytes: int = 0,
) -> ConversionResult:
    """Convert each plain or gzipped ARC file in the `path` column to a WARC file in the new `folder`.

    A version block becomes `warcinfo`, an HTTP capture `response`, and any other capture `resource`.
    Among responses with identical payloads of at least `min_revisit_bytes`, including empty ones, the one
    with the lowest `precedence` keeps the payload and the others become `revisit` records. `precedence` is
    an expression over `LISTING_SCHEMA`; nulls sort first, and ties go to the earlier path and position.

    Record ids are derived from the source, so reruns produce byte-identical output. Records are never
    truncated. Corrupt records are reported, and the rest of their file is still read. Null and
    duplicate paths are ignored, as are other columns.
    """
    if exists(archives.sparkSession, folder):
        raise FileExistsError(f"{folder} already exists")
    paths = materialise(archives.select("path").dropna().distinct())
    listing = materialise(
        _flat_map_files(paths, _list_arc_records, LISTING_SCHEMA).withColumn(
            "precedence", struct(precedence)
        )
    )
    responses = listing.filter(
        (col("http_head") != "") & (col("payload_bytes") >= min_revisit_bytes)
    )
    capture = struct("precedence", "path", "record_no", "record_id", "url", "date")
    payloads = responses.groupBy("payload_digest").agg(
        F.min(capture).alias("original"), count("*").alias("captures")
    )
    with_originals = skew_join_aggregate(
        responses, payloads.filter("captures > 1"), "payload_digest"
    )
    duplicates = with_originals.filter("record_id != original.record_id")
    revisit = struct("record_no", "original.record_id", "original.url", "original.date")
    revisits = duplicates.groupBy("path").agg(collect_list(revisit).alias("revisits"))
    output_files = _flat_map_files(
        paths.join(revisits, "path", "left"),
        partial(_convert_archive, folder),
        "path string, source string",
    )
    problems = listing.filter("problem is not null").select(
        "path", "record_no", "url", "problem"
    )
    return ConversionResult(materialise(output_files), problems)


def read_warc_records(files: DataFrame) -> DataFrame:
    """Read the WARC files in the `path` column as one `WARC_RECORD_SCHEMA` row per record, verifying SHA-1 block digests."""
    return _flat_map_files(files.select("path"), _read_records, WARC_RECORD_SCHEMA)


def _flat_map_files(
    files: DataFrame, process_file: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `process_file` over `files`, passing columns as keyword arguments. Files are spread evenly across tasks."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in process_file(**file)
        )
        for chunk in batched(rows, RECORDS_PER_BATCH):
            yield from to_arrow_table(chunk, output_schema).to_batches()

    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartitionByRange(n_partitions, "path").mapInArrow(
        process_partition, schema
    )


def _make_record_id(path: str, record_no: int, record: ArcRecord) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path} {record_no} {record.date} {record.url}').urn}>"


def _list_arc_records(path: str) -> Iterator[tuple]:
    with open_stream(path) as stream:
        for record_no, record in enumerate(read_arc(stream)):
            http_head, payload = split_http(record.content)
            id_fields = (
                path,
                record_no,
                _make_record_id(path, record_no, record),
                record.url,
                record.date,
            )
            yield *id_fields, http_head.decode("latin-1"), len(payload), sha1_base32(
                payload
            ), record.problem


def _convert_archive(
    folder: str, path: str, revisits: list[dict[str, Any]] | None
) -> Iterator[tuple]:
    stem = re.sub(
        r"\.arc(\.gz)?$|[^\w.-]", "", posixpath.basename(path), flags=re.ASCII
    )
    # Add a hash of the source path because crawls reuse file names across folders.
    output_path = (
        f"{folder}/{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:16]}.warc.gz"
    )
    write_atomically(
        output_path,
        _generate_warc_records(
            path, {revisit["record_no"]: revisit for revisit in revisits or ()}
        ),
    )
    yield output_path, path


def _generate_warc_records(
    path: str, originals: dict[int, dict[str, Any]]
) -> Iterator[bytes]:
    warcinfo_id = None
    with open_stream(path) as stream:
        for record_no, record in enumerate(read_arc(stream)):
            if record.problem:
                continue
            id_fields = {
                "WARC-Record-ID": _make_record_id(path, record_no, record),
                "WARC-Date": record.date,
            }
            if record.describes_file:
                warcinfo_id = id_fields["WARC-Record-ID"]
                fields, block = _to_warcinfo_record(record)
            else:
                fields, block = _to_capture_record(record, originals.get(record_no))
                fields["WARC-Warcinfo-ID"] = warcinfo_id
            yield encode_warc_record(fields | id_fields, block)


def _to_warcinfo_record(record: ArcRecord) -> tuple[dict[str, str | None], bytes]:
    header_lines = (
        line
        for line in record.content.decode(errors="replace").splitlines()
        if line.strip()
    )
    lines = [
        "format: WARC File Format 1.1",
        f"arc-file: {record.url}",
        *(f"arc-header: {line}" for line in header_lines),
    ]
    return {
        "WARC-Type": "warcinfo",
        "Content-Type": "application/warc-fields",
    }, "\r\n".join([*lines, ""]).encode()


def _to_capture_record(
    record: ArcRecord, original: dict[str, Any] | None
) -> tuple[dict[str, str | None], bytes]:
    http_head, payload = split_http(record.content)
    content_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    fields = {
        "WARC-Type": "revisit" if original else "response" if http_head else "resource",
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": record.ip,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": (
            "application/http;msgtype=response" if http_head else content_type
        ),
    }
    if original is None:
        return fields, record.content
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return fields | revisit_fields, http_head


def _read_records(path: str) -> Iterator[tuple]:
    with open_stream(path) as stream:
        for fields, block in read_warc(stream):
            expected_digest = fields.get("warc-block-digest", "")
            if (
                re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest)
                and expected_digest != f"sha1:{sha1_base32(block)}"
            ):
                raise ValueError(
                    f"record {fields.get('warc-record-id')} of {path} does not match its digest"
                )
            http_head, payload = split_http(block)
            header_values = (
                fields.get(f"warc-{name}")
                for name in ("record-id", "type", "target-uri", "date", "refers-to")
            )
            payload_digest = (
                fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
            )
            yield *header_values, payload_digest, http_head.decode("latin-1"), payload
