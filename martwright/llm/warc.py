"""Read and write web pages as dictionary-compressed WARC archives (``.warc.zst``)."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.texts import SLICE_BYTES, text_of, text_slices
from martwright.llm.warc_format import (
    EMPTY_FRAME,
    dictionary_frame,
    read_records,
    record_compressor,
    split_http_message,
    train_dictionary,
)
from martwright.operators.checks import DataError, require_no_violations
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import first_per_key
from martwright.sources.files import exists, touch

_RECORD_SCHEMA = """
    archive string, offset long, length long, record_id string, record_type string, captured_at string, url string,
    page_id long, refers_to long, payload_digest string, payload_bytes long, payload binary"""

# Train the dictionary on record prefixes only; later bytes compress better against the record's own earlier content.
_SAMPLE_BYTES = 16 << 10


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. The dictionary is trained on at most ``sample_records``
    records. The writer rolls over to a new archive at ``archive_bytes``; each task buffers one archive in memory.
    """

    min_revisit_bytes: int = 100
    sample_records: int = 2000
    dictionary_bytes: int = 110 << 10
    level: int = 6
    archive_bytes: int = 32 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a folder that must not already exist.

    A compression dictionary is trained on the records and stored at the start of every archive. Each record is a
    separate frame to allow random access, while the dictionary factors out the markup and headers that records share.

    Archives go through Spark's text writer, so any Spark file system works and failed tasks leave no partial output.
    Each archive is written as a single line, with an empty frame as the line separator, so every part file under
    ``records`` is a complete ``.warc.zst`` archive. Part files are not renamed, because a rename is a copy on object
    stores. The ``manifest`` of file names and sizes is written last and commits the output for readers.

    Empty input produces a folder with no records. See ``build_warc_records`` for null and duplicate handling.
    """
    records = build_warc_records(
        pages, captured_at or datetime.now(UTC), settings.min_revisit_bytes
    )
    is_sampled = (
        pmod(
            xxhash64("page_id"),
            lit(max(pages.count() // (2 * settings.sample_records), 1)),
        )
        == 0
    )
    prefixes = records.select(
        "page_id", substring("record", 1, _SAMPLE_BYTES).alias("start")
    )
    samples = prefixes.where(is_sampled).orderBy(F.hash("page_id"), "start").take(
        settings.sample_records
    ) or prefixes.take(1)
    if samples:
        dictionary = train_dictionary(
            [bytes(row.start) for row in samples],
            settings.dictionary_bytes,
            settings.level,
        )
        archives = records.select("record").mapInArrow(
            partial(_build_archives, dictionary, settings), "archive binary"
        )
    else:
        archives = records.select("record").limit(0)
    lines = archives.select(archives[0].cast("string"))
    lines.write.option("maxRecordsPerFile", 1).text(
        f"{folder}/records", "none", EMPTY_FRAME.decode("ascii")
    )
    _archive_files(pages.sparkSession, folder).select("file", "length").write.json(
        f"{folder}/manifest"
    )
    touch(pages.sparkSession, f"{folder}/manifest/_SUCCESS")


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder of archives as one row per record. A corrupt archive or SHA-256 digest mismatch fails the job.

    ``archive``, ``offset`` and ``length`` locate the record. ``payload_digest`` and ``payload_bytes`` describe the full
    payload, even for a revisit record, whose ``payload`` is null and whose ``refers_to`` is the original ``page_id``.
    If ``payloads`` is false, payloads are validated but not returned. Each task holds one archive in memory at a time.

    Raise an error if the write was incomplete or the archives do not match the manifest.
    """
    if not exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise DataError(
            f"the archives in {folder} are missing or were not written to the end"
        )
    files = _archive_files(spark, folder)
    manifest = (
        spark.read.schema("file string, length long")
        .json(f"{folder}/manifest")
        .toDF("file", "stated_length")
    )
    joined = manifest.join(files.select("file", "length"), "file", "full")
    require_no_violations(
        joined.where("NOT length <=> stated_length"),
        f"the archives in {folder} differ from their manifest",
    )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            rows, buffered_bytes = [], 0
            for offset, length, fields, block in read_records(content.as_py()):
                row = _describe(fields, block) | {
                    "archive": path.as_py(),
                    "offset": offset,
                    "length": length,
                }
                rows.append(row if payloads else row | {"payload": None})
                if (
                    buffered_bytes := buffered_bytes + length + len(block)
                ) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.select("path", "content").mapInArrow(parse_archives, schema)


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url`` and ``html`` from ``read_warc`` output, resolving revisits to their payloads."""
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    revisited = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    originals = first_per_key(revisited, ["payload_digest"], ["page_id"]).select(
        "payload_digest", "payload"
    )
    restored = responses.unionByName(
        lookup_join(revisits.drop("payload"), originals, ["payload_digest"])
    )
    return restored.select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def build_warc_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Return ``page_id`` and an uncompressed WARC/1.1 ``record`` per row, with UTF-8 ``html`` as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response, and
    the rest become revisits, which keep only the HTTP header. Rows that tie for the smallest id or have a null id are
    all responses. A null ``html`` becomes empty and a null ``url`` becomes ``about:blank``. Spaces, tabs and line
    breaks in ``url`` are percent-encoded so that they cannot corrupt the header. Other columns are ignored.
    """
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    normalized = pages.select(
        col("page_id").cast("long"), url.alias("url"), text_of("html").alias("html")
    )
    hashed = normalized.withColumn("digest", sha2("html", 256))
    originals = (
        hashed.where((octet_length("html") >= min_revisit_bytes) & isnotnull("page_id"))
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            F.max("page_id").alias("last_id"),
        )
        .where("original.page_id < last_id")
        .drop("last_id")
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return lookup_join(hashed, originals, ["digest"]).select(
        "page_id", _format_record(date).cast("binary").alias("record")
    )


def _archive_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{folder}/records")
    return files.withColumn("file", substring_index("path", "/", -1))


def _format_record(date: str) -> Column:
    def build_record_id(page_id_col: str, url_col: str) -> Column:
        id_hash = md5(concat_ws(" ", page_id_col, url_col, "digest", lit(date)))
        return regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    is_revisit = col("page_id") > col("original.page_id")
    payload_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": octet_length("html"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", payload_fields)
    body = when(is_revisit, "").otherwise(col("html"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id", "url"),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": when(
            is_revisit, build_record_id("original.page_id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("original.page_id")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(
        _format_header("WARC/1.1", fields), http_header, body, lit("\r\n\r\n")
    )


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header, including its terminating blank line. Fields with null values are omitted."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _build_archives(
    dictionary: bytes, settings: ArchiveSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compress = record_compressor(dictionary, settings.level).compress
    header_frame = dictionary_frame(dictionary)
    chunks = (
        batch["record"][rows]
        for batch in batches
        for rows in text_slices(batch["record"])
    )
    archive = bytearray(header_frame)
    for record in (record for chunk in chunks for record in chunk.to_pylist()):
        archive += compress(record)
        if len(archive) >= settings.archive_bytes:
            yield pa.record_batch({"archive": [archive]})
            archive = bytearray(header_frame)
    if len(archive) > len(header_frame):
        yield pa.record_batch({"archive": [archive]})


def _describe(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields, payload = split_http_message(block) if is_http else ({}, block)
    declared_digest = fields.get("warc-payload-digest", "")
    if fields["warc-type"] == "revisit":
        payload = None
        size = http_fields.get("content-length")
        digest = declared_digest.removeprefix("sha256:") or None
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if (
            len(declared_digest) == len(f"sha256:{digest}")
            and declared_digest.lower() != f"sha256:{digest}"
        ):
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    int_fields = {
        "page_id": fields.get("page-id"),
        "refers_to": fields.get("refers-to-page-id"),
        "payload_bytes": size,
    }
    return {
        name: int(value) for name, value in int_fields.items() if value is not None
    } | {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "captured_at": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "payload_digest": digest,
        "payload": payload,
    }
