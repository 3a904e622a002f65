"""Write web pages to a deterministic, sharded WARC archive and read them back.

Records are range-partitioned by URL into sorted shards of roughly equal size. Each shard is written
by one task, which rolls over to a new file when the compressed size would exceed the limit. IDs,
headers and digests derive from the pages, so the same input is byte-identical on any cluster.

Files are written to a temporary path and then renamed, which makes task retries idempotent. The
manifest is committed last in the same way, and readers only read the files it lists.
"""

from __future__ import annotations

import hashlib
import json
import math
import string
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickwright.llm import warc_records as records
from tickwright.llm.frames import utf8
from tickwright.llm.texts import iter_chunk_slices
from tickwright.operators.joins import LookupTable, salted_join
from tickwright.session import checkpoint_df, checkpoint_with_aggregates
from tickwright.sources.folders import HadoopPath

MANIFEST_FILENAME = "manifest.jsonl"

_MAX_SHARDS = 1 << 15
_SAMPLES_PER_SHARD = 16
_HEADER_BYTES = 512
_READ_BATCH_ROWS = 256

_MEMBERS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "sort_key": pa.binary(), "member": pa.binary()}
)
_FILES_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


@contextmanager
def _atomic_write(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def _format_urn(identity_hash: bytes) -> str:
    return f"<{uuid.UUID(bytes=identity_hash[:16], version=5).urn}>"


def _format_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _build_page_member(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_urn(page["identity"]),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": records.digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = records.REVISIT_PROFILE
        fields["WARC-Refers-To"] = _format_urn(original["identity"])
        fields["WARC-Refers-To-Target-URI"] = _format_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    return records.member(
        fields, records.build_http_header(len(payload)) + (b"" if original else payload)
    )


def _build_warcinfo_member(name: str, date: str, first_member: bytes) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _format_urn(
            hashlib.sha1(name.encode() + first_member).digest()
        ),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return records.member(
        fields, b"software: tickwright\r\nformat: WARC File Format 1.1\r\n"
    )


def _rows(batches: Iterable[pa.RecordBatch], large_column: str) -> Iterator[list[dict]]:
    return (
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in iter_chunk_slices(batch[large_column])
    )


@dataclass(frozen=True)
class WarcWriter:
    """Writer for sharded WARC archives.

    Targets one shard per ``shard_bytes`` of input, and at least ``min_shards`` shards. Files are
    capped at ``file_bytes`` unless a single record is larger. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes a response record
    and the rest become revisit records that refer to it. Every record is stamped with ``date``.
    """

    date: str = "1970-01-01T00:00:00Z"
    file_bytes: int = 256 << 20
    shard_bytes: int = 1 << 30
    min_shards: int = 48
    min_revisit_bytes: int = 0

    def write(self, pages: DataFrame, folder: str) -> DataFrame:
        """Archive ``pages`` (``page_id``, ``url``, ``html``) and return the manifest entries.

        ``folder`` must be accessible to all executors and must not already contain an archive.
        Null ``html`` becomes an empty payload and a missing URL becomes ``about:blank``. A null ID
        is omitted from the header and ranks lowest. Rows are deduplicated on these three columns,
        and other columns are ignored. Empty input produces an empty manifest.
        """
        output_dir = HadoopPath(pages.sparkSession, folder)
        if (output_dir / MANIFEST_FILENAME).exists():
            raise FileExistsError(f"{folder} already holds an archive")
        output_dir.make()

        hashed_pages = self._identified(pages)
        page_index, stats = checkpoint_with_aggregates(
            hashed_pages.drop("payload"), size=F.sum("size")
        )
        boundaries = self._range_limits(page_index, stats["size"] or 0)
        encode = partial(
            self._encode, pages.sparkSession.sparkContext.broadcast(boundaries)
        )
        manifest = checkpoint_df(
            LookupTable(self._revisits(page_index))
            .join_to(
                hashed_pages.drop("content", "size"), ["identity"], "left", skewed=False
            )
            .mapInArrow(encode, from_arrow_schema(_MEMBERS_SCHEMA))
            .repartitionById(len(boundaries) + 1, "shard")
            .sortWithinPartitions("sort_key")
            .mapInArrow(
                partial(self._write_ranges, output_dir.uri),
                from_arrow_schema(_FILES_SCHEMA),
            )
        )
        with _atomic_write(output_dir.uri, MANIFEST_FILENAME) as stream:
            for entry in manifest.sort("file").toArrow().to_pylist():
                stream.write(json.dumps(entry).encode() + b"\n")
        return manifest

    @staticmethod
    def _identified(pages: DataFrame) -> DataFrame:
        """Add each page's estimated size, ``content`` and ``identity`` hashes, and sort key."""
        identity_hash = F.unhex(
            F.sha1(F.to_json(F.struct("page_id", "url", "content")))
        )
        # Escape NULs and terminate with two, so a URL sorts before any URL it is a prefix of.
        escaped_url = F.replace(
            F.coalesce("url", F.lit("")), F.lit("\0"), F.lit("\0\1")
        )
        return (
            pages.select(
                F.col("page_id").cast("long"),
                F.col("url").cast("string"),
                utf8("html").alias("payload"),
            )
            .withColumn("size", F.octet_length("payload").cast("long") + _HEADER_BYTES)
            .withColumn("content", F.sha2("payload", 256))
            .withColumn("identity", identity_hash)
            .withColumn(
                "sort_key",
                F.concat(escaped_url.cast("binary"), F.lit(b"\0\0"), "identity"),
            )
        )

    def _revisits(self, page_index: DataFrame) -> DataFrame:
        """Map the ``identity`` of each page with a duplicate payload to its ``original`` page."""
        candidates = page_index.where(
            F.col("size") - _HEADER_BYTES >= self.min_revisit_bytes
        )
        originals = (
            candidates.groupBy("content")
            .agg(
                F.max(F.struct("page_id", "identity", "url")).alias("original"),
                F.count("*"),
            )
            .toDF("content", "original", "copies")
            .where("copies > 1")
        )
        duplicates = salted_join(
            candidates.select("content", "identity"), originals, ["content"], "identity"
        )
        revisits = duplicates.where("identity != original.identity")
        return revisits.select("identity", "original").distinct()

    def _range_limits(self, page_index: DataFrame, total_bytes: int) -> list[bytes]:
        """Compute each shard's inclusive upper sort key from a size-weighted, hash-based sample.

        Spark's range partitioner resamples on every run, so its boundaries are not deterministic.
        """
        num_shards = min(
            max(math.ceil(total_bytes / self.shard_bytes), self.min_shards), _MAX_SHARDS
        )
        bytes_per_sample = max(total_bytes // (num_shards * _SAMPLES_PER_SHARD), 1)
        sample = page_index.where(
            F.pmod(F.xxhash64("identity"), F.lit(bytes_per_sample)) < F.col("size")
        )
        boundaries, accumulated_bytes = [], 0
        for sort_key, page_bytes in sorted(
            sample.select("sort_key", "size").distinct().collect()
        ):
            accumulated_bytes += max(page_bytes, bytes_per_sample)
            if accumulated_bytes >= bytes_per_sample * _SAMPLES_PER_SHARD:
                boundaries.append(bytes(sort_key))
                accumulated_bytes = 0
        return boundaries

    def _encode(
        self, boundaries: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for pages in _rows(batches, "payload"):
            sort_keys = [page["sort_key"] for page in pages]
            shard_ids = [bisect_left(boundaries.value, key) for key in sort_keys]
            members = [_build_page_member(page, self.date) for page in pages]
            yield pa.record_batch([shard_ids, sort_keys, members], _MEMBERS_SCHEMA)

    def _write_ranges(
        self, folder_uri: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in _rows(batches, "member") for row in chunk)
        for shard_id, shard_rows in groupby(rows, lambda row: row["shard"]):
            unique_members = (
                member for member, _ in groupby(row["member"] for row in shard_rows)
            )
            yield pa.RecordBatch.from_pylist(
                list(self._roll(folder_uri, shard_id, unique_members)), _FILES_SCHEMA
            )

    def _roll(
        self, folder_uri: str, shard_id: int, members: Iterator[bytes]
    ) -> Iterator[dict]:
        """Write one shard, rolling over at ``file_bytes``, and yield a manifest entry per file."""
        member = next(members, None)
        for part in count():
            if member is None:
                return
            filename = f"pages-{shard_id:05d}-{part:05d}.warc.gz"
            warcinfo = _build_warcinfo_member(filename, self.date, member)
            checksum = hashlib.sha256(warcinfo)
            file_size = len(warcinfo)
            record_count = 0
            with _atomic_write(folder_uri, filename) as stream:
                stream.write(warcinfo)
                while member and (
                    not record_count or file_size + len(member) <= self.file_bytes
                ):
                    stream.write(member)
                    checksum.update(member)
                    file_size, record_count = file_size + len(member), record_count + 1
                    member = next(members, None)
            yield {
                "file": filename,
                "records": record_count,
                "bytes": file_size,
                "sha256": checksum.hexdigest(),
            }


def _read_page_rows(folder_uri: str, entry: dict, with_payload: bool) -> Iterator[dict]:
    """Yield one file's page records, validating the record count against its manifest entry."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    record_count = 0
    with filesystem.open_input_stream(
        f"{folder}/{entry['file']}", None, 1 << 20
    ) as stream:
        for record in records.read_records(stream):
            fields = record.fields
            if fields["warc-type"] == "warcinfo":
                continue
            http_headers, payload = record.http_message()
            is_response = fields["warc-type"] == "response"
            if is_response and records.digest(payload) != fields["warc-payload-digest"]:
                raise ValueError(
                    f"the payload of {fields['warc-record-id']} is damaged"
                )
            record_count += 1
            yield {
                "page_id": (
                    int(fields["warc-page-id"]) if "warc-page-id" in fields else None
                ),
                "url": fields["warc-target-uri"],
                "record_type": fields["warc-type"],
                "record_id": fields["warc-record-id"],
                "original_id": fields.get("warc-refers-to"),
                "payload_bytes": int(http_headers["content-length"]),
                "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                "payload": payload if with_payload and is_response else None,
                "file": entry["file"],
            }
    if record_count != entry["records"]:
        raise ValueError(
            f"{entry['file']} has {record_count} records instead of {entry['records']}"
        )


def read_archive(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read a :class:`WarcWriter` archive into one row per page, verifying all digests.

    The columns are ``page_id``, ``url``, ``record_type``, ``record_id``, ``payload_bytes``,
    ``payload_digest``, ``payload`` (null unless ``with_payload``), ``file`` and ``refers_to``. For
    revisit records, ``refers_to`` and ``payload`` hold the original response's page ID and payload.
    """
    folder_uri = HadoopPath(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        rows = (
            row
            for entry in entries
            for row in _read_page_rows(folder_uri, entry, with_payload)
        )
        while chunk := list(islice(rows, _READ_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, _RECORDS_SCHEMA)

    manifest = spark.read.json(
        f"{folder}/{MANIFEST_FILENAME}", from_arrow_schema(_FILES_SCHEMA)
    )
    files = manifest.repartition(max(manifest.count(), 1))
    pages = checkpoint_df(
        files.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )
    responses = pages.where("original_id IS NULL")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", "payload"
    )
    revisits = pages.where("original_id IS NOT NULL").drop("payload")
    # Force a sort-merge join: Spark sizes the records from the manifest and would broadcast them.
    resolved = salted_join(
        revisits, originals.hint("merge"), ["original_id"], "record_id", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("original_id")
