"""Read and write sharded WARC archives of web pages, with byte-for-byte deterministic output.

Pages are range-partitioned into shards and sorted by URL. Each task streams its shards to files that roll over
at a compressed size limit. Files are written under a temporary name and renamed on completion, so writes are
idempotent under task retries and speculative execution. The manifest is committed last, and readers open
only the files it lists.

Executors access the output directory through ``pyarrow.fs``, so it can be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from doorward.llm import warc_format
from doorward.llm.documents import row_key, text_of
from doorward.llm.warc_format import Record
from doorward.llm.workers import ship_code
from doorward.operators.lookup import lookup
from doorward.session import get_shuffle_partitions
from doorward.sources.files import Folder

# Cap the shard count to keep the sampled URLs below 100 MB. Larger inputs produce larger shards.
MAX_SHARDS = 20_000
_SAMPLES_PER_SHARD = 16
_SORTED_URL_BYTES = 200

_BATCH_ROWS = 64
_BATCH_BYTES = 2**22
_DEFAULT_URL = "about:blank"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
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
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive settings. Shards target ``shard_bytes`` of payload; only a single-record file can exceed ``file_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. Pages have no timestamp, so all use ``captured_at``.
    """

    shard_bytes: int = 2**24
    file_bytes: int = 10**9
    min_revisit_bytes: int = 1000
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)


def write_archive(
    pages: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the file manifest.

    Among pages with identical payloads, the one with the highest id is a response record and the rest are revisits.

    A null ``html`` becomes an empty payload. A null or empty ``url`` becomes about:blank, and invalid URI
    characters are percent-encoded. Pages with a null id are always responses and are never referenced. Duplicate
    rows each get a unique record id, and all rows tied for the highest page id are responses. Other columns are
    ignored. Empty input produces an empty manifest. Raises ``FileExistsError`` if ``path`` holds a committed archive.
    """
    spark = pages.sparkSession
    archive_dir = Folder(spark, path)
    if (archive_dir / "manifest").exists():
        raise FileExistsError(f"{path} already holds an archive.")
    ship_code(spark)
    archive_dir.make()
    records_df = _deduplicate_payloads(
        _prepare_records(pages), layout.min_revisit_bytes
    )
    boundaries = _compute_shard_boundaries(_prepare_records(pages), layout.shard_bytes)
    manifest_df = (
        records_df.withColumn("shard", _range_partition_id(F.col("order"), boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("order")
        .mapInArrow(
            partial(_write_shards, archive_dir.uri(), layout),
            from_arrow_schema(_MANIFEST_SCHEMA),
        )
    )
    archive_dir.stage(manifest_df).move_to(archive_dir / "manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        (Folder(spark, path) / "manifest").path
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per page record, with its ``file`` and ``offset``. Fails on missing or corrupt data.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload. A revisit record has a null
    ``payload`` and references its response by page id in ``refers_to`` and by record id in ``refers_to_record``.
    """
    ship_code(spark)
    manifest_df = read_manifest(spark, path).repartition(
        get_shuffle_partitions(spark), "file"
    )
    return manifest_df.mapInArrow(
        partial(_read_files, Folder(spark, path).uri()),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def _prepare_records(pages: DataFrame) -> DataFrame:
    key = row_key("page_id", ["url", "html"])
    payload = text_of("html").cast("binary")
    url_prefix = F.substring(text_of("url").cast("binary"), 1, _SORTED_URL_BYTES)
    return pages.select(
        F.col("page_id").cast("long"),
        key.alias("key"),
        F.concat(url_prefix, F.lit(b"\0"), key).alias("order"),
        text_of("url").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("size"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        # WARC expects SHA-1, which is vulnerable to collision attacks, so add a second hash.
        F.xxhash64(payload).alias("second_hash"),
    )


def _deduplicate_payloads(records_df: DataFrame, min_bytes: int) -> DataFrame:
    """Link each revisit to its original response and drop the duplicate payload before sorting."""
    join_keys = ["sha1", "second_hash"]
    originals_df = (
        records_df.where((F.col("size") >= min_bytes) & F.col("page_id").isNotNull())
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("copies"),
            F.max(F.struct("key", "page_id", "url")).alias("last"),
        )
        .where("copies > 1")
        .select(*join_keys, "last.*")
        .toDF(*join_keys, "original_key", "original_id", "original_url")
    )
    is_revisit = F.coalesce(F.col("page_id") < F.col("original_id"), F.lit(False))
    return lookup(records_df, originals_df, join_keys, "left").withColumn(
        "payload", F.when(~is_revisit, F.col("payload"))
    )


def _compute_shard_boundaries(records_df: DataFrame, shard_bytes: int) -> list[bytes]:
    """Compute deterministic shard boundaries from a size-weighted, hash-based sample, regardless of row order.

    Spark's range partitioner samples randomly, which would make the output files differ between runs.
    """
    weight = F.col("size") + _SORTED_URL_BYTES
    total_weight = records_df.agg(F.sum(weight)).first()[0] or 1
    num_shards = min(math.ceil(total_weight / shard_bytes), MAX_SHARDS)
    sample_size = num_shards * _SAMPLES_PER_SHARD
    sample_key = F.shiftrightunsigned(F.xxhash64("order"), 11) / 2**53 / weight
    downsampled_df = (
        records_df.select("order", sample_key.alias("draw"))
        .where(F.col("draw") < 2 * sample_size / total_weight)
        .distinct()
    )
    sample = sorted(
        bytes(row.order)
        for row in downsampled_df.orderBy("draw", "order").take(sample_size)
    )
    return sorted(
        {
            sample[len(sample) * shard // num_shards]
            for shard in range(1, num_shards)
            if sample
        }
    )


def _range_partition_id(sort_key: Column, boundaries: list[bytes]) -> Column:
    @F.arrow_udf("int")
    def find_partition_ids(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, value) for value in sort_keys.to_pylist()],
            pa.int32(),
        )

    return find_partition_ids(sort_key)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, name)}>"


def _as_uri(url: str) -> str:
    return quote(url or _DEFAULT_URL, _URL_PUNCTUATION)


def _page_record(page: dict, duplicate_index: int, date: str) -> Record:
    is_revisit = page["payload"] is None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(f"{page['key'].hex()}.{duplicate_index}"),
        "WARC-Date": date,
        "WARC-Target-URI": _as_uri(page["url"]),
        "WARC-Payload-Digest": warc_format.labelled_digest(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(f"{page['original_key'].hex()}.0")
        fields["WARC-Refers-To-Target-URI"] = _as_uri(page["original_url"])
        fields["WARC-Refers-To-Date"] = date
        fields["Refers-To-Page-ID"] = page["original_id"]
    http_headers = warc_format.format_fields(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["size"]}
    )
    return Record(
        fields,
        b"".join(
            [b"HTTP/1.1 200 OK\r\n", http_headers, b"\r\n", page["payload"] or b""]
        ),
    )


def _info_record(filename: str, date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{filename}.{date}"),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return Record(
        fields,
        warc_format.format_fields(
            {"software": "doorward", "format": "WARC File Format 1.1"}
        ),
    )


def _write_shards(
    uri: str, layout: ArchiveLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, archive_dir = FileSystem.from_uri(uri)
    date = f"{layout.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    for shard, pages in groupby(_rows(batches), itemgetter("shard")):
        indexed_pages = chain.from_iterable(
            enumerate(group) for _, group in groupby(pages, itemgetter("key"))
        )
        members = (
            _page_record(page, duplicate_index, date).compressed()
            for duplicate_index, page in indexed_pages
        )
        member, file_counter = next(members), count()
        while member:
            filename = f"pages-{shard:05d}-{next(file_counter):05d}.warc.gz"
            temp_path = f"{archive_dir}/_{filename}.{uuid.uuid4().hex}.tmp"
            warcinfo = _info_record(filename, date).compressed()
            num_records = 0
            file_size = len(warcinfo)
            checksum = hashlib.sha256(warcinfo)
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=_BATCH_BYTES
            ) as stream:
                stream.write(warcinfo)
                while member and (
                    num_records == 0 or file_size + len(member) <= layout.file_bytes
                ):
                    stream.write(member)
                    checksum.update(member)
                    num_records, file_size, member = (
                        num_records + 1,
                        file_size + len(member),
                        next(members, None),
                    )
            fs.move(temp_path, f"{archive_dir}/{filename}")
            yield pa.record_batch(
                [
                    [filename],
                    [shard],
                    [num_records],
                    [file_size],
                    [checksum.hexdigest()],
                ],
                _MANIFEST_SCHEMA,
            )


def _page_row(record: Record) -> dict:
    fields = record.fields
    http_headers, payload = warc_format.split_message(record.block)
    is_response = fields["WARC-Type"] == "response"
    if (
        is_response
        and warc_format.compute_digest(payload) != fields["WARC-Payload-Digest"]
    ):
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to": refers_to,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": warc_format.digest_to_hex(fields["WARC-Payload-Digest"]),
        "payload": payload if is_response else None,
    }


def _read_files(
    uri: str, manifest: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, archive_dir = FileSystem.from_uri(uri)
    for entry in _rows(manifest):
        path = f"{archive_dir}/{entry['file']}"
        rows = []
        buffered_bytes = 0
        num_records = 0
        with fs.open_input_stream(
            path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            for offset, record in warc_format.read_records(stream):
                if record.fields["WARC-Type"] == "warcinfo":
                    continue
                rows.append(
                    {**_page_row(record), "file": entry["file"], "offset": offset}
                )
                buffered_bytes, num_records = (
                    buffered_bytes + len(record.block),
                    num_records + 1,
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
        if num_records != entry["records"]:
            raise ValueError(
                f"{entry['file']} has {num_records} records, but the manifest lists {entry['records']}."
            )
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
