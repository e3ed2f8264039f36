import gzip
import hashlib
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from doorward.llm import queries
from doorward.llm.warc import ArchiveLayout, read_archive, write_archive
from doorward.sources.catalog import create_literal_dataframe
from doorward.sources.files import Folder
from tests.compare import assert_results_equal, records, rows
from tests.llm.corpora import (
    edge_case_rows,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)

SMALL_LAYOUT = ArchiveLayout(shard_bytes=40_000, file_bytes=8000)
# Synthetic test pages.
PAGES = [
    (n, f"https://host{n % 7}.example/{n}", f"<p>{generate_text(n, 3 * n)}</p>")
    for n in range(120)
]


def pages(spark, page_rows, num_partitions=3):
    return create_literal_dataframe(
        spark, page_rows, {"page_id": "long", "url": "string", "html": "string"}
    ).repartition(num_partitions)


def read_archives(archive_dir) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in Path(archive_dir).iterdir()
        if path.is_file()
    }


def test_warc_round_trip_matches_duckdb(spark, recorded_dir):
    assert_results_equal(
        queries.warc_round_trip(spark, recorded_dir),
        run_duckdb_query("warc_round_trip", recorded_dir),
    )


def test_files_are_sorted_rolled_over_listed_in_manifest_and_deterministic(
    spark, tmp_path
):
    first_dir = str(tmp_path / "first run")
    second_dir = str(tmp_path / "second")
    manifest = write_archive(pages(spark, PAGES, 1), first_dir, SMALL_LAYOUT)
    write_archive(pages(spark, PAGES[::-1], 5), second_dir, SMALL_LAYOUT)
    files = read_archives(first_dir)
    assert files == read_archives(second_dir)
    expected_manifest = sorted(
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    )
    assert rows(manifest, "file", "bytes", "sha256") == expected_manifest
    assert (
        len(files) > len(set(rows(manifest, "shard"))) > 2
        and max(map(len, files.values())) <= SMALL_LAYOUT.file_bytes
    )
    assert all(
        gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        for content in files.values()
    )

    archive_rows = rows(
        read_archive(spark, first_dir), "file", "offset", "url", "payload"
    )
    assert [row[2:] for row in archive_rows] == sorted(
        (url, html.encode()) for _, url, html in PAGES
    )
    for name, offset, _, payload in archive_rows:
        assert (
            zlib.decompressobj(31)
            .decompress(files[name][offset:])
            .endswith(payload + b"\r\n\r\n")
        )


def test_duplicate_payloads_of_at_least_1000_bytes_become_revisits_of_last_page(
    spark, folder, without_broadcasts
):
    large, small = "é" * 500, "a" * 999
    input_rows = [
        (1, large),
        (3, large),
        (3, large),
        (2, large),
        (None, large),
        (4, small),
        (5, small),
    ]
    write_archive(
        pages(
            spark,
            [(page_id, "http://a.example/", html) for page_id, html in input_rows],
        ),
        folder,
    )
    archive_df = read_archive(spark, folder)
    assert rows(archive_df, "page_id", "record_type", "refers_to", "payload_bytes") == [
        (None, "response", None, 1000),
        (1, "revisit", 3, 1000),
        (2, "revisit", 3, 1000),
        (3, "response", None, 1000),
        (3, "response", None, 1000),
        (4, "response", None, 999),
        (5, "response", None, 999),
    ]
    records_by_id = {row["record_id"]: row for row in records(archive_df)}
    assert len(records_by_id) == len(input_rows)
    for revisit in (row for row in records_by_id.values() if row["refers_to"]):
        assert revisit["payload"] is None
        assert (
            hashlib.sha1(
                records_by_id[revisit["refers_to_record"]]["payload"]
            ).hexdigest()
            == revisit["payload_digest"]
        )


def test_edge_case_rows_round_trip(spark, tmp_path):
    # The last page simulates a header injection and a nested record.
    input_rows = [(page_id, None, html) for page_id, html in edge_case_rows()]
    input_rows.append((1, "a é\r\nPage-ID: 2", "\r\n\r\nWARC/1.1\r\n"))
    write_archive(
        with_clashing_columns(pages(spark, input_rows)),
        str(tmp_path / "odd"),
        SMALL_LAYOUT,
    )
    expected_uris = {
        None: "about:blank",
        input_rows[-1][1]: "a%20%C3%A9%0D%0APage-ID:%202",
    }
    expected = Counter(
        (page_id, expected_uris[url], (html or "").encode())
        for page_id, url, html in input_rows
    )
    assert (
        Counter(
            rows(
                read_archive(spark, str(tmp_path / "odd")), "page_id", "url", "payload"
            )
        )
        == expected
    )
    assert write_archive(pages(spark, []), str(tmp_path / "empty")).isEmpty()
    assert rows(read_archive(spark, str(tmp_path / "empty"))) == []


def test_write_can_be_retried_only_before_manifest_is_committed(
    spark, folder, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move_to", lambda *_: 1 / 0)
        write_archive(pages(spark, PAGES), folder, SMALL_LAYOUT)
    assert not Path(folder, "manifest").exists()
    write_archive(pages(spark, PAGES[:10]), folder, SMALL_LAYOUT)
    assert read_archive(spark, folder).count() == 10
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, PAGES), folder)


def test_read_detects_corrupted_files(spark, folder):
    write_archive(pages(spark, PAGES[:5]), folder)
    ((name, content),) = read_archives(folder).items()
    (last_offset,) = rows(read_archive(spark, folder), "offset")[-1]
    # Deliberately corrupted copies of the file.
    corruption_cases = {
        "cut off": content[:-9],
        "damaged": content[:-8] + bytes(8),
        "manifest lists": content[:last_offset],
    }
    for expected_error, corrupted_content in corruption_cases.items():
        Path(folder, name).write_bytes(corrupted_content)
        with pytest.raises(PythonException, match=f"ValueError: .*{expected_error}"):
            read_archive(spark, folder).collect()
