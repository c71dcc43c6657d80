"""Tests for reading files and URLs. Servers and their faulty responses are simulated."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest

from tests.support import create_df, collect_sorted_rows, make_fake_opener, write_files
from tripyard.datasets import TEXT, build_schema
from tripyard.errors import SourceError
from tripyard.session import scoped_settings
from tripyard.sources import downloads
from tripyard.sources.csv_scan import scan_csv
from tripyard.sources.lines import read_delivery, read_lines
from tripyard.sources.transfer import Response


def test_line_numbers_are_preserved_across_splits(spark, tmp_path):
    text = "".join(f"line {number}\r\n" for number in range(1, 20_001))
    folder = write_files(tmp_path, {"big.csv": text, "nested/packed.csv.gz": text})
    with scoped_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = read_lines(spark, folder)
    names = ["big.csv", "nested/packed.csv.gz"]
    assert collect_sorted_rows(lines) == [
        (name, number, f"line {number}\r")
        for name in names
        for number in range(1, 20_001)
    ]


def test_file_names_are_relative_and_unescaped(spark, tmp_path):
    folder = write_files(
        tmp_path / "in box", {"a+b 100%.csv": "x", "day=1/é.csv": "y\rz"}
    )
    assert collect_sorted_rows(read_lines(spark, folder)) == [
        ("a+b 100%.csv", 1, "x"),
        ("day=1/é.csv", 1, "y\rz"),
    ]
    assert collect_sorted_rows(read_lines(spark, f"{folder}/*.csv"), "file_name") == [
        (f"{folder}/a+b 100%.csv",)
    ]


def test_non_utf8_file_is_rejected(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes(b"note\ncaf\xe9\n")
    scan = scan_csv(read_lines(spark, str(tmp_path)), build_schema(note=TEXT))
    assert collect_sorted_rows(scan.files, "reason") == [("line 2 is garbled",)]


def test_missing_path_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="absent.csv"):
        read_lines(spark, str(tmp_path / "absent.csv"))


def test_corrupt_archives_are_rejected_and_valid_files_load(spark, tmp_path):
    archive = gzip.compress(b"note\n" + b"lost\n" * 100_000)
    (tmp_path / "cut off.csv.gz").write_bytes(archive[:-12])
    (tmp_path / "checksum.csv.gz").write_bytes(archive[:-8] + bytes(4) + archive[-4:])
    (tmp_path / "page.csv.gz").write_bytes(b"<html>not found</html>")
    folder = write_files(
        tmp_path, {"intact.csv.gz": "note\npacked", "plain.csv": "note\nplain"}
    )
    scan = scan_csv(read_lines(spark, folder), build_schema(note=TEXT))
    assert collect_sorted_rows(scan.rows(index="file"), "index", "note") == [
        (0, "packed"),
        (0, "plain"),
    ]
    rejected_files = collect_sorted_rows(
        scan.files.filter("reason = 'the archive is damaged'"), "file_name"
    )
    assert rejected_files == [
        ("checksum.csv.gz",),
        ("cut off.csv.gz",),
        ("page.csv.gz",),
    ]


def test_non_gzip_read_failure_raises_source_error(spark, tmp_path):
    (tmp_path / "noise.csv.deflate").write_bytes(b"not compressed at all")
    with pytest.raises(SourceError, match="noise.csv.deflate"):
        read_lines(spark, str(tmp_path))


def test_urls_and_paths_can_be_read_together(spark, tmp_path, monkeypatch):
    url = "https://files.example/trips.csv.gz?signature=1"
    monkeypatch.setattr(
        downloads, "open_url", make_fake_opener({url: gzip.compress(b"a\nb")})
    )
    path = write_files(tmp_path, {"local.csv": "c"}) + "/local.csv"
    assert collect_sorted_rows(read_lines(spark, [url, path])) == [
        (path, 1, "c"),
        (url, 1, "a"),
        (url, 2, "b"),
    ]
    with pytest.raises(SourceError, match=r"absent.csv \(http_error\)"):
        read_lines(spark, [url, "https://files.example/absent.csv"])


def test_only_complete_downloads_are_staged(spark, tmp_path, caplog):
    class ConnectionResetStream(io.BytesIO):
        def read(self, size=-1):
            raise ConnectionResetError

    requested_urls = []

    def fake_open_url(url: str) -> Response:
        requested_urls.append(url)
        return {
            "ok.csv.gz": Response(200, None, io.BytesIO(b"whole")),
            "flaky.csv": Response(
                200, 5, io.BytesIO(b"whole" if requested_urls.count(url) > 1 else b"wh")
            ),
            "cut.csv": Response(200, 9, io.BytesIO(b"part")),
            "reset.csv": Response(200, None, ConnectionResetStream()),
            "forbidden.csv": Response(403, 2, io.BytesIO(b"no")),
            "down.csv": Response(None),
        }[url]

    urls = [
        "ok.csv.gz",
        "ok.csv.gz",
        "flaky.csv",
        "cut.csv",
        "reset.csv",
        "forbidden.csv",
        "down.csv",
    ]
    outcomes = downloads.fetch(
        create_df(spark, "url string", zip(urls)), str(tmp_path), fake_open_url
    )
    digest = hashlib.sha256(b"whole").hexdigest()
    assert collect_sorted_rows(outcomes.drop("path")) == [
        ("cut.csv", 2, "truncated", None, None),
        ("down.csv", 2, "no_response", None, None),
        ("flaky.csv", 2, "ok", 5, digest),
        ("forbidden.csv", 2, "http_error", None, None),
        ("ok.csv.gz", 1, "ok", 5, digest),
        ("reset.csv", 2, "truncated", None, None),
    ]
    staged = {
        path.name.partition("-")[2]: path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert staged == {"ok.csv.gz": b"whole", "flaky.csv": b"whole"}
    assert len(caplog.messages) == 4


def test_default_opener_reads_file_urls(spark, tmp_path):
    source_dir = Path(write_files(tmp_path / "served", {"a b.csv": "abc"}))
    urls = create_df(
        spark,
        "url string",
        [((source_dir / name).as_uri(),) for name in ("a b.csv", "absent.csv")],
    )
    outcomes = downloads.fetch(urls, str(tmp_path / "staging"))
    assert collect_sorted_rows(outcomes, "outcome", "n_bytes") == [
        ("no_response", None),
        ("ok", 3),
    ]


def test_report_includes_empty_and_hidden_csv_files(spark, tmp_path):
    (tmp_path / "nothing.csv.gz").touch()
    files = {
        "a.csv": "note\nx",
        "_late é.csv": "note\ny",
        ".old/b.csv": "note\nz",
        "empty.csv": "",
        "_SUCCESS": "",
    }
    scan = scan_csv(
        read_delivery(spark, write_files(tmp_path, files)), build_schema(note=TEXT)
    )
    assert collect_sorted_rows(scan.files, "file_name", "status", "rows_loaded") == [
        (".old/b.csv", "refused", 0),
        ("_late é.csv", "refused", 0),
        ("a.csv", "loaded", 1),
        ("empty.csv", "loaded", 0),
        ("nothing.csv.gz", "refused", 0),
    ]


def test_truncated_archive_is_rejected_and_archive_over_binary_limit_loads(
    spark, tmp_path
):
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(b"note\nlost\n")[:-9])
    folder = write_files(
        tmp_path, {"large.csv.gz": "\n".join(["note", *map(str, range(5000))])}
    )
    with scoped_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        scan = scan_csv(read_delivery(spark, folder), build_schema(note=TEXT))
    assert collect_sorted_rows(scan.files, "status", "rows_loaded") == [
        ("loaded", 5000),
        ("refused", 0),
    ]


def test_indexed_load_scans_uncompressed_file_three_times_without_copying(
    spark, tmp_path
):
    def get_io_bytes() -> tuple[int, int]:
        stats = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
                "file"
            )
        )
        return stats.getLong("bytesRead"), stats.getLong("bytesWritten")

    text = "\nnote\n" + "".join(
        f"{number:0100d}\n" + "\n" * (number % 9000 == 0) for number in range(100_000)
    )
    folder = write_files(tmp_path, {"big.csv": text})
    baseline = get_io_bytes()
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000000"}):
        df = scan_csv(read_delivery(spark, folder), build_schema(note=TEXT)).rows(
            index="file"
        )
    assert tuple(df.selectExpr("count(*)", "every(index = int(note))").first()) == (
        100_000,
        True,
    )
    bytes_read, bytes_written = (
        after - before for after, before in zip(get_io_bytes(), baseline, strict=True)
    )
    assert round(bytes_read / len(text)) == 3 and bytes_written < len(text) / 100
