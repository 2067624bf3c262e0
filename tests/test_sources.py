"""Test that reading raw source files yields the same rows as the equivalent tables."""

import json
import os
from itertools import groupby
from types import SimpleNamespace

import pytest

from docktide import schemas
from docktide.sources.landed_files import read_text
from docktide.sources.ledgers import (
    detect_header_drift,
    parse_ledgers,
    read_ledger_files,
    read_ledger_lines,
)
from docktide.sources.station_feed import (
    get_latest_documents,
    parse_documents,
    read_station_fetches,
    parse_station_entries,
)
from docktide.sources.weather import parse_readings, read_weather_downloads
from docktide.storage import files
from tests.support import (
    LEDGER_HEADER,
    make_timestamp,
    create_df,
    collect_sorted,
    write_text,
)


def test_reads_nested_latin_1_ledgers_across_multiple_splits(
    spark, sample_dir, tmp_path
):
    table_path = f"{sample_dir}/ledger_lines.parquet"
    root = tmp_path / "drop [1] 100%+"
    for index, (name, lines) in enumerate(
        groupby(collect_sorted(spark.read.parquet(table_path)), lambda row: row[0])
    ):
        write_text(
            root / name,
            [line for _, _, line in lines],
            "latin-1",
            "\r\n" if index % 2 else "\n",
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        file_lines_df = read_ledger_lines(spark, str(root))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_sorted(parse_ledgers(file_lines_df)) == collect_sorted(
        parse_ledgers(read_ledger_lines(spark, table_path))
    )


def test_directory_without_ledgers_returns_empty_dataframe(spark, tmp_path):
    write_text(tmp_path / "notes.txt", ["trip_id", "1"])
    assert read_ledger_lines(spark, str(tmp_path)).isEmpty()
    assert read_ledger_lines(spark, str(tmp_path / "absent")).isEmpty()


def test_weather_files_match_table(spark, sample_dir, tmp_path):
    downloads_df = read_weather_downloads(spark, f"{sample_dir}/weather_files.parquet")
    for name, _, body in collect_sorted(downloads_df.where("http_status = 200")):
        write_text(tmp_path / name, [body], newline="")
    assert collect_sorted(
        parse_readings(read_weather_downloads(spark, str(tmp_path)))
    ) == collect_sorted(parse_readings(downloads_df))


def test_reads_latest_valid_station_list_per_district_subdirectory(spark, tmp_path):
    def make_feed_json(station_id):
        return json.dumps(
            {"data": {"stations": [{"station_id": station_id}]}}, indent=2
        )

    documents = {
        "east/b.json": make_feed_json(1),
        "east/a.json": make_feed_json(2),
        "west/a.json": make_feed_json(3),
        "west/b.json": "{",
    }
    for mtime_offset, (name, body) in enumerate(documents.items()):
        write_text(tmp_path / name, [body])
        os.utime(tmp_path / name, (1_700_000_000 + mtime_offset,) * 2)
    entries_df = parse_station_entries(
        get_latest_documents(read_station_fetches(spark, str(tmp_path)))
    )
    assert collect_sorted(entries_df, "station_id") == [(2,), (3,)]


def test_reads_underscore_prefixed_ledgers_and_reports_byte_order_mark(spark, tmp_path):
    names = [
        "_late/_both.csv",
        "_late/b.csv",
        "_resent.csv",
        "a.csv",
        "year=2025/c.csv",
    ]
    for trip_id, name in enumerate([*names, ".partial.csv"]):
        write_text(
            tmp_path / name,
            [LEDGER_HEADER, f"{trip_id},300"],
            "utf-8-sig" if trip_id in (2, 3) else "latin-1",
        )
    lines_df = read_ledger_lines(spark, str(tmp_path))
    assert collect_sorted(parse_ledgers(lines_df), "trip_id", "source_file") == list(
        enumerate(names)
    )
    assert collect_sorted(
        detect_header_drift(lines_df).where("has_bom"), "source_file"
    ) == [("_resent.csv",), ("a.csv",)]


def test_files_are_read_in_place_and_opened_only_on_executors(
    spark, tmp_path, monkeypatch
):
    original_resolve = files.resolve
    special_char_name = "_re, sent [1]+%41 é.csv"

    def resolve_metadata_only(spark, location):
        file_system, path = original_resolve(spark, location)
        return (
            SimpleNamespace(
                makeQualified=file_system.makeQualified,
                getFileStatus=file_system.getFileStatus,
            ),
            path,
        )

    contents = {
        "empty.csv": "",
        special_char_name: "\ufeffold",
        "_plain.csv": "plain",
        "a,{b}.csv": "\ufeffmarked",
        "c.csv": "c",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    monkeypatch.setattr(files, "resolve", resolve_metadata_only)
    lines_df = read_text(spark, str(tmp_path), list(contents))
    (tmp_path / special_char_name).write_bytes("\ufeffnew".encode())
    assert collect_sorted(lines_df, "source_file", "value", "has_mark") == [
        ("_plain.csv", "plain", False),
        (special_char_name, "new", True),
        ("a,{b}.csv", "marked", True),
        ("c.csv", "c", False),
    ]


def test_missing_ledger_raises_error_with_file_name(spark, tmp_path):
    with pytest.raises(OSError, match="gone.csv"):
        read_ledger_files(spark, str(tmp_path), ["gone.csv"])


def test_rejects_station_list_with_trailing_content(spark):
    suffixes = [
        "",
        " \n",
        ',"x":1',
        ',"complete":true} junk',
        ",1",
        ",{}",
        ',{"seal":""}]',
        "]",
        "}",
        " {}",
    ]
    fetches = [
        (feed_id, 1, make_timestamp(), 200, '{"data": {"stations": []}}' + suffix)
        for feed_id, suffix in enumerate(suffixes)
    ]
    usable_df = parse_documents(
        create_df(spark, schemas.STATION_FETCHES, fetches)
    ).where("status = 'usable'")
    assert collect_sorted(usable_df, "feed_id") == [(0,), (1,)]
