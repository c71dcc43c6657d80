"""Tests for CSV parsing and validation rules. All malformed records are synthetic."""

import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    sort_rows,
    create_csv_lines_df,
    get_executed_plan,
    collect_sorted_rows,
)
from tripyard.datasets import BIGINT, DOUBLE, TEXT, WALL_CLOCK, Dataset, build_schema
from tripyard.errors import SchemaMismatchError
from tripyard.functions.csv_text import LENIENT
from tripyard.operators import numbering, unions
from tripyard.session import scoped_settings
from tripyard.sources import csv_profile, csv_records, delivery
from tripyard.sources.csv_scan import sample_csv, scan_csv
from tripyard.sources.delivery import summarize_blocks

SCHEMA = build_schema(id=BIGINT, miles=DOUBLE, at=WALL_CLOCK, note=TEXT)
HEADER = "id,miles,at,note"


def verdicts(spark, records: list[str]) -> list[str]:
    lines = create_csv_lines_df(spark, {"f": "\n".join([HEADER, *records])})
    validated_df = csv_records.validate_records(
        lines, csv_records.read_headers(lines, SCHEMA), SCHEMA
    )
    status_expr = "CASE WHEN garbled THEN 'garbled' WHEN bad THEN names[malformed_at] WHEN short THEN 'short' ELSE 'ok' END"
    return [
        status
        for _, status in collect_sorted_rows(
            validated_df.selectExpr("line_no", status_expr)
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_validation_classifies_each_record(spark, ansi):
    cases = {
        "1,.5,2021-03-14 02:30:00,x": "ok",
        '"-7","5.","2020-02-29 00:00:00","a,""b"""\r': "ok",
        "NA,N/A,NULL,NaN": "ok",
        ",,,": "ok",
        "1,2": "short",
        "1,x": "miles",
        "1.0,1e3,,": "id",
        "1234567890123456789,,,": "id",
        " 1,,,": "id",
        "1,.,,": "miles",
        "1,Infinity,,": "miles",
        "1,1,2021-01-01 24:00:00,": "at",
        "1,1,2021-01-01 00:00:60,": "at",
        "1,1,0000-01-01 00:00:00,": "at",
        "1,1,2021-01-01,": "at",
        HEADER: "id",
        "1,1,,x,": "garbled",
        '1,1,,"open': "garbled",
        '1,1,,a"b': "garbled",
        '1,1,,"a"b': "garbled",
        '1,1,,"' + 'long ""text"" ' * 20_000 + '"': "ok",
    }
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert verdicts(spark, list(cases)) == list(cases.values())


def test_timestamps_require_valid_calendar_dates(spark):
    def is_valid_date(year, month, day):
        try:
            return bool(date(year, month, day))
        except ValueError:
            return False

    days = [
        (year, month, day)
        for year in (1900, 2000, 2021)
        for month in range(14)
        for day in range(33)
    ]
    actual = verdicts(
        spark,
        [f"1,1,{year}-{month:02d}-{day:02d} 10:00:00,x" for year, month, day in days],
    )
    assert actual == ["ok" if is_valid_date(*day) else "at" for day in days]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.text(st.sampled_from("ab ,\"\\\r\t'é "), max_size=6)] * 3),
        min_size=40,
    )
)
def test_csv_writer_output_round_trips(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "b", "c"), *records])
    scan = scan_csv(
        create_csv_lines_df(spark, {"f": buffer.getvalue()}),
        build_schema(a=TEXT, b=TEXT, c=TEXT),
        strict=True,
    )
    assert collect_sorted_rows(scan.rows(), "a", "b", "c") == sort_rows(records)


def test_fields_map_by_name_and_unknown_columns_pass_through(spark):
    scan = scan_csv(
        create_csv_lines_df(
            spark, {"a": "note,ID,id,fee $\nx,big,1,0.5", "b": "miles,id\n.5"}
        ),
        SCHEMA,
    )
    assert scan.rows().columns == [
        "file_name",
        "id",
        "miles",
        "at",
        "note",
        "ID_3843971d",
        "fee___af1adc18",
    ]
    assert collect_sorted_rows(scan.rows()) == [
        ("a", 1, None, None, "x", "big", "0.5"),
        ("b", None, 0.5, None, None, None, None),
    ]


def test_scan_keeps_all_unknown_columns_or_raises_above_limit(spark, monkeypatch):
    names = [f"c{number:03d}" for number in range(150)]
    lines = create_csv_lines_df(
        spark, {"wide": "\n".join([",".join(names)] * 2), "narrow": "zfee\n8"}
    )
    df = scan_csv(lines, SCHEMA).rows()
    assert df.columns == ["file_name", *SCHEMA.names, *names, "zfee"]
    assert collect_sorted_rows(df, *names, "zfee") == [
        (*[None] * 150, "8"),
        (*names, None),
    ]
    monkeypatch.setattr(unions, "MAX_COLUMNS", 150)
    with pytest.raises(SchemaMismatchError, match="over 150 unknown columns"):
        scan_csv(lines, SCHEMA).rows()


def test_header_detection_avoids_sort(spark):
    blocks_df = numbering.with_block_id(
        create_csv_lines_df(spark, {"f": "id\n1"}), "line_no"
    )
    assert "Sort" not in get_executed_plan(
        summarize_blocks(blocks_df, ["file_name", "_block"], "line_no")
    )


def test_lenient_scan_accepts_alternate_formats_and_quoted_newlines_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(numbering, "BLOCK_ROWS", 2)
    exported_records = [
        '1.0,2.1e0,2022-01-05T07:08:09.250000,"a\r\n\n""b"",\nc\n\nd"\r',
        '1e3,-inf,<NA>,"#N/A N/A"',
        '-9223372036854775808.0,-1.#IND,None,"\n"',
    ]
    invalid_files = {
        "fraction": "id\n1.5",
        "huge": "id\n9223372036854775808",
        "open": 'note\n"a\nb',
        "open at top": '"id\n1',
    }
    lines = create_csv_lines_df(
        spark, {"exported": "\n".join([HEADER, *exported_records]), **invalid_files}
    )
    scan = scan_csv(lines, SCHEMA, lenient=True)
    assert collect_sorted_rows(scan.rows(index="file").drop("file_name")) == [
        (0, 1, 2.1, datetime(2022, 1, 5, 7, 8, 9, 250_000), 'a\r\n\n"b",\nc\n\nd'),
        (1, 1000, float("-inf"), None, None),
        (2, -(2**63), None, None, "\n"),
    ]
    assert collect_sorted_rows(
        scan.files.filter("status = 'refused'"), "file_name"
    ) == list(zip(invalid_files))
    assert scan_csv(lines, SCHEMA).rows().isEmpty()


def test_lenient_fast_path_matches_per_field_validation(spark):
    fast_records = [
        '1.0,2.1e0,2022-01-05T07:08:09.250000,"N"',
        'null,nan,<NA>,"é, ""b"""\r',
        "-7,-1.#IND,,",
        ",,,null",
    ]
    suspect_records = [
        "1.5,,,",
        "1.,,,",
        "1.05,,,",
        ",1e,,",
        ",-,,",
        "nullx,,,",
        ",,2021-02-29T00:00:00,",
        ',,,"a"b',
        ',,,a"',
    ]
    suspect_records += [",,,,", ",,", "1\r,,,", "9223372036854775808.0,,,", ',,",",']
    lines = create_csv_lines_df(
        spark, {"f": "\n".join([HEADER, *fast_records, *suspect_records])}
    )
    lines = lines.union(spark.sql("SELECT 'f', 99L, string(X'2C2C2C22FF22')"))

    def validate(headers):
        return csv_records.validate_records(lines, headers, SCHEMA, LENIENT)

    fast_path_df = validate(csv_records.read_headers(lines, SCHEMA, LENIENT))
    per_field_df = validate(csv_records.read_headers(lines, SCHEMA))
    assert collect_sorted_rows(
        fast_path_df.filter("NOT suspect"), "line_text"
    ) == sort_rows(list(zip(fast_records)))
    result_columns = ("line_no", "garbled", "short", "malformed_at")
    assert collect_sorted_rows(fast_path_df, *result_columns) == collect_sorted_rows(
        per_field_df, *result_columns
    )


@pytest.mark.parametrize("most_listed", [0, 1, 128])
def test_multiline_records_are_reassembled_regardless_of_listed_line_limit(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(numbering, "BLOCK_ROWS", 4)
    monkeypatch.setattr(delivery, "_MAX_LISTED_ODD_LINES", most_listed)
    records = [
        "note",
        '"a\nb"',
        "c",
        '"d' + '\n""' * 9 + '\ne"',
        '"f"',
        '"g\nh","i\nj"',
        *"klmnopq",
    ]
    reassembled = delivery.Delivery.of(
        create_csv_lines_df(spark, {"f": "\n".join(records)})
    ).with_quoted_breaks_joined()
    assert [
        text
        for _, text in collect_sorted_rows(reassembled.lines, "line_no", "line_text")
    ] == records


def test_delivery_without_quoted_newlines_is_not_copied(spark):
    original = delivery.Delivery.of(create_csv_lines_df(spark, {"f": 'note\n"a"\nb'}))
    assert original.with_quoted_breaks_joined() is original


def test_strict_scan_keeps_null_tokens_as_text_and_rejects_short_records(spark):
    lines = create_csv_lines_df(
        spark,
        {
            "tokens.csv": "id,note\nNA,NA\n2,",
            "short.csv": "id,note\n1",
            "other.txt": "id\n1",
        },
    )
    strict_scan = scan_csv(lines, SCHEMA, strict=True, suffixes=[".csv"])
    assert collect_sorted_rows(strict_scan.rows(), "id", "note") == [
        (None, "NA"),
        (2, ""),
    ]
    assert collect_sorted_rows(strict_scan.files, "file_name", "reason") == [
        ("other.txt", "the name does not end in .csv"),
        ("short.csv", "line 2 has fewer fields than the header"),
        ("tokens.csv", None),
    ]
    assert collect_sorted_rows(scan_csv(lines, SCHEMA).rows(), "id", "note") == [
        (None, None),
        (1, None),
        (1, None),
        (2, None),
    ]


def test_rejected_files_are_logged_with_first_error(spark, caplog):
    files = {
        "good": "id\n1",
        "value": "miles,id\n1,1\n\nx,y\n1,2,3",
        "quote": 'id\n"',
        "header": "id,id\n1,1",
    }
    assert collect_sorted_rows(
        scan_csv(create_csv_lines_df(spark, files), SCHEMA).rows(), "file_name"
    ) == [("good",)]
    assert sorted(caplog.messages) == [
        "refused header: the header on line 1 misuses quotes or repeats a name",
        "refused quote: line 2 is garbled",
        "refused value: line 4 has a malformed miles",
    ]


def test_indexes_skip_empty_lines_and_rejected_files(spark):
    scan = scan_csv(
        create_csv_lines_df(
            spark, {"c": "id\n5\n\r\n6", "b": "id\nx", "a": "\nid\n\n3\n4\n"}
        ),
        SCHEMA,
    )
    assert collect_sorted_rows(scan.rows(index="file"), "id", "index") == [
        (3, 0),
        (4, 1),
        (5, 0),
        (6, 1),
    ]
    assert collect_sorted_rows(scan.rows(index="load"), "id", "index") == [
        (3, 0),
        (4, 1),
        (5, 2),
        (6, 3),
    ]
    assert collect_sorted_rows(scan.head(3), "id", "index") == [(3, 0), (4, 1), (5, 2)]


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_sample_validates_only_sampled_records(spark, threshold):
    lines = create_csv_lines_df(
        spark, {"late": "id\n1\n\n2\nx", "early": "id\n1\nx\n3"}
    )
    with scoped_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        assert collect_sorted_rows(
            sample_csv(lines, SCHEMA, records=2).rows(), "file_name", "id"
        ) == [("late", 1), ("late", 2)]


def test_chunks_are_loadable_until_first_invalid_record(spark):
    records = [
        f"{'x' if number == 3 else number},2021-01-0{number + 1} 00:00:00\n"
        for number in range(5)
    ]
    lines = create_csv_lines_df(spark, {"f": "\n".join(["id,at", *records])})
    chunks = csv_profile.summarize_chunks(
        lines, Dataset("test", SCHEMA, "t", "t", pickup="at"), chunk_records=2
    )
    assert collect_sorted_rows(chunks.drop("file_name", "first_pickup")) == [
        (0, 2, 4, 2, 0, datetime(2021, 1, 2), True),
        (1, 6, 8, 2, 1, datetime(2021, 1, 3), False),
        (2, 10, 10, 1, 0, datetime(2021, 1, 5), False),
    ]


def test_scan_infers_schema_from_all_files(spark):
    files = {
        "a": "n,x,t,s,none\n1,2,NA,3,\nNA,3,,x,",
        "b": "x,t,s\n.5,2021-01-01 00:00:00,4",
    }
    df = scan_csv(create_csv_lines_df(spark, files)).rows().drop("file_name")
    assert df.schema == build_schema(
        n=BIGINT, x=DOUBLE, t=WALL_CLOCK, s=TEXT, none=DOUBLE
    )
    assert df.count() == 3


def test_ddl_preserves_column_names(spark):
    columns = csv_profile.infer_columns(
        create_csv_lines_df(spark, {"2019/green-09.csv.gz": "VendorID,odd `name\n1,x"})
    )
    ((_, ddl),) = collect_sorted_rows(csv_profile.table_definitions(columns))
    assert (
        ddl
        == "CREATE TABLE `green_09` (\n  `VendorID` BIGINT,\n  `odd ``name` STRING\n)"
    )
