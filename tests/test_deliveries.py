"""Tests for CSV file deliveries. The malformed lines are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecourt.audits import deliveries as audit
from forecourt.functions.delimited import split_fields, parse_integer
from forecourt.plans.deliveries import (
    load_good_lines,
    load_new_records,
    load_whole_files,
)
from forecourt.schemas import (
    BIGINT,
    DELIVERED_LINE,
    INT,
    SALE_COLUMNS,
    STRING,
    build_schema,
)
from forecourt.sources.deliveries import read_lines, write_delivery
from tests.support import (
    HEADER,
    to_multiset,
    make_df,
    record,
    make_sale,
    sales,
    settings,
)

TEXT_SCHEMA = build_schema(text=STRING)


def scan_fields(line: str) -> list[str] | None:
    """Parse a line character by character, as a reference implementation of the CSV dialect."""
    fields, state = [""], "start"
    for char in line:
        if state == "escape":
            fields[-1] += char if char in '"\\' else f"\\{char}"
            state = "quoted"
        elif state == "quoted":
            state = {'"': "closed", "\\": "escape"}.get(char, "quoted")
            fields[-1] += char if state == "quoted" else ""
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state in ("quoted", "escape") else fields


def generate_all_strings(alphabet: str, lengths: range) -> list[str]:
    return [
        "".join(chars)
        for length in lengths
        for chars in product(alphabet, repeat=length)
    ]


def make_lines_df(spark, **files):
    rows = [
        (name, *numbered)
        for name, lines in files.items()
        for numbered in enumerate(lines, 1)
    ]
    return make_df(spark, rows, DELIVERED_LINE)


def test_split_fields_matches_reference_parser_on_short_and_long_lines(spark):
    lines = generate_all_strings('é,"\\', range(8))
    lines += [
        '"' + 'a\\"' * 100_000 + '",b',
        '"a",' * 50_000,
        '"' + "a" * 100_000,
        '"a\\\nb",🚗\r',
    ]
    actual = (
        make_df(spark, zip(lines), TEXT_SCHEMA)
        .select("text", split_fields(F.col("text")))
        .toArrow()
    )
    expected = {line: scan_fields(line) for line in lines}
    assert dict(zip(*actual.to_pydict().values(), strict=True)) == expected


@pytest.mark.parametrize(("kind", "limit"), [(INT, 2**31), (BIGINT, 2**63)])
def test_parse_integer_is_lenient_but_rejects_non_decimal_and_overflow(
    spark, kind, limit
):
    expected = {
        "12": 12,
        " +12 ": 12,
        "-12.9": -12,
        "-0.5": 0,
        "0" * 40 + "7": 7,
        " 1.5 ": 1,
    }
    expected |= {f"{limit - 1}.99": limit - 1, str(-limit): -limit}
    invalid = [str(limit), "12x", "1,250", "1.2E+06", "12.", ".5", "1.2.3", "+", "- 1"]
    invalid += ["", " ", "\t1", "1\n", "١"]
    expected |= dict.fromkeys(invalid)
    parsed_df = make_df(spark, zip(expected), TEXT_SCHEMA).select(
        "text", parse_integer(F.col("text"), kind)
    )
    assert dict(parsed_df.collect()) == expected


def test_file_is_fully_loaded_or_reported_as_failed(spark, warehouse):
    lines_df = make_lines_df(
        spark,
        good=["", HEADER, record(1), "", record(1)],
        bad_number=[HEADER, record(2), record("2x"), "short"],
        bad_header=[HEADER.lower()],
    )
    load_whole_files(lines_df, warehouse.source_table(), warehouse.failed_files)
    assert to_multiset(warehouse.source_table().read(), "revenue") == {1: 2}
    assert set(to_multiset(warehouse.failed_files.read())) == {
        ("bad_number", 2, 3, "number"),
        ("bad_header", 1, 1, "header"),
    }


def test_quarantine_preserves_raw_text_of_rejected_lines(spark, warehouse):
    lines_df = make_lines_df(
        spark, a=[HEADER, '"open', record(1), HEADER], b=["Revenue", "5"]
    )
    load_good_lines(lines_df, warehouse.source_table(), warehouse.rejected_lines)
    accepted_df = warehouse.source_table().read(file_name=STRING, line_no=BIGINT)
    assert to_multiset(accepted_df, "file_name", "line_no", "revenue") == {
        ("a", 3, 1): 1
    }
    assert set(to_multiset(warehouse.rejected_lines.read())) == {
        ("a", 2, '"open', "layout"),
        ("a", 4, HEADER, "number"),
        ("b", 2, "5", "header"),
    }


def test_load_new_records_is_idempotent(spark, warehouse):
    source = warehouse.source_table()
    lines = [HEADER, record(1), record(1), "," * 10, "short"]
    lines_df = make_lines_df(spark, a=lines, b=lines[:2])
    for _ in range(2):
        load_new_records(lines_df, source, warehouse.rejected_lines)
        assert to_multiset(source.read(), "revenue") == {1: 1, None: 1}
        assert to_multiset(warehouse.rejected_lines.read(), "line_text") == {"short": 1}


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    folder = tmp_path / "in box+%20"
    folder.mkdir()
    lines = [f"line {line_no}" * (line_no % 7) for line_no in range(1, 2000)]
    (folder / "long é+%41.csv").write_text("\n".join(lines) + "\n")
    (folder / "windows.csv").write_bytes("\N{BYTE ORDER MARK}one\r\n\r\nthree".encode())
    (folder / "notes.txt").write_text("not asked for")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = to_multiset(read_lines(spark, str(folder), "*.csv"))
    expected = {"long é+%41.csv": lines, "windows.csv": ["one", "", "three"]}
    assert actual == to_multiset(make_lines_df(spark, **expected))


def test_read_lines_raises_on_missing_file_but_allows_empty_folder(spark, tmp_path):
    assert read_lines(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError, match="sales.csv"):
        read_lines(spark, str(tmp_path), "sales.csv")
    (tmp_path / "sales.csv").write_text(HEADER)
    assert to_multiset(read_lines(spark, str(tmp_path), "sales.csv"), "line_text") == {
        HEADER: 1
    }


def test_sales_export_round_trip(spark, warehouse, tmp_path):
    edge_case_rows = [
        make_sale(branch_id=text)
        for text in generate_all_strings('é,"\\ #', range(1, 5))
    ]
    sales_df = sales(spark, make_sale(revenue=-(2**63), date_id=None), *edge_case_rows)
    folder = str(tmp_path / "out")
    write_delivery(sales_df, folder)
    load_whole_files(
        read_lines(spark, folder), warehouse.source_table(), warehouse.failed_files
    )
    assert to_multiset(warehouse.source_table().read()) == to_multiset(
        sales_df, *SALE_COLUMNS
    )


def test_export_rejects_embedded_newlines(spark, tmp_path):
    with pytest.raises(PySparkException, match="dealer_name"):
        write_delivery(
            sales(spark, make_sale(dealer_name="two\nlines")), str(tmp_path / "out")
        )


def test_audit_detects_duplicate_files_across_blocks_and_blank_lines(
    spark, monkeypatch
):
    monkeypatch.setattr(audit, "LINES_PER_BLOCK", 3)
    with_blank_lines = ["", "H", "A", "", "", "", "B", "B", "A"]
    lines_df = make_lines_df(
        spark, a=list("HABBA"), b=with_blank_lines, c=list("HBAAB"), d=list("HABB")
    )
    audit_df = audit.audit_deliveries(lines_df).select("file_name", "copy_of")
    assert dict(audit_df.collect()) == {"a": None, "b": "a", "c": None, "d": None}
