"""Sources, sinks and column operators on inputs the tests build themselves.

Every name and value below is made up for the tests.
"""

from __future__ import annotations

import os
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.operators.columns import clean_headers, header_report, resolve_columns, select_existing, union_sources
from ordermart.sources import csv as csv_source
from ordermart.sources.optional import find_source, read_optional_csv

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _xlsx(path, first_sheet_xml, shared):
    """A minimal workbook: a data sheet, a second sheet, shared strings."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in shared)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
                    '<sheet name="Data" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId8"/>'
                    "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="{_PKG}">'
                    '<Relationship Id="rId8" Target="worksheets/sheet2.xml"/>'
                    '<Relationship Id="rId7" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", first_sheet_xml)
        zf.writestr("xl/worksheets/sheet2.xml",
                    f'<worksheet xmlns="{_MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is>'
                    "</c></row></sheetData></worksheet>")
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{sst}</sst>')


def _sheet(rows_xml):
    return f'<worksheet xmlns="{_MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>'


CUSTOMERS_SHEET = _sheet(
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
    '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="s"><v>3</v></c>'
    '<c r="C2" t="inlineStr"><is><t xml:space="preserve"> Oslo </t></is></c></row>'
    # Sparse row: the middle cell is blank.
    '<row r="3"><c r="A3"><v>2</v></c><c r="C3" t="inlineStr"><is><t>Bergen</t></is></c></row>'
)
CUSTOMERS_STRINGS = ["ID", "Company", "City", "Fjord &amp; Co"]


def test_csv_round_trip_keeps_spaces_empty_text_and_nulls(spark, tmp_path):
    rows = [(" ", 1), ("", 2), (None, 3), ("a, b", 4), ('say "hi"', 5), ("  lead", 6), ("trail  ", 7),
            ("two\nlines", 8), ("NA", 9), ("007", 10), ("Zoë–Ærø", 11)]
    df = spark.createDataFrame(rows, "s string, n long")
    path = str(tmp_path / "out")
    csv_source.sink_csv(df, path)
    csv_source.sink_csv(df, path)
    back = csv_source.scan_csv_strings(spark, path).select("s", F.col("n").cast("long"))
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)


def test_typed_csv_reads_standard_date_times_and_stops_at_others(spark, tmp_path):
    schema = StructType().add("at", "timestamp_ntz").add("seen", "timestamp")
    rows = spark.sql("select timestamp_ntz'0987-01-02 03:04:05' at, timestamp'2024-02-29 23:59:59' seen union all select null, null")
    csv_source.sink_csv(rows, str(tmp_path / "written"))
    got = csv_source.scan_csv_typed(spark, str(tmp_path / "written"), schema)
    assert sorted(map(str, got.collect())) == sorted(map(str, rows.collect()))
    (tmp_path / "other.csv").write_text("at,seen\n2024-05-01T10:00:00.25,2024-05-01 10:00:00.5\n")
    got = csv_source.scan_csv_typed(spark, str(tmp_path / "other.csv"), schema).first()
    assert (got["at"].microsecond, got["seen"].microsecond) == (250_000, 500_000)
    (tmp_path / "bad.csv").write_text("at,seen\n2024-13-01 10:00:00,\n")
    with pytest.raises(Exception, match="2024-13-01"):
        csv_source.scan_csv_typed(spark, str(tmp_path / "bad.csv"), schema).collect()


def test_inferred_csv_turns_tokens_into_nulls_and_picks_types(spark, tmp_path):
    rows = [("1", "0012", "1.5", "NA", "x"), ("2", "0013", "n/a", "#N/A", "NaN"), ("3", None, "2", None, "y")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    path = str(tmp_path / "in")
    csv_source.sink_csv(df, path)
    got = csv_source.scan_csv_inferred(spark, path)
    assert dict(got.dtypes) == {"a": "bigint", "b": "bigint", "c": "double", "d": "string", "e": "string"}
    assert sorted(tuple(r) for r in got.collect()) == [(1, 12, 1.5, None, "x"), (2, 13, None, None, None),
                                                      (3, None, 2.0, None, "y")]


def test_select_existing_keeps_the_wanted_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], "b int, a int, c int")
    assert select_existing(df, ["a", "missing", "b"]).columns == ["a", "b"]


def test_optional_source_matches_names_without_case(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "CUSTOMERS.csv").write_text("customerid,companyname\nAAAAA,Acme\n", encoding="utf-8")
    (folder / "employees.CSV").write_text("employeeid,firstname\n", encoding="utf-8")
    assert find_source(spark, str(folder), ["Customers.csv", "customers.csv"]) == "CUSTOMERS.csv"
    assert find_source(spark, str(tmp_path / "missing"), ["Customers.csv"]) is None
    found, df = read_optional_csv(spark, str(folder), ["Employees.csv"], "employeeid long, firstname string")
    assert found == "employees.CSV" and df.count() == 0 and df.columns == ["employeeid", "firstname"]
    found, df = read_optional_csv(spark, str(folder), ["Orders.csv"], "orderid long")
    assert found is None and df.count() == 0
    found, df = read_optional_csv(spark, str(folder), ["customers.csv"], "customerid string, city string")
    assert [tuple(r) for r in df.collect()] == [("AAAAA", None)]


def test_column_operators(spark):
    df = spark.createDataFrame([(1, "a", None)], "`Order ID` int, ` Customer ` string, `Ship State/Province` string")
    assert clean_headers(df).columns == ["Order ID", "Customer", "Ship State/Province"]
    assert clean_headers(df, snake=True).columns == ["order_id", "customer", "ship_state/province"]
    report = [tuple(r) for r in header_report(df).collect()]
    assert report[1] == (2, " Customer ", "Customer", "customer")
    wb = spark.createDataFrame([("7", None, "Smith")], "id string, company string, last_name string")
    spec = {"customerid": (["ID", "id"], None), "companyname": (["company", "last_name"], ""),
            "fax": (["Fax Number"], "")}
    assert [tuple(r) for r in resolve_columns(wb, spec).collect()] == [("7", None, "")]
    left = spark.createDataFrame([(1, "x")], "k int, City string")
    right = spark.createDataFrame([(2, "y")], "k int, city_excel string")
    assert union_sources(left, right).columns == ["k", "City", "city_excel"]


def test_csv_is_written_in_files_of_bounded_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_source, "ROWS_PER_FILE", 2)
    rows = [(str(i), "two\nlines") for i in range(5)]
    csv_source.sink_csv(spark.createDataFrame(rows, "a string, b string").coalesce(1), str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 3
    assert sorted(map(tuple, csv_source.scan_csv_strings(spark, str(tmp_path / "csv")).collect())) == rows
