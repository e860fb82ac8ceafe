"""Landing jobs against plain-Python readings of their rules, plus odd hand-built inputs."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import duckdb
import pytest

from tests import landing_rules as ref
from tests.conftest import assert_same_rows
from tillroll.plans import landing
from tillroll.sources.landing import json_body_reason, csv_records as spark_csv_records
from tillroll.sources.workbooks import decode_workbook, scan_workbooks

SCALES = ["sf0.01", "sf0.1", "odd"]


def _log(source_dir, table):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(
        f"SELECT file_name, landed_at, body FROM read_parquet('{source_dir}/{table}.parquet')"
    ).fetchall()


def _naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.mark.parametrize("scale", SCALES)
def test_order_files_ingest(spark, data_root, scale):
    source_dir = os.path.join(data_root, scale)
    expected = ref.order_rows(ref.earliest(_log(source_dir, "order_files")))
    got = landing.order_files_ingest(spark, source_dir).collect()
    assert_same_rows([tuple(r) for r in got], expected)
    again = landing.order_files_ingest(spark, source_dir).count()
    assert again == len(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_bad_order_files(spark, data_root, scale):
    source_dir = os.path.join(data_root, scale)
    files = ref.earliest(_log(source_dir, "order_files"))
    expected = [
        (name, _naive(landed), ref.body_reason(body), len(body.encode("utf-8")))
        for name, (landed, body) in files.items() if ref.body_reason(body) is not None
    ]
    got = [tuple(r) for r in landing.bad_order_files(spark, source_dir).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_order_field_errors(spark, data_root, scale):
    source_dir = os.path.join(data_root, scale)
    expected = ref.field_errors(ref.earliest(_log(source_dir, "order_files")))
    got = [tuple(r) for r in landing.order_field_errors(spark, source_dir).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_late_order_arrivals(spark, data_root, scale):
    source_dir = os.path.join(data_root, scale)
    files = ref.earliest(_log(source_dir, "order_files"))
    expected = []
    for name, (landed, body) in files.items():
        rows = ref.order_rows({name: (landed, body)})
        if not rows:
            continue
        day = _naive(landed).date()
        late = sum(1 for r in rows if ref.dmy(r[3]) is not None and (day - ref.dmy(r[3])).days >= 30)
        expected.append((name, day, len(rows), late))
    got = [tuple(r) for r in landing.late_order_arrivals(spark, source_dir).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_product_files(spark, data_root, scale):
    source_dir = os.path.join(data_root, scale)
    files = ref.earliest(_log(source_dir, "product_files"))
    good, bad = [], []
    for name, (_, body) in files.items():
        for line_no, fields in ref.csv_records(body)[1:]:
            problem = ref.product_problem(fields)
            if problem:
                bad.append((name, line_no, len(fields), problem))
            else:
                price = float(fields[5]) if fields[5] is not None else None
                good.append((name, line_no, *fields[:5], price))
    assert_same_rows([tuple(r) for r in landing.product_files_ingest(spark, source_dir).collect()], good)
    assert sorted(tuple(r) for r in landing.bad_product_records(spark, source_dir).collect()) == sorted(bad)


def test_json_reasons_on_odd_bodies(spark):
    # Made-up bodies covering each quarantine reason.
    cases = [
        ('[{"Row ID": 1}]', None), ("[]", None), ('[{"a": 1}', "malformed"),
        ('{"a": 1}\n{"b": 2}\n', "json_lines"), ('{"a": 1}', "not_array"), ('"text"', "not_array"),
        ('[{"a": 1}]\n[{"a": 2}]', "malformed"), ('[{"a": 1}],[{"a": 2}]', "malformed"), ('[{"a": 1}],[1]] x', "malformed"),
        ('{"a": 1} junk', "malformed"), ('{"a": 1}\n{"a": 2', "malformed"), ('{"a": 1}\n{"a": 2} junk', "malformed"), ("null", "not_array"),
        ("[1, 2]", "malformed"), ("", "malformed"), ('[{"a": 1}] trailing', "malformed"),
    ]
    df = spark.createDataFrame([(b,) for b, _ in cases], "body string")
    got = [r[0] for r in df.select(json_body_reason("body")).collect()]
    assert got == [reason for _, reason in cases]


def test_csv_records_on_odd_bodies(spark):
    # Made-up CSV: byte-order mark, CRLF, quoted comma and line break, blank line, short row.
    body = '﻿h1,h2\r\n"a, ""b""",x\r\n\r\n"line\nbreak",\nshort\n'
    df = spark.createDataFrame([("f.csv", body)], "file_name string, body string")
    got = [(r.line_no, r.fields) for r in spark_csv_records(df).orderBy("line_no").collect()]
    assert got == [(1, ["h1", "h2"]), (2, ['a, "b"', "x"]), (3, ["line\nbreak", None]), (4, ["short"])]


def _xlsx(sheets, shared, inline_rich=False):
    """Build a small made-up workbook: sheets is [(name, rows)] with rows of (ref, kind, value)."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        sheet_tags = "".join(
            f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets)
        )
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rel_ns}><sheets>{sheet_tags}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        items = "".join(
            f"<si><r><t>{s[0]}</t></r><r><t>{s[1]}</t></r></si>" if isinstance(s, tuple) else f"<si><t>{s}</t></si>"
            for s in shared
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{items}</sst>")
        for i, (_, rows) in enumerate(sheets):
            body = ""
            for number, cells in rows:
                parts = ""
                for ref_, kind, value in cells:
                    if kind == "s":
                        parts += f'<c r="{ref_}" t="s"><v>{value}</v></c>'
                    elif kind == "inline":
                        parts += f'<c r="{ref_}" t="inlineStr"><is><r><t>{value[0]}</t></r><r><t>{value[1]}</t></r></is></c>'
                    else:
                        parts += f'<c r="{ref_}"><v>{value}</v></c>'
                body += f'<row r="{number}">{parts}</row>'
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_decoding_odd_cells(spark):
    # Made-up workbooks: the customer sheet is second, cells use shared, rich-text,
    # inline and numeric storage, one cell is missing; another workbook lacks the sheet.
    shared = ["Customer ID", "CU-1", ("Ann ", "Lee"), "line&#13;\nbreak"]
    rows = [
        (1, [("A1", "s", 0)]),
        (2, [("A2", "s", 1), ("B2", "s", 2), ("E2", "s", 3), ("G2", "inline", ("Free", "donia")),
             ("J2", "n", "1234.0"), ("K2", "n", "7.5")]),
    ]
    good = _xlsx([("Notes", [(1, [("A1", "s", 0)])]), ("Worksheet", rows)], shared)
    missing = _xlsx([("Notes", [(1, [("A1", "s", 0)])])], shared)
    decoded = decode_workbook(good)
    assert decoded == [(2, ["CU-1", "Ann Lee", None, None, "line\r\nbreak", None, "Freedonia", None, None,
                            "1234", "7.5"])]
    assert decode_workbook(missing) is None
    frame = spark.createDataFrame([("a.xlsx", bytearray(good)), ("b.xlsx", bytearray(missing))],
                                  "path string, content binary")
    got = {(r.path, r.missing_sheet, r.customer_name) for r in scan_workbooks(frame).collect()}
    assert got == {("a.xlsx", False, "Ann Lee"), ("b.xlsx", True, None)}


def test_product_upsert_is_idempotent_and_covers_all_keys(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.01")
    first = sorted(tuple(r) for r in landing.product_upsert_merge(spark, source_dir).collect())
    second = sorted(tuple(r) for r in landing.product_upsert_merge(spark, source_dir).collect())
    assert first == second
    keys = [r[0] for r in first]
    assert len(keys) == len(set(keys))


def test_redelivered_files(spark, data_root):
    source_dir = os.path.join(data_root, "odd")
    expected = {}
    for feed, table in (("orders", "order_files"), ("products", "product_files")):
        for name, landed, body in _log(source_dir, table):
            entry = expected.setdefault(name, [feed, 0, landed, landed, set()])
            entry[1] += 1
            entry[2] = min(entry[2], landed)
            entry[3] = max(entry[3], landed)
            entry[4].add(body)
    wanted = sorted(
        (name, feed, n, _naive(first), _naive(last), len(bodies) == 1)
        for name, (feed, n, first, last, bodies) in expected.items() if n > 1
    )
    got = sorted(tuple(r) for r in landing.redelivered_files(spark, source_dir).collect())
    assert got == wanted


def test_product_header_drift(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.01")
    declared = ["product id", "category", "sub-category", "product name", "state", "price per product"]
    expected = []
    for name, (_, body) in ref.earliest(_log(source_dir, "product_files")).items():
        header = body.split("\n", 1)[0].lstrip("﻿").rstrip("\r")
        expected.append((name, header, [n.lower() for n in header.split(",")] == declared))
    got = sorted(tuple(r) for r in landing.product_header_drift(spark, source_dir).collect())
    assert got == sorted(expected)
    from tests.conftest import duckdb_rows
    from tillroll.plans import duckdb_sql
    assert sorted(duckdb_rows(source_dir, duckdb_sql.PRODUCT_HEADER_DRIFT)) == sorted(expected)


def test_product_change_log_explains_the_merge(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.01")
    merged = {r.product_id: r for r in landing.product_upsert_merge(spark, source_dir).collect()}
    changes = landing.product_change_log(spark, source_dir).collect()
    assert changes
    for change in changes:
        row = merged[change.product_id]
        assert getattr(row, change.field) == change.after
        assert change.source_file == row.last_file
        assert change.before != change.after or change.before is None


def test_merge_operators_on_odd_updates(spark):
    from tillroll.operators.merge import change_log, last_update, merge_latest
    # Made-up dimension and updates: a later NULL name wins, ties go to the larger file name.
    base = spark.createDataFrame([("K1", "old", "c"), ("K2", "keep", "c")], "id string, name string, cat string")
    updates = spark.createDataFrame(
        [("K1", 1, "f1", "new", "c"), ("K1", 2, "f2", None, "d"), ("K3", 1, "f1", "fresh", "e"),
         ("K3", 1, "f0", "early", "e")],
        "id string, t int, file string, name string, cat string")
    latest = last_update(updates, "id", ["t", "file"], ["name", "cat"])
    merged = {r.id: tuple(r) for r in merge_latest(base, latest, "id", ["name", "cat"], "file", "last").collect()}
    assert merged == {"K1": ("K1", None, "d", "f2"), "K2": ("K2", "keep", "c", None), "K3": ("K3", "fresh", "e", "f1")}
    log = sorted(tuple(r) for r in change_log(
        base, merge_latest(base, latest, "id", ["name", "cat"], "file", "last"), "id", ["name", "cat"], "last"
    ).collect())
    assert log == [("K1", "cat", "c", "d", "f2"), ("K1", "name", "old", None, "f2"),
                   ("K3", "cat", None, "e", "f1"), ("K3", "name", None, "fresh", "f1")]


def test_late_profit_restatement(spark, data_root):
    from decimal import ROUND_HALF_UP, Decimal
    source_dir = os.path.join(data_root, "odd")
    con = duckdb.connect()

    def cents(value):
        return Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    def year_of(date):
        parts = date.split("/") if date is not None else []
        return parts[2] if len(parts) >= 3 else None

    totals: dict = {}
    snapshot_rows = con.execute(f"SELECT order_date, profit FROM read_parquet('{source_dir}/order_rows.parquet')").fetchall()
    landed_rows = [(r[3], r[11]) for r in ref.order_rows(ref.earliest(_log(source_dir, "order_files")))]
    for landed, rows in ((False, snapshot_rows), (True, landed_rows)):
        for date, profit in rows:
            entry = totals.setdefault(year_of(date), [0, None, 0, None])
            slot = 2 if landed else 0
            entry[slot] += 1
            if profit is not None:
                entry[slot + 1] = (entry[slot + 1] or Decimal(0)) + cents(profit)
    expected = []
    for year, (sn, sp, ln, lp) in totals.items():
        both = None if sp is None and lp is None else (sp or Decimal(0)) + (lp or Decimal(0))
        expected.append((year, sn, None if sp is None else float(sp), ln, None if lp is None else float(lp),
                         None if both is None else float(both)))
    got = [tuple(r) for r in landing.late_profit_restatement(spark, source_dir).collect()]
    assert_same_rows(got, expected)
