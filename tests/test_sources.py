"""Sources and sinks on small inputs each test builds itself."""

from __future__ import annotations

import base64
import csv
import io
import json
import os
import tempfile
import time
import zipfile
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from returnflow.contracts import ATM
from returnflow.plans.runlog import failure_summary, parse_log_lines, run_history
from returnflow.sources import  files


def _tmp():
    return tempfile.mkdtemp(prefix="returnflow-test-")


class _FakeServer:
    """Answers from the request context; made up for the test."""

    def get(self, request):
        assert request.headers["Authorization"] == "Bearer t" and request.headers["X-API-Key"] == "k"
        if request.context["mode"] == "boom":
            raise ConnectionError("reset by peer")
        if request.context["mode"] == "slow":
            return None, None
        return int(request.context["mode"]), '{"ok": true}'


def _xlsx(first_sheet_rows, shared=False) -> bytes:
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    strings = []

    def cell(ref, v):
        if shared:
            strings.append(v)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    rows = []
    for n, row in enumerate(first_sheet_rows, start=1):
        cells = "".join(cell(f"{chr(65 + i)}{n}", v) for i, v in enumerate(row) if v is not None)
        rows.append(f'<row r="{n}">{cells}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="S" sheetId="1" r:id="rId7"/><sheet name="T" sheetId="2" r:id="rId8"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                   '<Relationship Id="rId8" Target="worksheets/other.xml"/>'
                   '<Relationship Id="rId7" Target="worksheets/first.xml"/></Relationships>')
        z.writestr("xl/worksheets/first.xml", f'<worksheet xmlns="{ns}"><sheetData>{"".join(rows)}</sheetData></worksheet>')
        z.writestr("xl/worksheets/other.xml", f'<worksheet xmlns="{ns}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>nope</t></is></c></row></sheetData></worksheet>')
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{items}</sst>')
    return buf.getvalue()


def _eml() -> str:
    """A made-up submission message: CSV, PDF, nested CSV and a corrupt workbook."""
    def b64(data: bytes) -> str:
        return base64.encodebytes(data).decode()

    csv1 = b'INSTITUTIONCODE,REMARKS\r\nABC-001,"a, b"\r\nABC-001,"line1\r\nline2"\r\n'
    csv2 = b"INSTITUTIONCODE,REMARKS\r\nXYZ-002,\r\n"
    return (
        "From: a@example.test\r\nSubject: Return\r\nMIME-Version: 1.0\r\n"
        'Content-Type: multipart/mixed; boundary="b1"\r\n\r\n'
        "--b1\r\nContent-Type: text/plain\r\n\r\nHello\r\n"
        '--b1\r\nContent-Type: text/csv; name="ABC_atm.csv"\r\n'
        'Content-Disposition: attachment; filename="ABC_atm.csv"\r\nContent-Transfer-Encoding: base64\r\n\r\n'
        f"{b64(csv1)}\r\n"
        '--b1\r\nContent-Type: application/pdf\r\nContent-Disposition: attachment; filename="cover.pdf"\r\n'
        "Content-Transfer-Encoding: base64\r\n\r\n" + b64(b"%PDF-1.4 fake") + "\r\n"
        '--b1\r\nContent-Type: application/vnd.ms-excel\r\nContent-Disposition: attachment; filename="bad.XLSX"\r\n'
        "Content-Transfer-Encoding: base64\r\n\r\n" + b64(b"corrupt bytes") + "\r\n"
        '--b1\r\nContent-Type: multipart/mixed; boundary="b2"\r\n\r\n'
        '--b2\r\nContent-Type: text/csv\r\nContent-Disposition: attachment; filename="annex_pos.csv"\r\n'
        "Content-Transfer-Encoding: base64\r\n\r\n" + b64(csv2) + "\r\n--b2--\r\n--b1--\r\n")


def test_csv_folder_binds_by_name(spark):
    folder = _tmp()
    with open(os.path.join(folder, "one file.csv"), "wb") as fh:
        fh.write(b'A,B,C\r\n1,"x, y",\r\n2," padded ","multi\nline"\r\n')
    with open(os.path.join(folder, "two+more.csv"), "wb") as fh:
        fh.write(b"C,A,NOTE\r\nc3,3,ignored\r\n")
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "sub", "three.csv"), "wb") as fh:
        fh.write(b"A,B,C\r\n9,9,9\r\n")
    got = sorted(tuple(r) for r in files.read_csv_folder(spark, folder, ["A", "B", "C"]).collect())
    assert got == sorted([("one file.csv", "1", "x, y", None),
                          ("one file.csv", "2", " padded ", "multi\nline"),
                          ("two+more.csv", "3", None, "c3")])


def test_folder_files_isolate_bad_workbook(spark):
    folder = _tmp()
    with open(os.path.join(folder, "good.XLSX"), "wb") as fh:
        fh.write(_xlsx([["A", "B"], ["1", "2"]]))
    with open(os.path.join(folder, "broken.xlsx"), "wb") as fh:
        fh.write(b"\x00\x01garbage")
    with open(os.path.join(folder, "readme.txt"), "w") as fh:
        fh.write("ignored")
    got = {(r.file_name, r.A, r.B, r.error is None)
           for r in files.scan_folder_files(spark, "file://" + folder, ["A", "B"]).collect()}
    assert got == {("good.XLSX", "1", "2", True), ("broken.xlsx", None, None, False)}


def test_log_parsing(spark):
    # Made-up log lines.
    lines = [("h/pipeline_20250101.log", 1, "2025-01-01 02:00:00 | INFO | gold | atm_distribution | "
              "Pipeline complete in 39.1s — Silver: 10 | Quarantine: 2 | Gold: 4 | Duplicates removed: 1\r"),
             ("h/pipeline_20250101.log", 2, ""),
             ("h/pipeline_20250101.log", 3, "2025-01-01 02:01:00 | ERROR | gold | atm_distribution | boom | again"),
             ("h/pipeline_20250101.log", 4, "2025-01-01 02:02:00 | WARNING | bro"),
             ("h/pipeline_20250101.log", 5, "garbage")]
    parsed = parse_log_lines(spark.createDataFrame(lines, "log_file string, line_no int, line string"))
    rows = {r.line_no: r for r in parsed.collect()}
    assert set(rows) == {1, 3, 4, 5}
    assert rows[3].message == "boom | again" and rows[4].institution is None
    assert rows[5].ts is None and rows[5].level is None
    assert rows[1].ts == datetime(2025, 1, 1, 2, 0, 0)
    hist = run_history(parsed).collect()
    assert [(h.seconds, h.silver_rows, h.quarantined_rows, h.gold_rows, h.duplicates_removed)
            for h in hist] == [(39.1, 10, 2, 4, 1)]
    summary = {r.institution: r for r in failure_summary(parsed).collect()}
    assert summary["atm_distribution"].errors == 1 and summary["atm_distribution"].last_error == "boom | again"


def _return_file(folder, name: str, header: list[str], line: int = 1) -> None:
    values = {"INSTITUTIONCODE": "ABC-001", "REPORTINGDATE": "1/31/2025", "DESCRIPTIONNO": str(line), "REGION": "Lagos"}
    (folder / name).write_text(",".join(header) + "\n" + ",".join(values.get(c, "1") for c in header) + "\n")


def test_month_store_survives_crashes_and_rejected_batches(spark, small, tmp_path):
    from returnflow.plans.incremental import MonthStore, apply_batch, current_silver
    from returnflow.sources.tables import read_returns

    rows = read_returns(spark, small, ATM).limit(50)
    store = MonthStore(spark, str(tmp_path), ATM)
    assert apply_batch(spark, store, rows.withColumn("INSTITUTIONCODE", F.lit(None).cast("string")), "0") is None
    for table in ("quarantine", "accepted"):  # what a crashed write leaves
        crashed = tmp_path / table / ".spark-staging-1" / "_batch_id=1"
        crashed.mkdir(parents=True)
        (crashed / "part-0.parquet").write_bytes(b"half")
    good = spark.createDataFrame([("a.csv", datetime(2025, 2, 1), ATM.name, "ABC-001", "1/31/2025", "1", "Lagos", "1", "1", "1", None)],
                                 rows.schema)
    for _ in range(2):
        apply_batch(spark, store, good, "1")
    assert current_silver(store).count() == 1
    assert store.batches("accepted").read().count() == 1


def test_threads_ship_the_package_once(spark, monkeypatch):
    shipped = []
    monkeypatch.setattr(files, "_shipped", set())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", lambda path: (time.sleep(0.2), shipped.append(path)))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(files.ensure_importable, [spark] * 4))
    assert len(shipped) == 1


def test_headers_of_many_files_are_read_by_executors(spark, tmp_path, monkeypatch):
    folder = tmp_path / "many files+"
    (folder / "archive=1").mkdir(parents=True)
    want = {}
    for n in range(40):
        name = f"käse {n}+%.{'CSV' if n % 2 else 'csv'}"
        (folder / name).write_bytes(b"\xef\xbb\xbf" * (n % 3 == 0) + f'A, "B,{n}"\r\n1,2\r\n'.encode())
        (folder / "archive=1" / name).write_text("OTHER\n")
        want[f"{folder}/{name}"] = next(csv.reader([f'A, "B,{n}"']))
    (folder / "empty.csv").write_bytes(b"")
    opened = []
    monkeypatch.setattr(files, "_first_line", lambda _, path: opened.append(path))
    for paths in (sorted(want), [*sorted(want), f"{folder}/empty.csv"]):
        found, unopened = files.csv_headers(spark, paths)
        assert {p: found[p] for p in want} == {p: tuple(h.strip() for h in names) for p, names in want.items()}
        assert not unopened
    assert opened == [f"{folder}/empty.csv"]
    for n in range(100):
        (folder / f"later{n}.csv").write_text("C\n")
    assert files.csv_headers(spark, sorted(want))[0].keys() == want.keys()
    assert opened == [f"{folder}/empty.csv"]
    _, unopened = files.csv_headers(spark, [*sorted(want), f"{folder}/gone.csv"])
    assert f"{folder}/gone.csv" in opened and not unopened


def test_many_csv_files_with_several_headers_are_one_scan(spark, tmp_path):
    folder = tmp_path / "many x+"
    (folder / "archive").mkdir(parents=True)
    want = {}
    for n in range(120):
        name = f"it's {n}+\\%.csv"
        names = [("A", "B"), ("B", "X", "A"), ("X", "A")][n % 3]
        (folder / name).write_text(",".join(names) + "\n" + ",".join(f"{c}{n}" for c in names) + ",surplus\n")
        (folder / "archive" / name).write_text("A\nold\n")
        want[f"{folder}/{name}"] = names
    spark.sparkContext.setJobGroup("plan many", "plans scans")
    parts = [(0, 120), (0, 80), (10, 119)]
    chosen = [dict(list(want.items())[first:last]) for first, last in parts]
    scans = [files.read_csv_files(spark, list(some), ["A", "B"], some) for some in chosen]
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan many")
    for (first, last), rows in zip(parts, scans, strict=True):
        assert {tuple(r) for r in rows.collect()} == {
            (f"it's {n}+\\%.csv", f"A{n}", None if n % 3 == 2 else f"B{n}") for n in range(first, last)}


def test_folder_scan_takes_only_its_own_files_after_one_listing(spark, tmp_path):
    folder = tmp_path / "drop x+"
    (folder / "archive=1").mkdir(parents=True)
    for name in ("a b+.csv", "B.CSV", ".hidden.csv", "_part.csv", "_x=1.csv", "notes.txt", "archive=1/a.csv"):
        (folder / name).write_text("A\n" + name)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    for n in range(40):
        (folder / f"n{n}.csv").write_text(f"A\nn{n}.csv")
    spark.sparkContext.setJobGroup("plan", "plans a scan")
    rows = files.scan_folder_files(spark, str(folder), ["A"], [".csv"])
    assert not jobs("plan")
    assert {(r.file_name, r.A) for r in rows.collect()} == {(n, n) for n in ("a b+.csv", "B.CSV", *[f"n{n}.csv" for n in range(40)])}
    assert files.scan_folder_files(spark, str(tmp_path / "absent"), ["A"]).isEmpty()


def test_headers_of_many_files_of_any_size_and_encoding(spark, tmp_path):
    contents = {f"f{i:02d}.csv": b"A,B\r\n1,2\r\n" for i in range(36)}
    contents |= {  # odd files, made up for the test
        "bom.csv": "\ufeffA,C\n1,2\n".encode(), "old_mac.csv": b"A,D\r1,2\r", "latin.csv": b"A,CAF\xc9\n1,2\n",
        "large.csv": b"A,E\n" + b"1,2\n" * 300_000, "empty.csv": b""}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    headers, unopened = files.csv_headers(spark, files.list_files(spark, str(tmp_path)))
    found = {os.path.basename(path): names for path, names in headers.items()}
    assert not unopened and found == {name: ("A", "B") for name in contents} | {
        "bom.csv": ("A", "C"), "old_mac.csv": ("A", "D"), "latin.csv": ("A", "CAF\ufffd"), "large.csv": ("A", "E"), "empty.csv": ()}


def test_rows_of_small_files_share_a_batch():
    names = [f"f{i}.csv" for i in range(40)]
    given = pa.RecordBatch.from_pydict({"file_name": names, "content": [b"B,A\n1,2\n3\n"] * 39 + [b"\xff"]})
    batch, = files._columns_decoder(["A", "C"])(iter([given]))
    rows = batch.to_pylist()
    assert [(r["file_name"], r["A"], r["C"]) for r in rows[:2]] == [("f0.csv", "2", None), ("f0.csv", None, None)]
    assert len(rows) == 79 and [r["file_name"] for r in rows if r["error"]] == ["f39.csv"]


def test_small_csv_files_read_whole_give_the_rows_of_the_csv_reader(spark, tmp_path, monkeypatch):
    bodies = {  # odd values, made up for the test
        "crlf": '1,2,3\r\n"x\r\ny","q""q",\r\n\r\n4,5,6', "lf": '1,a\rb,3\n"x\r\ny",2,3\n , ,\n  \n"","",x\n', "cr": "1,2,3\r4,5,6\r",
        "widths": "1\n1,2,3,4,5\n,,\n,\n", "inside": '1,a"b,3\n4,"a"b,6\n7,"a"b"c,8\n9,"a" ,b\n', "unclosed": '1,"ab,3\n4,5,6\n',
        "quotes": '"""a""","""","a,""b"\n"a\nb",c,"d\n\ne"\n', "escapes": '\0x,2,3\n#a,b,c\n\\,"a\\",b\n', "none": ""}
    for name, body in bodies.items():
        end = {"crlf": "\r\n", "cr": "\r"}.get(name, "\n")
        (tmp_path / f"{name}.csv").write_bytes(f"﻿A,B,C{end}{body}".encode())
    (tmp_path / "latin.csv").write_bytes(b"C,B,A\n1,caf\xe9,3\n")

    def rows():
        return sorted(map(tuple, files.read_csv_folder(spark, str(tmp_path), ["A", "B", "C"]).collect()), key=repr)

    whole = rows()
    assert ("crlf.csv", "x\ny", 'q"q', None) in whole and ("latin.csv", "3", "caf�", "1") in whole
    monkeypatch.setattr(files, "_SMALL_FILE", 0)
    assert rows() == whole


def test_small_csv_files_are_not_opened_by_the_csv_reader(spark, tmp_path):
    for n in range(3):
        (tmp_path / f"{n}.csv").write_text(f"A\n{n}\n")
    (tmp_path / "large.csv").write_text("A\n" + "7\n" * 600_000)
    rows = files.read_csv_folder(spark, str(tmp_path), ["A"])
    assert rows.where("file_name <> 'large.csv'").count() == 3 and rows.count() == 600_003
    small = files.read_csv_files(spark, [f"{tmp_path}/{n}.csv" for n in range(3)], ["A"])
    assert "FileScan csv" not in small._jdf.queryExecution().toString() and small.count() == 3
