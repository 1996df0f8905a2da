"""Scans of landed files: CSV, JSON pages, workbooks and zipped shapefiles, made up here or from the tables."""

from __future__ import annotations

import datetime as dt
import io
import json
import struct
import xml.etree.ElementTree as ET
import zipfile

from deluge.operators import landing as L
from deluge.plans import landing
from deluge.sources import files as FS
from deluge.sources.shapefiles import shapefile_attribute_scan
from deluge.sources.workbooks import workbook_scan

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"


def _strict(record: dict) -> str:
    return json.dumps(record, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def _xlsx(sheet: str, shared: str = "", styles: str = "", book: str = "") -> bytes:
    """A workbook whose first sheet is stored in the second part."""
    main = f'xmlns="{MAIN[1:-1]}"'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{LINK[1:-1]}">{book}<sheets>'
                   '<sheet name="Data" sheetId="9" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="a" Target="worksheets/sheet1.xml"/><Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {main}>{shared}</sst>")
        z.writestr("xl/styles.xml", f"<styleSheet {main}>{styles}</styleSheet>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {main}><sheetData>{sheet}</sheetData></worksheet>")
    return out.getvalue()


def _files(spark, *files: tuple[str, bytes]):
    rows = [(i, "x", path, bytearray(content)) for i, (path, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id long, source string, file_path string, content binary").repartition(2)


def test_workbook_cells_of_every_kind(spark):
    sheet = ('<row r="1" x:a="1" spans="1:9"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>1</v></c>'
             '<c r="D1"><v>2020</v></c><c r="E1" t="inlineStr"><is><r><t>in</t></r><r><t xml:space="preserve"> line</t></r></is></c></row>'
             '<row r="2"><c r="A2" s="1"><v>43732.5</v></c><c r="B2" s="2"><v>59</v></c><c r="C2" s="3"><v>763374000</v></c>'
             '<c r="D2"><v>5.0E-5</v></c><c r="E2" t="b"><v>1</v></c><c r="AA2"><v>1.50</v></c></row>'
             '<row r="3"/><row r="9"><c r="B9" t="str"><f>A1</f><v>a "b"&#10;</v></c><c r="C9" t="s"><v>2</v></c><c r="D9" s="1"/></row>')
    shared = '<si><t xml:space="preserve"> Ärea &amp; co</t></si><si><t>n</t></si><si><r><t>--</t></r><r><t> </t></r></si>'
    styles = ('<numFmts><numFmt numFmtId="170" formatCode="yyyy"/><numFmt numFmtId="171" formatCode="0&quot;days&quot;"/></numFmts>'
              '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs>')
    files = _files(spark, ("a.xlsx", _xlsx(sheet, shared, styles)), ("b.xlsx", b"<html>made up</html>"),
                   ("c.xlsx", _xlsx(sheet, shared, styles)[:900]), ("d.xlsx", _xlsx("")),
                   ("e.xlsx", _xlsx(sheet, shared, styles, '<workbookPr date1904="1"/>')))
    found = {(r.file_id, r.row_no): r.payload for r in workbook_scan(files).collect()}
    blank = {" Ärea & co": None, "n": None, "n C": None, "2020": None, "in line": None}
    first = blank | {" Ärea & co": "2019-09-24 12:00:00", "n": "1900-02-28 00:00:00", "n C": 763374000, "2020": 1, "in line": True, "column AA": 1.5}
    assert found == {
        (0, 1): _strict(first).replace('"2020":1,', '"2020":0.00005,'), (0, 2): _strict(blank),
        (0, 3): _strict(blank | {"n": 'a "b"\n', "n C": "-- "}), (1, 0): None, (2, 0): None,
        (4, 1): found[4, 1], (4, 2): _strict(blank), (4, 3): found[0, 3]}
    assert '"2023-09-25 12:00:00"' in found[4, 1]


def _plain_workbook(content: bytes) -> list[str]:
    """The rows of a workbook from the stored tables, read by an XML tree."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        tree = lambda name: ET.fromstring(z.read(name)) if name in z.namelist() else ET.Element("none")
        text = lambda item: "".join(t.text or "" for t in item.iter(f"{MAIN}t"))
        first = tree("xl/workbook.xml").find(f"{MAIN}sheets/{MAIN}sheet").get(f"{LINK}id")
        path = next(r.get("Target") for r in tree("xl/_rels/workbook.xml.rels") if r.get("Id") == first)
        shared = [text(si) for si in tree("xl/sharedStrings.xml")]
        dates = [x.get("numFmtId") == "14" for x in tree("xl/styles.xml").find(f"{MAIN}cellXfs")]
        rows = []
        for row in tree(f"xl/{path}").iter(f"{MAIN}row"):
            values = {}
            for cell in row:
                v, column = cell.findtext(f"{MAIN}v"), cell.get("r").rstrip("0123456789")
                if cell.get("t") == "inlineStr":
                    values[column] = text(cell)
                elif v is not None and cell.get("t") == "s":
                    values[column] = shared[int(v)]
                elif v is not None and dates[int(cell.get("s", 0))]:
                    values[column] = str(dt.datetime(1899, 12, 30) + dt.timedelta(float(v)))
                elif v is not None:
                    values[column] = int(float(v)) if float(v).is_integer() else float(v)
            rows.append(values)
    return [_strict({name: row.get(column) for column, name in rows[0].items()}) for row in rows[1:]]


def test_stored_workbooks_equal_a_plain_reader(spark, sf001):
    found = {}
    for r in landing.workbook_scan(spark, sf001).orderBy("file_id", "row_no").collect():
        found.setdefault(r.file_id, []).append(r.payload)
    files = spark.read.parquet(f"{sf001}/landed_files.parquet").where("endswith(file_path, '.xlsx')").collect()
    whole = lambda f: zipfile.is_zipfile(io.BytesIO(bytes(f.content)))
    assert found == {f.file_id: _plain_workbook(bytes(f.content)) if whole(f) else [None] for f in files}


def _dbf(fields, records, deleted=()):
    """A dBase table: fields are (name, type, width); records are lists of text."""
    header_len = 32 + 32 * len(fields) + 1
    record_len = 1 + sum(w for _, _, w in fields)
    out = bytearray(struct.pack("<BBBBIHH", 3, 126, 1, 1, len(records), header_len, record_len))
    out += b"\x00" * 20
    for name, kind, width in fields:
        out += name.encode().ljust(11, b"\x00") + kind.encode() + b"\x00" * 4
        out += bytes([width, 0]) + b"\x00" * 14
    out += b"\x0d"
    for i, rec in enumerate(records):
        out += b"*" if i in deleted else b" "
        for (_, _, width), value in zip(fields, rec):
            out += value.encode().ljust(width)[:width]
    return bytes(out + b"\x1a")


FIELDS = [("ID", "N", 6), ("COUNTRY", "C", 15), ("BEGAN", "D", 8), ("DEAD", "F", 8), ("SEEN", "L", 1)]


def _zip(**entries: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, content in entries.items():
            z.writestr(name.replace("__", "/").replace("_", "."), content)
    return out.getvalue()


def test_shapefile_attributes(spark):
    rows = [["1", "Côte  d'Ivoire", "20200105", "3.50", "T"], ["2", "Mali", "", "", ""], ["2", "", "20210230", "***", "n"], ["2", "", "20210230", "***", "n"]]
    table, other = _dbf(FIELDS, rows, deleted={1}), _dbf([("X", "N", 3)], [["7"]])
    whole = _zip(readme_txt=b"", floods__b_SHP=b"", a_shp=b"", a_dbf=other, floods__b_dbf=table)
    files = _files(spark, ("a.zip", whole), ("b.zip", _zip(readme_txt=b"none here")), ("c.zip", whole[:200]), ("d.zip", b""),
                   ("e.zip", _zip(a_shp=b"", a_dbf=_dbf(FIELDS, []))))
    found = [tuple(r) for r in shapefile_attribute_scan(files).select("file_id", "row_no", "payload", "failure").orderBy("file_id", "row_no").collect()]
    odd = _strict({"ID": 2, "COUNTRY": "", "BEGAN": None, "DEAD": None, "SEEN": False})
    assert found == [
        (0, 1, _strict({"ID": 1, "COUNTRY": "Côte  d'Ivoire", "BEGAN": "2020-01-05", "DEAD": 3.5, "SEEN": True}), None),
        (0, 2, odd, None), (0, 3, odd, None), (1, 0, None, "no_shapefile"), (2, 0, None, "unreadable"), (3, 0, None, "unreadable")]


ARCHIVE_FIELDS = [("Register__", "N", 6), ("Main_cause", "C", 12), ("Detailed_L", "C", 12), ("Glide__", "C", 12), ("Dead", "N", 6)]


def test_archive_records_of_odd_files(spark):
    rows = [["7", "Rain", "", "", "0"], ["", "", "", "FL-1", ""], ["7", "Rain", "", "", "0"]]
    whole = bytearray(_zip(a_shp=b"", a_dbf=_dbf(ARCHIVE_FIELDS, rows)))
    bare = bytearray(_zip(a_shp=b"", a_dbf=_dbf([], [[]])))  # a record without fields
    short = bytearray(_zip(a_shp=b"", a_dbf=b"\x03"))
    files = [(1, "a.zip", whole), (1, "a.zip", whole), (None, "b.zip", whole), (2, "c.zip", None), (3, None, whole), (4, "d.zip", bare), (5, "e.zip", short)]
    flat = L.flatten_archive(spark.createDataFrame(files, "file_id long, file_path string, content binary"), "p/")
    found = [tuple(r) for r in flat.select("file_id", "row_no", "ID", "MainCause", "event_name", "glide_number", "Dead", "source_url").collect()]
    rain, empty = (7, "Rain", "Rain", None, 0, "p/7/7.html"), (None, "", "", "FL-1", None, None)
    three = lambda file: [(file, 1, *rain), (file, 2, *empty), (file, 3, *rain)]
    assert sorted(found, key=str) == sorted([*three(1), *three(1), *three(None), (4, 1, *[None] * 6)], key=str)


def test_records_do_not_carry_their_whole_table(spark):
    table = _zip(a_shp=b"", a_dbf=_dbf(ARCHIVE_FIELDS, [["7", "Rain", "", "", "0"]]))
    plan = L.flatten_archive(_files(spark, ("a.zip", table)))._jdf.queryExecution().optimizedPlan().toString()
    records = [step for step in plan.split("Generate posexplode")[0].splitlines() if "Relation" not in step]
    assert records and not any("data#" in step for step in records)
    assert plan.count("array_join(") == 1  # a record's JSON is made once


def test_strict_json_at_any_depth(spark):
    page = ('{"other": 1, "data": [{"b": [1.0, {"a": NaN, "A": [-Infinity, {"x": Infinity}]}], "a": "NaN, -Infinity \\" NaN"}, NaN,'
            ' {"n": 1e-05, "m": 1E+16, "k": -0.0, "é": "É\\u00e9/", "z": null, "big": 12345678901234567890}, []]}')
    files = _files(spark, ("a.json", page.encode()), ("b.json", page[:60].encode()), ("c.json", b"[1]"), ("d.json", b'{"results": []}'))
    rows = FS.sanitize_nested(files).orderBy("file_id", "item_no").collect()
    assert [tuple(r) for r in rows] == [
        (0, 1, '{"a":"NaN, -Infinity \\" NaN","b":[1,{"A":[null,{"x":null}],"a":null}]}'), (0, 2, "null"),
        (0, 3, '{"big":12345678901234567890,"k":0,"m":10000000000000000,"n":0.00001,"z":null,"é":"Éé/"}'), (0, 4, "[]")]
    again = _files(spark, *((f"{i}.json", f'{{"data":[{r.payload}]}}'.encode()) for i, r in enumerate(rows)))
    assert [r.payload for r in FS.sanitize_nested(again).orderBy("file_id").collect()] == [r.payload for r in rows]


def test_csv_files_keep_their_own_headers(spark):
    files = [("a", "a/1.csv", 'ID,Name,,Name\n1,"x, ""y""\nz",3,4\n2,,,\n\n5,5" pipe,"",a "b"\n'.encode()),
             ("b", "b/1.csv", "DisNo.,Area (km²)\r\n7,8\r\n".encode("latin-1")),
             ("b", "b/2.csv", "Code;Title\nE1;Flood, heavy rain\n".encode()),
             ("c", "c/1.json", b'{"data": [{"id": NaN, "t": "NaN, N"}]}'), ("c", "c/2.json", b"<html>503</html>"),
             ("d", "d/1.zip", b"PK\x03\x04cut")]  # made-up broken downloads
    rows = FS.file_records(spark.createDataFrame(files, "source string, file_path string, content binary")).collect()
    assert sorted((r.file_path, json.dumps(json.loads(r.payload), sort_keys=True)) for r in rows if not r.error) == sorted(
        (path, json.dumps(row, sort_keys=True)) for path, row in [
            ("a/1.csv", {"ID": "1", "Name": 'x, "y"\nz', "column_3": "3", "Name4": "4"}), ("a/1.csv", {"ID": "2"}),
            ("a/1.csv", {"ID": "5", "Name": '5" pipe', "Name4": 'a "b"'}),
            ("b/1.csv", {"DisNo.": "7", "Area (km²)": "8"}), ("b/2.csv", {"Code": "E1", "Title": "Flood, heavy rain"}),
            ("c/1.json", {"id": None, "t": "NaN, N"})])
    assert sorted(r.file_path for r in rows if r.error) == ["c/2.json", "d/1.zip"]


def test_landing_scan_reads_every_kind(spark, tmp_path):
    landed = tmp_path / "landed"
    for source in ("activations", "reports", "archive", "registry"):
        (landed / source).mkdir(parents=True)
    (landed / "activations" / "seed.csv").write_text(
        "Code;Title;Country\nEMSR1;River flood;Chad\nEMSR2;;Peru\n")
    (landed / "reports" / "page1.json").write_text(json.dumps(
        {"data": [{"id": 7, "title": "Floods"}, {"id": 8, "title": "Flash floods"}]}))
    (landed / "registry" / "book.xlsx").write_bytes(_xlsx(
        '<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row><row><c t="s"><v>2</v></c><c><v>4</v></c></row>',
        "<si><t>DisNo.</t></si><si><t>Total Deaths</t></si><si><t>2020-0001</t></si>"))
    with zipfile.ZipFile(landed / "archive" / "FloodArchive.zip", "w") as z:
        z.writestr("FloodArchive.shp", b"\x00" * 100)
        z.writestr("FloodArchive.dbf", _dbf(FIELDS, [["9", "Chad", "20200105", "3", ""]]))
    rows = FS.landed_file_scan(spark, str(landed)).collect()
    got = sorted((r["source"], json.dumps(json.loads(r["payload"]), sort_keys=True))
                 for r in rows)
    expected = sorted((s, json.dumps(p, sort_keys=True)) for s, p in [
        ("activations", {"Code": "EMSR1", "Title": "River flood", "Country": "Chad"}),
        ("activations", {"Code": "EMSR2", "Country": "Peru"}),
        ("reports", {"id": 7, "title": "Floods"}),
        ("reports", {"id": 8, "title": "Flash floods"}),
        ("registry", {"DisNo.": "2020-0001", "Total Deaths": 4}),
        ("archive", {"ID": 9, "COUNTRY": "Chad", "BEGAN": "2020-01-05", "DEAD": 3, "SEEN": None}),
    ])
    assert got == expected
    assert len({r["seq"] for r in rows}) == len(rows)
