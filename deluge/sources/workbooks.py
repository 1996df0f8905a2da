"""First sheets of workbooks as raw payload rows.

A workbook is a zip archive of XML parts. Spark parses the parts, spreads a sheet's rows and
cells over tasks, and joins the cells with the texts that a workbook stores once for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deluge.functions.strict_json import json_object, plain_number, quoted
from deluge.sources.archives import entries
from deluge.sources.sinks import write_fresh

_XML = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"}
_BOOK = "workbookPr struct<_date1904 string>, sheets struct<sheet array<struct<_id string>>>"
_LINKS = "Relationship array<struct<_Id string, _Target string>>"
_STYLES = ("numFmts struct<numFmt array<struct<_numFmtId int, _formatCode string>>>, "
           "cellXfs struct<xf array<struct<_numFmtId int>>>")
# A text may be split into runs that are formatted differently.
_TEXT = "t string, r array<struct<t string>>"
_CELLS = f"c array<struct<_r string, _s int, _t string, v string, `is` struct<{_TEXT}>>>"
_ROW = r"(?s)<(?:\w+:)?row\b(?:[^>]*/>|[^>]*>(.*?)</(?:\w+:)?row>)"

# Numbers of the built-in formats that show dates or times.
DATE_FORMATS = (*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59))


def _part(parts: DataFrame, name: str, schema: str) -> DataFrame:
    return parts.where(F.lower("entry") == name.lower()).select(
        "archive", F.from_xml(F.col("data").cast("string"), schema, _XML).alias("part"))


def _text(item: Column) -> Column:
    return F.coalesce(item["t"], F.array_join(F.transform(item["r"], lambda r: r["t"]), ""))


def _date_styles(styles: Column) -> Column:
    """For each cell style, whether it shows a date."""
    shown = lambda f: F.regexp_replace(f["_formatCode"], r'"[^"]*"|\[[^\]]*\]|\\.', "")
    own = F.transform(F.filter(styles["numFmts"]["numFmt"], lambda f: shown(f).rlike("(?i)[ymdhs]")), lambda f: f["_numFmtId"])
    return F.transform(styles["cellXfs"]["xf"], lambda x: x["_numFmtId"].isin(*DATE_FORMATS)
                       | F.coalesce(F.array_contains(own, x["_numFmtId"]), F.lit(False)))


def _date_text(days: Column, from_1904: Column) -> Column:
    """A count of days as text; the older count holds a 29 February 1900 that never was."""
    days = days + F.when(from_1904, 1462).when(days < 60, 1).otherwise(0)
    return F.date_format(F.timestamp_seconds(F.round((days - 25569) * 86400)), "yyyy-MM-dd HH:mm:ss")


def workbook_scan(files: DataFrame) -> DataFrame:
    """Rows of the first sheet of each workbook (file_id, source, file_path, content).

    Returns the columns of `files` but content, with row_no and payload, a JSON object from the
    sheet's first row to the row's values, in the form of `deluge.functions.strict_json`. Texts
    stay as stored, dates are `yyyy-MM-dd HH:mm:ss` and blank cells null. A column without a
    header, or with one that an earlier column has, gets its letters added to its name. A file
    that isn't a complete workbook gives one row with row_no 0 and no payload.
    """
    about = [c for c in files.columns if c != "content"]
    parts = write_fresh(entries(files, (".xml", ".rels")), files.sparkSession, "workbook-parts")
    first = F.get("book.part.sheets.sheet", F.lit(0))["_id"]
    link = F.get(F.filter("links.part.Relationship", lambda r: r["_Id"] == F.col("sheet_id")), F.lit(0))["_Target"]
    books = (_part(parts, "xl/workbook.xml", _BOOK).alias("book").select(
        "archive", first.alias("sheet_id"), F.coalesce(F.col("part.workbookPr._date1904").isin("1", "true"), F.lit(False)).alias("from_1904"))
        .join(_part(parts, "xl/_rels/workbook.xml.rels", _LINKS).alias("links"), "archive")
        .select("archive", "from_1904", F.when(link.startswith("/"), F.substring(link, F.lit(2), F.length(link)))
                .otherwise(F.concat(F.lit("xl/"), link)).alias("sheet"))
        .join(_part(parts, "xl/styles.xml", _STYLES).select("archive", _date_styles(F.col("part")).alias("dates")), "archive", "left"))
    sheets = parts.join(books, "archive").where((F.col("entry") == F.col("sheet")) & F.col("data").isNotNull())
    rows = sheets.select("archive", "from_1904", "dates", F.posexplode(
        F.regexp_extract_all(F.col("data").cast("string"), F.lit(_ROW), F.lit(1))).alias("row_no", "cells"))
    row = F.from_xml(F.concat(F.lit("<row>"), "cells", F.lit("</row>")), _CELLS, _XML)
    cells = rows.select("archive", "from_1904", "dates", "row_no", F.posexplode_outer(row["c"]).alias("at", "c")).select(
        "archive", "from_1904", "dates", "row_no", "at", "c.*",
        F.when(F.col("c._t") == "s", F.col("c.v").try_cast("int")).alias("text_no"))
    texts = _part(parts, "xl/sharedStrings.xml", f"si array<struct<{_TEXT}>>").select(
        "archive", F.posexplode("part.si").alias("text_no", "item")).select("archive", "text_no", _text(F.col("item")).alias("shared"))
    number, is_date = F.col("v").try_cast("double"), F.coalesce(F.get("dates", F.col("_s")), F.lit(False))
    kind = F.coalesce("_t", F.lit("n"))
    text = (F.when(kind == "s", F.col("shared")).when(kind == "inlineStr", _text(F.col("is")))
            .when((kind == "n") & is_date, _date_text(number, F.col("from_1904"))).when(kind.isin("str", "e", "d"), F.col("v")))
    text = F.nullif(text, F.lit(""))
    value = F.when(kind == "b", (F.col("v") == "1").cast("string")).when((kind == "n") & ~is_date, plain_number(F.col("v")))
    column = F.coalesce(F.nullif(F.regexp_extract("_r", "^[A-Z]+", 0), F.lit("")), F.col("at").cast("string"))
    values = cells.join(texts, ["archive", "text_no"], "left").select(
        "archive", "row_no", F.when(F.coalesce(text, value).isNotNull(), F.struct(
            column.alias("column"), F.coalesce(text, value).alias("text"), F.coalesce(quoted(text), value).alias("value"))).alias("cell"))
    rows = values.groupBy("archive", "row_no").agg(F.collect_list("cell").alias("cells"))
    # Columns without a header count too where a row has a value there.
    heads = rows.where("row_no = 0").select("archive", F.array_sort(F.transform("cells", lambda c: F.struct(
        F.length(c["column"]).alias("n"), c["column"].alias("column"), c["text"].alias("name")))).alias("heads"))
    again = lambda h, i: F.exists(F.slice("heads", 1, i), lambda e: e["name"] == h["name"])
    heads = heads.select("archive", F.transform("heads", lambda h, i: F.struct(h["column"].alias("column"), F.when(
        again(h, i), F.concat(h["name"], F.lit(" "), h["column"])).otherwise(h["name"]).alias("name"))).alias("heads"))
    in_row = lambda c: F.map_from_entries(F.transform("cells", lambda e: F.struct(e["column"], e["value"])))[c]
    nameless = F.filter("cells", lambda c: ~F.exists("heads", lambda h: h["column"] == c["column"]))
    named = F.concat(F.transform("heads", lambda h: F.struct(h["name"].alias("name"), in_row(h["column"]).alias("value"))),
                     F.transform(nameless, lambda c: F.struct(F.concat(F.lit("column "), c["column"]).alias("name"), c["value"].alias("value"))))
    payloads = rows.where("row_no > 0").join(heads, "archive").select(
        "archive", F.col("row_no").cast("long").alias("row_no"), json_object(named).alias("payload"))
    archives = parts.where("entry_no = 0").select("archive", *about)
    bad = archives.join(sheets.select("archive"), "archive", "left_anti").select(
        *about, F.lit(0).cast("long").alias("row_no"), F.lit(None).cast("string").alias("payload"))
    return archives.join(payloads, "archive").select(*about, "row_no", "payload").unionByName(bad)
