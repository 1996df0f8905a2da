"""Records of landed catalogue files as raw payload rows.

Files come as a table with their content, from a stored table or a folder. Each file is
read by itself: a CSV file by its own header and delimiter, a JSON page by its record
array, workbooks by their first sheet and zipped shapefiles by their attribute table.
A file that cannot be read gives one row with the error in place of a payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.functions.strict_json import json_object, parsed, quoted, strict
from deluge.sources.shapefiles import shapefile_attribute_scan
from deluge.sources.sinks import write_fresh
from deluge.sources.workbooks import workbook_scan

CANDIDATE_DELIMITERS = (",", ";", "\t", "|")
# Top-level arrays that hold the records of a response page, by page layout.
PAGE_ARRAYS = ("results", "data", "posts")
WORKBOOK_SUFFIXES = (".xlsx", ".xlsm")


def files_in(spark: SparkSession, landing: str) -> DataFrame:
    """The files of a landing folder, which has a sub-folder per source: source, file_path, content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
    return files.select(F.try_element_at(F.split("path", "/"), F.lit(-2)).alias("source"),
                        F.col("path").alias("file_path"), "content")


def _text(content: Column) -> Column:
    """File content as text: UTF-8, or else Latin-1, without a byte order mark."""
    text = content.cast("string")
    text = F.when(F.is_valid_utf8(text), text).otherwise(F.decode(content, "ISO-8859-1"))
    return F.regexp_replace(text, "^\ufeff", "")


def _kind(path: Column, text: Column) -> Column:
    """'workbook', 'shapefile', 'json', 'csv', or NULL for an HTML page in place of a text file."""
    path, start = F.lower(path), F.substring(F.ltrim(text), 1, 1)
    return (F.when(path.rlike("(" + "|".join(WORKBOOK_SUFFIXES).replace(".", r"\.") + ")$"), F.lit("workbook"))
            .when(path.endswith(".zip"), F.lit("shapefile")).when(start == "<", F.lit(None))
            .when(start.isin("{", "[") | path.endswith(".json"), F.lit("json")).otherwise(F.lit("csv")))


def _pattern(pattern: str, delimiter: Column) -> Column:
    """A pattern in which `~` stands for the delimiter."""
    return F.replace(F.lit(pattern), F.lit("~"), delimiter)


def _cells(record: Column, delimiter: Column) -> Column:
    """The values of a CSV record, quotes removed; blanks are NULL."""
    one = _pattern(r'[~]("(?:[^"]++|"")*+"(?=[~]|$)|[^~]*+)', delimiter)
    cells = F.regexp_extract_all(F.concat(delimiter, record), one, F.lit(1))
    plain = lambda c: F.when(c.rlike(r'(?s)^".*"$') & (F.length(c) > 1), F.replace(
        F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c)
    return F.transform(cells, lambda c: F.nullif(plain(c), F.lit("")))


def csv_payloads(texts: DataFrame) -> DataFrame:
    """Records of CSV files, by each file's own header. Values are text; blanks are left out.

    Only a quote at the start of a cell opens a quoted text, which may hold delimiters and line
    breaks. A column without a name, or with one that an earlier column has, is told by its number.
    """
    header = F.regexp_extract("text", r'^(?:[^"\r\n]++|"[^"]*+")++', 0)
    bare = F.regexp_replace(header, '"[^"]*+"', "")
    counts = [F.length(bare) - F.length(F.replace(bare, F.lit(d), F.lit(""))) for d in CANDIDATE_DELIMITERS]
    delimiter = F.coalesce(*(F.when(n == F.greatest(*counts), F.lit(d)) for n, d in zip(counts, CANDIDATE_DELIMITERS)))
    cell = r'(?:"(?:[^"]++|"")*+"[^~\r\n]*+|[^~"\r\n][^~\r\n]*+)?+'
    cut = texts.withColumn("delimiter", delimiter).withColumn("records", F.filter(F.regexp_extract_all(
        "text", _pattern(f"{cell}(?:[~]{cell})*+", F.col("delimiter")), F.lit(0)), lambda r: r != ""))
    rows = cut.where(F.size("records") > 1).select(
        "source", "file_path", "delimiter", F.get("records", F.lit(0)).alias("header"),
        F.explode(F.slice("records", F.lit(2), F.size("records"))).alias("record"))
    rows = rows.select("source", "file_path", _cells(F.col("header"), F.col("delimiter")).alias("names"),
                       _cells(F.col("record"), F.col("delimiter")).alias("cells"))

    def entry(value: Column, i: Column) -> Column:
        name, number = F.get("names", i), (i + 1).cast("string")
        again = F.array_position("names", name) != i + 1
        name = F.when(name.isNull(), F.concat(F.lit("column_"), number)).when(again, F.concat(name, number)).otherwise(name)
        return F.named_struct(F.lit("name"), name, F.lit("value"), quoted(value))

    entries = F.filter(F.transform("cells", entry), lambda e: e["value"].isNotNull())
    return rows.select("source", "file_path", json_object(entries).alias("payload"), F.lit(None).cast("string").alias("error"))


def page_items(files: DataFrame, arrays: tuple[str, ...] = PAGE_ARRAYS) -> DataFrame:
    """The records of JSON response pages, one row per element of a page's record array.

    Returns the columns of `files` but content, with item_no (from 1) and item, a variant in
    which NaN and infinities are null at any depth. A page that isn't one complete JSON object
    gives one row with item_no 0; a page without a record array gives none.
    """
    about = [c for c in files.columns if c != "content"]
    text = _text(F.col("content"))
    page = files.select(*about, F.when(text.rlike(r"^\s*\{"), parsed(text)).alias("page"))
    records = F.coalesce(*(F.try_variant_get("page", f"$.{k}", "array<variant>") for k in arrays))
    none = F.when(F.col("page").isNull(), F.array(F.lit(None).cast("variant")))
    return page.select(*about, F.col("page").isNull().cast("int").alias("bad"), F.posexplode(F.coalesce(records, none)).alias("at", "item")).select(
        *about, (F.col("at") + 1 - F.col("bad")).cast("long").alias("item_no"), "item")


def sanitize_nested(files: DataFrame) -> DataFrame:
    """Records of JSON pages (file_id, file_path, content) as strict JSON: file_id, item_no, payload.

    NaN and infinities are null at any depth, and the text has the form of
    `deluge.functions.strict_json`. Pages that aren't complete give no rows.
    """
    pages = files.where(F.col("file_path").endswith(".json")).select("file_id", "content")
    return page_items(pages, ("results", "data")).where("item_no > 0").select("file_id", "item_no", strict(F.col("item")).alias("payload"))


def file_records(files: DataFrame) -> DataFrame:
    """All records of a table of files (source, file_path, content): source, file_path, payload, error, seq."""
    text = _text(F.col("content"))
    files = files.select("source", "file_path", "content", _kind(F.col("file_path"), text).alias("kind"))
    of = lambda kind: files.where(F.col("kind") == kind).drop("kind")
    rows = lambda df, error: df.select("source", "file_path", "payload", error.alias("error"))
    sheets = rows(workbook_scan(of("workbook")), F.when(F.col("row_no") == 0, F.lit("not a complete workbook")))
    shapes = rows(shapefile_attribute_scan(of("shapefile")), F.col("failure"))
    pages = rows(page_items(of("json")).withColumn("payload", F.when(F.col("item_no") > 0, strict(F.col("item")))),
                 F.when(F.col("item_no") == 0, F.lit("not a complete JSON page")))
    other = files.where("kind is null").selectExpr(
        "source", "file_path", "string(null) as payload", "'content is not what the name says' as error")
    texts = of("csv").select("source", "file_path", text.alias("text"))
    return csv_payloads(texts).union(pages).union(sheets).union(shapes).union(other).withColumn(
        "seq", F.monotonically_increasing_id())


def landed_file_scan(spark: SparkSession, landing: str) -> DataFrame:
    """All records of the files under a landing folder."""
    return file_records(files_in(spark, landing))


def file_manifest(files: DataFrame) -> DataFrame:
    """Per file: source, URL, path, SHA-256, size, time, and whether and why the seed stands in for it."""
    bad = file_records(files.where("role = 'primary'")).where("error is not null").select("file_path", "error")
    return files.join(bad, "file_path", "left").select(
        "source", "source_url", "file_path", F.sha2("content", 256).alias("checksum"),
        F.octet_length("content").cast("long").alias("bytes_downloaded"), "downloaded_at",
        F.col("error").isNotNull().alias("used_fallback"), F.col("error").alias("fallback_reason"))


def fallback_scan(files: DataFrame) -> DataFrame:
    """The records of all primaries that can be read, and of the seeds of sources with one that cannot.

    Returns source, file_path, payload, used_fallback and fallback_reason. A source that
    needs a seed and has none that can be read is an error.
    """
    spark = files.sparkSession
    rows = write_fresh(file_records(files.where("role = 'primary'")), spark, "primaries")
    bad = rows.where("error is not null").groupBy("source").agg(
        F.concat_ws("; ", F.count(F.lit(1)).cast("string"), F.min("error")).alias("fallback_reason"))
    seeds = write_fresh(file_records(files.where("role = 'seed'")).where("error is null"), spark, "seeds")
    if lost := bad.join(seeds, "source", "left_anti").first():
        raise FileNotFoundError(f"no seed for {lost.source}, of which files cannot be read: {lost.fallback_reason}")
    good = rows.where("error is null").selectExpr(
        "source", "file_path", "payload", "false as used_fallback", "string(null) as fallback_reason")
    return good.union(seeds.join(F.broadcast(bad), "source").selectExpr(
        "source", "file_path", "payload", "true as used_fallback", "fallback_reason"))
