"""Entries of zip archives as rows; what they hold is parsed by column expressions."""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unzipped(content: bytes, wanted: tuple[str, ...]) -> list[tuple[int, str | None, bytes | None]]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [(0, "", None)] + [
                (n, entry.filename, archive.read(entry) if entry.filename.lower().endswith(wanted) else None)
                for n, entry in enumerate(archive.infolist(), 1)]
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError):
        return [(0, None, None)]


def entries(files: DataFrame, wanted: tuple[str, ...]) -> DataFrame:
    """One row per entry of each archive, and one before them for the archive itself.

    `files` has `content` and other columns, which are kept. Added are archive (a number for
    each row of files), entry_no (in the archive's order, 0 for the archive itself), entry (the
    entry's name; '' for a complete archive and NULL for content that isn't one) and data,
    for entries whose names end as `wanted` says in any letter case.
    """
    rows = files.withColumn("archive", F.monotonically_increasing_id())
    kept = [c for c in rows.columns if c != "content"]
    schema = rows.select(*kept).schema.add("entry_no", "integer").add("entry", "string").add("data", "binary")

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = _unzipped(batch["content"][i].as_py() or b"", wanted)
                numbers, names, data = zip(*found)
                same = pa.array([i] * len(found))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].take(same) for c in kept), pa.array(numbers, pa.int32()), pa.array(names, pa.string()),
                     pa.array(data, pa.binary())], names=schema.names)

    return rows.select(*kept, "content").mapInArrow(unzip, schema)
