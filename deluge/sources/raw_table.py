"""The raw payload table: landed records by source, of which each source is replaced by itself."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deluge.session import path_exists

COLUMNS = ("seq", "source", "source_url", "file_path", "batch_id", "ingested_at", "payload")
_LOADS = "batch_id string, source string, replaces boolean, loaded_at timestamp"
REPLACE, APPEND = "replace", "append"


def new_batch_id(source: str) -> str:
    """The source, the time in UTC and eight random digits."""
    return f"{source.lower()}-{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid4().hex[:8]}"


class RawTable:
    """Landed records under `path`, a folder on shared storage, after those of `base`.

    Records are only ever added. A batch counts once it is listed among the loads, so one that was
    cut off does not show, and a batch that replaces its source hides all earlier ones of it.
    Files of other sources are neither read nor written then.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame):
        self.spark, self.base = spark, base.select(*COLUMNS)
        self._records, self._loads = os.path.join(path, "records"), os.path.join(path, "loads")

    def _listed(self) -> DataFrame:
        loads = (self.spark.read.schema(_LOADS).parquet(self._loads) if path_exists(self.spark, self._loads)
                 else self.spark.createDataFrame([], _LOADS))
        since = F.max(F.when(F.col("replaces"), F.struct("loaded_at", "batch_id"))).over(Window.partitionBy("source"))
        return loads.withColumn("since", since)

    def rows(self) -> DataFrame:
        """The records that count."""
        loads = self._listed()
        base = self.base.join(loads.where("since is not null").select("source").distinct(), "source", "left_anti")
        if not path_exists(self.spark, self._records):
            return base.select(*COLUMNS)
        live = loads.where("since is null or struct(loaded_at, batch_id) >= since").select("source", "batch_id")
        records = self.spark.read.schema(self.base.schema).parquet(self._records)
        return base.select(*COLUMNS).unionByName(records.join(live, ["source", "batch_id"], "left_semi").select(*COLUMNS))

    def load(self, rows: DataFrame, batches: dict[str, str], modes: dict[str, str] | None = None) -> DataFrame:
        """Add rows (source, source_url, file_path, payload) as one batch for each source of `batches`.

        A source's mode is `replace`, if not given, or `append`. A source in `batches` without
        rows is loaded all the same: replacing leaves nothing of it. Returns the rows added per
        source and batch_id.
        """
        now = F.lit(datetime.now(timezone.utc))
        last = self.rows().agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
        names = F.create_map(*(F.lit(x) for pair in batches.items() for x in pair))
        added = rows.select((F.monotonically_increasing_id() + last + 1).alias("seq"), "source", "source_url", "file_path",
                            names[F.col("source")].alias("batch_id"), now.alias("ingested_at"), "payload")
        added.where("batch_id is not null").write.mode("append").partitionBy("source", "batch_id").parquet(self._records)
        loads = [(batch, source, (modes or {}).get(source, REPLACE) == REPLACE) for source, batch in batches.items()]
        loads = self.spark.createDataFrame(loads, "batch_id string, source string, replaces boolean").coalesce(1)
        counts = (self.spark.read.schema(self.base.schema).parquet(self._records).where(F.col("batch_id").isin(*batches.values()))
                  .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")))
        loads.withColumn("loaded_at", now).write.mode("append").parquet(self._loads)
        return loads.join(counts, "batch_id", "left").select("source", "batch_id", F.coalesce("n", F.lit(0)).alias("rows"))
