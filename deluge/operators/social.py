"""Social posts: classification, location, scoring, admission and keyed merges.

All per-row work is native column expressions; the only shuffles are the
keyed merges (by platform and post id) and first-copy selection (by uri), both
of which aggregate partially before exchanging rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deluge.functions import payload as J
from deluge.functions import text as T
from deluge.functions.cleaning import make_point, sha256_hex, text_list
from deluge.functions.spatial import hex_cell
from deluge.sources.sinks import write_fresh
from deluge.vocabulary import DEFAULT_GAZETTEER, DEFAULT_LEXICON, Gazetteer, Lexicon

POST_LINK_PREFIX = "https://bsky.app/profile/"
SEARCH_PLATFORM = "bluesky"
SEARCH_SOURCE_CONFIDENCE = 0.6

SIGNAL_COLUMNS = (
    "id", "platform", "post_id", "source_event_id", "created_at", "ingested_at", "text",
    "language", "url", "author_id_hash", "matched_keywords", "excluded_keywords",
    "flood_relevance_score", "location_confidence", "signal_confidence", "place_name",
    "country", "latitude", "longitude", "geometry", "h3_index", "raw_payload", "loaded_at",
)


def classify_posts(posts: DataFrame, text_col: str = "text",
                   lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Every post with keep flag, reason, score and term evidence of its text."""
    return posts.withColumn("_c", T.classify(F.col(text_col), lexicon)).select(
        *[c for c in posts.columns], "_c.*")


def locate_text(posts: DataFrame, text_col: str = "text",
                gazetteer: Gazetteer = DEFAULT_GAZETTEER) -> DataFrame:
    """Every post with the country and place name inferred from its text."""
    return posts.withColumn("_l", T.locate(F.col(text_col), gazetteer)).select(
        *[c for c in posts.columns], F.col("_l.country").alias("inferred_country"),
        F.col("_l.place_name").alias("inferred_place_name"))


def _text_array(p: Column, key: str) -> Column:
    """A stored list field: a list is trimmed and loses blanks; a non-blank string is
    itself; anything else is []."""
    v = J.field(p, key)
    arr = F.try_variant_get(v, "$", "array<string>")
    as_str = F.to_json(v).startswith('"')
    s = J.as_text(v)
    single = F.when(F.coalesce(F.trim(s) != "", F.lit(False)), F.array(s)).otherwise(
        F.array().cast("array<string>"))
    return F.when(F.coalesce(as_str, F.lit(False)), single).otherwise(text_list(arr))


def conform_posts(landed: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON,
                  gazetteer: Gazetteer = DEFAULT_GAZETTEER, resolution: int = 7) -> DataFrame:
    """Stored post payloads as scored, located signal rows (one per landed row).

    Stored exclusions are merged with today's exclusions of the text, so tighter
    rules apply to old posts. Missing country and place are filled from the text
    independently; given values are kept.
    """
    parsed = landed.select("seq", F.col("ingested_at").alias("_envelope_ingested_at"),
                           F.struct("platform", "post_id").alias("landed_key"),
                           J.parse(F.col("payload")).alias("_p"))
    p = F.col("_p")
    stage1 = parsed.select(
        "seq", "_p", "_envelope_ingested_at", "landed_key",
        J.text(p, "platform").alias("platform"),
        J.text(p, "post_id").alias("post_id"),
        J.text(p, "text").alias("text"),
        J.as_text(J.field(p, "created_at")).alias("_created_raw"),
        J.as_text(J.field(p, "indexed_at")).alias("_indexed_raw"),
        _text_array(p, "matched_keywords").alias("matched_keywords"),
        _text_array(p, "matched_context_terms").alias("_context"),
        _text_array(p, "matched_strong_terms").alias("_strong"),
        _text_array(p, "excluded_keywords").alias("_stored_excluded"),
        J.double(p, "latitude").alias("latitude"),
        J.double(p, "longitude").alias("longitude"),
        J.text(p, "country").alias("_country"),
        J.text(p, "place_name").alias("_place"),
        J.double(p, "filter_score").alias("_filter_score"),
        J.double(p, "source_confidence").alias("_source_confidence"),
    )
    check_text = F.coalesce(F.col("text"), F.lit(""))
    stage2 = stage1.withColumn(
        "excluded_keywords",
        F.array_distinct(F.concat(F.col("_stored_excluded"),
                                  T.exclusion_hits(check_text, lexicon)))
    ).withColumn(
        "_disaster", T.names_disaster(check_text, lexicon)
    ).withColumn(
        "_loc", F.when(F.col("_country").isNull() | F.col("_place").isNull(),
                       T.locate(check_text, gazetteer)))
    created = F.col("_created_raw").try_cast("timestamp")
    stage3 = stage2.select(
        "*",
        F.coalesce(F.col("_country"), F.col("_loc.country")).alias("country"),
        F.coalesce(F.col("_place"), F.col("_loc.place_name")).alias("place_name"),
        T.relevance(check_text, F.col("matched_keywords"), F.col("_context"), F.col("_strong"),
                    F.col("excluded_keywords"), F.col("_filter_score"), lexicon, F.col("_disaster"))
        .alias("flood_relevance_score"),
        T.source_confidence(F.col("_source_confidence"), F.col("platform"), F.col("post_id"))
        .alias("source_confidence"),
        created.isNotNull().alias("_has_time"),
        F.coalesce(created, F.col("_indexed_raw").try_cast("timestamp")).alias("created_at"),
    )
    loc_conf = T.location_confidence(F.col("latitude"), F.col("longitude"),
                                     F.col("place_name"), F.col("country"))
    raw = J.field(p, "raw_payload")
    return stage3.select(
        "seq", "landed_key", "platform", "post_id",
        F.when(F.col("platform").isNotNull() & F.col("post_id").isNotNull(),
               F.concat(F.col("platform"), F.lit(":"), F.col("post_id")))
        .alias("source_event_id"),
        "created_at",
        F.coalesce(J.as_text(J.field(p, "ingested_at")).try_cast("timestamp"),
                   F.col("_envelope_ingested_at")).alias("ingested_at"),
        "text",
        J.text(p, "language").alias("language"),
        J.text(p, "url").alias("url"),
        J.text(p, "author_id_hash").alias("author_id_hash"),
        "matched_keywords", "excluded_keywords", "flood_relevance_score", "source_confidence",
        loc_conf.alias("location_confidence"),
        T.signal_confidence(F.col("flood_relevance_score"), loc_conf, F.col("source_confidence"),
                            F.col("_has_time")).alias("signal_confidence"),
        "place_name", "country", "latitude", "longitude",
        make_point(F.col("latitude"), F.col("longitude")).alias("geometry"),
        hex_cell(F.col("latitude"), F.col("longitude"), resolution).alias("h3_index"),
        F.to_json(F.when(J.is_truthy(raw), raw).otherwise(p)).alias("raw_payload"),
    )


def signal_rejection(df: DataFrame | None = None) -> Column:
    """The first admission rule a signal row fails, or NULL when it is admitted."""
    def empty(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    return (F.when(empty("platform"), F.lit("missing_platform"))
            .when(empty("post_id"), F.lit("missing_post_id"))
            .when(F.col("created_at").isNull(), F.lit("missing_created_at"))
            .when(F.coalesce(F.size("matched_keywords"), F.lit(0)) <= 0, F.lit("no_keyword"))
            .when(F.coalesce(F.size("excluded_keywords"), F.lit(0)) > 0, F.lit("excluded"))
            .when(F.coalesce(F.col("flood_relevance_score"), F.lit(0.0)) <= 0,
                  F.lit("zero_relevance"))
            .when(F.coalesce(F.col("signal_confidence"), F.lit(0.0)) <= 0,
                  F.lit("zero_confidence")))


def admit_signals(signals: DataFrame) -> DataFrame:
    """Every signal row with `admitted` and the first rule it fails (`reason`)."""
    return (signals.withColumn("reason", signal_rejection())
            .withColumn("admitted", F.col("reason").isNull()))


def signal_id(platform: Column, post_id: Column) -> Column:
    """Deterministic id of a (platform, post id) key."""
    return F.md5(F.concat_ws("\u001f", platform, post_id))


def latest_per_key(rows: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """The row with the greatest `order` value for each key; of equal ones any."""
    rank = Window.partitionBy(*keys).orderBy(F.desc(order))  # Spark drops most rows before it moves any
    return rows.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") == 1).drop("_rank")


KEYS = ["platform", "post_id"]
REPLACE, DELETE = "replace", "delete"


def scored_posts(posts: DataFrame, loaded_at: Column, lexicon: Lexicon = DEFAULT_LEXICON,
                 gazetteer: Gazetteer = DEFAULT_GAZETTEER) -> DataFrame:
    """Signal rows of landed posts with what each does to the signals table.

    `action` is `replace` for an admitted post, `delete` for one with any exclusion, and NULL for
    one that leaves the table as it is. The post keeps `seq` and the key that it was landed under.
    """
    action = F.when(signal_rejection().isNull(), F.lit(REPLACE)).when(F.size("excluded_keywords") > 0, F.lit(DELETE))
    return conform_posts(posts, lexicon, gazetteer).select(
        "seq", "landed_key", action.alias("action"), signal_id(F.col("platform"), F.col("post_id")).alias("id"),
        *SIGNAL_COLUMNS[1:22], loaded_at.cast("timestamp").alias("loaded_at"))


def merge_signals(stored: DataFrame, scored: DataFrame) -> DataFrame:
    """The signals table after the actions of the scored posts, of which each key has one.

    Only the scored posts' keys meet the stored table, so a table bucketed by key isn't moved.
    """
    touched = scored.where("action is not null and platform is not null and post_id is not null").select(*KEYS)
    return stored.select(*SIGNAL_COLUMNS).join(touched, KEYS, "left_anti").select(*SIGNAL_COLUMNS).unionByName(
        scored.where(F.col("action") == REPLACE).select(*SIGNAL_COLUMNS))


def refresh_signals(landed: DataFrame, stored: DataFrame, loaded_at: Column,
                    lexicon: Lexicon = DEFAULT_LEXICON,
                    gazetteer: Gazetteer = DEFAULT_GAZETTEER) -> DataFrame:
    """Re-score the current post of every key and merge it into the signals table.

    Admitted rows replace the stored rows of their key (the id is a digest of the
    key) or are added; stored keys whose current post has any exclusion are
    deleted; other stored rows, repeated keys included, stay as they are.
    The scored posts are written first, as the merge reads them twice.
    """
    scored = scored_posts(latest_per_key(landed, KEYS), loaded_at, lexicon, gazetteer)
    return merge_signals(stored, write_fresh(scored, landed.sparkSession, "scored-posts"))


# ----------------------------------------------------------- search results

def post_records(hits: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Every search hit as a classified post record, with `_kept` and arrival keys."""
    text = F.coalesce(F.col("record.text"), F.lit(""))
    created = F.coalesce(F.nullif(F.col("record.createdAt"), F.lit("")),
                         F.col("indexed_at"))
    handle = F.nullif(F.col("author.handle"), F.lit(""))
    rkey = F.nullif(F.substring_index(F.col("uri"), "/", -1), F.lit(""))
    ident = F.coalesce(F.nullif(F.col("author.did"), F.lit("")), handle)
    c = T.classify(text, lexicon)
    return hits.select(
        F.lit(SEARCH_PLATFORM).alias("platform"),
        F.col("uri").alias("post_id"),
        created.alias("created_at"),
        F.col("indexed_at"),
        text.alias("text"),
        F.try_element_at(F.col("record.langs"), F.lit(1)).alias("language"),
        F.when(handle.isNotNull() & rkey.isNotNull(),
               F.concat(F.lit(POST_LINK_PREFIX), handle, F.lit("/post/"), rkey)).alias("url"),
        F.when(ident.isNotNull(), sha256_hex(ident)).alias("author_id_hash"),
        c["matched_keywords"].alias("matched_keywords"),
        c["matched_context_terms"].alias("matched_context_terms"),
        c["matched_strong_terms"].alias("matched_strong_terms"),
        c["excluded_keywords"].alias("excluded_keywords"),
        c["filter_score"].alias("filter_score"),
        c["filter_reason"].alias("filter_reason"),
        F.lit(SEARCH_SOURCE_CONFIDENCE).alias("source_confidence"),
        (F.coalesce(F.col("uri") != "", F.lit(False))
         & F.coalesce(created != "", F.lit(False)) & c["keep"]).alias("_kept"),
        F.struct(F.col("fetched_at"), F.col("batch_id"), F.col("search_keyword"),
                 F.col("uri")).alias("_arrival"),
        F.col("search_keyword"), F.col("fetched_at"), F.col("batch_id"),
    )


POST_RECORD_COLUMNS = (
    "platform", "post_id", "created_at", "indexed_at", "text", "language", "url",
    "author_id_hash", "matched_keywords", "matched_context_terms", "matched_strong_terms",
    "excluded_keywords", "filter_score", "filter_reason", "source_confidence",
)


def first_copies(records: DataFrame) -> DataFrame:
    """Kept records reduced to the earliest-arriving copy of each post."""
    kept = records.where(F.col("_kept"))
    others = [c for c in kept.columns if c != "post_id"]
    return (kept.groupBy("post_id").agg(F.min_by(F.struct(*others), F.col("_arrival")).alias("_r"))
            .select("post_id", "_r.*"))


def post_ingest(hits: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Relevant posts from search hits, one record per post, ready for landing."""
    return first_copies(post_records(hits, lexicon)).select(*POST_RECORD_COLUMNS)


def landed_posts(records: DataFrame, batch_id: str, after_seq: int) -> DataFrame:
    """Post records as landed payloads of one batch, in the form that `conform_posts` reads."""
    payload = F.to_json(F.struct(*POST_RECORD_COLUMNS), {"ignoreNullFields": "false"})
    none = F.lit(None).cast("string")
    return records.select(
        (F.monotonically_increasing_id() + after_seq + 1).alias("seq"), "platform", "post_id", none.alias("source_url"),
        none.alias("file_path"), F.lit(batch_id).alias("batch_id"), F.current_timestamp().alias("ingested_at"), payload.alias("payload"))


def distinct_posts(hits: DataFrame, max_posts: int | None = None,
                   lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """First kept copy of each post in arrival order, optionally the first `max_posts`."""
    firsts = first_copies(post_records(hits, lexicon)).select(
        F.col("post_id").alias("uri"), "search_keyword", "fetched_at", "_arrival")
    if max_posts is not None:
        firsts = firsts.orderBy("_arrival").limit(max_posts)
    return firsts.drop("_arrival")


def post_time_window(hits: DataFrame, as_of: Column, since: Column | None = None,
                     until: Column | None = None, lookback_hours: int = 72) -> DataFrame:
    """Hits whose post time lies in [lower, upper).

    The lower bound is `since`, else `as_of` minus the lookback when it is
    positive, else none; the upper bound is `until`, else none.
    """
    t = F.coalesce(F.nullif(F.col("record.createdAt"), F.lit("")),
                   F.col("indexed_at")).try_cast("timestamp")
    lower = since
    if lower is None and lookback_hours > 0:
        lower = as_of - F.expr(f"INTERVAL {int(lookback_hours)} HOURS")
    keep = t.isNotNull()
    if lower is not None:
        keep = keep & (t >= lower)
    if until is not None:
        keep = keep & (t < until)
    return hits.where(keep).select("uri", "batch_id", t.alias("post_time"))


# ----------------------------------------------------------- raw post store

def rejected_batches(landed: DataFrame) -> DataFrame:
    """Batches holding a row whose post id is NULL or blank."""
    return (landed.groupBy("batch_id")
            .agg(F.count_if(F.coalesce(F.trim("post_id"), F.lit("")) == "").alias("empty_ids"))
            .where(F.col("empty_ids") > 0))


def report_rejected_batches(landed: DataFrame) -> list[str]:
    """Log the ids of all rejected batches as an error; returns them.

    Only batch ids reach the driver, one per rejected batch.
    """
    ids = [r["batch_id"] for r in rejected_batches(landed).select("batch_id").orderBy("batch_id").collect()]
    if ids:
        logging.getLogger("deluge").error(
            "rejected %d post batch(es) with an empty post id: %s", len(ids), ", ".join(map(str, ids)))
    return ids


def raw_post_upsert(landed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge landed batches into the raw post store, last write (highest seq) winning.

    Batches with an empty post id are rejected whole (see `rejected_batches`).
    """
    good = landed.join(rejected_batches(landed).select("batch_id"), "batch_id", "left_anti")
    if stored is not None:
        good = good.unionByName(stored.select(*good.columns))
    cols = ["seq", "platform", "post_id", "source_url", "file_path", "batch_id", "ingested_at",
            "payload"]
    return latest_per_key(good.select(*cols), ["platform", "post_id"]).select(*cols)
