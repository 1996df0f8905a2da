"""Classification, exclusion, scoring and location of post text."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from deluge.functions import text as T


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("r")) \
        .collect()[0]["r"]


def test_keeps_flood_with_context(spark):
    r = _one(spark, T.classify, "Flooding downtown after heavy rain, road closed")
    assert r["keep"] is True
    assert r["filter_reason"] == "flood_keyword_with_context"
    assert r["matched_keywords"] == ["flood", "flooding"]
    assert "road" in r["matched_context_terms"] and "heavy rain" in r["matched_context_terms"]


def test_rejects_metaphors_and_missing_context(spark):
    inbox = _one(spark, T.classify, "Please flood my inbox")
    assert inbox["keep"] is False and inbox["filter_reason"] == "excluded_or_no_keyword"
    assert inbox["excluded_keywords"] == ["flood my inbox"]
    ideas = _one(spark, T.classify, "What a flood of ideas today")
    assert ideas["keep"] is False
    assert ideas["filter_reason"] == "keyword_without_disaster_context"
    assert ideas["filter_score"] == 0.0


@pytest.mark.parametrize("text,marker", [
    ("Time to flood Congress with calls", "political_metaphor:flood_the_<institution>"),
    ("We should flooding up the courts", "political_metaphor:flood_the_<institution>"),
    ("My feed is inundated with posts about it", "metaphor:inundated_with_content"),
    ("Fans flooding streets of the old town after the final",
     "metaphor:crowd_flooding_streets"),
])
def test_metaphor_markers(spark, text, marker):
    assert marker in _one(spark, T.exclusion_hits, text)


def test_news_sentences_survive(spark):
    for text in ("Flash flood warning issued for the river valley",
                 "Crue soudaine de l'oued, pont emporté, orage violent",
                 "Levee breach near the city, residents stranded"):
        assert _one(spark, T.classify, text)["keep"] is True, text


def test_score_adds_terms_in_order(spark):
    # One keyword and one context term: 0.45 + 0.08 + 0.05 as doubles.
    r = _one(spark, T.classify, "flood on the road")
    assert r["filter_score"] == 0.45 + 0.08 + 0.05 == 0.5800000000000001


@pytest.mark.parametrize("text,country,place", [
    ("Houston, TX is under water", "United States", "Houston, Texas"),
    ("Warning until 5 PM AKDT", "United States", "Alaska"),
    ("Floods in the DRC again", "Democratic Republic of the Congo", None),
    ("French and American teams", "United States", None),
    ("Rain in OR tonight", None, None),
    ("help us please", "United States", None),
    ("Flooding in South Sudan", "Sudan", None),
    ("Storm over West Virginia", "United States", "Virginia"),
    ("Sri Lankan floods", "Sri Lanka", None),
    ("", None, None),
    (None, None, None),
])
def test_locate(spark, text, country, place):
    r = _one(spark, T.locate, text)
    assert (r["country"], r["place_name"]) == (country, place)


def test_relevance_and_confidence_examples(spark):
    df = spark.createDataFrame(
        [("flood", ["flood"], [], [], None, "bluesky", "p1", True),
         ("flood river", ["flood"], ["a", "b", "c"], [], 0.7, "bluesky", "p2", True)],
        "t string, kw array<string>, ctx array<string>, strong array<string>, fs double, "
        "platform string, post_id string, has_time boolean")
    rel = T.relevance(F.col("t"), F.col("kw"), F.col("ctx"), F.col("strong"),
                      F.array().cast("array<string>"), F.col("fs"))
    src = T.source_confidence(F.lit(None).cast("double"), F.col("platform"), F.col("post_id"))
    loc = T.location_confidence(*[F.lit(None).cast("string")] * 4)
    out = df.select(rel.alias("r"), src.alias("s"), loc.alias("l"), "has_time").select(
        "r", T.signal_confidence(F.col("r"), F.col("l"), F.col("s"), F.col("has_time"))
        .alias("c")).collect()
    assert round(out[0]["r"], 10) == 0.46 and round(out[0]["c"], 10) == 0.42
    assert round(out[1]["r"], 10) == 0.96 and round(out[1]["c"], 10) == 0.67


def test_a_text_is_searched_once_for_each_strategy(spark):
    located = spark.range(1).select(T.locate(F.col("id").cast("string")).alias("place"))
    plan = located._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 6  # one each, and two for a city and its state


def test_terms_are_found_without_counting_characters(spark):
    rows = [(1, None), (2, ""), (3, "fl"), (4, "\u00e9\u00e9FLASH Flood\u00e9"), (5, "\U0001f30a floo fflood"), (5, "\U0001f30a floo fflood")]
    texts = spark.createDataFrame(rows, "id int, t string").select(
        "id", T.term_hits(F.col("t"), ["flash flood", "flood", "\u00e9"]).alias("hits"),
        T.names_disaster(F.col("t")).alias("disaster"))
    assert "instr(" not in texts._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.id, r.hits) for r in texts.collect()) == [
        (1, []), (2, []), (3, []), (4, ["flash flood", "flood", "\u00e9"]), (5, ["flood"]), (5, ["flood"])]


def test_patterns_joined_by_letter_match_as_before():
    patterns = ["south\\s+sudan", "sudan", "spain", "u\\.?s\\.?", "uk"]
    for text in ("sudan", "south sudan", "spain", "us", "u.s.", "uk", "peru"):
        old, new = (re.match(f"({p})", text) for p in ("|".join(patterns), T._alternation(patterns)))
        assert (old and old[1]) == (new and new[1])
    assert T._alternation(["a?b", "b"]) == "a?b|b"
