"""Post text classification, scoring and location as column expressions.

Term hits are one `CASE WHEN contains(...)` per term, gathered into an array and
stripped of NULLs, so every hit is found in list order, nested terms included
("flood" inside "flash flood"), and the whole test stays in generated code (a
lambda over a term array would be interpreted row by row). Each location
strategy is one regular expression whose alternatives sit in a lookahead, so
overlapping hits survive ("South Sudan" also yields "Sudan"); hits are ranked by
list position and the best rank wins.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from deluge.functions.cleaning import clamp_unit
from deluge.vocabulary import DEFAULT_GAZETTEER, DEFAULT_LEXICON, Gazetteer, Lexicon

def _terms(terms) -> Column:
    return F.array(*[F.lit(t) for t in terms]).cast("array<string>")


def fold(text: Column) -> Column:
    """Case-folded text used for substring matching."""
    return F.lower(F.coalesce(text, F.lit("")))


def _found(folded: Column, terms) -> Column:
    """Distinct terms that occur in the folded text, in list order."""
    terms = list(dict.fromkeys(terms))
    if not terms:
        return F.array().cast("array<string>")
    hits = F.array(*[F.when(folded.contains(t), F.lit(t)) for t in terms])
    return F.array_except(hits, F.array(F.lit(None).cast("string")))


def _any(folded: Column, terms) -> Column:
    """Whether any term occurs in the folded text."""
    out = F.lit(False)
    for t in dict.fromkeys(terms):
        out = out | folded.contains(t)
    return out


def term_hits(text: Column, terms) -> Column:
    """Terms found as substrings of the folded text, in list order."""
    return _found(fold(text), [t.lower() for t in terms])


def exclusion_hits(text: Column, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """Excluded phrases found, in list order, then one marker per metaphor pattern."""
    phrases = _found(fold(text), lexicon.excluded_phrases)
    markers = [F.when(F.coalesce(text, F.lit("")).rlike("(?iUd)" + pattern), F.lit(marker))
               for marker, pattern in lexicon.metaphor_patterns]
    tail = F.array_compact(F.array(*markers))
    return F.array_distinct(F.concat(phrases, tail))


def classify(text: Column, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """Classify a post text.

    Returns struct<keep, filter_reason, filter_score, matched_keywords,
    matched_context_terms, matched_strong_terms, excluded_keywords>.
    """
    t = F.coalesce(text, F.lit(""))
    kw = term_hits(t, lexicon.keywords)
    ctx = term_hits(t, lexicon.context_terms)
    strong = term_hits(t, lexicon.strong_terms)
    excl = exclusion_hits(t, lexicon)
    hashtag = _any(fold(t), lexicon.hashtags)
    first_reject = (t == "") | (F.size(excl) > 0) | (F.size(kw) == 0)
    no_context = (F.size(strong) == 0) & (F.size(ctx) == 0) & ~hashtag
    score = (F.lit(0.45)
             + F.least(F.size(kw), F.lit(4)).cast("double") * F.lit(0.08)
             + F.least(F.size(ctx), F.lit(5)).cast("double") * F.lit(0.05)
             + F.when(F.size(strong) > 0, F.lit(0.18)).otherwise(F.lit(0.0))
             + F.when(hashtag, F.lit(0.05)).otherwise(F.lit(0.0)))
    reason = (F.when(first_reject, F.lit("excluded_or_no_keyword"))
              .when(no_context, F.lit("keyword_without_disaster_context"))
              .otherwise(F.lit("flood_keyword_with_context")))
    keep = ~first_reject & ~no_context
    return F.struct(
        keep.alias("keep"),
        reason.alias("filter_reason"),
        F.when(keep, F.least(F.lit(1.0), score)).otherwise(F.lit(0.0)).alias("filter_score"),
        kw.alias("matched_keywords"),
        ctx.alias("matched_context_terms"),
        strong.alias("matched_strong_terms"),
        excl.alias("excluded_keywords"),
    )


def names_disaster(text: Column, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """Whether the text holds a disaster word."""
    return _any(fold(text), lexicon.disaster_words)


def relevance(text: Column, keywords: Column, context_terms: Column, strong_terms: Column,
              excluded: Column, filter_score: Column,
              lexicon: Lexicon = DEFAULT_LEXICON, disaster: Column | None = None) -> Column:
    """Relevance of a stored post from its stored evidence and current exclusions.

    `excluded` must already include the current exclusions of the text. Zero for empty text,
    no keyword or any exclusion. `disaster` is `names_disaster` of the text, for callers that
    have it as a column: within the branches here, Spark folds the text again for every word.
    """
    t = F.coalesce(text, F.lit(""))
    disaster = names_disaster(t, lexicon) if disaster is None else disaster
    base = (F.coalesce(filter_score, F.lit(0.4))
            + F.least(F.size(keywords), F.lit(4)).cast("double") * F.lit(0.06)
            + F.least(F.size(context_terms), F.lit(5)).cast("double") * F.lit(0.04)
            + F.when(F.size(strong_terms) > 0, F.lit(0.12)).otherwise(F.lit(0.0))
            + F.when(disaster, F.lit(0.08)).otherwise(F.lit(0.0)))
    zero = (t == "") | (F.size(keywords) == 0) | (F.size(excluded) > 0)
    return F.when(zero, F.lit(0.0)).otherwise(clamp_unit(base))


def source_confidence(explicit: Column, platform: Column, post_id: Column) -> Column:
    """Explicit value clamped; else 0.6 with platform and id; else 0.3."""
    return (F.when(explicit.isNotNull(), clamp_unit(explicit))
            .when(platform.isNotNull() & post_id.isNotNull(), F.lit(0.6))
            .otherwise(F.lit(0.3)))


def location_confidence(lat: Column, lon: Column, place: Column, country: Column) -> Column:
    """Both coordinates 1.0; place and country 0.75; country 0.5; place 0.35; else 0."""
    return (F.when(lat.isNotNull() & lon.isNotNull(), F.lit(1.0))
            .when(place.isNotNull() & country.isNotNull(), F.lit(0.75))
            .when(country.isNotNull(), F.lit(0.5))
            .when(place.isNotNull(), F.lit(0.35))
            .otherwise(F.lit(0.0)))


def signal_confidence(relevance_score: Column, location: Column, source: Column,
                      has_time: Column) -> Column:
    """Zero when relevance is zero; else a weighted blend bounded to [0, 1]."""
    blend = (relevance_score * F.lit(0.5) + location * F.lit(0.25) + source * F.lit(0.15)
             + F.when(has_time, F.lit(1.0)).otherwise(F.lit(0.0)) * F.lit(0.1))
    return F.when(relevance_score <= 0, F.lit(0.0)).otherwise(clamp_unit(blend))


# ---------------------------------------------------------------- location


def _phrase_regex(phrase: str) -> str:
    """Regex for a gazetteer phrase: words split by any white space, optional dots."""
    words = []
    for word in phrase.split():
        words.append("".join(r"\.?" if ch == "." else re.escape(ch) for ch in word))
    return r"\s+".join(words)


def _normal(phrase: str) -> str:
    return " ".join(phrase.replace(".", "").lower().split())


def _normal_col(c: Column) -> Column:
    return F.regexp_replace(F.lower(F.regexp_replace(c, r"\.", "")), r"(?U)\s+", " ")


def _alternation(patterns: list[str]) -> str:
    """Patterns joined by their first letter, so that a word is tried against those of its own letter only.

    The first match stays the same: patterns of one letter keep their order, and no two letters
    match at one place. Patterns that don't begin with a plain letter are joined as they are.
    """
    if not all(re.match(r"\w(?![?*+{])", p) for p in patterns):
        return "|".join(patterns)
    rests: dict[str, list[str]] = {}
    for p in patterns:
        rests.setdefault(p[0], []).append(p[1:])
    return "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in rests.items())


def _hits(text: Column, alternatives: list[str], flags: str) -> Column:
    alternation = _alternation(alternatives)
    return F.regexp_extract_all(text, F.lit(f"(?{flags})(?=\\b({alternation})\\b)"), F.lit(1))


def _place(country: str | Column, place: str | Column | None) -> Column:
    column = lambda c: c if isinstance(c, Column) else F.lit(c).cast("string")
    return F.struct(column(country).alias("country"), column(place).alias("place_name"))


def _best(ranks: Column, places: list[tuple[str, str | None]]) -> Column:
    """The (country, place name) of the smallest positive rank, or NULL."""
    best = F.array_min(F.filter(ranks, lambda r: r > 0))
    return F.try_element_at(F.array(*(_place(*p) for p in places)), best.cast("int"))


def _adjective_country(text: Column, g: Gazetteer) -> Column:
    # Longest adjective first, ties in list order.
    order = sorted(range(len(g.adjectives)), key=lambda i: -len(g.adjectives[i][0]))
    words = [g.adjectives[i][0] for i in order]
    countries = [g.adjectives[i][1] for i in order]
    hits = _hits(text, [re.escape(w) for w in words], "U")
    ranks = F.transform(hits, lambda h: F.array_position(_terms(words), h))
    return _best(ranks, [(c, None) for c in countries])


def _named_country(text: Column, g: Gazetteer) -> Column:
    # Any-case matching runs on lower-cased text with lower-cased patterns, which
    # is much cheaper for Java's regex engine than its case-insensitive flag. The
    # two differ only for letters whose lower case is longer than one character.
    forms, labels, patterns = [], [], []
    for name, aliases in g.countries:
        for phrase in sorted(dict.fromkeys((name, *aliases)), key=len, reverse=True):
            forms.append(_normal(phrase))
            labels.append(name)
            patterns.append(_phrase_regex(phrase.lower()))
    hits = _hits(F.lower(text), patterns, "U")
    ranks = F.transform(hits, lambda h: F.array_position(_terms(forms), _normal_col(h)))
    return _best(ranks, [(c, None) for c in labels])


_CITY_STATE = (r"(?U)\b([A-Z][a-zA-Z\x{C0}-\x{17F}]+(?:\s+[A-Z][a-zA-Z\x{C0}-\x{17F}]+){0,3}),"
               r"\s+([A-Z]{2})\b")


def _city_state(text: Column, g: Gazetteer) -> Column:
    codes = [c for c, _ in g.states]
    names = [n for _, n in g.states]
    cities = F.regexp_extract_all(text, F.lit(_CITY_STATE), F.lit(1))
    found = F.regexp_extract_all(text, F.lit(_CITY_STATE), F.lit(2))
    pairs = F.filter(F.arrays_zip(cities.alias("city"), found.alias("code")),
                     lambda p: F.array_contains(_terms(codes), p["code"]))
    state = lambda code: F.try_element_at(_terms(names), F.array_position(_terms(codes), code).cast("int"))
    places = F.transform(pairs, lambda p: _place(g.home_country, F.concat(strip(p["city"]), F.lit(", "), state(p["code"]))))
    return F.try_element_at(places, F.lit(1))


def strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _listed(text: Column, entries: list[str], labels: list[str], g: Gazetteer) -> Column:
    hits = _hits(text, [re.escape(e) for e in entries], "U")
    ranks = F.transform(hits, lambda h: F.array_position(_terms(entries), h))
    return _best(ranks, [(g.home_country, label) for label in labels])


def locate(text: Column, gazetteer: Gazetteer = DEFAULT_GAZETTEER) -> Column:
    """Infer struct<country, place_name> from text; the first strategy that fires wins.

    1. nationality adjectives (case-sensitive, longest first);
    2. country names and aliases (any case, list order);
    3. 'City, ST' with a valid state code (first in the text);
    4. full state names (list order);
    5. US time-zone codes (list order).
    """
    g = gazetteer
    t = F.nullif(text, F.lit(""))
    state_names = [n for _, n in g.states]
    # Each strategy gives the whole place, so that its search runs once for a text.
    return F.coalesce(
        _adjective_country(t, g),
        _named_country(t, g),
        _city_state(t, g),
        _listed(t, state_names, state_names, g),
        _listed(t, [c for c, _ in g.time_zones], [label for _, label in g.time_zones], g),
        _place(F.lit(None).cast("string"), None))
