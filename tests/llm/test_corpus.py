"""Corpus operators against plain Python versions, on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from deluge.llm import (decontamination, exact_dedup, language, linking, ngram_join, packing, preferences,
                        quality, sharding, token_files)
from deluge.llm.encoding import TextEncoder, default_tokenizer


def documents() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    words = ["River", "flood,", "bank.", "été", "Straße", "ÉTÉ", "won't", "a", "12", "gauge", "rain!", "don…"]
    text = lambda n: " ".join(rng.choice(words) + rng.choice(["", "s", "x", "ly"]) for _ in range(n))
    base, line = text(120), text(12)
    texts = [None, "", "  \n\t", "!!", "one", "One two  three", "<|endoftext|> in a text", base, base, base.upper(),
             base.replace("River", "Stream", 1), base + " and more", f"{line}\n{text(9)}", f"{text(7)}\n{line}.",
             text(3000), line[:4], "\n".join([line] * 3)]
    return list(enumerate(texts + [text(rng.randint(1, 60)) for _ in range(40)]))


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "x" if i else None) for i, t in documents()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, id string").write.parquet(f"{path}/documents.parquet")
    benchmark = [(0, " ".join(documents()[14][1].split()[40:70])), (1, "one"), (2, None), (3, "not there at all"),
                 (4, "TWO three")]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def components(n: int, linked) -> list[int]:
    """The smallest member of each item's component, by trying all pairs."""
    parent = list(range(n))
    for i in range(n):
        for j in range(i):
            if parent[i] != parent[j] and linked(i, j):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    return parent


def test_encoder_equals_the_tokenizer_even_when_it_forgets():
    import pyarrow as pa
    texts = [t or "" for _, t in documents()]
    plain = Tokenizer.from_file(default_tokenizer())
    small = TextEncoder(default_tokenizer(), max_words=10)
    for text in texts * 2:
        ids, counts = small.encode(pa.array([text, None]))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids and counts[1] == 0


def _ids(end: int) -> dict[int, list[int]]:
    plain = Tokenizer.from_file(default_tokenizer())
    return {i: plain.encode(t or "", add_special_tokens=False).ids + [end] for i, t in documents()}


def test_token_files_hold_all_ids_in_order(spark, docs):
    want, before = {}, 0
    for i, ids in _ids(1).items():
        want[i] = (before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        before += len(ids)
    assert {r[0]: tuple(r[1:]) for r in token_files.token_digests(spark, docs).collect()} == want


def test_packing_keeps_every_id_once_and_leaves_no_gap(spark, docs):
    rows = packing.packed(spark.read.parquet(f"{docs}/documents.parquet"), default_tokenizer(), size=64).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(found[r.doc_id]) and r.length == len(r.tokens)
        found[r.doc_id] += r.tokens
    assert found == _ids(2)
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sum(sequences[r.sequence_id])
        sequences[r.sequence_id].append(r.length)
    assert all(n <= 64 and n & (n - 1) == 0 or n == 64 for n in map(sum, sequences.values()))


def test_exact_duplicates(spark, docs):
    groups = defaultdict(list)
    for i, t in documents():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for _, i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(spark, docs).collect()} == want


def test_index_keeps_what_came_first(spark, tmp_path):
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    make = lambda rows: exact_dedup.digests(spark.createDataFrame(rows, "doc_id long, text string"))
    index.add(make([(5, "a b"), (6, "c")]), "first")
    index.add(make([(1, "ab  "), (2, "new")]), "second")
    again = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    assert sorted((r.doc_id, r.batch) for r in again.rows().collect()) == [(2, "second"), (5, "first"), (6, "first")]


def test_shards_are_even_and_numbered(spark, docs):
    rows = sharding.balanced_shards(spark, docs, shards=3).collect()
    sizes, places = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r["size"]
        places[r.shard].append(r.slot)
    assert len(rows) == len(documents()) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(sizes.values()) <= max(r["size"] for r in rows) + min(sizes.values())


def test_rebalancing_moves_few_slots():
    sizes = {s: 100 + s % 7 for s in range(400)}
    before = sharding.assign(sizes, 4)
    after = sharding.assign(sizes, 5, before)
    moved = [s for s in sizes if before[s] != after[s]]
    loads = [sum(sizes[s] for s in sizes if after[s] == k) for k in range(5)]
    assert len(moved) <= 85 and max(loads) - min(loads) < 2 * max(sizes.values())


def test_near_duplicates(spark, docs):
    sets = []
    for _, t in documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))} if words else set())
    parents = components(len(sets), lambda i, j: bool(sets[i]) and 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j]))
    want = {i: (len(s), p) for i, (s, p) in enumerate(zip(sets, parents))}
    assert {r[0]: tuple(r[1:]) for r in ngram_join.document_links(spark, docs).collect()} == want


def test_copies_edited_too_much_for_a_link(spark, tmp_path):
    rng = random.Random(8)
    base = [f"word{k}" for k in range(150)]
    texts = []
    for i in range(90):  # made-up copies with none to many words replaced, so that similarities lie around the threshold
        words = list(base)
        for k in rng.sample(range(150), i % 9):
            words[k] = f"edit{i}x{k}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for t in texts]
    want = components(len(texts), lambda i, j: 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j]))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.component_id for r in ngram_join.document_links(spark, str(tmp_path)).collect()}
    assert [found[i] for i in range(len(texts))] == want and 1 < len(set(want)) < len(texts)


def test_sets_are_moved_only_for_pairs_with_close_sketches(spark):
    rng, base = random.Random(4), [f"word{k}" for k in range(480)]
    texts = [" ".join(base)]
    for i in range(120):  # made-up copies with ever more words replaced, and some of them longer
        words = base + [f"more{k}" for k in range(i % 4 * 20)]
        for k in rng.sample(range(480), i // 2):
            words[k] = f"edit{i}x{k}"
        texts.append(" ".join(words))
    sets = [set(g.tolist()) for g in ngram_join.shingle_sets(pa.array(texts))]
    sketches = [ngram_join.sketch(g) for g in ngram_join.shingle_sets(pa.array(texts))]
    pairs = [(i, j) for j in range(len(texts)) for i in range(j)]
    assert len({len(s) for s in sketches}) > 1
    assert all(ngram_join.least_difference(sketches[i], sketches[j]) <= len(sets[i] ^ sets[j]) for i, j in pairs)
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = ngram_join.close(spark.createDataFrame(pairs, "a long, b long"), ngram_join.sketches_of(docs))
    similar = {(i, j) for i, j in pairs if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])}
    found = {tuple(r) for r in found.collect()}
    assert similar and similar <= found and len(found) < 2 * len(similar) + 20


def test_texts_without_words_are_no_copies(spark):
    texts = ["\n\n", "\n\n", "\t\r", "\t\r", "  ", "  ", "a text", "a text"]
    found = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component for r in found.collect() if r.doc_id != r.component} == {7: 6}


def test_keys_are_compared_a_few_texts_at_a_time(spark):
    texts = spark.range(64).selectExpr("id", "repeat('word ', 200000) as text")
    assert 64_000_000 / linking.bucket_count(texts) < 4_000_000


def test_near_duplicates_of_repeated_rows_and_rows_without_id(spark, tmp_path):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(5, text), (5, text), (5, "another text here"), (None, text + " end"), (None, None), (None, None), (7, text), (None, "x y"), (None, "x y")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(str, (tuple(r) for r in ngram_join.document_links(spark, str(tmp_path)).collect())))
    assert found == sorted(map(str, [(5, 56, 5), (5, 56, 5), (5, 1, 5), (None, 57, 5), (None, 0, None), (None, 0, None), (7, 56, 5),
                                     (None, 1, None), (None, 1, None)]))
    left = sorted(map(str, (tuple(r) for r in ngram_join.without_near_duplicates(frame).collect())))
    assert left == sorted(map(str, [(5, text, 1), (5, "another text here", 1), (None, None, 1), (None, None, 1), (None, "x y", 1)]))


def _largest_batch(spark) -> int:
    """Bytes of the largest batch that Python gets of 40 texts of 1 MB."""
    sizes = lambda batches: (pa.record_batch([pa.array([b.nbytes])], ["n"]) for b in batches)
    return max(r.n for r in spark.range(0, 40, 1, 1).selectExpr("repeat('word ', 200000) as text").mapInArrow(sizes, "n long").collect())


def _edited_lines(rng: random.Random, size: int, n: int) -> list[tuple[str, str, float]]:
    """Made-up pairs of lines with random edits until their similarity is just above 0.8."""
    letters, pairs = "abcdefghijklmnopqrstuvwxyzéß漢", []
    sets = lambda t: {t[k:k + 5] for k in range(max(1, len(t) - 4))}
    while len(pairs) < n:
        x = y = " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(size))[:size]
        while True:
            i = rng.randrange(len(y))
            z = y[:i] + rng.choice(["", "#", rng.choice(letters) * 2]) + y[i + 1:]
            if 5 * len(sets(x) & sets(z)) < 4 * len(sets(x) | sets(z)):
                break
            y = z
        if x != y:
            pairs.append((x, y))
    return pairs


def test_fitting_languages_copies_no_features():
    rng = np.random.default_rng(0)
    x, langs = rng.random((200, 8193), np.float32), np.array(["en", "fr"] * 100, object)
    tracemalloc.start()
    language.LanguageModel(x, langs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < x.nbytes / 4


def test_contamination(spark, docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{docs}/benchmark.parquet").collect():
        words = split(r.text)
        for a in range(max(1, len(words) - 9)) if words else []:
            windows[tuple(words[a:a + 10])].add(str(r.item_id))
    for r in decontamination.contamination(spark, docs).collect():
        words, hit, items = split(dict(documents())[r.doc_id]), set(), set()
        for window, ids in windows.items():
            for a in range(len(words) - len(window) + 1):
                if tuple(words[a:a + len(window)]) == window:
                    hit.update(range(a, a + len(window)))
                    items |= ids
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert tuple(r)[1:] == (len(words), len(hit), len(items), digest, bool(hit))


def test_classifiers_on_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in language.languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) > 0.97 * len(rows)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in quality.text_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) > 0.93 * len(rows)


def test_texts_without_letters_have_no_language(spark, docs):
    rows = spark.read.parquet(f"{docs}/documents.parquet")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.predicted(rows, language.fit(rows)).collect()}
    assert all(found[i] == ("und", 0.0) for i in range(4)) and found[4][0] == "en"


def test_unlabelled_documents_with_a_letter_stay(spark, docs):
    rows = spark.read.parquet(f"{docs}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    left = {r.doc_id for r in language.in_known_language(rows).collect()}
    assert left == {i for i, t in documents() if any(c.isalpha() for c in t or "")}


def test_preference_pairs_share_their_prompt(spark):
    # Made-up chat turns.
    schema = "conv_id long, turn int, role string, text string"
    chosen = spark.createDataFrame([(1, 1, "assistant", "Yes."), (1, 0, "user", "Rain?"), (2, 0, None, None)], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "Rain?"), (1, 1, "assistant", "No."), (1, 2, "user", "Oh.")], schema)
    one, two = sorted(preferences.preference_examples(chosen, rejected).collect())
    assert (one.n_shared, one.prompt) == (1, "<|user|>\nRain?\n")
    assert [tuple(s) for s in one.chosen] == [("<|assistant|>\nYes.\n", True)]
    assert [tuple(s) for s in one.rejected] == [("<|assistant|>\nNo.\n", True), ("<|user|>\nOh.\n", False)]
    assert (two.n_shared, two.prompt, [tuple(s) for s in two.chosen], two.rejected) == (0, "", [("<|user|>\n\n", False)], [])
