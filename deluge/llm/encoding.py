"""Token ids of texts, for use inside Arrow batches of a Spark task."""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: The vocabulary file that jobs use unless they are given another path.
WORD_VOCABULARY = "word_bpe_49k.json"

# Words whose encodings show whether a tokenizer works word by word, see TextEncoder.
_PROBES = ("the", "zebra", "unforgettable", "été", "straße", "niño")

# The characters that byte-level vocabularies write for bytes: printable ones stand for
# themselves, the others follow from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_encoders: dict[str, TextEncoder] = {}


def default_tokenizer() -> str:
    """Path of the word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def encoder(path: str) -> TextEncoder:
    """The task process's encoder for a tokenizer file; its word cache outlives the task."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


class TextEncoder:
    """Encodes texts as `Tokenizer.encode` does, remembering the ids of words.

    A tokenizer that drops white space and case encodes a text as the sum of its
    words, so each distinct word is encoded once and texts are put together from the
    stored ids. Other tokenizers encode whole texts. `max_words` bounds the memory of
    the store; when it is full, words that came up only once go first.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._max_words = max_words
        self._by_word = self._whole("The Zebra\nand  RIVERS") == sum(
            map(self._whole, ("the", "zebra", "and", "rivers")), [])
        # Whether a plain word can go straight to the model, and a last . or , apart.
        self._plain = self._by_word and all(
            self._whole(w) == self._model(w) and self._whole(w + end) == self._whole(w) + self._whole(end)
            for w in _PROBES for end in ".,")
        self._ends = {end: self._whole(end) for end in ".,"}
        # By the word's slot: where its ids start, how many they are, in how many batches it was.
        self._slots: dict[str, int] = {}
        self._ids, self._starts, self._lengths, self._uses = (np.zeros(0, np.int32) for _ in range(4))

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _model(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_CHARS)
        return [t.id for t in self._tokenizer.model.tokenize(word)]

    def _is_plain(self, word: str) -> bool:
        """Whether the word is one run of letters that normalization leaves as it is."""
        return self._plain and word.isalpha() and (
            word.isascii() or word == word.lower() and unicodedata.is_normalized("NFC", word))

    def _learn(self, words: list[str]) -> None:
        """Store the ids of words not seen before."""
        found, rest = {}, []
        for word in words:
            core, end = (word[:-1], word[-1]) if word[-1:] in self._ends else (word, "")
            if not self._is_plain(core):
                rest.append(word)
            elif end and (slot := self._slots.get(core)) is not None:
                start = self._starts[slot]
                found[word] = self._ids[start:start + self._lengths[slot]].tolist() + self._ends[end]
            else:
                found[word] = self._model(core) + (self._ends[end] if end else [])
        for word, enc in zip(rest, self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            found[word] = enc.ids
        first = len(self._slots)
        self._slots.update(zip(found, range(first, first + len(found))))
        lengths = np.fromiter(map(len, found.values()), np.int32, len(found))
        starts = len(self._ids) + np.cumsum(lengths, dtype=np.int32) - lengths
        ids = np.fromiter(chain.from_iterable(found.values()), np.int32, int(lengths.sum()))
        self._ids = np.concatenate([self._ids, ids])
        self._starts = np.concatenate([self._starts, starts])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._uses = np.concatenate([self._uses, np.zeros(len(found), np.int32)])

    def _forget(self) -> None:
        """Drop the least used words until half of the store is free."""
        limit = np.partition(self._uses, -self._max_words // 2)[-self._max_words // 2]
        kept = np.flatnonzero(self._uses > limit)
        lengths, words = self._lengths[kept], list(self._slots)
        self._ids = self._ids[_ranges(self._starts[kept], lengths)]
        self._starts, self._lengths = np.cumsum(lengths, dtype=np.int32) - lengths, lengths
        self._uses = self._uses[kept] // 2
        self._slots = {words[k]: i for i, k in enumerate(kept.tolist())}

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        each = [e.ids for e in self._tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        counts = np.fromiter(map(len, each), np.int64, len(each))
        return np.fromiter(chain.from_iterable(each), np.int32, int(counts.sum())), counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row (int32) and each text's number of ids; null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self._by_word:
            return self._encode_whole(texts)
        words = pc.split_pattern(pc.replace_substring(pc.ascii_lower(texts), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        joined = _joined(coded.dictionary)
        if "<|" in joined:  # it may be a special token's name, in which case counts
            return self._encode_whole(texts)
        distinct = joined.split(" ") if len(coded.dictionary) else []
        if len(self._slots) > self._max_words:
            self._forget()
        slots = np.array(list(map(self._slots.get, distinct, repeat(-1))), np.int32)
        if len(missing := np.flatnonzero(slots < 0)):
            new = [distinct[k] for k in missing.tolist()]
            self._learn(new)
            slots[missing] = list(map(self._slots.__getitem__, new))
        self._uses[slots] += 1
        slots = slots[coded.indices.to_numpy()]
        lengths = self._lengths[slots]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return self._ids[_ranges(self._starts[slots], lengths)], np.diff(ends[words.offsets.to_numpy()])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    before = np.cumsum(lengths, dtype=np.int32) - lengths
    out = np.repeat(starts - before, lengths)
    out += np.arange(len(out), dtype=np.int32)
    return out


def _joined(words: pa.Array) -> str:
    """Words without spaces as one text; splitting it is much faster than words.to_pylist()."""
    whole = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return pc.binary_join(whole, " ")[0].as_py()


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts take about `max_bytes`; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def with_crc32(rows: DataFrame, ids: str, name: str = "ids_crc32") -> DataFrame:
    """Replace a column of token ids by the CRC-32 of the ids as little-endian 32-bit integers."""
    keep = [c for c in rows.columns if c != ids]
    schema = rows.select(*keep).schema.add(name, "long")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch[ids]
            values = column.values.to_numpy(zero_copy_only=False).view(np.uint32)
            cuts = column.offsets.to_pylist()
            crcs = [zlib.crc32(values[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(crcs, pa.int64())],
                                             names=[*keep, name])

    return rows.mapInArrow(digest, schema)
