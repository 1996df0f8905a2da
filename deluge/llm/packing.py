"""Packing documents into training sequences of a fixed length.

Sum-of-squares packing: whole stretches of a long document fill sequences of their
own, and what remains goes to the open sequence after which the squared numbers of
open sequences, counted by fill level, sum to the least. This keeps the levels
varied, so that later documents find a gap that they fill exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from deluge.llm.encoding import default_tokenizer, encoder, slices, with_crc32

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "tokens array<int>")

# A piece of a document: doc_id, start, ids, and the number of ids of the whole document.
Piece = tuple[int, int, np.ndarray, int]


class SequencePacker:
    """Packs documents one by one; `add` and `finish` return the sequences that are complete.

    `max_open` bounds the open sequences and so the memory: beyond it, their contents
    are joined and cut at the sequence length.
    """

    def __init__(self, size: int, max_open: int = 2000):
        self.size, self.max_open = size, max_open
        self._levels = np.zeros(size + 1, np.int64)  # open sequences by fill level; the full ones count as 0
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)

    def _level_for(self, n: int) -> int:
        """The fill level that a stretch of n ids joins; 0 opens a sequence."""
        levels, last = self._levels, self.size - n
        # Half the change of the sum of squares when a sequence moves from level h to h + n.
        change = levels[n:] - levels[:last + 1] + 1.0
        change[levels[:last + 1] == 0] = np.inf
        change[0] = levels[n] + 0.5
        change[last] -= 0.5  # a full sequence leaves the levels
        if last == 0:
            return 0
        best = np.flatnonzero(change == change.min())
        return int(best[-1])  # of equal ones, the fullest

    def add(self, doc_id: int, ids: np.ndarray) -> list[list[Piece]]:
        total, whole = len(ids), len(ids) // self.size * self.size
        done = [[(doc_id, a, ids[a:a + self.size], total)] for a in range(0, whole, self.size)]
        if n := total - whole:
            level = self._level_for(n)
            sequence = self._open[level].pop() if level else []
            sequence.append((doc_id, whole, ids[whole:].copy(), total))
            self._levels[level] -= level > 0
            if level + n == self.size:
                done.append(sequence)
            else:
                self._levels[level + n] += 1
                self._open[level + n].append(sequence)
                if self._levels.sum() > self.max_open:
                    done += self._joined(last=False)
        return done

    def finish(self) -> list[list[Piece]]:
        """The open sequences, joined and cut anew; the last one is cut into powers of two."""
        return self._joined(last=True)

    def _joined(self, last: bool) -> list[list[Piece]]:
        pieces = [p for level in sorted(self._open, reverse=True) for s in self._open[level] for p in s]
        left = sum(len(p[2]) for p in pieces)
        self._levels[:] = 0
        self._open.clear()
        done: list[list[Piece]] = []
        room = 0
        for doc_id, start, ids, total in pieces:
            while len(ids):
                if not room:
                    room = self.size if left >= self.size or not last else 1 << (left.bit_length() - 1)
                    left -= room
                    done.append([])
                part, ids = ids[:room], ids[room:]
                done[-1].append((doc_id, start, part, total))
                start += len(part)
                room -= len(part)
        if room:  # the last one goes on as an open sequence
            self._levels[self.size - room] = 1
            self._open[self.size - room] = [done.pop()]
        return done


def packed(docs: DataFrame, tokenizer: str, end_id: int = 2, size: int = 4096) -> DataFrame:
    """Tokenize documents and pack them into sequences of `size` ids.

    Returns one row per piece of a document: doc_id, start (the document's ids before
    it), length, doc_tokens, sequence_id, offset (in the sequence) and tokens. Each
    document ends with `end_id`; null and empty texts have that id only. Each task
    packs the rows that it reads, without a shuffle. Of its sequences all are full,
    but for up to log2(size) last ones, whose lengths are powers of two.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, next_id = SequencePacker(size), TaskContext.get().partitionId() << 33

        def rows(sequences: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            if not sequences:
                return
            flat = [p for s in sequences for p in s]
            lengths = np.array([len(p[2]) for p in flat])
            members = np.array([len(s) for s in sequences])
            ends = np.cumsum(lengths)
            first = (ends - lengths)[np.cumsum(members) - members]
            yield pa.RecordBatch.from_arrays([
                pa.array([p[0] for p in flat], pa.int64()), pa.array([p[1] for p in flat], pa.int64()),
                pa.array(lengths), pa.array([p[3] for p in flat], pa.int64()),
                pa.array(np.repeat(np.arange(next_id, next_id + len(sequences)), members)),
                pa.array(ends - lengths - np.repeat(first, members)),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                         pa.array(np.concatenate([p[2] for p in flat])))],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])
            next_id += len(sequences)

        for part in (p for batch in batches for p in slices(batch, "text")):
            ids, counts = encoder(tokenizer).encode(part["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            ends = np.cumsum(counts + 1).tolist()
            done = []
            for doc_id, a, b in zip(part["doc_id"].to_pylist(), [0, *ends], ends):
                done += packer.add(doc_id, ids[a:b])
            yield from rows(done)
        yield from rows(packer.finish())

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, SCHEMA)


def packing_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return the pieces with the CRC-32 of their ids in place of the ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return with_crc32(packed(docs, default_tokenizer()), "tokens")
