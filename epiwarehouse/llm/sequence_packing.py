"""Packing documents into fixed windows of tokens with the sum-of-squares rule.

Documents arrive one by one and are placed at once. What a document has beyond whole windows is
put into the partially filled window for which the sum, over all fill levels, of the squared
number of windows at that level grows least. That keeps open windows spread over many levels, so
that a fitting one is nearly always there. The counts per level are all the state the rule needs.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level encoding from a file of base64 tokens and their ranks; nothing is special."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines)}
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class Encoder:
    """Gives the ids of any text; a marker such as ``<|endoftext|>`` in it is ordinary text.

    ``tiktoken`` is fast but refuses texts with a run of over a million white-space characters.
    Those are encoded by ``tokenizers`` from the same vocabulary, the ``.json`` file beside
    ``ranks_file``, which is only read when such a text comes.
    """

    def __init__(self, ranks_file: str):
        self.fast = load_encoding(ranks_file)
        self.vocabulary_file = os.path.splitext(ranks_file)[0] + ".json"
        self.thorough: Tokenizer | None = None

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4")
        except ValueError:
            if self.thorough is None:
                self.thorough = Tokenizer.from_file(self.vocabulary_file)
                self.thorough.encode_special_tokens = True
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids, dtype="<u4")


def default_ranks_file() -> str:
    """``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Piece(NamedTuple):
    """A run of a document's ids."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class Packer:
    """Places documents into windows of ``size`` tokens and gives back full windows.

    ``counts[level]`` is the number of open windows filled up to ``level``; ``open[level]`` holds
    them. When the input ends, the few windows still open are cut anew so that all but one are
    full.
    """

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size + 1)]

    def best_level(self, length: int) -> int:
        """The level to put ``length`` tokens on: 0 opens a new window."""
        counts, top = self.counts, self.size - length
        growth = 2 * counts[length:] + 1
        growth[-1] = 0  # a window that becomes full leaves the counts
        growth[1:] += np.where(counts[1 : top + 1] > 0, 1 - 2 * counts[1 : top + 1], 1 << 40)
        return top - int(np.argmin(growth[::-1]))

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Takes a document and yields the windows it completes."""
        total, whole = len(ids), len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            yield [Piece(doc_id, start, ids[start : start + self.size], total)]
        rest = ids[whole:]
        if len(rest) == 0:
            return
        level = self.best_level(len(rest))
        window = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(Piece(doc_id, whole, rest, total))
        level += len(rest)
        if level == self.size:
            yield window
        else:
            self.counts[level] += 1
            self.open[level].append(window)

    def close(self) -> Iterator[list[Piece]]:
        """Yields the open windows, cut anew into full ones; only the last may be short."""
        window, room = [], self.size
        for piece in (p for level in self.open for w in level for p in w):
            start, ids = piece.start, piece.ids
            while len(ids):
                part, ids = ids[:room], ids[room:]
                window.append(Piece(piece.doc_id, start, part, piece.doc_tokens))
                start, room = start + len(part), room - len(part)
                if room == 0:
                    yield window
                    window, room = [], self.size
        if window:
            yield window


def _pack(ranks_file: str, size: int, end_id: int):
    """Encodes and packs the documents of a partition."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(ranks_file), Packer(size)
        end = np.array([end_id], dtype="<u4")
        number = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []

        def keep(windows: Iterator[list[Piece]]) -> None:
            nonlocal number
            for window in windows:
                offset = 0
                for p in window:
                    rows.append(
                        (p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, number, offset)
                    )
                    offset += len(p.ids)
                number += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            types = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encoder.ids(text.as_py() or "")
                keep(packer.add(doc_id.as_py(), np.concatenate([ids, end])))
                if len(rows) >= 2000:
                    yield flush()
        keep(packer.close())
        yield flush()

    return pack


def pack_documents(
    docs: DataFrame,
    ranks_file: str | None = None,
    window: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cuts all documents into pieces and lays them gapless into windows of ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that
    sequence. Each document is followed by ``end_id``, so an empty or missing text gives one
    token. Every task packs its own documents and leaves at most one short window; nothing is
    shuffled. Repeated rows are packed each; an empty table gives no sequence.

    ``ranks_file`` is a byte-level vocabulary as base64 tokens with ranks, with the same vocabulary
    for ``tokenizers`` beside it; by default ``byte_bpe_50k.tiktoken`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    path = ranks_file or default_ranks_file()
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        _pack(path, window, end_id), PIECE_SCHEMA
    )
