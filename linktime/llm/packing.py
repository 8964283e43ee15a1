"""Pack token ids into rows of fixed length for training.

Documents are tokenized and end with an end-of-text id.  Longer ones than a row
are cut into pieces; nothing is dropped.  Pieces go, longest first, into the
row that they fill best: a tree over all remaining lengths finds the smallest
one that still fits.  A row carries its ids, where its pieces begin and end,
and positions that start again with each piece.

Each task packs its own documents, window by window, so memory is bounded and
nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables

VOCABULARY, END = "byte_bpe_50k.tiktoken", 50_256
#: How the tokenizer's vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH = 4096
#: Ids that are packed together.
WINDOW = 8_000_000

PACKED = ("input_ids binary, position_ids binary, cu_seqlens array<int>, "
          "pieces array<struct<doc_id:long,start:long,length:int>>")


class Capacities:
    """A tree over the lengths 0 to ``most`` that knows which ones some row has left."""

    def __init__(self, most: int):
        self.half = 1 << most.bit_length()
        self.any = bytearray(2 * self.half)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, left: int, row: int) -> None:
        self.rows[left].append(row)
        at = self.half + left
        while at and not self.any[at]:
            self.any[at] = 1
            at >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """(remaining length, row) of the tightest fit."""
        at = self.half + need
        while not self.any[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.half:
            at = 2 * at + (not self.any[2 * at])
        left = at - self.half
        row = self.rows[left].pop()
        if not self.rows[left]:
            while at and not (at < self.half and (self.any[2 * at] or self.any[2 * at + 1])):
                self.any[at] = 0
                at >>= 1
        return left, row


def best_fit(lengths: list[int], most: int) -> list[list[int]]:
    """Indexes of the pieces in each row; longest pieces first, ties in order."""
    rows: list[list[int]] = []
    free = Capacities(most)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        left, row = free.take(lengths[i]) or (most, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        free.add(left - lengths[i], row)
    return rows


def pack_window(docs: list[tuple], length: int) -> pd.DataFrame:
    """Rows of ``PACKED`` from (doc_id, ids)."""
    pieces = [(doc, k, ids[k:k + length]) for doc, ids in docs for k in range(0, len(ids), length)]
    out = []
    for row in best_fit([len(p[2]) for p in pieces], length):
        held = [pieces[i] for i in row]
        sizes = [len(p[2]) for p in held]
        out.append((np.concatenate([p[2] for p in held]).astype("<u4").tobytes(),
                    np.concatenate([np.arange(n, dtype="<u4") for n in sizes]).tobytes(),
                    np.cumsum([0, *sizes]).astype(np.int32),
                    [{"doc_id": doc, "start": start, "length": len(ids)} for doc, start, ids in held]))
    return pd.DataFrame(out, columns=["input_ids", "position_ids", "cu_seqlens", "pieces"])


def load(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack(docs: DataFrame, path: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """Packed rows from ``docs`` (doc_id, text).

    ``input_ids`` and ``position_ids`` are little-endian 32-bit integers.
    ``pieces`` says which ids of which document lie in the row, in order.  Null
    and empty texts are a single end-of-text id.
    """
    ranks = load(path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        tokenizer = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        held, size = [], 0
        for rows in batches:
            for doc_id, text in zip(rows.doc_id, rows.text):
                ids = np.array([*tokenizer.encode_ordinary(text or ""), end], np.uint32)
                held.append((None if pd.isna(doc_id) else int(doc_id), ids))
                size += len(ids)
                if size >= WINDOW:
                    yield pack_window(held, length)
                    held, size = [], 0
        if held:
            yield pack_window(held, length)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, PACKED)


def packed_documents(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """All documents as packed rows of token ids."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(tables.read(spark, base_dir, "documents"), path)
