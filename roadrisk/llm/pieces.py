"""SentencePiece encoding and decoding through a table of distinct marked words.

A SentencePiece model writes each space as a marker.  When no piece of the
vocabulary has a marker after another character, no piece can cross from one
marked word to the next, so every distinct word is segmented once, kept in a
table, and its ids are joined back by position.  A vocabulary with crossing
pieces is handled by segmenting whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
_MARKED = re.compile(f"{MARKER}+[^{MARKER}]*")
#: Words that a Python worker keeps segmented; a full table starts anew, which changes no result.  Idle workers of
#: earlier jobs keep their tables too, so an executor may hold several.
TABLE_WORDS = 60_000
#: Rows that are worked on at a time.
ROWS = 500


class PieceTable:
    """Segments texts with one model, each distinct marked word once."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        # Spaces must also stay as they are: a model that trims or joins them needs the whole text.
        self.separable = (not any(MARKER in p.lstrip(MARKER) for p in pieces)
                          and self.model.decode(self.model.encode("  a  b ")) == "  a  b ")
        self.end = np.array([self.model.eos_id()], np.int32).tobytes()
        self.table: dict[str, bytes] = {}

    def marked_words(self, text: str) -> list[str]:
        """The words of a text without their first marker, which the model puts back."""
        words = text.split(" ")
        if "" not in words and MARKER not in text:
            return words
        if not text:
            return []
        return [w[1:].replace(MARKER, " ") for w in _MARKED.findall(MARKER + text.replace(" ", MARKER))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with the end id, as little-endian 32-bit integers."""
        if not self.separable:
            return [np.array(ids, "<i4").tobytes() + self.end for ids in self.model.encode(texts, num_threads=1)]
        if len(self.table) > TABLE_WORDS:
            self.table = {}
        split = [self.marked_words(t) for t in texts]
        new = [w for w in set().union(*split) if w not in self.table]
        # A lone marker is written as one space: the model gives an empty text no ids.
        lone = [self.model.piece_to_id(MARKER)]
        for word, ids in zip(new, self.model.encode(new, num_threads=1), strict=True):
            self.table[word] = np.array(ids if word else lone, "<i4").tobytes()
        return [b"".join(map(self.table.__getitem__, words)) + self.end for words in split]


@lru_cache(maxsize=2)
def _table(model_file: str) -> PieceTable:
    return PieceTable(model_file)


def encode(text: Column, model_file: str) -> Column:
    """Ids of whole texts as an array of ints, ending in the model's end id.

    A null counts as an empty text, whose only id is the end id.  The result
    equals the library's for every text.
    """

    @F.arrow_udf("array<int>")
    def ids_of(column: pa.Array) -> pa.Array:
        table, out, rows = _table(model_file), [], column.to_pylist()
        for at in range(0, len(rows), 500):
            out += table.encode([t or "" for t in rows[at:at + 500]])
        ends = np.cumsum([0, *(len(x) // 4 for x in out)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(out), "<i4")))

    return ids_of(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text of an array of ids as the library decodes it; a null or empty array gives an empty text."""

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        model = _table(model_file).model
        return pa.array([model.decode(x.as_py() or []) for x in column], pa.string())

    return text_of(ids)


def coded(batches: Iterator[pa.RecordBatch], text: str, names: list[str], model_file: str) -> Iterator[pa.RecordBatch]:
    """The columns ``names`` of all rows, with new ``ids`` and ``decoded``, ``ROWS`` rows at a time."""
    table = _table(model_file)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            columns = dict(zip(batch.schema.names, batch.slice(at, ROWS).columns, strict=True))
            encoded = table.encode([t or "" for t in columns[text].to_pylist()])
            ends = np.cumsum([0, *(len(x) // 4 for x in encoded)]).astype(np.int32)
            ids = np.frombuffer(b"".join(encoded), "<i4")
            decoded = [table.model.decode(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            columns |= {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), "decoded": pa.array(decoded, pa.string())}
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)
    # The worker may stay idle after its task: it keeps the model, but no words and no free memory.
    table.table = {}
    pa.default_memory_pool().release_unused()


def with_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``ids`` and ``decoded``; columns of those names are replaced.

    Both come from one pass over the texts: see :func:`encode` and :func:`decode`.
    Rows are handed on a few at a time, so that no worker holds the results of
    a whole Arrow batch.
    """
    schema = docs.withColumns({"ids": F.lit(None).cast("array<int>"), "decoded": F.lit(None).cast("string")}).schema
    return docs.mapInArrow(lambda batches: coded(batches, text, schema.names, model_file), schema)
