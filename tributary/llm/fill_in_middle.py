"""Rearrange documents so that a model learns to fill in their middle.

A document is cut at two places, and its suffix comes before its middle, with
a mark in front of each part.  No text is copied for this: a document is a
piece table, a list of byte ranges over the unchanged text and over the marks.
Cutting splits a range, an arrangement permutes the ranges, the inverse
permutation restores them, and digests read one range after the other.

Cuts and arrangement follow from a hash of the document's id and a seed, so a
task run again gives the same result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tributary.deploy import ship_to_executors
from tributary.llm.words import in_bounded_slices, text_bytes

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = MARKS = (b"<P>", b"<S>", b"<M>")
ANY_MARK = re.compile(b"|".join(MARKS))
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

#: Where each piece of an arrangement lies in (prefix mark, prefix, suffix mark, suffix, middle mark, middle).
ARRANGEMENTS = {"psm": (0, 1, 2, 3, 4, 5), "spm": (2, 3, 0, 1, 4, 5)}


class Piece(NamedTuple):
    """A range of bytes in one of a table's buffers, which are never changed."""

    buffer: memoryview
    start: int
    end: int

    def cut(self, *places: int) -> list[Piece]:
        """The pieces between places in this one's buffer."""
        ends = [self.start, *places, self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(ends, ends[1:])]


_MARKS = [Piece(memoryview(mark), 0, len(mark)) for mark in MARKS]


def arranged(prefix: Piece, middle: Piece, suffix: Piece, form: str) -> list[Piece]:
    """The pieces of the output, marks included."""
    pieces = (_MARKS[0], prefix, _MARKS[1], suffix, _MARKS[2], middle)
    return [pieces[i] for i in ARRANGEMENTS[form]]


def restored(pieces: list[Piece], form: str) -> list[Piece]:
    """The pieces of the text that an output was made from."""
    if form == "plain":
        return pieces
    order = ARRANGEMENTS[form]
    prefix, suffix, middle = (pieces[order.index(i)] for i in (1, 3, 5))
    return [prefix, middle, suffix]


def parsed(output: Piece) -> list[Piece]:
    """Cut an output that is not plain at its marks, of which the text itself has none."""
    marks = ANY_MARK.finditer(output.buffer, output.start, output.end)
    return output.cut(*[place for mark in marks for place in mark.span()])[1:]


def joined(pieces: list[Piece]) -> bytes:
    return b"".join(piece.buffer[piece.start:piece.end] for piece in pieces)


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the pieces one after the other."""
    total = hashlib.sha256()
    for piece in pieces:
        total.update(piece.buffer[piece.start:piece.end])
    return total.hexdigest()


class Transformed(NamedTuple):
    """One document's pieces after the transformation, with how it was made."""

    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    pieces: list[Piece]


def transformed(ids: list, texts: pa.Array, seed: int = 1) -> Iterator[Transformed]:
    """Transform a column of texts, which are cut only between units.

    A unit is a run of ASCII letters or any other single character.
    """
    data, offsets = text_bytes(texts)
    buffer = memoryview(np.ascontiguousarray(data))
    lowered = data | np.uint8(32)
    letters = (lowered >= 97) & (lowered <= 122)
    begins = (data & np.uint8(0xC0)) != 0x80  # the first byte of each character
    characters = begins.copy()
    begins[1:] &= ~(letters[1:] & letters[:-1])
    inner = offsets[:-1][np.diff(offsets) > 0]
    begins[inner] = True
    units = np.flatnonzero(begins)
    firsts = np.searchsorted(units, offsets)
    for row, key in enumerate(ids):
        start, end, first, n = *offsets[row:row + 2].tolist(), int(firsts[row]), int(firsts[row + 1] - firsts[row])
        text = Piece(buffer, start, end)
        drawn = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
        one, two, three, four = (int.from_bytes(drawn[i:i + 4], "big") for i in (0, 4, 8, 12))
        if not n or three % 100 >= 100 - PLAIN_PERCENT or ANY_MARK.search(buffer, start, end):
            yield Transformed(n, "plain", None, None, [text])
            continue
        places = sorted((one % (n + 1), two % (n + 1)))
        left, right = (int(units[first + place]) if place < n else end for place in places)
        form = "spm" if four % 100 < SUFFIX_FIRST_PERCENT else "psm"
        prefix, middle, suffix = text.cut(left, right)
        sizes = (int(np.count_nonzero(characters[part.start:part.end])) for part in (prefix, middle))
        yield Transformed(n, form, *sizes, arranged(prefix, middle, suffix, form))


def _applied(docs: DataFrame, id_column: str, text_column: str, seed: int, fields: str, last) -> DataFrame:
    ship_to_executors(docs.sparkSession)
    rows = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    fields = "n bigint, form string, prefix_chars bigint, middle_chars bigint, " + fields
    schema = pa.schema([(field.split()[0], pa.int64() if "bigint" in field else pa.string()) for field in fields.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_bounded_slices(batch, 1):
                found = [(*row[:4], *last(row)) for row in transformed(part.column(0).to_pylist(), part.column(1), seed)]
                columns = [pa.array(values, field.type) for values, field in zip(zip(*found), schema)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", *schema.names])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {fields}")


def transformed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1) -> DataFrame:
    """``id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text.

    A tenth of the texts, and those that are null, empty or contain a mark, stay
    ``plain``, with null sizes.  Repeated rows are transformed alike, one by one;
    a null id is hashed as an empty one, and an empty table gives no rows.
    """
    return _applied(docs, id_column, text_column, seed, "output string", lambda row: [joined(row.pieces).decode()])


def restored_documents(outputs: DataFrame) -> DataFrame:
    """``id`` and the original ``text`` from ``id``, ``form`` and ``output``; null outputs give empty texts."""
    ship_to_executors(outputs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_bounded_slices(batch, 2):
                texts = []
                for form, output in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    data = memoryview((output or "").encode())
                    whole = Piece(data, 0, len(data))
                    texts.append(joined(restored([whole] if form == "plain" else parsed(whole), form)).decode())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["id", "text"])

    kind = outputs.schema["id"].dataType.simpleString()
    return outputs.select("id", "form", "output").mapInArrow(run, f"id {kind}, text string")


def transformation_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1) -> DataFrame:
    """As ``transformed_documents``, with ``output_sha256`` in place of the output.

    ``restored_sha256`` is the digest of the text that the output and its form give back.
    """
    return _applied(
        docs, id_column, text_column, seed, "output_sha256 string, restored_sha256 string",
        lambda row: (digest(row.pieces), digest(restored(row.pieces, row.form))),
    )
