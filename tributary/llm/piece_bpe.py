"""BPE piece models: texts to token ids and back.

An agenda holds the pairs of neighbouring symbols that form a piece, the best
score first and the leftmost among equals.  The first pair is merged, its new
neighbours join the agenda, and pairs whose symbols have changed meanwhile are
skipped.  A long stretch without a space so costs little more per character
than a short word.  Short words have short agendas, so many of them are worked
off together, one per row of a matrix.

No piece goes on after a letter into the next space, so a text is encoded in
units: spaces with what follows up to the next space.  A unit is merged when
first met, and all new units of an Arrow batch are compared with the
sentencepiece library's own result.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from bisect import bisect_right
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tributary.deploy import ship_to_executors
from tributary.llm.words import in_bounded_slices

SPACE = "▁"
BATCH_BYTES = 1_000_000
#: Characters of the units that a worker remembers, several times as many bytes.
KEPT_CHARS = 4_000_000
#: Units of up to so many characters are merged together.
TOGETHER = (8, 12, 24)
NO_PIECE = 1 << 40


class UnsupportedModel(ValueError):
    """The model does more than merge pieces of unchanged text."""


class PieceBpe:
    """Encoder and decoder for one model."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        known = self.library
        special = lambda i: known.IsControl(i) or known.IsUnknown(i) or known.IsByte(i)
        # Within this class a space stands for the model's mark of one.
        self.ids = {known.IdToPiece(i).replace(SPACE, " "): i for i in range(known.GetPieceSize()) if not special(i)}
        scores = sorted({known.GetScore(i) for i in self.ids.values()}, reverse=True)
        places = {score: place for place, score in enumerate(scores)}
        #: Each longer piece's place in the order of scores.
        self.places = {piece: places[known.GetScore(i)] for piece, i in self.ids.items() if len(piece) > 1}
        self.bytes = [known.PieceToId(f"<0x{i:02X}>") for i in range(256)]
        self.end = str(known.eos_id())
        self.names = list(map(str, range(known.GetPieceSize())))
        if any(" " in piece.lstrip(" ") for piece in self.ids):
            raise UnsupportedModel("a piece spans the start of a word")
        self._prepare_rows()
        self._forget()

    def _prepare_rows(self) -> None:
        """The ids of single characters, and of all pairs of ids that form a piece, as arrays."""
        self.wall = len(self.names)  # joins with nothing
        self.characters = np.full(sys.maxunicode + 1, -1)
        self.characters[:128] = self.bytes[:128]
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        joined = sorted(
            (left * (self.wall + 1) + right, place, self.ids[piece])
            for piece, place in self.places.items()
            for at in range(1, len(piece))
            if (left := self.ids.get(piece[:at])) is not None and (right := self.ids.get(piece[at:])) is not None
        )
        self.pairs, self.pair_places, self.pair_ids = np.array([*joined, (1 << 62, NO_PIECE, -1)]).T.copy()

    def _forget(self) -> None:
        self._written: dict[str, str] = {}
        self._changed: dict[str, str] = {}
        self._kept = 0

    def merged(self, unit: str) -> list[str]:
        """The unit's symbols after all merges."""
        symbols, n, place = list(unit), len(unit), self.places.get
        agenda = [(found, i, 2) for i in range(n - 1) if (found := place(unit[i:i + 2])) is not None]
        heapify(agenda)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        while agenda:
            _, i, size = heappop(agenda)
            j, left = after[i], symbols[i]
            if not left or j == n or len(left) + len(symbols[j]) != size:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = whole, _ = left + symbols[j], ""
            after[i] = k = after[j]
            before[k] = i
            if k < n and (found := place(whole + symbols[k])) is not None:
                heappush(agenda, (found, i, size + len(symbols[k])))
            h = before[i]
            if h >= 0 and (found := place(symbols[h] + whole)) is not None:
                heappush(agenda, (found, h, size + len(symbols[h])))
        return list(filter(None, symbols))

    def encoded_unit(self, unit: str) -> list[int]:
        ids = []
        for symbol in self.merged(unit):
            found = self.ids.get(symbol)
            ids += [self.bytes[i] for i in symbol.replace(" ", SPACE).encode()] if found is None else [found]
        return ids

    def _looked_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the order of scores, and id, of the pieces that ids form."""
        pairs = left * (self.wall + 1) + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_places[at], NO_PIECE), self.pair_ids[at]

    def encoded_together(self, units: list[str]) -> list[list[int]]:
        """``encoded_unit`` of many short units: each row is a unit, and each step merges its best pair."""
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        ids = np.full((len(units), int(sizes.max(initial=0)) + 3), self.wall)
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)
        columns = np.arange(ids.shape[1])
        ids[(columns > 0) & (columns <= sizes[:, None])] = self.characters[codes]
        results: list[list[int]] = [[]] * len(units)
        unknown = (ids < 0).any(1)
        for i in np.flatnonzero(unknown):
            results[i] = self.encoded_unit(units[i])
        rows = np.flatnonzero(~unknown)
        ids, sizes = ids[rows], sizes[rows]
        places, _ = self._looked_up(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at, each = places.argmin(1), np.arange(len(rows))
            going = places[each, at] < NO_PIECE
            for i, own, size in zip(rows[~going].tolist(), ids[~going].tolist(), sizes[~going].tolist()):
                results[i] = own[1:size + 1]
            rows, ids, places, at, sizes = rows[going], ids[going], places[going], at[going], sizes[going] - 1
            each, columns = each[: len(rows)], np.arange(ids.shape[1] - 1)
            _, whole = self._looked_up(ids[each, at], ids[each, at + 1])
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
            ids[each, at] = whole
            places = np.take_along_axis(places, columns[:-1] + (columns[:-1] >= at[:, None]), 1)
            for i in (at - 1, at):
                places[each, i], _ = self._looked_up(ids[each, i], ids[each, i + 1])
        return results

    units = staticmethod(re.compile(" +[^ ]*").findall)

    def _learned(self, texts: list[str]) -> list[list[str]]:
        """The units of each text, with all that are new merged and checked."""
        split = [self.units(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        if self._kept > KEPT_CHARS:
            self._forget()
        new: set[str] = set()
        for units in split:
            new.update(filterfalse(self._written.__contains__, units))
        units = sorted(new, key=len)
        bounds = [0, *(bisect_right(units, size, key=len) for size in TOGETHER), len(units)]
        groups = [units[a:b] for a, b in zip(bounds, bounds[1:])]
        found = chain(*map(self.encoded_together, groups[:-1]), map(self.encoded_unit, groups[-1]))
        # The library puts a space before each text by itself.
        plain = [unit[1:] for unit in units]
        theirs = self.library.encode(plain, num_threads=1)
        back = self.library.decode(theirs, num_threads=1) if theirs else []
        for unit, ids, text, expected, decoded in zip(units, found, plain, theirs, back):
            if ids != expected and text:  # a space alone is an empty text to the library
                raise UnsupportedModel(f"the model encodes {text[:50]!r} in another way")
            self._written[unit] = " ".join(map(self.names.__getitem__, ids))
            if decoded != text:
                self._changed[unit] = " " + decoded
            self._kept += len(unit)
        return split

    def written(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its ids, with the end id, joined by spaces, and what they decode to."""
        for units in self._learned(texts):
            ids = " ".join([*map(self._written.__getitem__, units), self.end])
            if self._changed:
                units = [self._changed.get(unit, unit) for unit in units]
            yield ids, "".join(units)[1:]


_CODECS: dict[str, PieceBpe] = {}


def _applied(rows: DataFrame, model_file: str, fields: str, work) -> DataFrame:
    """Apply ``work`` to the model's codec and lists of the second column's values."""
    spark = rows.sparkSession
    ship_to_executors(spark)
    with open(os.fspath(model_file), "rb") as file:
        model = file.read()
    key, shared = hashlib.sha256(model).hexdigest(), spark.sparkContext.broadcast(model)
    kinds = {"array<int>": pa.list_(pa.int32()), "bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, fields.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _CODECS:
            _CODECS[key] = PieceBpe(shared.value)
        for batch in batches:
            texts = pa.types.is_string(batch.schema.field(1).type)
            for part in in_bounded_slices(batch, 1, BATCH_BYTES) if texts else [batch]:
                columns = list(zip(*work(_CODECS[key], part.column(1).to_pylist())))
                if columns:
                    columns = [pa.array(values, kind) for values, kind in zip(columns, schema.types)]
                    yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", *schema.names])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {fields}")


def encoded_documents(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``ids``, the token ids of every whole text with an end id.

    For BPE models that leave texts unnormalised, mark word starts and fall
    back to bytes; others raise ``UnsupportedModel``.  A null or empty text has
    the end id alone; repeated rows are encoded one by one and an empty table
    gives no rows.
    """
    rows = docs.selectExpr(f"`{id_column}` AS id", f"coalesce(`{text_column}`, '') AS text")
    work = lambda codec, texts: ([list(map(int, ids.split(" ")))] for ids, _ in codec.written(texts))
    return _applied(rows, model_file, "ids array<int>", work)


def decoded_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``id`` and ``text`` from ``id`` and ``ids``, as the library decodes them; null ids give an empty text."""
    rows = encoded.selectExpr("id", "coalesce(ids, array()) AS ids")
    return _applied(rows, model_file, "text string", lambda codec, ids: zip(codec.library.decode(ids, num_threads=1)))


def round_trip_digests(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every whole text.

    Encodes as ``encoded_documents`` does and decodes again, but keeps only
    digests: of the decimal ids joined by spaces, and of the decoded text.
    """
    rows = docs.selectExpr(f"`{id_column}` AS id", f"coalesce(`{text_column}`, '') AS text")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    work = lambda codec, texts: ((ids.count(" ") + 1, digest(ids), digest(text)) for ids, text in codec.written(texts))
    return _applied(rows, model_file, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", work)
