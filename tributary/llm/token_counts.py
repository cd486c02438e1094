"""Token counts of a BPE piece model, from a transducer instead of merging.

The last token of a prefix settles how it may go on, so counting needs only
a finite state: which pieces the last characters may still begin, each with
the token before it and the tokens counted since.  Reading a character moves
to the next state, and the transition carries the number of tokens it adds or,
where a longer piece takes over, takes back.  States and transitions are
compiled when first met and kept, up to a bound.

No piece spans the start of a new word.  A stretch of text therefore adds a
fixed count whatever state it is entered in, but for its first and last unit.
Long texts are cut into chunks, each is mapped to these three parts, and
neighbouring maps are composed pairwise in a scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tributary.deploy import ship_to_executors
from tributary.llm.words import in_bounded_slices

SPACE = "▁"
CHUNK_CHARS = 1 << 16
BATCH_CHARS = 4_000_000
KEPT_STATES = 300_000
KEPT_UNITS = 400_000


class ChunkMap(NamedTuple):
    """What a chunk adds: its first unit, the tokens between, its last unit."""

    head: str
    inner: int
    tail: str | None  # None when the whole chunk may be part of one unit


class TokenCounter:
    """Compiled counts for the scored pieces of one model."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.prefixes = {piece[:i] for piece in scores for i in range(1, len(piece))}
        joining = {c for piece in scores if len(piece) > 1 for c in piece} - {SPACE}
        letters = "".join(map(re.escape, sorted(joining)))
        # Characters that no longer piece holds stand alone.
        self.units = re.compile(f"{SPACE}*[{letters}]+|{SPACE}+|[^{letters}{SPACE}]" if letters else "(?s:.)").findall
        self._fits: dict[tuple[str, str], bool] = {}
        self._known: dict[str, int] = {}
        self._restart()

    def _restart(self) -> None:
        self._states: dict[tuple, dict] = {}
        self._start = self._state((("", "", 0),))

    def _state(self, key: tuple) -> dict:
        state = self._states.get(key)
        if state is None:
            state = self._states[key] = {"": key}
        return state

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best pair first, leftmost among equals."""
        pieces = list(text)
        while len(pieces) > 1:
            best = max(self.scores.get(a + b, float("-inf")) for a, b in zip(pieces, pieces[1:]))
            if best == float("-inf"):
                break
            i = next(i for i in range(len(pieces)) if self.scores.get(pieces[i] + pieces[i + 1]) == best)
            pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]
        return pieces

    def _follows(self, before: str, piece: str) -> bool:
        """Whether merging keeps these two neighbours apart and whole."""
        pair = (before, piece)
        if pair not in self._fits:
            self._fits[pair] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return self._fits[pair]

    def _compiled(self, state: dict, char: str) -> tuple[dict, int]:
        """The transition of a state on a character: next state and tokens added."""
        begun = [(text + char, before, count) for text, before, count in state[""]]
        last, added = char, 1 if char in self.scores else len(char.encode())
        for text, before, count in begun:
            if len(text) > 1 and text in self.scores and self._follows(before, text):
                last, added = text, count + 1
                break
        going_on = [(text, before, count - added) for text, before, count in begun if text in self.prefixes]
        found = self._state((*going_on, ("", last, 0))), added
        state[char] = found
        return found

    def unit_count(self, unit: str) -> int:
        if len(self._states) > KEPT_STATES:
            self._restart()
        state, total = self._start, 0
        for char in unit:
            state, added = state.get(char) or self._compiled(state, char)
            total += added
        if len(self._known) < KEPT_UNITS and len(unit) < 40:
            self._known[unit] = total
        return total

    def _sum(self, units: list[str]) -> int:
        known, count = self._known.get, self.unit_count
        return sum([known(unit) or count(unit) for unit in units])

    def chunk_map(self, chunk: str) -> ChunkMap:
        units = self.units(chunk)
        if len(units) < 2:
            return ChunkMap(chunk, 0, None)
        return ChunkMap(units[0], self._sum(units[1:-1]), units[-1])

    def composed(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; associative."""
        if left.tail is None:
            return ChunkMap(left.head + right.head, right.inner, right.tail)
        if right.tail is None:
            return ChunkMap(left.head, left.inner, left.tail + right.head)
        return ChunkMap(left.head, left.inner + self._sum(self.units(left.tail + right.head)) + right.inner, right.tail)

    def count(self, text: str) -> int:
        """Tokens of a whole text, with the space that the model puts before it."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if len(text) <= CHUNK_CHARS:
            return self._sum(self.units(text))
        maps = [self.chunk_map(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            pairs = [self.composed(*maps[i:i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[2 * len(pairs):]
        whole = maps[0]
        return self._sum(self.units(whole.head)) + whole.inner + self._sum(self.units(whole.tail or ""))


def read_scores(model_file: str) -> dict[str, float]:
    """Scores of the ordinary pieces of a sentencepiece BPE model."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.IsControl(i) or model.IsUnknown(i) or model.IsByte(i)
    return {model.IdToPiece(i): model.GetScore(i) for i in range(model.GetPieceSize()) if not special(i)}


_COUNTERS: dict[int, TokenCounter] = {}


def token_counts(
    docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 4096
) -> DataFrame:
    """``id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every whole text.

    For BPE models that leave texts unnormalised, mark word starts and fall
    back to bytes.  A null or empty text has no tokens; repeated rows are
    counted one by one and an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_to_executors(spark)
    scores = read_scores(model_file)
    key, shared = hash((model_file, len(scores))), spark.sparkContext.broadcast(scores)
    rows = docs.selectExpr(
        f"`{id_column}` AS id", f"coalesce(`{text_column}`, '') AS text",
        f"cast(octet_length(coalesce(`{text_column}`, '')) AS bigint) AS n_bytes",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _COUNTERS.get(key) or _COUNTERS.setdefault(key, TokenCounter(shared.value))
        for batch in batches:
            for part in in_bounded_slices(batch, 1, BATCH_CHARS):
                counts = pa.array(map(counter.count, part.column(1).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), counts], ["id", "n_bytes", "n_tokens"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    return rows.mapInArrow(run, schema).selectExpr("*", f"n_tokens > {limit} AS over_limit")
