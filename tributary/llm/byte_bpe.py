"""Byte-level BPE: texts to token ids and back.

All pieces to be encoded lie in one linked list of tokens.  Pairs of
neighbours wait in buckets by merge rank, and a bitmap in three levels marks
the buckets in use, so the next rank is found by three find-first-set steps
however many pairs wait.  A bucket holds places in the list; places whose
tokens have changed meanwhile are skipped.  A very long piece without a break
therefore costs little more per byte than a short word.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tributary.deploy import ship_to_executors
from tributary.llm.words import in_bounded_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 400_000
#: Characters of the pieces whose ids a task keeps while it encodes.
REMEMBERED_CHARS = 2_000_000
BATCH_CHARS = 4_000_000


@cache
def _ranges(category: str) -> str:
    """A Unicode category in the basic plane as plain character ranges."""
    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x10000))))
    runs = regex.findall(f"{category}+", everything)
    return "".join(f"\\U{ord(run[0]):08x}-\\U{ord(run[-1]):08x}" for run in runs)


def splitter(pattern: str):
    """``findall`` of a split pattern.

    The standard library's engine runs these patterns several times faster on
    texts of the basic plane but has no Unicode categories, so they are
    written out for it.
    """
    whole = regex.compile(pattern).findall
    plain = pattern.replace(r"\S", f"[^{_ranges(chr(92) + 's')}]")
    for category in (r"\p{L}", r"\p{N}", r"\s"):
        parts = re.split(r"(\[[^\]]*\])", plain)
        plain = "".join(
            part.replace(category, _ranges(category) if part.startswith("[") else f"[{_ranges(category)}]")
            for part in parts
        )
    fast = re.compile(plain).findall
    return lambda text: (fast if len(text.encode("utf-16-le")) == 2 * len(text) else whole)(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with a base64 token and a rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Places by rank; ``lowest`` is the first rank in use."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.top = 0
        self.middle: dict[int, int] = {}
        self.bottom: dict[int, int] = {}

    def open(self, rank: int, place: int) -> None:
        """Start a bucket with its first place."""
        self.buckets[rank] = [place]
        low, high = rank >> 6, rank >> 12
        self.bottom[low] = self.bottom.get(low, 0) | 1 << (rank & 63)
        self.middle[high] = self.middle.get(high, 0) | 1 << (low & 63)
        self.top |= 1 << high

    def lowest(self) -> int:
        high = (self.top & -self.top).bit_length() - 1
        bits = self.middle[high]
        low = high << 6 | (bits & -bits).bit_length() - 1
        bits = self.bottom[low]
        return low << 6 | (bits & -bits).bit_length() - 1

    def take(self, rank: int) -> list[int]:
        """Remove a bucket; its places from left to right."""
        low, high = rank >> 6, rank >> 12
        self.bottom[low] ^= 1 << (rank & 63)
        if not self.bottom[low]:
            self.middle[high] ^= 1 << (low & 63)
            if not self.middle[high]:
                self.top ^= 1 << high
        return sorted(self.buckets.pop(rank))


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = splitter(pattern)
        self.wall = max(self.tokens, default=0) + 1  # stands between pieces and joins with nothing
        self.bytes = [ranks.get(bytes([i]), self.wall) for i in range(256)]
        self.step = self.wall + 1
        self.joined = {
            left * self.step + right: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None
        }
        self._ids: dict[str, str] = {}
        self._decoded: dict[str, bytes] = {}
        self._packed: dict[str, bytes] = {}
        self._packed_chars = 0

    def merged(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece: merge the lowest rank first, leftmost among equals."""
        wall, step, rank_of, queue = self.wall, self.step, self.joined.get, RankQueue()
        buckets, start_bucket = queue.buckets, queue.open
        tokens, starts = [wall], []
        for piece in pieces:
            starts.append(len(tokens))
            whole = self.ranks.get(piece)
            tokens.extend([self.bytes[i] for i in piece] if whole is None else [whole])
            tokens.append(wall)
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens)))
        ranks = map(rank_of, [left * step + right for left, right in zip(tokens, tokens[1:])])
        for i, rank in enumerate(ranks):
            if rank is not None:
                if rank in buckets:
                    buckets[rank].append(i)
                else:
                    start_bucket(rank, i)
        while queue.top:
            rank = queue.lowest()
            places = queue.take(rank)
            for n, i in enumerate(places, 1):
                j = after[i]
                if rank_of(tokens[i] * step + tokens[j]) != rank:
                    continue  # stale: merged since it was filed
                k, h = after[j], before[i]
                tokens[i], tokens[j] = rank, wall
                after[i], before[k] = k, i
                lower = False
                for place, pair in ((i, rank * step + tokens[k]), (h, tokens[h] * step + rank)):
                    found = rank_of(pair)
                    if found is not None:
                        if found in buckets:
                            buckets[found].append(place)
                        else:
                            start_bucket(found, place)
                        lower = lower or found < rank
                if lower and n < len(places):  # the new pair comes before the rest of this bucket
                    start_bucket(rank, places[n])
                    buckets[rank].extend(places[n + 1:])
                    break
        results = []
        for i in starts:
            ids = []
            while tokens[i] != wall:
                ids.append(tokens[i])
                i = after[i]
            results.append(ids)
        return results

    def encode(self, text: str) -> list[int]:
        return [i for ids in self.merged([piece.encode() for piece in self.split(text)]) for i in ids]

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text; frequent pieces are merged once."""
        split = [self.split(text) for text in texts]
        if self._packed_chars > REMEMBERED_CHARS:
            self.forget()
        unknown: set[str] = set()
        for pieces in split:
            unknown.update(filterfalse(self._packed.__contains__, pieces))
        new = list(unknown)
        for piece, ids in zip(new, self.merged([piece.encode() for piece in new])):
            self._packed[piece] = array("i", ids).tobytes()
            self._packed_chars += len(piece)
        for pieces in split:
            yield np.frombuffer(b"".join(map(self._packed.__getitem__, pieces)), np.int32)

    def forget(self) -> None:
        """Free what ``encode_all`` remembers."""
        self._packed, self._packed_chars = {}, 0

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def _remember(self, split: list[list[str]]) -> tuple[dict[str, str], dict[str, bytes]]:
        """Ids of pieces as text, and the bytes such ids decode to, for one batch."""
        unknown: set[str] = set()
        for pieces in split:
            unknown.update(filterfalse(self._ids.__contains__, pieces))
        new = list(unknown)
        found = self.merged([piece.encode() for piece in new])
        written = [",".join(map(str, ids)) for ids in found]
        if len(self._ids) + len(new) > REMEMBERED_PIECES:
            ids, decoded = self._ids.copy(), self._decoded.copy()
        else:
            ids, decoded = self._ids, self._decoded
        ids.update(zip(new, written))
        decoded.update(zip(written, map(self.decode, found)))
        return ids, decoded

    def digests(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """For each text the number of ids and the SHA-256 of the ids and of what they decode to."""
        split = [self.split(text) for text in texts]
        ids, decoded = self._remember(split)
        for pieces in split:
            written = list(map(ids.__getitem__, pieces))
            listed = ",".join(written)
            back = b"".join(map(decoded.__getitem__, written))
            yield (
                listed.count(",") + bool(listed),
                hashlib.sha256(listed.encode()).hexdigest(),
                hashlib.sha256(back).hexdigest(),
            )


_CODECS: dict[int, ByteBpe] = {}


def _codec(shared) -> ByteBpe:
    """The codec of a broadcast table, built once per worker process."""
    if shared.value["key"] not in _CODECS:
        _CODECS[shared.value["key"]] = ByteBpe(shared.value["ranks"], shared.value["pattern"])
    return _CODECS[shared.value["key"]]


def _share(docs: DataFrame, ranks_file: str, pattern: str):
    ship_to_executors(docs.sparkSession)
    ranks = read_ranks(ranks_file)
    table = {"key": hash((ranks_file, pattern, len(ranks))), "ranks": ranks, "pattern": pattern}
    return docs.sparkSession.sparkContext.broadcast(table)


def _per_text(docs: DataFrame, id_column: str, text_column: str, fields: str, work, done=lambda: None) -> DataFrame:
    """Apply ``work`` to lists of texts; it returns a tuple of values for each.  ``done`` ends a task."""
    rows = docs.selectExpr(f"`{id_column}` AS id", f"coalesce(`{text_column}`, '') AS text")
    names = ["id", *(field.split()[0] for field in fields.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_bounded_slices(batch, 1, BATCH_CHARS):
                columns = zip(*work(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], names)
        done()

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {fields}")


def encoded_documents(
    docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``id`` and ``ids``, the token ids of every whole text, without special tokens.

    ``decoded_sha256`` is the digest of the bytes that these ids decode to.  A
    null or empty text has no ids; repeated rows are encoded one by one and an
    empty table gives no rows.
    """
    shared = _share(docs, ranks_file, pattern)

    def work(texts: list[str]) -> Iterator[tuple[np.ndarray, str]]:
        codec = _codec(shared)
        for ids in codec.encode_all(texts):
            yield ids, hashlib.sha256(codec.decode(ids.tolist())).hexdigest()

    return _per_text(docs, id_column, text_column, "ids array<int>, decoded_sha256 string", work, lambda: _codec(shared).forget())


def decoded_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``id`` and ``text`` from ``id`` and ``ids``; null ids give an empty text, and broken characters become U+FFFD."""
    shared = _share(encoded, ranks_file, SPLIT_PATTERN)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_codec(shared).decode(ids or []).decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return encoded.select("id", "ids").mapInArrow(run, f"id {encoded.schema['id'].dataType.simpleString()}, text string")


def round_trip_digests(
    docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every whole text.

    Encodes and decodes as ``encoded_documents`` does, but keeps only digests:
    of the decimal ids joined by commas, and of the decoded bytes.
    """
    shared = _share(docs, ranks_file, pattern)
    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _per_text(docs, id_column, text_column, fields, lambda texts: _codec(shared).digests(texts))
