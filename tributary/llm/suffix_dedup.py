"""Passages that repeat across documents, from a sparse suffix array.

Only suffixes that begin at minimisers are kept: a position whose next words
have the smallest hash in some window of positions.  The choice depends on the
words alone, so every copy of a long passage has suffixes at the same places.
Texts that repeat another one whole are settled before, by their digests.
Where two texts agree in the next words of such a suffix, every span around it
that is as long as the shortest passage is hashed.  These spans are sorted, and
those that equal their neighbour are matches; a shorter agreement with a nearer
text so never hides a whole passage of another.  Matches of the same two texts
at the same distance are one, and are extended word by word to the left and
right on the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.deploy import ship_to_executors
from tributary.llm.presence import may_hold, presence_bits
from tributary.llm.sentence_spans import united
from tributary.llm.words import hashed_words, in_bounded_slices, mixed, rolling_sums, span_hashes, text_bytes
from tributary.workspace import checkpointed, fresh_path

BLOCK = 8
BLOCKS = 3
WINDOW = 16
MIN_WORDS = 40
KEYS = ["block0"]


def minimisers(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions with the smallest hash of their next words in some window of one text."""
    sums = rolling_sums(hashes)
    at = np.arange(max(len(hashes) - BLOCK + 1, 0))
    if len(at) < WINDOW:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(span_hashes(sums, at, at + BLOCK), WINDOW)
    chosen = windows.argmin(axis=1) + np.arange(len(windows))
    whole = rows[: len(windows)] == rows[WINDOW + BLOCK - 2:][: len(windows)]
    return np.unique(chosen[whole])


def _suffixes(texts: pa.Array, filtering=None) -> tuple[np.ndarray, ...]:
    """Row, word position, hash of the next words and text's digest of each kept suffix that the filter lets pass."""
    words = hashed_words(texts)
    at = minimisers(words.hashes, words.rows)
    at = at[at + BLOCK * BLOCKS <= words.bounds[words.rows[at] + 1]]
    hashes = span_hashes(rolling_sums(words.hashes), at, at + BLOCK * BLOCKS)
    if filtering is not None:
        passing = may_hold(filtering.value, hashes)
        at, hashes = at[passing], hashes[passing]
    digests = span_hashes(rolling_sums(words.hashes), words.bounds[:-1], words.bounds[1:])
    rows = words.rows[at]
    return rows, at - words.bounds[rows], hashes.view(np.int64), digests[rows].view(np.int64)


def _outlines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, byte range of all words and two digests of them, for each text that is long enough to hold a passage."""
    words = hashed_words(texts)
    rows = np.flatnonzero(np.diff(words.bounds) >= MIN_WORDS)
    first, end = words.bounds[rows], words.bounds[rows + 1]
    offsets = text_bytes(texts)[1][rows]
    digests = [span_hashes(rolling_sums(hashes), first, end).view(np.int64) for hashes in (words.hashes, mixed(~words.hashes))]
    return rows, words.starts[first] - offsets, words.ends[end - 1] - offsets, *digests


def _by_slice(work, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that lists what ``work`` finds in the columns after the first, with the id of each row found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_bounded_slices(batch, 1):
                rows, *columns = work(*part.columns[1:])
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), *map(pa.array, columns)], ["id", *names])

    return run


def _whole_copies(docs: DataFrame) -> DataFrame:
    """``id``, ``first_id``, ``start``, ``end`` and ``digest`` of texts whose words all equal those of one with a smaller id."""
    names = ["start", "end", "digest", "check"]
    kind = docs.schema["id"].dataType.simpleString()
    outlines = docs.mapInArrow(_by_slice(_outlines, names), f"id {kind}, {', '.join(f'{name} bigint' for name in names)}")
    firsts = outlines.groupBy("digest", "check").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    # Written first, so that the join can split a text that very many documents repeat.
    firsts = checkpointed(firsts.where("first_id < last_id").drop("last_id"))
    return checkpointed(outlines.join(firsts, ["digest", "check"]).where("id != first_id").select("id", "first_id", "start", "end", "digest"))


def _spans_around(texts: pa.Array, places: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Row, word position and hash of each span of ``MIN_WORDS`` words that can hold one of the suffixes."""
    words = hashed_words(texts)
    rows = pc.list_parent_indices(places).to_numpy()
    at = words.bounds[rows] + places.flatten().to_numpy()
    starts = (at[:, None] - np.arange(WINDOW)).ravel()
    rows = np.repeat(rows, WINDOW)
    starts = np.unique(starts[(starts >= words.bounds[rows]) & (starts + MIN_WORDS <= words.bounds[rows + 1])])
    hashes = span_hashes(rolling_sums(words.hashes), starts, starts + MIN_WORDS)
    return words.rows[starts], starts - words.bounds[words.rows[starts]], hashes.view(np.int64)


def _extended(rows: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
    """For each match of a pair its row and the byte range in the later text, extended both ways."""
    mine, theirs = hashed_words(rows["text"]), hashed_words(rows["other_text"])
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(rows["text"]).to_numpy(zero_copy_only=False))])
    matches = rows["matches"]
    places = zip(*(pc.struct_field(matches.flatten(), c).to_pylist() for c in ("first", "last", "shift")))
    for row, (first, last, shift) in zip(pc.list_parent_indices(matches).to_pylist(), places):
        a = mine.hashes[mine.bounds[row]: mine.bounds[row + 1]]
        b = theirs.hashes[theirs.bounds[row]: theirs.bounds[row + 1]]
        low, high = max(0, shift), min(len(a), len(b) + shift)
        unlike = np.flatnonzero(a[low:high] != b[low - shift: high - shift]) + low
        cuts = np.concatenate([[low - 1], unlike, [high]])
        for i in range(np.searchsorted(cuts, first) - 1, np.searchsorted(cuts, last)):
            start, end = cuts[i] + 1, cuts[i + 1]
            if end - start >= MIN_WORDS:
                at = mine.bounds[row]
                yield row, int(mine.starts[at + start] - offsets[row]), int(mine.ends[at + end - 1] - offsets[row])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted suffixes with ``other``, the last one of the text before that has equal blocks.

    Suffixes without one are left out, but for those at the edges of the
    partition, whose neighbours may lie in another: its first text's are
    ``open``, and its last suffix may be what the next partition looks for.
    """
    carried, in_first = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if carried is None else [*carried.to_batches(), batch])
        skip = rows.num_rows - batch.num_rows
        keys, ids, at = np.stack([rows[key].to_numpy() for key in KEYS]), rows["id"].to_numpy(), np.arange(rows.num_rows)
        new_key = np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        new_text = new_key | np.concatenate([[True], ids[1:] != ids[:-1]])
        begins = np.maximum.accumulate(np.where(new_text, at, 0))
        other = np.where(new_key[begins], -1, begins - 1)
        is_open = (begins == 0) & in_first
        chosen = np.flatnonzero(((other >= 0) | is_open) & (at >= skip))
        yield _with_other(rows, chosen, other[chosen], is_open[chosen])
        in_first = bool(is_open[-1])
        carried = rows.take(pa.array([i for i in (other[-1], at[-1]) if i >= 0])).combine_chunks()
    if carried is not None and not in_first:
        yield _with_other(carried, np.array([carried.num_rows - 1]), np.array([-1]), np.array([False]))


def _with_other(rows: pa.Table, chosen: np.ndarray, other: np.ndarray, is_open: np.ndarray) -> pa.RecordBatch:
    others = pa.array(other, mask=other < 0)
    columns = [*rows.take(pa.array(chosen)).columns, rows["id"].take(others), rows["at"].take(others)]
    flat = [column.combine_chunks() for column in columns]
    flat = [column.chunk(0) if isinstance(column, pa.ChunkedArray) else column for column in flat]
    return pa.RecordBatch.from_arrays([*flat, pa.array(is_open)], [*rows.column_names, "other_id", "other_at", "open"])


def _neighbours(suffixes: DataFrame) -> DataFrame:
    """``id``, ``at``, ``other_id`` and ``other_at``: suffixes and an equal one of an earlier text.

    All suffixes are sorted over the cluster, so one passage that very many
    texts hold spreads over as many partitions as it fills.
    """
    kind = suffixes.schema["id"].dataType.simpleString()
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in suffixes.schema)
    ordered = suffixes.repartitionByRange(*KEYS, "id").sortWithinPartitions(*KEYS, "id", "at")
    path = fresh_path(suffixes.sparkSession, "suffixes")
    compared = ordered.mapInArrow(_compared, f"{schema}, other_id {kind}, other_at bigint, open boolean")
    compared.write.parquet(path)
    compared = suffixes.sparkSession.read.parquet(path)
    order = Window.partitionBy(*KEYS).orderBy("id", "at")
    edges = compared.where("open OR other_id IS NULL").select("id", "at", *KEYS, "open")
    edges = edges.withColumn("before", F.lag(F.struct("id", "at")).over(order))
    other = F.last(F.when(F.col("before.id") != F.col("id"), F.col("before")), ignorenulls=True).over(order)
    edges = edges.withColumn("other", other).where("open").select("id", "at", "other.id", "other.at")
    found = compared.select("id", "at", "other_id", "other_at").unionAll(edges)
    return found.where("other_id IS NOT NULL")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``first_id``, ``start``, ``end``: byte ranges that repeat another text's passage.

    Finds every passage of at least ``MIN_WORDS`` words that a text shares
    with one of smaller id.  Ranges of one text do not overlap.  A null text
    has no words; rows with a null id are left out, and rows that share an id
    are taken as one text.
    """
    ship_to_executors(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).where("id IS NOT NULL")
    kind = docs.schema["id"].dataType.simpleString()
    copies = _whole_copies(docs)

    def suffixes(filtering=None) -> DataFrame:
        work = _by_slice(lambda texts: _suffixes(texts, filtering), ["at", *KEYS, "digest"])
        return docs.mapInArrow(work, f"id {kind}, at bigint, block0 bigint, digest bigint")

    shared = suffixes().groupBy(*KEYS).agg(F.min("digest").alias("least"), F.max("digest").alias("most"))
    # Written first, so that the join can split a passage that very many texts hold.
    shared = checkpointed(shared.where("least < most").select(*KEYS))
    filtering = docs.sparkSession.sparkContext.broadcast(presence_bits(shared, *KEYS))

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_bounded_slices(batch, 1):
                yield part.take(pa.array(np.unique(_suffixes(part.column(1), filtering)[0])))

    places = suffixes(filtering).join(shared, KEYS).join(copies, ["id", "digest"], "left_anti")
    places = places.groupBy("id").agg(F.collect_list("at").alias("places"))
    texts = docs.mapInArrow(holders, docs.schema)
    spans = _by_slice(_spans_around, ["at", *KEYS])
    whole = texts.join(places, "id").select("id", "text", "places").mapInArrow(spans, f"id {kind}, at bigint, block0 bigint")
    matches = _neighbours(whole).groupBy("id", "other_id", (F.col("at") - F.col("other_at")).alias("shift"))
    matches = matches.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    pairs = checkpointed(matches.groupBy("id", "other_id").agg(F.collect_list(F.struct("first", "last", "shift")).alias("matches")))

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine, theirs = map(batch.schema.get_field_index, ("text", "other_text"))
            for part in (part for half in in_bounded_slices(batch, mine) for part in in_bounded_slices(half, theirs)):
                found = list(_extended(part))
                rows, starts, ends = (pa.array([x[i] for x in found], pa.int64()) for i in range(3))
                columns = [part["id"].take(rows), part["other_id"].take(rows), starts, ends]
                yield pa.RecordBatch.from_arrays(columns, ["id", "first_id", "start", "end"])

    both = pairs.join(texts.dropDuplicates(["id"]), "id").join(
        texts.dropDuplicates(["id"]).toDF("other_id", "other_text"), "other_id"
    ).select("id", "other_id", "matches", "text", "other_text")
    found = both.mapInArrow(extended, f"id {kind}, first_id {kind}, start bigint, end bigint")
    return united(found.unionByName(copies.drop("digest")))
