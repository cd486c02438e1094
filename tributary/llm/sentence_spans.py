"""Passages that repeat across documents, found by runs of sentences.

Every run of consecutive sentences is hashed, from each sentence on, and equal
runs meet in one grouping of the whole corpus.  Long sentences are also cut into
parts at words that their neighbours alone decide on, so that every repeated
passage of 50 words holds a run, however long its sentences are.  The first
occurrence stays; sentences and parts that any other occurrence covers are to be
removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.deploy import ship_to_executors
from tributary.llm.presence import may_hold, presence_bits
from tributary.llm.words import Words, hashed_words, in_bounded_slices, rolling_sums, span_hashes, text_bytes
from tributary.workspace import checkpointed

MIN_SENTENCES = 2
MIN_WORDS = 20
#: Every so many words hold an end of a sentence or part.  Three times this and
#: ``MIN_WORDS`` stay within 50 words, so that copies have an equal run there.
PART_WORDS = 10


def _part_ends(hashes: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """``closes``, and the word with the smallest hash in each window that has no end."""
    closes = closes.copy()
    if len(hashes) >= PART_WORDS:
        windows = np.lib.stride_tricks.sliding_window_view(hashes, PART_WORDS)
        sums = np.concatenate([[0], np.cumsum(closes)])
        without = np.flatnonzero(sums[PART_WORDS:] == sums[:-PART_WORDS])
        closes[without + windows[without].argmin(axis=1)] = True
    return closes


def _whole_runs(words: Words, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the shortest run from each sentence on that lies in one text."""
    ends = np.flatnonzero(closes) + 1
    starts = np.concatenate([[0], ends[:-1]])
    last = np.arange(len(starts)) + MIN_SENTENCES - 1
    last = np.maximum(last, np.searchsorted(ends, starts + MIN_WORDS))
    inside = last < len(ends)
    starts, stops = starts[inside], ends[last[inside]]
    inside = words.rows[starts] == words.rows[stops - 1]
    return starts[inside], stops[inside]


def _runs(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, first byte, end byte, word count and hash of the run from each sentence on.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, with a line
    or with the text.  A run is the shortest with enough sentences and words;
    there are runs of whole sentences, and runs of sentences and their parts.
    """
    words = hashed_words(texts)
    data, offsets = text_bytes(texts)
    n = len(words.hashes)
    if not n:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    closes = np.isin(data[words.ends - 1], np.frombuffer(b".!?", np.uint8))
    closes[:-1] |= breaks[words.starts[1:]] > breaks[words.ends[:-1]]
    closes[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = True
    found = [_whole_runs(words, closed) for closed in (closes, _part_ends(words.hashes, closes))]
    starts, stops = np.unique(np.concatenate(found, axis=1), axis=1)
    rows = words.rows[starts]
    hashes = span_hashes(rolling_sums(words.hashes), starts, stops)
    return rows, words.starts[starts] - offsets[rows], words.ends[stops - 1] - offsets[rows], stops - starts, hashes.view(np.int64)


def _listed_runs(filtering) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that lists the runs of all texts, or those that a broadcast filter lets pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_bounded_slices(batch, 1):
                rows, start, end, _, hashes = _runs(part.column(1))
                if filtering is not None:
                    passing = may_hold(filtering.value, hashes)
                    rows, start, end, hashes = (values[passing] for values in (rows, start, end, hashes))
                ids = part.column(0).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (start, end, hashes))], ["id", "start", "end", "span"])

    return run


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``first_id``, ``start``, ``end``: byte ranges that repeat an earlier passage.

    Ranges of one text do not overlap or touch.  ``first_id`` is the smallest
    id that holds a passage of the range.  A null text has no sentences and
    rows with a null id are left out.  Of rows that share an id, the ranges
    are those of any of them.
    """
    ship_to_executors(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")

    schema = f"id {docs.schema['id'].dataType.simpleString()}, start bigint, end bigint, span bigint"
    everything = docs.mapInArrow(_listed_runs(None), schema)
    repeated = everything.groupBy("span").agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    # Written first, so that the join can split a passage that very many texts hold.
    repeated = checkpointed(repeated.where("n > 1").drop("n"))
    # Runs are worked out again rather than stored: most occur once and never leave their task.
    filtering = docs.sparkSession.sparkContext.broadcast(presence_bits(repeated, "span"))
    later = docs.mapInArrow(_listed_runs(filtering), schema).join(repeated, "span").where("struct(id, start) != first")
    return united(later.select("id", F.col("first.id").alias("first_id"), "start", "end"))


def united(spans: DataFrame) -> DataFrame:
    """Join overlapping and touching ranges of each text; the smallest ``first_id`` stays."""
    text = Window.partitionBy("id").orderBy("start", "end")
    reach = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn("opens", F.when(F.col("start") <= reach + 1, 0).otherwise(1))
    return (
        marked.withColumn("part", F.sum("opens").over(text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "part")
        .agg(F.min("first_id").alias("first_id"), F.min("start").alias("start"), F.max("end").alias("end")).drop("part")
    )


def without_spans(docs: DataFrame, spans: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with the byte ranges of ``spans`` cut out of their texts."""
    cuts = spans.groupBy(F.col("id").alias("cut_id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    data = F.encode(F.col(text_column), "UTF-8")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("text"))
    piece = lambda at, end: F.substring(data, (at + 1).cast("int"), (end - at).cast("int"))
    left = F.aggregate("cuts", start, lambda kept, cut: F.struct(
        cut["end"].alias("at"), F.concat(kept["text"], piece(kept["at"], cut["start"])).alias("text")
    ), lambda kept: F.concat(kept["text"], piece(kept["at"], F.octet_length(data).cast("long"))))
    text = F.when(F.col("cuts").isNull(), F.col(text_column)).otherwise(F.decode(left, "UTF-8"))
    joined = docs.join(cuts, docs[id_column] == cuts["cut_id"], "left")
    return joined.select(*[text.alias(c) if c == text_column else docs[c] for c in docs.columns])
