"""Language-model scores of documents from a Bloom filter of n-gram counts.

Words and pairs of words are counted over all training documents.  Counts are
rounded down to powers of two, and an n-gram whose count has level q is put
into a Bloom filter together with each of 1 to q.  The filter is broadcast; a
worker finds a count again by asking for level after level until one is
missing.  The filter has a largest size and holds the frequent n-grams; the
counts of all others, pairs seen once included, are joined.  That join runs in
slices of the pairs, one after another, so its files take little room at a time.
Exact word counts, which a plain unigram score needs, are broadcast for the
frequent words and joined for all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.deploy import ship_to_executors
from tributary.llm.words import hashed_words, in_bounded_slices, mixed
from tributary.workspace import checkpointed, stored

END = np.uint64(0x5BD1E9955BD1E995)
SEGMENTS = 1024
MAX_FILTER_BITS = 1 << 28
BITS_PER_ENTRY = 8
PROBES = 2
FREQUENT_WORDS = 400_000
HELD_GRAMS = 4_000_000
PAIR_WEIGHT = 0.7
SLICE_TOKENS = 1 << 24
MAX_SLICES = 4
ASKED = ["pair", "word", "n_word", "before", "n_before"]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end mark after each text, and where each text begins."""
    words = hashed_words(texts)
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it; after an end mark a text begins."""
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    return mixed(before * np.uint64(3) + tokens)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def gram_counts(texts: DataFrame) -> DataFrame:
    """``words`` (1 or 2), ``gram`` and its count ``n`` over all rows of column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {1: [], 2: []}

        def flushed(words: int) -> Iterator[pa.RecordBatch]:
            if held[words]:
                keys, counts = _summed(*map(np.concatenate, zip(*held[words])))
                held[words] = []
                for at in range(0, len(keys), 100_000):
                    part = slice(at, at + 100_000)
                    columns = [np.full(len(keys[part]), words, np.int32), keys[part].view(np.int64), counts[part]]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["words", "gram", "n"])

        for batch in batches:
            for part in in_bounded_slices(batch, 0):
                tokens, _ = _tokens(part.column(0))
                for words, grams in ((1, tokens), (2, _pairs(tokens))):
                    held[words].append(_summed(grams, np.ones(len(grams), np.int64)))
                    if sum(len(keys) for keys, _ in held[words]) > HELD_GRAMS:
                        yield from flushed(words)
        yield from flushed(1)
        yield from flushed(2)

    partial = texts.mapInArrow(run, "words int, gram bigint, n bigint")
    return partial.groupBy("words", "gram").agg(F.sum("n").alias("n"))


def _bit_places(grams: np.ndarray, level: np.ndarray | int, segment_bits: int) -> Iterator[np.ndarray]:
    seeds = mixed(grams + np.asarray(level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for i in range(PROBES):
        yield (seeds >> np.uint64(32 * i)) & np.uint64(segment_bits - 1)


def _segments(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(64 - SEGMENTS.bit_length() + 1)


def count_filter(counts: DataFrame) -> tuple[np.ndarray, dict[int, int]]:
    """The Bloom filter as bytes, and the lowest level in it of words (1) and pairs (2).

    Pairs seen once are never in it.  When it is full, whichever takes more of
    it gives way.  It has equal segments, each built by one task.
    """
    level = (F.floor(F.log2("n")) + 1).cast("int")
    by_level = counts.groupBy("words", level.alias("level")).agg(F.count(F.lit(1)).alias("grams")).collect()
    least = {1: 1, 2: 2}
    entries = lambda words: sum(row.grams * row.level for row in by_level if row.words == words and row.level >= least[words])
    while (entries(1) + entries(2)) * BITS_PER_ENTRY > MAX_FILTER_BITS:
        least[1 if entries(1) > entries(2) else 2] += 1
    bits = min(MAX_FILTER_BITS, max(1 << 20, 1 << int((entries(1) + entries(2)) * BITS_PER_ENTRY).bit_length()))
    segment_bits = bits // SEGMENTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built: dict[int, np.ndarray] = {}
        for batch in batches:
            grams = batch.column(1).to_numpy().view(np.uint64)
            levels = batch.column(2).to_numpy()
            segments = _segments(grams)
            for segment in np.unique(segments).tolist():
                mine = segments == segment
                field = built.setdefault(segment, np.zeros(segment_bits // 8, np.uint8))
                for i in range(1, int(levels[mine].max()) + 1):
                    for places in _bit_places(grams[mine & (levels >= i)], i, segment_bits):
                        np.bitwise_or.at(field, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))
        if built:
            columns = [pa.array(list(built), pa.int32()), pa.array([field.tobytes() for field in built.values()])]
            yield pa.RecordBatch.from_arrays(columns, ["segment", "field"])

    segment = F.shiftrightunsigned("gram", 64 - SEGMENTS.bit_length() + 1).cast("int")
    entering = counts.select(segment.alias("segment"), "gram", level.alias("level"), "words")
    entering = entering.where(F.col("level") >= F.when(F.col("words") == 1, least[1]).otherwise(least[2])).drop("words").repartition("segment")
    whole = np.zeros(bits // 8, np.uint8)
    for row in entering.mapInArrow(run, "segment int, field binary").toLocalIterator():
        whole[row.segment * segment_bits // 8:][: segment_bits // 8] = np.frombuffer(row.field, np.uint8)
    return whole, least


def probed_counts(field: np.ndarray, grams: np.ndarray, lowest: int, trained: np.ndarray) -> np.ndarray:
    """Counts by asking for level after level; NaN where the filter cannot tell.

    The filter holds n-grams from level ``lowest`` on.  One that it lacks was
    never seen if that is the first level, and once if it is the second and
    the n-gram is from a text that was ``trained`` on.
    """
    segment_bits = np.uint64(len(field) * 8 // SEGMENTS)
    levels, alive, level = np.zeros(len(grams), np.int64), np.arange(len(grams)), 1
    while len(alive) and level < 64:
        asked = grams[alive]
        found = np.ones(len(alive), bool)
        for places in _bit_places(asked, level, int(segment_bits)):
            places = places + _segments(asked) * segment_bits
            found &= (field[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        alive = alive[found]
        levels[alive] = level
        level += 1
    lacking = np.where(trained, 1.0, np.nan) if lowest == 2 else 0.0 if lowest == 1 else np.nan
    return np.where(levels < lowest, lacking, np.where(levels > 1, 1.4 * 2.0 ** (levels - 1), 1.0))


def _joined_chances(tokens: DataFrame, counts: DataFrame, least: dict[int, int], base_size: float) -> DataFrame:
    """``row`` and ``chance`` of the tokens whose counts the filter cannot tell."""
    rare = {words: counts.where((F.col("words") == words) & (F.col("n") < 1 << least[words] - 1)) for words in least}
    tokens = tokens.join(rare[2].select(F.col("gram").alias("pair"), F.col("n").alias("both")), "pair", "left")
    if least[1] > 1:
        for word in ("word", "before"):
            # Where the count is known there is no word, and the pair only spreads the rows over the join.
            tokens = tokens.withColumn(word, F.coalesce(word, F.bitwise_not("pair")))
            ones = rare[1].select(F.col("gram").alias(word), F.col("n").alias("found"))
            tokens = tokens.join(ones, word, "left").withColumn(f"n_{word}", F.coalesce(f"n_{word}", "found", F.lit(0.0))).drop("found")
    after = F.least(F.coalesce("both", F.lit(0)), "n_before") / F.greatest("n_before", F.lit(1.0))
    alone = F.least((F.col("n_word") + 0.5) / base_size, F.lit(1.0))
    return tokens.select("row", (PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * alone).alias("chance"))


def scored_documents(docs: DataFrame, held_out: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``held_out`` is an SQL condition on ``id``; all other rows train the model.
    A null or empty text has the end mark alone.  Repeated rows count and are
    scored one by one.  An empty table gives no rows, and where every row is
    held out all tokens are unknown.
    """
    spark = docs.sparkSession
    ship_to_executors(spark)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    docs = docs.withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))
    counts = stored(gram_counts(docs.where("NOT held_out").select("text")), "gram-counts")
    words = counts.where("words = 1").select("gram", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    base_size = total + 0.5 * (distinct + 1)
    slices = min(MAX_SLICES, 1 << (total // SLICE_TOKENS).bit_length())

    steps = words.groupBy(F.floor(F.log2("n") * 4).alias("step")).agg(F.count(F.lit(1)).alias("words")).collect()
    room, least = FREQUENT_WORDS, None
    for step in sorted(steps, reverse=True):
        room -= step.words
        if room < 0:
            break
        least = step.step
    frequent = words.where(F.floor(F.log2("n") * 4) >= least) if least is not None else words.limit(0)
    table = frequent.toArrow()
    order = np.argsort(table["gram"].to_numpy().view(np.uint64))
    known = (table["gram"].to_numpy().view(np.uint64)[order], table["n"].to_numpy()[order])
    filled, lowest = count_filter(counts)
    shared = spark.sparkContext.broadcast((filled, *known))

    asked_names = [f"asked_{number}" for number in range(slices)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field, keys, numbers = shared.value
        for batch in batches:
            for part in in_bounded_slices(batch, 1):
                tokens, bounds = _tokens(part.column(1))
                distinct_tokens, back = np.unique(tokens, return_inverse=True)
                at = np.minimum(np.searchsorted(keys, distinct_tokens), max(len(keys) - 1, 0))
                there = keys[at] == distinct_tokens if len(keys) else np.zeros(len(distinct_tokens), bool)
                exact = np.where(there, numbers[at], 0) if len(keys) else np.zeros(len(distinct_tokens))
                base = np.where(there, np.log10((exact + 0.5) / base_size), 0.0)[back]
                trained = np.repeat(~part.column(2).to_numpy(zero_copy_only=False), np.diff(bounds))
                in_training = np.zeros(len(distinct_tokens), bool)
                in_training[back[trained]] = True
                ones = probed_counts(field, distinct_tokens, lowest[1], in_training)
                before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
                word, context = ones[back], ones[np.searchsorted(distinct_tokens, before)]
                pairs = _pairs(tokens)
                both = np.minimum(probed_counts(field, pairs, lowest[2], trained), context)
                both = np.where((word == 0) | (context == 0), 0.0, both)
                alone = np.minimum((word + 0.5) / base_size, 1)
                chance = PAIR_WEIGHT * both / np.maximum(context, 1) + (1 - PAIR_WEIGHT) * alone
                unsure = np.isnan(chance)
                rest = ~there[back]
                rare = tokens[rest].view(np.int64)
                starts = bounds[:-1]

                def lists(chosen: np.ndarray, values: pa.Array) -> pa.ListArray:
                    ends = np.cumsum(np.add.reduceat(chosen.astype(np.int64), starts))
                    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)

                asked = []
                for number in range(slices):
                    chosen = unsure & (pairs & np.uint64(slices - 1) == number)
                    columns = [pa.array(pairs[chosen].view(np.int64))]
                    for grams, numbers_known in ((tokens, word), (before, context)):
                        known_here = ~np.isnan(numbers_known[chosen])
                        columns.append(pa.array(grams[chosen].view(np.int64), mask=known_here))
                        columns.append(pa.array(numbers_known[chosen], mask=~known_here))
                    asked.append(lists(chosen, pa.StructArray.from_arrays(columns, ASKED)))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(2), pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat(there[back].astype(np.int64), starts)),
                    pa.array(np.add.reduceat(base, starts)),
                    pa.array(np.add.reduceat(np.log10(np.where(unsure, 1, chance)), starts)),
                    lists(rest, pa.array(rare)), *asked,
                ], ["id", "held_out", "n_tokens", "found", "part", "score", "rare", *asked_names])

    kind = docs.schema["id"].dataType.simpleString()
    fields = "held_out boolean, n_tokens bigint, found bigint, part double, score double, rare array<bigint>"
    for name in asked_names:
        fields += f", {name} array<struct<pair: bigint, word: bigint, n_word: double, before: bigint, n_before: double>>"
    rows = docs.select("id", "text", "held_out").mapInArrow(run, f"id {kind}, {fields}")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "asked-counts")
    rare = rows.select("row", F.explode("rare").alias("gram")).join(words, "gram", "left")
    rare = rare.select("row", F.col("n").isNotNull().cast("int").alias("more"), F.log10(
        (F.coalesce("n", F.lit(0)) + 0.5) / base_size
    ).alias("rest"), F.lit(0.0).alias("joined"))
    rest = rare
    for number, name in enumerate(asked_names):
        mine = counts.where((F.col("words") == 1) | (F.col("gram").bitwiseAND(slices - 1) == number))
        asked = _joined_chances(rows.select("row", F.inline(name)), mine, lowest, base_size)
        asked = asked.groupBy("row").agg(F.sum(F.log10("chance")).alias("joined"))
        rest = rest.unionAll(checkpointed(asked).select("row", F.lit(0).alias("more"), F.lit(0.0).alias("rest"), "joined"))
    rest = rest.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("more", "rest", "joined")])
    return rows.join(rest, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("found") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("part") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("joined", F.lit(0.0))).alias("score"),
    )
