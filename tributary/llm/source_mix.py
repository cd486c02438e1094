"""Mix sources of text to target weights.

Each source's words, laid end to end, are packed into blocks of fixed length.
The mix is a sequence of slots, cut into output shards, and every slot takes
one block.  A pseudorandom permutation deals the slots to the shards, so a
shard's counts by source are a multinomial draw held to the sources' overall
totals: small sources come as near their target as large ones.  Within a
source, slots walk through a pseudorandom permutation of its block indexes,
pass after pass, so no block comes again before all others came as often.
Slots and blocks then meet in a join on the index.

All randomness is a hash of positions and a seed, so a rerun, or a task run
again after an executor is lost, gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.workspace import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
MAX_REPEATS = 3
ROUNDS = 12
BUCKET_ROWS = 20_000
CHUNK_SLOTS = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(index: Column, size: Column, *seeds: Column) -> Column:
    """A pseudorandom permutation of 0..size-1, as a swap-or-not shuffle.

    In each round an index and its partner, which is the same for both, trade
    places or not, as a hash of the larger of the two decides.
    """

    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *seeds), size) - x, size)
        trade = F.pmod(F.xxhash64(F.greatest(x, partner), turn, *seeds), F.lit(2)) == 1
        return F.when(trade, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source: its words, its target in words, its blocks and slots.

    Sources in code point order, null last, take the weights in turn and share
    all words by weight; none gets more than ``MAX_REPEATS`` times its own
    words, and what it leaves goes to the others by weight.  With sources by
    rising ratio of that bound to their weight, the common level of all that
    stay below their bound is the largest level that any of them would set.
    """
    everything = Window.partitionBy()
    by_bound = everything.orderBy(F.col("bound") / F.col("weight"), F.col("position"))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    before = F.coalesce(F.sum("bound").over(by_bound.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(by_bound.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("position", place)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("position") % len(weights)))
        .withColumn("bound", MAX_REPEATS * F.col("source_size"))
        .withColumn("level", (F.sum("source_size").over(everything) - before) / after)
        .withColumn("target", F.least(F.col("bound").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
        .withColumn(
            "slots",
            F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size")))
            .otherwise(0).cast("long"),
        )
        .withColumn("first_slot", F.sum("slots").over(everything.orderBy("position")) - F.col("slots"))
        .withColumn("all_slots", F.sum("slots").over(everything))
        .select("source", "position", "source_size", "target", "blocks", "slots", "first_slot", "all_slots")
    )


def mixture_slots(targets: DataFrame, seed: int = 0) -> DataFrame:
    """One row per slot of the mix: ``shard``, ``slot`` in it, ``position`` of the source, ``block``."""
    chunks = targets.where("slots > 0").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(CHUNK_SLOTS).cast("long"))).alias("from")
    )
    # A number of its own keeps these few rows, which grow into most of the mix, apart.
    chunks = chunks.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "position", "from")
    turns = chunks.select(
        "*", F.explode(F.sequence("from", F.least(F.col("from") + CHUNK_SLOTS, F.col("slots")) - 1)).alias("turn")
    )
    place = permuted(F.col("first_slot") + F.col("turn"), F.col("all_slots"), F.lit(seed))
    lap = F.floor(F.col("turn") / F.col("blocks"))
    return turns.select(
        F.floor(place / SHARD_SLOTS).alias("shard"),
        (place % SHARD_SLOTS).alias("slot"),
        "position",
        permuted(F.col("turn") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("position"), lap).alias("block"),
    )


def _placed(sized: DataFrame, rows: int) -> DataFrame:
    """Add ``start``, the words of the same source before each document.

    A source may hold any share of all rows, so offsets are summed within
    hashed buckets of bounded size, and then over one row per bucket.
    """
    bucketed = sized.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(1 + rows // BUCKET_ROWS)))
    bases = bucketed.groupBy("position", "bucket").agg(F.sum("size").alias("words"))
    bases = bases.select(
        "position", "bucket",
        (F.sum("words").over(Window.partitionBy("position").orderBy("bucket")) - F.col("words")).alias("base"),
    )
    inside = Window.partitionBy("position", "bucket").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (
        bucketed.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
        .join(bases, ["position", "bucket"])
        .withColumn("start", F.col("base") + F.col("inside"))
    )


def _sized_documents(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    return docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")
    ).groupBy("id", "source").agg(F.sum("size").alias("size"))


def _mixed_blocks(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """The mix: what lies in each ``slot`` of each ``shard``, in order of ``first_word``."""
    placed = _placed(sized, sized.count())
    first, last = F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    pieces = placed.where("size > 0").select("id", "source", "size", "position", "start", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    pieces = pieces.select(
        "position", "block", "id", "source", (begin - F.col("start")).alias("first_word"), (end - begin).alias("words"),
        (begin - F.col("block") * BLOCK_WORDS).cast("int").alias("place"),
    )
    slots = mixture_slots(targets, seed).hint("merge")  # as many rows as blocks: never broadcast
    return pieces.join(slots, ["position", "block"]).select("shard", "slot", "place", "id", "source", "first_word", "words")


def _with_targets(sized: DataFrame, targets: DataFrame) -> DataFrame:
    known = targets.withColumnRenamed("source", "known_source")
    return sized.join(known, sized["source"].eqNullSafe(known["known_source"]))


def mixed_blocks(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: one row per ``shard``, ``slot`` and document that fills part of the slot's block.

    ``words`` words of document ``id``, from ``first_word`` (0-based) on, lie
    ``place`` words into the block.  Odd rows count as in ``mix_sources``.
    """
    sized = checkpointed(_sized_documents(docs, id_column, text_column, source_column))
    targets = checkpointed(source_targets(sized, weights))
    return _mixed_blocks(_with_targets(sized, targets), targets, seed)


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """One row per document: ``id``, ``size``, ``source_size``, ``target``, ``taken``, ``shards``.

    ``taken`` counts the document's words in the mix, repeats included, and
    ``shards`` the output shards that hold some of them.  A null source is a
    source of its own, a text that is null or blank has no words and takes no
    part, and an empty table gives no rows.  Rows that share an id count as one
    document and their words are summed.
    """
    sized = checkpointed(_sized_documents(docs, id_column, text_column, source_column))
    targets = checkpointed(source_targets(sized, weights))
    sized = _with_targets(sized, targets)
    # First one row per document and shard, so that a very long document is no hot key.
    by_shard = _mixed_blocks(sized, targets, seed).groupBy("id", "source", "shard").agg(F.sum("words").alias("words"))
    taken = by_shard.groupBy(F.col("id").alias("taken_id"), F.col("source").alias("taken_source")).agg(
        F.sum("words").alias("taken"), F.count(F.lit(1)).alias("shards")
    )
    same = sized["id"].eqNullSafe(taken["taken_id"]) & sized["source"].eqNullSafe(taken["taken_source"])
    return sized.join(taken, same, "left").select(
        "id", "source", "size", "source_size", "target", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("taken", "shards"))
    )


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 0) -> DataFrame:
    """Whole documents in the numbers that the mix takes of them, with their own columns.

    A document of which the mix takes 1.4 times the words appears once or
    twice, as a hash of its id decides, so that sources keep their shares.
    """
    mix = mix_sources(docs, id_column, text_column, seed=seed)
    chance = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    copies = mix.where("size > 0").select(
        F.col("id").alias("mixed_id"), F.col("source").alias("mixed_source"),
        F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias("mixed_copies"),
    ).where("mixed_copies > 0")
    same = docs[id_column].eqNullSafe(copies["mixed_id"]) & docs["source"].eqNullSafe(copies["mixed_source"])
    repeated = docs.join(copies, same).withColumn("mixed_copy", F.explode(F.sequence(F.lit(1), "mixed_copies")))
    return repeated.select(*[docs[c] for c in docs.columns])
