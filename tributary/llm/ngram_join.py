"""Near duplicates: documents whose sets of five-word shingles overlap.

Documents and shingles form a sparse matrix, and the overlap of two documents
is an entry of its product with its transpose.  That product is never formed
whole.  Documents with equal sets are one row.  Each row is first cut down to
its shingles with the smallest hashes, blocked by shingle, and only rows that
share enough of these can reach the required similarity.  Within a block,
rows meet their neighbours in several pseudorandom orders, so a shingle that
many documents hold gives as many pairs as documents, not their square.
Pairs whose sizes alone rule the similarity out are dropped, and the rest are
multiplied exactly, on whole sets.  That joins most groups.  What neighbours
can miss are links between sets of different groups, so a second product covers
all of these: blocks that only one group holds drop out, and each set keeps its
rarest shingles, as many as the similarity makes necessary.  The sets that meet
in a block are multiplied in tiles: a task adds up the overlaps of all sets of
two tiles and returns only how those that are similar hang together, never more
rows than sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.deploy import ship_to_executors
from tributary.llm.components import components
from tributary.llm.words import Words, hashed_words, in_bounded_slices, mixed
from tributary.workspace import checkpointed

SHINGLE = 5
SIMILAR_PERCENT = 75
SKETCH = 48
ENOUGH_SHARED = 16
ORDERS = 2
NEIGHBOURS = 1
LIST_PART = 2000
TILE_SETS = 500
TILE_GRAMS = 4096


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, sorted by hash, and where each row's begin."""
    rows, sizes = len(words.bounds) - 1, np.diff(words.bounds)
    at = np.arange(len(words.hashes))
    left = np.repeat(words.bounds[1:], sizes) - at
    short = np.repeat(sizes, sizes) < SHINGLE
    begins = at[(left >= SHINGLE) | (short & (left == np.repeat(sizes, sizes)))]
    grams = np.zeros(len(begins), np.uint64)
    for i in range(SHINGLE):
        there = left[begins] > i
        word = words.hashes[np.minimum(begins + i, len(words.hashes) - 1)] if len(begins) else grams
        grams = np.where(there, mixed(grams + word * np.uint64(2 * i + 1)), grams)
    owner = words.rows[begins]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(rows + 1))


def _fold(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each row's whole set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams + np.uint64(1)))])
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _arrays(docs: DataFrame, whole: bool) -> DataFrame:
    """``id``, ``key`` of the set, its ``size``, and all or the smallest ``grams``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_bounded_slices(batch, 1):
                grams, bounds = shingle_sets(hashed_words(part.column(1)))
                sizes, keys = np.diff(bounds), _fold(grams, bounds)
                if not whole:
                    kept = np.arange(len(grams)) - np.repeat(bounds[:-1], sizes) < SKETCH
                    grams = grams[kept]
                    bounds = np.concatenate([[0], np.cumsum(np.minimum(sizes, SKETCH))])
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams.view(np.int64)))
                columns = [part.column(0), pa.array(keys), pa.array(sizes.astype(np.int64)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "key", "size", "grams"])

    ship_to_executors(docs.sparkSession)
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, key bigint, size bigint, grams array<bigint>")


def _enough(size: Column) -> Column:
    """How many of its smallest hashes a set of this size shares with any similar one.

    Small sets and all that are similar to them are kept whole, so this is
    exact.  For others, fewer have a chance below one in a billion.
    """
    whole = size <= SKETCH * SIMILAR_PERCENT // 100
    return F.when(whole, F.ceil(size * SIMILAR_PERCENT / 100)).otherwise(F.lit(ENOUGH_SHARED)).cast("int")


def _shared_blocks(sketches: DataFrame) -> DataFrame:
    """``key``, ``size`` and ``blocks`` (gram, holders) of the sets that share enough with others."""
    entries = sketches.select("key", "size", F.explode("grams").alias("gram"))
    shared = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    return entries.join(shared, "gram").groupBy("key", "size").agg(
        F.collect_list(F.struct("gram", "holders")).alias("blocks")
    ).where(F.size("blocks") >= _enough(F.col("size")))


def _meetings(rows: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that meet in a block, share enough and may be similar."""
    placed = rows.select("key", "size", F.inline("blocks")).withColumn(
        "place", F.shiftrightunsigned(F.xxhash64("key", F.pmod("gram", F.lit(ORDERS))), 33)
    )
    part = F.floor(F.col("place") / (1 << 31) * F.ceil(F.col("holders") / LIST_PART))
    block = Window.partitionBy("gram", part).orderBy("place", "key")
    others = F.array(*[F.lead(F.struct("key", "size"), i).over(block) for i in range(1, NEIGHBOURS + 1)])
    near = placed.select("key", "size", others.alias("others")).select("key", "size", F.explode("others").alias("other"))
    sizes = (F.least("size", "other.size"), F.greatest("size", "other.size"))
    pairs = near.where(100 * sizes[0] >= SIMILAR_PERCENT * sizes[1]).select(
        F.least("key", "other.key").alias("a"), F.greatest("key", "other.key").alias("b")
    ).distinct()
    grams = rows.select("key", _enough(F.col("size")), "blocks.gram")
    both = pairs.join(grams.toDF("a", "enough_a", "left"), "a").join(grams.toDF("b", "enough_b", "right"), "b")
    return both.where(F.size(F.array_intersect("left", "right")) >= F.greatest("enough_a", "enough_b")).select("a", "b")


def _whole_sets(docs: DataFrame, sketches: DataFrame, keys: DataFrame) -> DataFrame:
    """``key`` and all ``grams`` of the sets named in ``keys``, from one text each."""
    chosen = sketches.join(keys, "key", "left_semi").select(F.col("id").alias("chosen"))
    texts = docs.join(chosen, docs["id"] == chosen["chosen"], "left_semi")
    return _arrays(texts, whole=True).dropDuplicates(["key"]).select("key", "grams")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` whose whole sets are similar enough."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    overlap = both.select("a", "b", F.size(F.array_intersect("left", "right")).alias("common"),
                          (F.size("left") + F.size("right")).alias("sizes"))
    return overlap.where(100 * F.col("common") >= SIMILAR_PERCENT * (F.col("sizes") - F.col("common"))).select("a", "b")


def _across_groups(sets: DataFrame, enough: Column) -> DataFrame:
    """Sets with their ``blocks`` (holders, gram) that other groups hold too, where these are ``enough``.

    Two similar sets of different groups have all that they share in such blocks.
    """
    entries = sets.select("key", "root", "size", F.explode("grams").alias("gram"))
    held = entries.groupBy("gram").agg(
        F.count(F.lit(1)).alias("holders"), F.min("root").alias("least"), F.max("root").alias("most")
    ).where("least < most").select("gram", "holders")
    return entries.join(held, "gram").groupBy("key", "root", "size").agg(
        F.collect_list(F.struct("holders", "gram")).alias("blocks")
    ).where(F.size("blocks") >= enough)


def overlaps(grams: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
    """How many shingles each two sets share: the incidence matrix times its transpose, block by block."""
    _, column = np.unique(grams, return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((sets, sets), np.float32)  # exact up to 2^24
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, TILE_GRAMS):
        a, b = np.searchsorted(column, (start, start + TILE_GRAMS))
        block = np.zeros((sets, TILE_GRAMS), np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        shared += block @ block.T
    return shared


def joined(linked: np.ndarray) -> np.ndarray:
    """The first set that each one is connected with, from a table of links."""
    first = np.arange(len(linked))
    while True:
        least = np.where(linked, first, len(first)).min(axis=1, initial=len(first))
        new = np.minimum(first, least)
        new = new[new]
        if (new == first).all():
            return first
        first = new


def _possible_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each row's ``sets``, in groups that sizes and what is ``left`` to share allow to be similar."""
    for batch in batches:
        found = []
        for row in range(batch.num_rows):
            sets = batch.column(0).slice(row, 1).flatten()
            key, root, size, left = (sets.field(name).to_numpy() for name in ("key", "root", "size", "left"))
            most = np.minimum(left[:, None], left)
            possible = (root[:, None] != root) & ((100 + SIMILAR_PERCENT) * most >= SIMILAR_PERCENT * (size[:, None] + size))
            there = np.flatnonzero(possible.any(axis=1))
            first = joined(possible[np.ix_(there, there)])
            found += [np.sort(key[there[first == i]]) for i in np.unique(first)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], ["members"])


def _tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the similar sets of each row's ``sets``, at most one per set."""
    for batch in batches:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for row in range(batch.num_rows):
            sets = batch.column(0).slice(row, 1).flatten()
            key, size, grams = (sets.field(name) for name in ("key", "size", "grams"))
            key, size = key.to_numpy(), size.to_numpy()
            owner = np.repeat(np.arange(len(key)), pc.list_value_length(grams).to_numpy())
            common = overlaps(grams.flatten().to_numpy(), owner, len(key))
            first = joined(100 * common >= SIMILAR_PERCENT * (size[:, None] + size - common))
            found.append((key, key[first]))
        keys, firsts = (np.concatenate(part) if found else np.zeros(0, np.int64) for part in (zip(*found) if found else ((), ())))
        moved = keys != firsts
        yield pa.RecordBatch.from_arrays([pa.array(keys[moved]), pa.array(firsts[moved])], ["a", "b"])


def _links_across_groups(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar sets of different groups.

    Of two similar sets, each has one of the shared shingles among its rarest
    ones, when as many are left out as the two must share, less one.  A block
    of many sets is cut into tiles, and every two tiles meet in a row of their own.
    """
    needed = F.ceil(F.col("size") * SIMILAR_PERCENT / 100).cast("int")
    shared = checkpointed(_across_groups(sets, needed).withColumn("grams", F.sort_array("blocks").gram).drop("blocks"))
    rarest = F.slice("grams", F.lit(1), F.size("grams") - needed + 1)
    entries = shared.select("key", "root", "size", F.size("grams").alias("all"), F.posexplode(rarest).alias("at", "gram"))
    held = entries.groupBy("gram").agg(
        F.count(F.lit(1)).alias("holders"), F.min("root").alias("least"), F.max("root").alias("most")
    ).where("least < most").select("gram", F.ceil(F.col("holders") / TILE_SETS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    # From the first shared shingle on, each of two similar sets has as many blocks left as the two share.
    entry = F.struct("key", "root", "size", (F.col("all") - F.col("at")).cast("long").alias("left"))
    met = entries.join(held, "gram").select("gram", entry.alias("entry"), tile.alias("tile"), other.alias("other")).groupBy(
        "gram", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two")
    ).agg(F.collect_list("entry").alias("sets")).select("sets")
    # Sets that meet in several blocks are multiplied once for each list of equal members.
    members = met.mapInArrow(_possible_groups, "members array<bigint>").distinct()
    members = checkpointed(members.withColumn("tile", F.xxhash64("members")))
    rows = members.select("tile", F.explode("members").alias("key")).join(shared.drop("root"), "key")
    tiles = rows.groupBy("tile").agg(F.collect_list(F.struct("key", "size", "grams")).alias("sets")).select("sets")
    return tiles.mapInArrow(_tile_links, "a bigint, b bigint")


def grouped_sets(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``key`` and ``root`` of every set that is linked with another."""
    rows = checkpointed(_shared_blocks(sketches))
    pairs = checkpointed(_meetings(rows))
    sets = checkpointed(_whole_sets(docs, sketches, rows.select("key")))
    links = checkpointed(_similar(pairs, sets))
    groups = components(links).toDF("key", "root")
    rooted = rows.select("key", "size", F.col("blocks.gram").alias("grams")).join(groups, "key", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "key"))
    unsettled = checkpointed(_across_groups(rooted, _enough(F.col("size"))).select("key", "root", "size"))
    more = _links_across_groups(unsettled.join(sets, "key"))
    return components(links.unionAll(more)).toDF("key", "root")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Texts with fewer than five words count as one shingle.  A text that is
    null or has no words has none and is linked with nothing, as is a row
    with a null id.  Rows that share an id belong to the same group.  An
    empty table gives no rows.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = checkpointed(_arrays(docs, whole=False))
    sets = rows.where("size > 0 AND id IS NOT NULL").groupBy("key").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.min_by("grams", "id").alias("grams")
    )
    sets = checkpointed(sets)
    rooted = sets.select("key", "id").join(grouped_sets(docs, sets), "key", "left").withColumn("root", F.coalesce("root", "key"))
    firsts = rooted.groupBy("root").agg(F.min("id").alias("first_id"))
    found = rooted.join(firsts, "root").select("key", "first_id")
    linked = F.when(F.col("size") > 0, F.coalesce("first_id", "id")).otherwise(F.col("id"))
    return rows.select("id", "key", "size").join(found, "key", "left").select(
        "id", F.col("size").alias("n_shingles"), linked.alias("component_id")
    )


def first_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without all but the first of each group, with their own columns."""
    groups = near_duplicate_groups(docs, id_column, text_column)
    dropped = groups.where("id != component_id").select(F.col("id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs[id_column] == dropped["dropped_id"], "left_anti")
