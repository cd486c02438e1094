"""Vectors as short codes: each part of a vector becomes the index of a similar entry.

Every part position has a codebook, trained by ball k-means.  The parts that
lie nearest to an entry form a ball around it.  After the entries have moved,
a part at distance r from its own entry can only change to one that is at most
2r away from that entry.  An entry without any such neighbour leaves the core
of its ball as it is.  Around the core, rings of growing radius have growing
lists of candidates, and distances are worked out to these alone.

Vectors are whole numbers from the start, so results do not depend on how rows
are dealt to tasks.  Each round is written as a table of its own, which the
next one reads; only sums by entry, bounded in number, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.deploy import ship_to_executors
from tributary.workspace import checkpointed, fresh_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Larger components count as this, so that squared distances stay exact.
LARGEST = 32_768.0
#: A label with a greater share of all rows than one in so many is joined by broadcast.
FREQUENT_LABELS = 10_000


def whole_numbers(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id``, ``label`` and ``numbers`` of the vectors whose components are all known and finite."""
    vector = F.col(vector_column)
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    bounded = lambda x: F.greatest(F.least(x.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))
    usable = F.coalesce(F.forall(vector, finite) & (F.size(vector) > 0) & (F.size(vector) % PARTS == 0), F.lit(False))
    return vectors.where(usable).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"),
        F.transform(vector, lambda x: F.floor(bounded(x) * SCALE).cast("int")).alias("numbers"),
    )


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries."""
    largest = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # Doubles hold these whole numbers exactly and multiply much faster.
    kind = np.float64 if 4 * points.shape[1] * largest**2 < 1 << 53 else np.int64
    a, b = points.astype(kind), entries.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


class Codebook:
    """The entries of one part position, each with all entries by distance from it."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        gaps = squared_distances(entries, entries)
        self.near = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.near, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part, the first among equals, and the squared distance."""
        distances = squared_distances(parts, self.entries)
        found = distances.argmin(1)
        return found, distances[np.arange(len(parts)), found]

    def reassigned(self, parts: np.ndarray, old: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``nearest``, from the entry that each part had before the entries moved."""
        new, least = old.copy(), ((parts - self.entries[old]) ** 2).sum(1)
        by_entry = np.argsort(old, kind="stable")
        bounds = np.searchsorted(old[by_entry], np.arange(len(self.entries) + 1))
        for entry in np.unique(old):
            ball = by_entry[bounds[entry]:bounds[entry + 1]]
            # Entries more than twice as far from this one as the part is are farther from the part.
            candidates = np.searchsorted(self.gaps[entry], 4 * least[ball], side="right")
            rings = np.ceil(np.log2(candidates)).astype(int)
            for ring in np.unique(rings[rings > 0]):
                members = ball[rings == ring]
                among = np.sort(self.near[entry, : 1 << ring])
                distances = squared_distances(parts[members], self.entries[among])
                found = distances.argmin(1)
                new[members], least[members] = among[found], distances[np.arange(len(members)), found]
        return new, least


def _matrix(numbers: pa.Array) -> np.ndarray:
    """One row per vector and part position."""
    return numbers.flatten().to_numpy().astype(np.int64).reshape(len(numbers), PARTS, -1)


def _assigned(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Give each vector the ``code`` of its nearest entries and the ``error`` that remains."""
    first = "code" not in rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _matrix(batch.column(2))
            if first:
                found = [book.nearest(parts[:, i]) for i, book in enumerate(books)]
            else:
                old = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, PARTS).astype(np.int64)
                found = [book.reassigned(parts[:, i], old[:, i]) for i, book in enumerate(books)]
            codes = np.stack([new for new, _ in found], axis=1).astype(np.uint8).tobytes()
            codes = pa.array([codes[i:i + PARTS] for i in range(0, len(codes), PARTS)], pa.binary())
            error = pa.array(sum(least for _, least in found))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], codes, error], ["id", "label", "numbers", "code", "error"])

    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("id", "label")}
    schema = f"id {kinds['id']}, label {kinds['label']}, numbers array<int>, code binary, error bigint"
    columns = ["id", "label", "numbers"] + ([] if first else ["code"])
    path = fresh_path(rows.sparkSession, "vector-codes")
    rows.select(*columns).mapInArrow(run, schema).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _moved(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of their parts; unused ones stay."""
    parts_of, entries_of, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros((parts_of, entries_of), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _matrix(batch.column(0))
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, PARTS)
            for i in range(parts_of):
                order = np.argsort(codes[:, i], kind="stable")
                used, starts = np.unique(codes[order, i], return_index=True)
                sizes[i, used] += np.diff([*starts, len(order)])
                sums[i, used] += np.add.reduceat(parts[order, i], starts)
        used = np.flatnonzero(np.repeat(sizes.ravel(), width))
        columns = [used, np.repeat(sizes.ravel(), width)[used], sums.ravel()[used]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["place", "n", "total"])

    sums = rows.select("numbers", "code").mapInArrow(run, "place bigint, n bigint, total bigint")
    moved = codebooks.copy()
    for place, n, total in sums.groupBy("place").agg(F.sum("n"), F.sum("total")).collect():
        moved.flat[place] = total // n
    return moved


def _with_label_error(coded: DataFrame) -> DataFrame:
    """Add the summed error of all rows of the same label; null is a label too."""
    labels = checkpointed(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n")))
    everything = labels.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    labels = labels.withColumnRenamed("label", "summed")
    is_frequent = F.col("n") * FREQUENT_LABELS > everything
    frequent, others = F.broadcast(labels.where(is_frequent)), labels.where(~is_frequent)
    same = F.col("label").eqNullSafe(F.col("summed"))
    rare = coded.join(frequent, same, "left_anti").join(others, same)
    return coded.join(frequent, same).unionByName(rare).drop("summed", "n")


def compressed_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``code``, ``error`` and ``label_error`` of every usable vector, and the codebooks.

    The codebooks are an array by part, entry and position; ``code`` has two
    hexadecimal digits per part.  A vector that is null, empty, holds a null
    or non-finite component, cannot be cut into four equal parts or has
    another length than the vector with the smallest id is left out.  Repeated
    rows count and are coded one by one; a null id comes last.  With fewer
    than 256 vectors the codebooks are shorter, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_to_executors(spark)
    rows = whole_numbers(vectors, id_column, vector_column, label_column)
    by_id = (F.col("id").asc_nulls_last(), F.col("numbers"))
    first = rows.orderBy(*by_id).select("numbers").first()
    length = len(first.numbers) if first else PARTS
    rows = rows.where(F.size("numbers") == length)
    start = [row.numbers for row in rows.orderBy(*by_id).select("numbers").limit(ENTRIES).collect()]
    codebooks = np.array(start, np.int64).reshape(-1, PARTS, length // PARTS).transpose(1, 0, 2).copy()
    if start:
        for _ in range(ROUNDS):
            rows = _assigned(rows, codebooks)
            codebooks = _moved(rows, codebooks)
        rows = _assigned(rows, codebooks)
    else:
        rows = rows.selectExpr("id", "label", "cast(null AS binary) AS code", "0L AS error")
    coded = rows.select("id", "label", F.lower(F.hex("code")).alias("code"), "error")
    return _with_label_error(coded).select("id", "code", "error", "label_error"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' decimal numbers by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def restored_vectors(coded: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id`` and ``vector``, the middle of what each code's entries stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.frombuffer(bytes.fromhex("".join(batch.column(1).to_pylist())), np.uint8).reshape(-1, PARTS)
            values = (np.concatenate([codebooks[i, codes[:, i]] for i in range(PARTS)], axis=1) + 0.5) / SCALE
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "vector"])

    kind = coded.schema["id"].dataType.simpleString()
    return coded.select("id", "code").mapInArrow(run, f"id {kind}, vector array<double>")
