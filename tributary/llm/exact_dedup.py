"""Exact duplicates among documents, whatever their white space.

Texts are equal when they agree after every space, tab and line break is
deleted.  Copies of a text can make up a large share of a corpus, so the few
most frequent digests take a path of their own: a Misra-Gries summary names
them, an exact second count picks the row that stays for each, and those
winners, bounded in number, are broadcast.  Their rows are never shuffled.
All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.workspace import checkpointed

WHITE_SPACE = " \t\n\x0b\f\r"


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_chars`` of the original text and the ``digest`` of its normalised form."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.col(id_column).alias("id"),
        F.length(text).alias("n_chars"),
        F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("digest"),
    )


def _winners(digests: DataFrame) -> DataFrame:
    """One row per digest: the longest text stays, then the smallest id."""
    return digests.groupBy("digest").agg(
        F.min(F.struct((-F.col("n_chars")).alias("shorter"), "id"))["id"].alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"),
    )


def exact_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    heavy_hitters: int = 1000,
) -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    A null text counts as empty, and empty texts are copies of each other.
    Rows that share the id of the row that stays are kept with it; a null id
    is a value like any other and sorts first.  An empty table gives no rows.
    ``heavy_hitters`` bounds how many digests are resolved by broadcast.
    """
    digests = checkpointed(text_digests(docs, id_column, text_column))
    summary = digests.select(F.expr(f"approx_top_k(digest, {heavy_hitters}, {10 * heavy_hitters})").alias("top"))
    frequent = checkpointed(summary.select(F.inline("top")).toDF("digest", "estimate").select("digest"))
    heavy = F.broadcast(_winners(digests.join(F.broadcast(frequent), "digest", "left_semi")))
    others = digests.join(F.broadcast(frequent), "digest", "left_anti")
    resolved = digests.join(heavy, "digest").unionByName(others.join(_winners(others), "digest"))
    return resolved.select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with their own columns."""
    groups = exact_groups(docs, id_column, text_column)
    dropped = groups.where(~F.col("kept")).select(F.col("id").alias("dropped_id"))
    return docs.join(dropped, docs[id_column].eqNullSafe(dropped["dropped_id"]), "left_anti")
