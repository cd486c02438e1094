"""Change-log replay and diagnostics for replicated tables.

A replication tool lands change records as files.  Each row carries a
header: a change sequence (35 digits, commit time then a counter, so text
order is commit order), an operation (``I`` insert, ``U`` update after
image, ``B`` before image of an update, ``D`` delete), a transaction id, a
log position and a commit time, followed by the source row's columns.  Rows
may be repeated within a file, files may be delivered twice, and some rows
land days after their commit.

All operators here treat the change sequence as the identity of a change,
so repeats and re-deliveries collapse, and order changes by that sequence,
never by landing time.

Scale notes.  One key of the source table may hold a large share of all
changes.  The replay operators therefore use aggregates (``max`` over a
struct whose first field is the sequence) that combine map-side before the
shuffle, instead of windows partitioned by key, which would put a hot key's
rows into one task.  Where an order-dependent scan is unavoidable it runs over
one row per landing, or in time buckets that split a key's history over many
tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.functions.naming import normalized_names
from tributary.sinks.snapshots import (
    BUCKET, BUCKETS, Version, add_layer, commit_version, fold_layers, latest_version, merge_version, read_version,
)

SEQ = "header__change_seq"
OPER = "header__change_oper"
COMMIT_TS = "header__timestamp"
TXN = "header__transaction_id"
POSITION = "header__stream_position"
LANDED_FILE = "landed_file"
LANDED_AT = "landed_at"
DEFAULT_KEY = "OrderID"

CHANGE_OPS = ("I", "U", "D")


def data_columns(log: DataFrame) -> list[str]:
    """The source table's columns: everything but header and landing fields."""
    return [
        c
        for c in log.columns
        if not c.startswith("header__") and c not in (LANDED_FILE, LANDED_AT)
    ]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def dedup_redelivered(log: DataFrame) -> DataFrame:
    """One row per change sequence, keeping the first-landed copy.

    Of a change's copies the one with the earliest ``landed_at`` wins, then
    the smallest ``landed_file``.  One aggregate with map-side combine; the
    grouping key is the near-unique sequence, so no key is hot.
    """
    others = [c for c in log.columns if c not in (SEQ, LANDED_AT, LANDED_FILE)]
    picked = log.groupBy(SEQ).agg(
        F.min(
            F.struct(
                _q(LANDED_AT).alias("a"),
                _q(LANDED_FILE).alias("f"),
                *[_q(c).alias(f"c{i}") for i, c in enumerate(others)],
            )
        ).alias("m")
    )
    cols = []
    for c in log.columns:
        if c == SEQ:
            cols.append(_q(SEQ))
        elif c == LANDED_AT:
            cols.append(F.col("m.a").alias(LANDED_AT))
        elif c == LANDED_FILE:
            cols.append(F.col("m.f").alias(LANDED_FILE))
        else:
            cols.append(F.col(f"m.c{others.index(c)}").alias(c))
    return picked.select(*cols)


def distinct_changes(log: DataFrame, ops: tuple[str, ...] = CHANGE_OPS) -> DataFrame:
    """One row per change of the given operations, landing fields dropped.

    A change is its first-landed copy (see ``dedup_redelivered``), so even
    copies that disagree give one deterministic row.
    """
    keep = [c for c in log.columns if c not in (LANDED_FILE, LANDED_AT)]
    return dedup_redelivered(log.where(_q(OPER).isin(*ops))).select(*[_q(c) for c in keep])


def _latest_per_key(log: DataFrame, key: str) -> DataFrame:
    """For every key, its latest I/U/D change (as a struct ``last``).

    ``max`` over a struct led by the sequence picks the newest change.  It is
    an ordinary aggregate: each task keeps one row per key before the
    shuffle, so a hot key costs one row per task, not all its rows in one.
    """
    data = data_columns(log)
    # Newest sequence first; among copies of it, the first-landed one.
    fields = [_q(SEQ).alias("seq"), (-F.unix_micros(_q(LANDED_AT))).alias("landed"),
              _q(OPER).alias("op"), _q(COMMIT_TS).alias("ts")]
    fields += [_q(c).alias(f"d{i}") for i, c in enumerate(data)]
    return log.where(_q(OPER).isin(*CHANGE_OPS)).groupBy(_q(key).alias("__key")).agg(
        F.max(F.struct(*fields)).alias("last")
    )


def _state_columns(log: DataFrame) -> list[Column]:
    data = data_columns(log)
    names = normalized_names(data)
    cols = [F.col(f"last.d{i}").alias(n) for i, n in enumerate(names)]
    cols += [
        F.col("last.seq").alias("last_change_seq"),
        F.col("last.ts").alias("last_commit_at"),
    ]
    return cols


def current_state(log: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """Rebuild the source table: the latest change per key, deletes removed.

    Before images carry no new state and are ignored.  Rows are returned
    with normalized names plus ``last_change_seq`` and ``last_commit_at``.
    Landing order is irrelevant: a late row counts by its sequence.
    """
    latest = _latest_per_key(log, key)
    return latest.where(F.col("last.op") != "D").select(*_state_columns(log))


def state_as_of(
    log: DataFrame, as_of: dt.datetime | str, key: str = DEFAULT_KEY
) -> DataFrame:
    """The source table as it stood at instant ``as_of``.

    Only changes committed at or before ``as_of`` count, whenever they
    landed.  The commit-time filter is pushed into the Parquet scan.
    """
    bound = F.lit(as_of).cast("timestamp")
    return current_state(log.where(_q(COMMIT_TS) <= bound), key)


def hot_keys(log: DataFrame, top: int = 10, key: str = DEFAULT_KEY) -> DataFrame:
    """The ``top`` keys with the most distinct I/U/D changes, with share.

    Ties rank by the smaller key.  ``share`` divides by the number of all
    distinct I/U/D changes, computed as a scalar subquery over the same
    deduplicated changes.
    """
    changes = distinct_changes(log).select(_q(key).alias("k"), _q(SEQ).alias("s"))
    per_key = changes.groupBy("k").agg(F.count(F.lit(1)).alias("changes"))
    total = changes.select(F.count(F.lit(1))).scalar()
    ranked = per_key.orderBy(F.col("changes").desc(), F.col("k").asc()).limit(top)
    # The window sees at most ``top`` rows, after the limit.
    w = F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("k").asc()))
    return ranked.select(
        w.cast("int").alias("rank"),
        F.col("k").alias("order_id"),
        F.col("changes"),
        (F.col("changes") / total).cast("double").alias("share"),
    )


def transaction_summary(log: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """One row per source transaction with at least one I/U/D change.

    First one row per change (map-side distinct on the change identity),
    then an aggregate per transaction; both shuffles combine map-side.
    """
    changes = distinct_changes(log).select(
        _q(TXN).alias("t"), _q(SEQ).alias("s"), _q(OPER).alias("o"),
        _q(key).alias("k"), _q(COMMIT_TS).alias("ts"),
    )
    return changes.groupBy("t").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("k").alias("orders"),
        F.count(F.when(F.col("o") == "I", 1)).alias("inserts"),
        F.count(F.when(F.col("o") == "U", 1)).alias("updates"),
        F.count(F.when(F.col("o") == "D", 1)).alias("deletes"),
        F.min("ts").alias("first_commit_at"),
        F.max("ts").alias("last_commit_at"),
    ).withColumnRenamed("t", "transaction_id")


def landing_file_manifest(log: DataFrame) -> DataFrame:
    """One row per landed file: counts, ranges and a re-delivery flag.

    A file is a re-delivery when every change in it also occurs in a file
    that landed earlier.  That needs, per change, its first landing time: an
    aggregate keyed by sequence, joined back on the sequence (near-unique,
    so the join has no hot key).
    """
    per_file = log.groupBy(LANDED_FILE).agg(
        F.min(LANDED_AT).alias(LANDED_AT),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(SEQ).alias("changes"),
        *[
            F.count(F.when(_q(OPER) == op, 1)).alias(f"{op.lower()}_rows")
            for op in ("I", "U", "B", "D")
        ],
        F.min(SEQ).alias("min_change_seq"),
        F.max(SEQ).alias("max_change_seq"),
        F.min(COMMIT_TS).alias("min_commit_at"),
        F.max(COMMIT_TS).alias("max_commit_at"),
    )
    file_changes = log.select(LANDED_FILE, LANDED_AT, SEQ).distinct()
    first_landing = log.groupBy(SEQ).agg(F.min(LANDED_AT).alias("first_at"))
    redelivered = (
        file_changes.join(first_landing, SEQ)
        .groupBy(LANDED_FILE)
        .agg(F.bool_and(F.col("first_at") < F.col(LANDED_AT)).alias("redelivery"))
    )
    return per_file.join(redelivered, LANDED_FILE).select(
        LANDED_FILE, LANDED_AT, "rows", "changes", "i_rows", "u_rows", "b_rows",
        "d_rows", "min_change_seq", "max_change_seq", "min_commit_at",
        "max_commit_at", "redelivery",
    )


def landing_lag_quantiles(
    log: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Daily landing-delay percentiles (p50, p90, p99) in seconds.

    Each (file, change) counts once.  ``percentile_approx`` keeps a bounded
    sketch per day and merges partial sketches map-side; with ``accuracy``
    10000 the rank error is at most 1/10000.
    """
    delays = log.select(LANDED_FILE, SEQ, LANDED_AT, COMMIT_TS).distinct().select(
        utc_date(F.col(LANDED_AT)).alias("landing_date"),
        (
            (F.unix_micros(F.col(LANDED_AT)) - F.unix_micros(F.col(COMMIT_TS)))
            / F.lit(1_000_000.0)
        ).alias("delay"),
    )
    return delays.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("p"),
    ).select(
        "landing_date",
        "rows",
        F.col("p")[0].alias("p50"),
        F.col("p")[1].alias("p90"),
        F.col("p")[2].alias("p99"),
    )


def before_after_changes(log: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """Column-level diffs of updates that carry a before image.

    A before image belongs to the update of the same key whose sequence,
    read as a number, is one greater.  Both sides are joined on the key and
    that number; the sequence is near-unique, so a hot key does not make a
    hot join partition.  One output row per changed column, values as text.
    """
    data = [c for c in data_columns(log) if c != key]
    names = normalized_names(data)
    seq_num = _q(SEQ).cast("decimal(38,0)")
    keep = [_q(key).alias("k")] + [_q(c).alias(f"d{i}") for i, c in enumerate(data)]
    before = distinct_changes(log, ("B",)).select(
        (seq_num + F.lit(1)).cast("decimal(38,0)").alias("n"), *keep
    )
    after = distinct_changes(log, ("U",)).select(
        seq_num.alias("n"), _q(SEQ).alias("change_seq"), *keep
    )
    b = before.alias("b")
    a = after.alias("a")
    joined = a.join(b, (F.col("a.n") == F.col("b.n")) & (F.col("a.k") == F.col("b.k")))
    diffs = F.array(
        *[
            F.struct(
                F.lit(n).alias("column_name"),
                F.col(f"b.d{i}").cast("string").alias("before_value"),
                F.col(f"a.d{i}").cast("string").alias("after_value"),
                (~F.col(f"b.d{i}").eqNullSafe(F.col(f"a.d{i}"))).alias("changed"),
            )
            for i, n in enumerate(names)
        ]
    )
    return (
        joined.select(F.col("a.change_seq"), F.col("a.k").alias("order_id"),
                      F.explode(diffs).alias("d"))
        .where(F.col("d.changed"))
        .select(
            "change_seq",
            F.col("d.column_name").alias("column_name"),
            "order_id",
            F.col("d.before_value").alias("before_value"),
            F.col("d.after_value").alias("after_value"),
        )
    )


def late_arrivals(log: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """Changes that landed after a later-committed change had landed.

    A change's first landing is the earliest ``landed_at`` of its copies.  It
    is late when an earlier landing already held a greater sequence, and
    overtaken by its own order when an earlier landing of that order did.
    Both need only the greatest sequence of each landing, so the windows run
    over one row per landing time, or per order and landing time.
    """
    changes = dedup_redelivered(log).select(
        _q(SEQ).alias("change_seq"),
        _q(key).alias("order_id"),
        _q(OPER).alias("oper"),
        _q(COMMIT_TS).alias("commit_at"),
        _q(LANDED_AT).alias("first_landed_at"),
    )

    def greatest_before(name: str, *keys: str) -> DataFrame:
        earlier = Window.partitionBy(*keys).orderBy("first_landed_at").rowsBetween(Window.unboundedPreceding, -1)
        landings = changes.groupBy(*keys, "first_landed_at").agg(F.max("change_seq").alias("greatest"))
        return landings.select(*keys, "first_landed_at", F.max("greatest").over(earlier).alias(name))

    late = changes.join(greatest_before("seen"), "first_landed_at").where("change_seq < seen")
    late = late.join(greatest_before("seen_of_order", "order_id"), ["order_id", "first_landed_at"])
    delay = F.unix_micros("first_landed_at") - F.unix_micros("commit_at")
    return late.select(
        "change_seq", "order_id", "oper", "commit_at", "first_landed_at",
        (delay / F.lit(1_000_000.0)).alias("delay_seconds"),
        F.coalesce(F.col("change_seq") < F.col("seen_of_order"), F.lit(False)).alias("overtaken_same_order"),
    )


def scd2_history(
    log: DataFrame, key: str = DEFAULT_KEY, bucket_chars: int = 10
) -> DataFrame:
    """Every version of every key, with its validity interval.

    Each I or U change opens a version; it stays valid until the key's next
    change (U or D).  A D opens nothing, so a deleted key has no current
    version.

    Finding the next change is a lead in sequence order within a key.  A
    window over the key alone would run a hot key's whole history in one
    task, so the lead runs within (key, sequence prefix) buckets, by default
    the commit hour; a bucket's last version takes the first change of the
    key's next bucket, found by a second lead over one row per bucket.
    """
    changes = distinct_changes(log).withColumn(
        "__bucket", F.substring(_q(SEQ), 1, bucket_chars)
    )
    in_bucket = Window.partitionBy(_q(key), "__bucket").orderBy(_q(SEQ))
    changes = changes.withColumn("__next", F.lead(_q(COMMIT_TS)).over(in_bucket))
    firsts = changes.groupBy(_q(key).alias("__k"), "__bucket").agg(
        F.min(F.struct(_q(SEQ).alias("s"), _q(COMMIT_TS).alias("t"))).alias("f")
    )
    across = Window.partitionBy("__k").orderBy("__bucket")
    firsts = firsts.select(
        "__k", "__bucket", F.lead(F.col("f.t")).over(across).alias("__next_bucket")
    )
    joined = changes.join(
        firsts,
        (changes[f"`{key}`"] == firsts["__k"]) & (changes["__bucket"] == firsts["__bucket"]),
    )
    data = [c for c in data_columns(log) if c != key]
    names = normalized_names([key] + data)
    valid_to = F.coalesce(F.col("__next"), F.col("__next_bucket"))
    return joined.where(_q(OPER).isin("I", "U")).select(
        _q(key).alias(names[0]),
        _q(SEQ).alias("change_seq"),
        _q(COMMIT_TS).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *[_q(c).alias(n) for c, n in zip(data, names[1:])],
    )


# --- merging changes into a keyed current-state table ---------------------

STATE_OPER = "last_change_oper"


def change_state(log: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """The mergeable state of a change log: latest change per key.

    Unlike ``current_state`` this keeps deleted keys as tombstones
    (``last_change_oper`` = 'D'), so that an older change arriving late can
    never bring a deleted row back.
    """
    return _latest_per_key(log, key).select(
        *_state_columns(log), F.col("last.op").alias(STATE_OPER)
    )


def merge_state(target: DataFrame, updates: DataFrame, key: str = "order_id") -> DataFrame:
    """Merge two states: per key the change with the greater sequence wins.

    The rule is commutative, associative and idempotent, so merging batches
    in any grouping, order or repetition gives the same table.  It runs as
    one aggregate over the union, combining map-side.
    """
    cols = target.columns
    rest = [c for c in cols if c != key]
    both = target.unionByName(updates.select(*cols))
    merged = both.groupBy(key).agg(
        F.max(
            F.struct(F.col("last_change_seq").alias("__seq"), *[F.col(c) for c in rest])
        ).alias("m")
    )
    return merged.select(key, *[F.col(f"m.{c}").alias(c) for c in rest]).select(*cols)


def live_rows(state: DataFrame) -> DataFrame:
    """The visible table of a state: tombstones removed, oper dropped."""
    return state.where(F.col(STATE_OPER) != "D").drop(STATE_OPER)


def merge_into_snapshots(
    batch: DataFrame, target_path: str, key: str = DEFAULT_KEY, version: Version | None = None, commit: bool = True,
    buckets: int = BUCKETS,
) -> Version:
    """Merge one batch of landed changes into the keyed table at a path.

    Only changes newer than what the table holds for a key apply; deletes
    stay as tombstones so late older changes cannot revive a key; merging a
    batch again changes nothing.  Only the table's partitions that hold a key
    of the batch are read and written anew.  With ``commit`` false the version
    is written but not yet made visible (a caller merging many batches commits
    now and then; if it dies first, rerunning from the last visible version
    gives the same table, because the merge is idempotent).
    """
    spark = batch.sparkSession
    updates = change_state(batch, key)
    own = updates.columns[0]
    version = version or latest_version(spark, target_path)
    version = merge_version(updates, target_path, own, lambda stored, new: merge_state(stored, new, own), version, buckets)
    if commit:
        commit_version(spark, target_path, version)
    return version


def utc_date(c: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), c.cast("timestamp_ntz")))


def merge_by_landing_day(
    log: DataFrame, target_path: str, key: str = DEFAULT_KEY, commit_every: int = 30, buckets: int = BUCKETS
) -> DataFrame:
    """Merge the change log into a target table one UTC landing day at a time.

    This is how a daily job keeps a current-state table: each day's files
    are merged as one batch into the table.  A batch is compared with the
    stored rows of its own orders only, and their newest rows are written
    beside the others; every ``commit_every`` batches, and at the end, these
    layers are folded into a new version, which is made visible.  A run that dies
    between commits restarts from the last visible version and re-merges
    the later days, which the idempotent merge rule makes safe.  Every
    batch's state is written once and read back, so plans never grow.  Each day's
    batch is selected by a landing-time range that prunes Parquet row
    groups.  Returns the live rows of the final table.
    """
    spark = log.sparkSession
    # One row per landing day: bounded by the calendar, not by the data.
    days = [
        r[0] for r in log.select(utc_date(F.col(LANDED_AT)).alias("d")).distinct().orderBy("d").collect()
    ]
    version = latest_version(spark, target_path)
    for n, d in enumerate(days, start=1):
        start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
        end = start + dt.timedelta(days=1)
        batch = log.where((F.col(LANDED_AT) >= F.lit(start)) & (F.col(LANDED_AT) < F.lit(end)))
        visible = n % commit_every == 0 or n == len(days)
        updates = change_state(batch, key)
        own = updates.columns[0]
        stored = read_version(spark, target_path, version)
        if stored is not None:
            known = stored.drop(BUCKET).join(updates.select(own), own, "left_semi")
            updates = merge_state(known, updates, own)
        version = add_layer(updates, target_path, own, version, buckets)
        if visible:
            layered = read_version(spark, target_path, version)
            if layered is not None:
                version = fold_layers(target_path, own, lambda rows: merge_state(rows, rows.limit(0), own), layered, version, buckets)
            commit_version(spark, target_path, version)
    return live_rows(merged_state(log, target_path, key))


def merged_state(log: DataFrame, target_path: str, key: str = DEFAULT_KEY) -> DataFrame:
    """The state kept at a path, tombstones included; empty when nothing has been merged."""
    state = read_version(log.sparkSession, target_path)
    return change_state(log.limit(0), key) if state is None else state.drop(BUCKET)
