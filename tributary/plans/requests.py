"""Validate and resolve run requests for the six ingest jobs.

A request names a job and carries its arguments as a JSON object of
strings.  Resolution applies each job's defaults, picks the source and
target, normalizes partition names, and checks modes and file types, so a
bad request is rejected with a reason before any data is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.naming import snake_case_column
from tributary.workspace import checkpointed

# Tag written as source_system by each job.
JOB_TAGS = {
    "db_to_parquet": "sqlserver",
    "csv_to_parquet": "csv",
    "remote_csv_to_parquet": "sharepoint",
    "records_to_table": "salesforce",
    "report_to_table": "onestream",
    "landing_to_table": "qlik_replicate",
}
PARQUET_JOBS = ("db_to_parquet", "csv_to_parquet", "remote_csv_to_parquet")
TABLE_JOBS = ("records_to_table", "report_to_table", "landing_to_table")
PARQUET_MODES = ("overwrite", "append", "ignore", "errorifexists")
TABLE_MODES = ("overwrite", "append")
FILE_TYPES = ("parquet", "csv")


def _arg(name: str) -> Column:
    v = F.col("a").getItem(name)
    return F.when(F.trim(v) != "", v)


def resolve(requests: DataFrame) -> DataFrame:
    """One settled configuration per request, with ``valid`` and ``error``."""
    job = F.col("job_name")
    a = requests.withColumn("a", F.from_json("args", "map<string,string>"))
    source = (
        F.when(job == "db_to_parquet", F.coalesce(_arg("query"), _arg("dbtable")))
        .when(job == "csv_to_parquet", _arg("data_directory"))
        .when(job == "remote_csv_to_parquet", _arg("relative_url"))
        .when(job == "records_to_table", _arg("soql"))
        .when(job == "report_to_table", _arg("endpoint"))
        .when(job == "landing_to_table", _arg("source_path"))
    )
    table_target = F.when(
        _arg("catalog").isNotNull() & _arg("table").isNotNull(),
        F.concat_ws(".", _arg("catalog"), _arg("table")),
    )
    target = F.when(job.isin(*PARQUET_JOBS), _arg("target")).when(job.isin(*TABLE_JOBS), table_target)
    mode = F.coalesce(
        F.lower(_arg("write_mode")),
        F.when(job.isin(*PARQUET_JOBS), F.lit("overwrite")).when(job.isin(*TABLE_JOBS), F.lit("append")),
    )
    mode_ok = F.when(job.isin(*PARQUET_JOBS), mode.isin(*PARQUET_MODES)).when(
        job.isin(*TABLE_JOBS), mode.isin(*TABLE_MODES)
    )
    parts = F.filter(
        F.transform(F.split(F.coalesce(F.col("a").getItem("partition_cols"), F.lit("")), ","), lambda x: F.trim(x)),
        lambda x: x != "",
    )
    partition_cols = F.transform(parts, snake_case_column)
    file_type = F.when(job == "landing_to_table", F.coalesce(_arg("file_type"), F.lit("parquet")))
    delimiter = F.when(job == "csv_to_parquet", F.coalesce(F.col("a").getItem("delimiter"), F.lit(",")))
    tag = F.lit(None).cast("string")
    for name, t in JOB_TAGS.items():
        tag = F.when(job == name, F.lit(t)).otherwise(tag)
    faults = F.array_compact(
        F.array(
            F.when(tag.isNull(), F.concat(F.lit("unknown job "), job)),
            F.when(tag.isNotNull() & source.isNull(), F.lit("missing source")),
            F.when(tag.isNotNull() & target.isNull(), F.lit("missing target")),
            F.when(tag.isNotNull() & ~F.coalesce(mode_ok, F.lit(False)),
                   F.concat(F.lit("unsupported write_mode "), F.coalesce(mode, F.lit("null")))),
            F.when((job == "landing_to_table") & ~file_type.isin(*FILE_TYPES),
                   F.concat(F.lit("unsupported file_type "), file_type)),
        )
    )
    return a.select(
        "request_id",
        "job_name",
        tag.alias("source_system"),
        source.alias("source"),
        target.alias("target"),
        mode.alias("write_mode"),
        partition_cols.alias("partition_cols"),
        file_type.alias("file_type"),
        delimiter.alias("delimiter"),
        (F.size(faults) == 0).alias("valid"),
        F.when(F.size(faults) > 0, F.array_join(faults, "; ")).alias("error"),
    )


def lineage_closure(edges: DataFrame) -> DataFrame:
    """All (dataset, upstream, hops) pairs reachable through ingest edges.

    ``edges`` has ``source`` and ``target``.  Each round extends only the
    pairs that the round before found, so the first time a pair appears gives
    its fewest hops, and ends when a round finds none.  Every round's pairs
    are checkpointed, so the plan does not grow with their number.
    """
    e = edges.select(F.col("source").alias("s"), F.col("target").alias("t")).where(
        F.col("s").isNotNull() & F.col("t").isNotNull() & (F.col("s") != F.col("t"))
    ).distinct()
    newest = checkpointed(e.select(F.col("t").alias("dataset"), F.col("s").alias("upstream"), F.lit(1).alias("hops")))
    found = newest
    while not newest.isEmpty():
        longer = newest.join(e, newest["upstream"] == e["t"]).where(F.col("dataset") != F.col("s")).select(
            "dataset", F.col("s").alias("upstream"), (F.col("hops") + 1).alias("hops")
        ).distinct()
        newest = checkpointed(longer.join(found, ["dataset", "upstream"], "left_anti").select("dataset", "upstream", "hops"))
        found = checkpointed(found.unionByName(newest))
    return found.select("dataset", "upstream", F.col("hops").cast("int").alias("hops"))
