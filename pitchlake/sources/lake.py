"""The Parquet lake: bronze, silver and gold tables, stored by match week.

Layout: ``<root>/<layer>/<table>/week=<n>/part-*.parquet`` for weekly tables
and ``<root>/<layer>/<table>/`` for snapshots and marts. ``root`` can be any
Hadoop URI, such as a shared file system or an object store.

Weekly writes use dynamic partition overwrite, so only the weeks present in
the written rows are replaced. Rows are rebalanced by week before the write
(AQE splits a large week over several tasks and merges small ones), so each
week gets a few files of the advisory size instead of one file per task and
week, and no single task writes a whole week. A requested week that now has no rows is
cleared by overwriting its partition with an empty file, which Spark does
itself; the library never deletes paths. After each table is written, a
row per (table, week) is appended to the commit log ``<root>/_commits``,
which lets an interrupted refresh skip what it already finished. A week's new
files are put in place once the whole write has succeeded, so a write that
stops leaves every week as it was.

Events credited to players (``schemas.GROUPED``) are stored in groups: in each row the
list ``events`` beside the list ``players``, of which every pair is a row of the table. ``read`` returns those rows.
"""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from pitchlake.operators.skew import paired_rows, pairs_in
from pitchlake.schemas import BIGINT, CREDITED_PLAYER, GROUPED, INT, STRING, columns

log = logging.getLogger(__name__)

# For tables in which the same rows of one side follow each row of the other: the codec only finds repeats within a page.
REPEATS = {"compression": "zstd", "parquet.page.row.count.limit": "1000000"}

COMMIT_SCHEMA = columns(run_id=STRING, table_name=STRING, week=INT, rows=BIGINT)


def default_work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; required on a cluster.

    Falls back to the context's checkpoint folder when one was set through
    ``SparkContext.setCheckpointDir``. Only a local-mode session with neither
    gets a fresh scratch folder (as in tests); a cluster session without a
    shared folder is an error, since executors cannot share a local one.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read from there.

    A lost executor never replays what led to it, and the plans that follow stay small.
    """
    path = f"{default_work_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_weeks(weeks: list[int | None]) -> Column:
    """A filter for rows whose week is one of ``weeks``; None stands for rows without a week."""
    found = F.col("week").isin([w for w in weeks if w is not None])
    return found | F.col("week").isNull() if None in weeks else found


def week_order(week: int | None) -> tuple[bool, int]:
    """Sorts weeks by number, rows without one last."""
    return week is None, week or 0


class Lake:
    """Read and write the layered tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_lock = threading.Lock()

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    # -- reading ----------------------------------------------------------
    def exists(self, layer: str, table: str) -> bool:
        return self.path_exists(self.path(layer, table))

    def read(self, layer: str, table: str, schema: StructType, weeks: list[int] | None = None) -> DataFrame:
        """A stored table with its declared schema; missing tables read as empty."""
        if (layer, table) in GROUPED:
            return paired_rows(self.read_groups(layer, table, weeks), "events", "players").select(*schema.fieldNames())
        return self._stored(layer, table, schema, weeks)

    def read_groups(self, layer: str, table: str, weeks: list[int] | None = None) -> DataFrame:
        """(events, players, week): a table that is stored in groups, as stored.

        Rows that were stored one by one come as groups of one event and one player.
        """
        schema = GROUPED[layer, table]
        players = [f for f in schema if f.name in CREDITED_PLAYER]
        events = [f for f in schema if f.name not in CREDITED_PLAYER and f.name != "week"]
        lists = [StructField("events", ArrayType(StructType(events))), StructField("players", ArrayType(StructType(players)))]
        df = self._stored(layer, table, StructType([*schema.fields, *lists]), weeks)
        alone = F.col("events").isNull()
        return df.select(*[
            F.when(alone, F.array(F.struct(*[f.name for f in fields]))).otherwise(F.col(name)).alias(name)
            for name, fields in (("events", events), ("players", players))], "week")

    def _stored(self, layer: str, table: str, schema: StructType, weeks: list[int] | None = None) -> DataFrame:
        if not self.exists(layer, table):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(layer, table)).select(*schema.fieldNames())
        if weeks is not None:
            df = df.where(in_weeks(weeks))
        return df

    # -- writing ----------------------------------------------------------
    def write_table(self, df: DataFrame, layer: str, table: str) -> int:
        """Replace a whole unpartitioned table; returns rows written."""
        obs = Observation(f"{layer}.{table}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).hint("rebalance").write.mode("overwrite").parquet(
            self.path(layer, table)
        )
        got = observed(obs)
        rows = int(got["rows"]) if got is not None else self.read(layer, table, df.schema).count()
        log.info("wrote %s.%s: %d rows, columns %s", layer, table, rows, df.columns)
        return rows

    def write_weekly(self, df: DataFrame, layer: str, table: str, weeks: list[int] | None = None,
                     dealt: bool = False) -> dict[int, int]:
        """Replace the given weeks of a weekly table, or the whole table when ``weeks`` is None.

        ``dealt`` says that the rows of a week already come in few tasks, which then write them without a shuffle,
        in pages long enough to store a common key's rows in little space.
        Returns the row count of every replaced week, 0 for a week cleared
        because it has no rows any more.
        """
        path = self.path(layer, table)
        if weeks is not None:
            weeks = sorted(set(weeks), key=week_order)
            df = df.where(in_weeks(weeks))
        obs = Observation(f"{layer}.{table}")
        number = _number(df)
        metrics = [F.sum(number).alias("rows")]
        if weeks is not None:
            metrics += [F.sum(F.when(F.col("week").eqNullSafe(F.lit(w)), number)).alias(f"w{w}") for w in weeks]
        rows = df.observe(obs, *metrics)
        (
            (rows if dealt else rows.hint("rebalance", "week"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if weeks is None else "dynamic")
            .options(**(REPEATS if dealt else {}))
            .partitionBy("week")
            .parquet(path)
        )
        got = observed(obs)
        if weeks is None:
            counts = self.week_counts(layer, table, df.schema)
        elif got is None:  # recount the input itself; the stored weeks may still be stale
            written = _counts(df)
            counts = {w: written.get(w, 0) for w in weeks}
        else:
            counts = {w: int(got[f"w{w}"] or 0) for w in weeks}
        if weeks is not None and 0 in counts.values():
            data_cols = [c for c in df.columns if c != "week"]
            empty = self.spark.createDataFrame([], df.select(*data_cols).schema)
            for w in [w for w, n in counts.items() if n == 0]:
                part = f"{path}/week={'__HIVE_DEFAULT_PARTITION__' if w is None else w}"
                if self.path_exists(part):  # a week that had rows before
                    empty.write.mode("overwrite").parquet(part)
        log.info("wrote %s.%s: %d rows; by week: %s", layer, table, sum(counts.values()), counts)
        return counts

    # -- tables stored in buckets of a key -----------------------------------
    def read_buckets(self, layer: str, table: str, schema: StructType, buckets: list[int]) -> DataFrame:
        """The rows of some buckets, with their ``bucket``; only the partitions of those buckets are read."""
        stored = StructType([*schema.fields, StructField("bucket", IntegerType())])
        return self.read(layer, table, stored).where(F.col("bucket").isin(buckets))

    def write_buckets(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace every bucket that ``df`` has rows of."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(
            self.path(layer, table)
        )

    def week_counts(self, layer: str, table: str, schema: StructType, weeks: list[int] | None = None) -> dict[int, int]:
        """Rows per week of a stored weekly table (at most one row per week reaches the driver)."""
        return _counts(self.read_groups(layer, table, weeks) if (layer, table) in GROUPED else self._stored(layer, table, schema, weeks))

    # -- commit log ---------------------------------------------------------
    def commit(self, run_id: str, table: str, counts: dict[int, int]) -> None:
        self.commit_many(run_id, {table: counts})

    def commit_many(self, run_id: str, tables: dict[str, dict[int, int]]) -> None:
        """Record finished (table, week) pairs in one append to the commit log."""
        rows = [(run_id, t, w, int(n)) for t, counts in tables.items() for w, n in counts.items()]
        with self._log_lock:  # two appends to one folder at a time would remove each other's files
            self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
                f"{self.root}/_commits"
            )

    def committed(self, run_id: str) -> DataFrame:
        if not self._commits_exist():
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits").where(
            F.col("run_id") == F.lit(run_id)
        )

    def _commits_exist(self) -> bool:
        return self.path_exists(f"{self.root}/_commits")

    def path_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)


def _number(df: DataFrame) -> Column:
    """How many rows of the table a stored row stands for."""
    return pairs_in("events", "players") if {"events", "players"} <= set(df.columns) else F.lit(1)


def _counts(df: DataFrame) -> dict[int, int]:
    return {r["week"]: int(r["rows"]) for r in df.groupBy("week").agg(F.sum(_number(df)).alias("rows")).collect()}


def observed(obs: Observation) -> dict | None:
    """Metrics observed on a write, or None when the optimizer removed the observed
    plan (an input known to be empty), in which case callers count what was stored."""
    try:
        got = obs.get
    except Exception:
        return None
    return got or None
