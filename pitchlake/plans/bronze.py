"""Bronze layer: current match rows and the dimension snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake import schemas
from pitchlake.operators.dedupe import latest
from pitchlake.sources.lake import in_weeks, week_order


def merge_match_scrapes(match_records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current match records: per id, the scrape with the latest ``scraped_at``.

    Exact copies count once; all columns are kept as scraped, so a
    postponed match keeps the week of its original round. A job that needs
    only some columns names them in ``columns``: the choice of row is made
    on those columns alone, so the scan skips the others (the nested event
    lists are the bulk of a match row). Rows sharing an id and a scrape
    time are copies, so the kept row is the same either way.
    """
    cols = [f.name for f in schemas.MATCH_RECORDS.fields]
    if columns is not None:
        cols = [c for c in cols if c in set(columns) | {"id", "scraped_at"}]
    return latest(match_records.select(*cols), ["id"], "scraped_at").select(*cols)


def upsert_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per id of stored or batch rows: 'inserted', 'replaced' or 'unchanged'."""
    cols = [f.name for f in schemas.MATCH_RECORDS.fields]
    incoming = latest(batch, ["id"], "scraped_at").select(
        "id", F.col("scraped_at").alias("new_at")
    )
    old = stored.select("id", F.col("scraped_at").alias("old_at"), F.col("week").alias("old_week"))
    return old.join(incoming, "id", "full").select(
        "id",
        F.when(F.col("old_at").isNull(), F.lit("inserted"))
        .when(F.col("new_at") > F.col("old_at"), F.lit("replaced"))
        .otherwise(F.lit("unchanged"))
        .alias("change"),
        "old_week",
    )


# DuckDB statement of the current match records, as a common table expression
# over the ``match_records`` view: a reference for tests of ``merge_match_scrapes``.
CURRENT_MATCHES_CTE = """current_matches AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) AS rn
    FROM match_records
  ) WHERE rn = 1
)"""

# Times come out as UTC wall-clock timestamps without zone, as Spark shows them in a UTC session.
MERGE_MATCH_SCRAPES_SQL = f"""WITH {CURRENT_MATCHES_CTE}
SELECT id, date, home, away, score, goals, assists, yellow_cards, red_cards,
       startings, subs, motm, week, timezone('UTC', scraped_at) AS scraped_at
FROM current_matches"""

BRONZE_STADIUMS_SQL = "SELECT team_id, stadium, capacity, image_link, location FROM stadium_rows"


def match_changes(lake, batch: DataFrame, layer: str = "bronze", table: str = "matches") -> tuple[DataFrame, dict]:
    """What upserting a batch of scrapes by id changes in a stored current match table.

    Returns the rows of every changed week (old or new week of an inserted or
    replaced match) as they will be, and how many ids are inserted, replaced
    or left unchanged, with the changed weeks under ``weeks``. Of unchanged
    weeks only ids, weeks and scrape times are read.
    """
    stored = lake.read(layer, table, schemas.MATCH_RECORDS)
    changes = upsert_changes(stored, batch)
    incoming = latest(batch, ["id"], "scraped_at").select(*schemas.MATCH_RECORDS.fieldNames())
    summary = {r["change"]: int(r["n"]) for r in changes.groupBy("change").agg(F.count(F.lit(1)).alias("n")).collect()}
    changed = changes.where(F.col("change") != F.lit("unchanged")).checkpoint()
    week_rows = (
        changed.join(incoming.select("id", "week"), "id")
        .select(F.explode(F.when(F.col("change") == F.lit("replaced"), F.array("old_week", "week")).otherwise(F.array("week"))).alias("w"))
        .distinct().collect()
    )  # at most one row per week reaches the driver
    weeks = sorted((r["w"] for r in week_rows), key=week_order)
    kept = lake.read(layer, table, schemas.MATCH_RECORDS, weeks).join(changed, "id", "left_anti")
    rows = kept.unionByName(incoming.join(changed, "id", "left_semi").where(in_weeks(weeks)))
    return rows, {k: summary.get(k, 0) for k in ["inserted", "replaced", "unchanged"]} | {"weeks": weeks}


def upsert_match_table(lake, batch: DataFrame, layer: str = "bronze", table: str = "matches") -> dict:
    """Upsert a batch of scrapes into a stored current match table, by id.

    Only changed weeks are rewritten; their rows are checkpointed first, so
    the rewrite never reads the partitions it replaces. Returns the counts and
    weeks of ``match_changes``. A rerun of the same batch changes no week and
    writes nothing.
    """
    rows, changes = match_changes(lake, batch, layer, table)
    if changes["weeks"]:
        lake.write_weekly(rows.checkpoint(), layer, table, changes["weeks"])
    return changes
