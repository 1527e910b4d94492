"""Structured Streaming upkeep of the lake and marts as scrapes, pages and chat turns arrive.

Every stream reads a folder of Parquet files with a declared schema, keeps
its progress in a checkpoint folder, and applies each micro-batch with
``foreachBatch`` as an upsert into lake tables: the stored table is the
per-key state, and a row older than the stored row of its key never replaces
it. State that has no week is stored in hash buckets of its key, so a batch
rewrites only the buckets it touches; weekly tables rewrite only the weeks it
touches. Nothing is ever dropped for age, so late and corrected rows always
count.

A stream may stop at any point. Before a batch changes a table, the rows it
will store and the weeks and buckets they belong to are written under the
batch's number (``planned``). After a stop, the batch starts from that plan
again, whatever it had changed by then, and repeats every write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pitchlake import schemas
from pitchlake.operators.dedupe import latest
from pitchlake.operators.skew import TASKS_PER_CORE
from pitchlake.plans import bronze, chat, extract, marts, refresh
from pitchlake.schemas import BIGINT, CREDITED_PLAYER, EVENTS, INT, STRING, STRINGS, TIMESTAMP, columns, strings
from pitchlake.sources.lake import Lake, in_weeks, week_order
from pitchlake.sources.tables import Sources

BUCKETS = 64
PARTS = columns(kind=STRING, number=INT)


def stream_folder(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A streaming read of the Parquet files arriving in ``path``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def run_to_end(stream: DataFrame, apply, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop; resumes from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def bucket_of(*cols: str) -> F.Column:
    return F.pmod(F.xxhash64(*cols), F.lit(BUCKETS)).cast("int")


def planned(lake: Lake, checkpoint: str, epoch: int, schema: StructType, plan) -> tuple[DataFrame, dict[str, list[int]]]:
    """The rows that a batch stores, and the numbers of the weeks and buckets it replaces.

    ``plan()`` gives both on the batch's first run; they are kept in the
    stream's checkpoint folder and read from there on every further run.
    """
    folder = f"{checkpoint}/planned/{epoch}"
    if not lake.path_exists(f"{folder}/parts/_SUCCESS"):
        rows, parts = plan()
        rows.write.mode("overwrite").parquet(f"{folder}/rows")
        numbers = [(kind, n) for kind, found in parts.items() for n in found]
        lake.spark.createDataFrame(numbers, PARTS).coalesce(1).write.mode("overwrite").parquet(f"{folder}/parts")
    parts = {"week": [], "bucket": []}
    for r in lake.spark.read.schema(PARTS).parquet(f"{folder}/parts").collect():  # one row per week and bucket
        parts[r["kind"]].append(r["number"])
    return lake.spark.read.schema(schema).parquet(f"{folder}/rows"), parts


def distinct_numbers(df: DataFrame, column: str) -> list[int]:
    """The distinct weeks or buckets of ``df``, few by nature; None stands for rows without one."""
    return sorted((r[0] for r in df.select(column).distinct().collect()), key=week_order)


# -- current match table --------------------------------------------------------------

def current_matches_stream(spark: SparkSession, lake: Lake, source: str, checkpoint: str,
                           on_weeks=None) -> None:
    """Upsert scrapes arriving in ``source`` into the lake's current match table."""
    def apply(batch: DataFrame, epoch: int) -> None:
        def plan():
            rows, changes = bronze.match_changes(lake, batch)
            return rows, {"week": changes["weeks"]}

        rows, parts = planned(lake, checkpoint, epoch, schemas.MATCH_RECORDS, plan)
        if parts["week"]:
            lake.write_weekly(rows, "bronze", "matches", parts["week"])
            if on_weeks is not None:
                on_weeks(parts["week"])

    run_to_end(stream_folder(spark, source, schemas.MATCH_RECORDS), apply, checkpoint)


TEAM_WEEK = columns(
    team=STRING, week=INT, played=BIGINT, won=BIGINT, drawn=BIGINT, lost=BIGINT, gs=BIGINT, ga=BIGINT,
)
PLAYER_WEEK = {**CREDITED_PLAYER, "players": ArrayType(columns(**CREDITED_PLAYER)), "week": INT}


def week_counts(lake: Lake, table: str, one: str, zero: str) -> DataFrame:
    """The stored counts per week and list of players; those that were stored player by player come as lists of one."""
    stored = lake.read("marts", table, columns(**PLAYER_WEEK, **{one: BIGINT, zero: BIGINT}))
    return stored.select(F.coalesce("players", F.array(F.struct(*CREDITED_PLAYER))).alias("players"), "week", one, zero)


def league_table_stream(spark: SparkSession, src: Sources, lake: Lake, source: str, checkpoint: str) -> DataFrame:
    """Keep the league table mart current as scrapes arrive; returns the published mart.

    Each batch rebuilds the silver and gold match scores of the weeks it
    touches, then the per-(team, week) records of those weeks only; the mart
    is the sum of the stored weekly records (teams x weeks rows), so a batch
    never rescans the whole season. Every step replaces whole weeks, so a
    retried batch gives the same tables.
    """
    refresh.build_dimensions(lake, src, ["bronze_teams", "bronze_players", "gold_team_info"])
    chain = ["silver_match_score", "gold_match_score"]

    def publish(weeks: list[int]) -> None:
        refresh.weekly_refresh(spark, src, lake, weeks, tables=chain, build_dims=False)
        g = refresh.gold_tables(lake, weeks)
        lake.write_weekly(marts.team_week_records(g["match_score"]), "marts", "team_week_records", weeks)
        records = lake.read("marts", "team_week_records", TEAM_WEEK)
        lake.write_table(marts.league_table_from_records(records, refresh.gold_tables(lake)["team_info"]),
                         "marts", "league_table")

    current_matches_stream(spark, lake, source, checkpoint, publish)
    return lake.read("marts", "league_table", schemas.LEAGUE_TABLE).orderBy(*marts.table_order())


def player_statistics_stream(spark: SparkSession, src: Sources, lake: Lake, source: str,
                             checkpoint: str) -> DataFrame:
    """Keep the player statistics mart current as scrapes arrive; returns the published mart.

    As for the league table, only the touched weeks' events and per-week
    counts are rebuilt; the mart sums the stored weekly counts. These are kept
    per list of players with the same surname, not for every player and week.
    """
    refresh.build_dimensions(lake, src, ["silver_player_info"])
    chain = ["silver_goals_assists", "silver_cards", "gold_goals_assists", "gold_cards"]

    def publish(weeks: list[int]) -> None:
        refresh.weekly_refresh(spark, src, lake, weeks, tables=chain, build_dims=False)
        goals, cards = refresh.credit_groups(lake, weeks)
        refresh.run_concurrently({
            "goals": lambda: lake.write_weekly(
                marts.credit_counts(goals, "goals", "assists"), "marts", "goal_weeks", weeks, dealt=True),
            "cards": lambda: lake.write_weekly(
                marts.credit_counts(cards, "yellow_cards", "red_cards"), "marts", "card_weeks", weeks, dealt=True),
        })
        stats = marts.player_statistics_from_weeks(
            week_counts(lake, "goal_weeks", "goals", "assists"), week_counts(lake, "card_weeks", "yellow_cards", "red_cards")
        )
        lake.write_table(stats, "marts", "statistic_player")

    current_matches_stream(spark, lake, source, checkpoint, publish)
    return lake.read("marts", "statistic_player", schemas.PLAYER_STATISTICS)


# -- match table from fetched pages ---------------------------------------------------

PART_STATE = columns(
    id=STRING, part=STRING, fetched_at=TIMESTAMP, week=INT,
    **strings("href date home_src away_src score"), goals=EVENTS, assists=EVENTS,
    yellow_cards=EVENTS, red_cards=EVENTS, starting_blocks=ArrayType(STRINGS),
    sub_blocks=ArrayType(STRINGS), motm_src=STRING,
)


def match_pages_stream(spark: SparkSession, lake: Lake, source: str, checkpoint: str) -> DataFrame:
    """Keep the bronze match table equal to the extraction over all pages fetched so far.

    Each batch is parsed once into part rows (a fixture card or a match tab
    per row); the latest fetch per (match id, part) is kept in a bucketed
    state table, and the weeks of the matches a batch touches are rebuilt
    from that state with the same assembly as the batch job.
    """
    cols = PART_STATE.fieldNames()
    key = ["id", "part"]
    is_card = F.col("part") == F.lit("card")

    def apply(batch: DataFrame, epoch: int) -> None:
        def plan():
            # However many cores there are, a file is read by no more tasks than it has row groups: too few to parse its pages.
            pages = batch.repartition(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
            parts = extract.match_parts(pages, ["fixture_list", "stats", "lineups", "recap"])
            newest = latest(parts.select(*cols), key, "fetched_at").withColumn("bucket", bucket_of("id")).checkpoint()
            buckets = distinct_numbers(newest, "bucket")
            stored = lake.read_buckets("stream_state", "match_parts", PART_STATE, buckets)
            merged = latest(stored.unionByName(newest), key, "fetched_at").select(*cols, "bucket").checkpoint()
            # A later card may move a match, so its week before the batch counts as well.
            cards = stored.where(is_card).select("id", "week").unionByName(merged.where(is_card).select("id", "week"))
            return merged, {"week": distinct_numbers(cards.join(newest, "id", "left_semi"), "week"), "bucket": buckets}

        rows, parts = planned(lake, checkpoint, epoch, PART_STATE, plan)
        if not parts["bucket"]:
            return
        lake.write_buckets(rows.withColumn("bucket", bucket_of("id")), "stream_state", "match_parts")
        if parts["week"]:
            touched = in_weeks(parts["week"])
            state = lake.read("stream_state", "match_parts", PART_STATE)
            ids = state.where(is_card & touched).select("id")
            rebuilt = extract.assemble_matches(state.join(ids, "id", "left_semi")).where(touched)
            lake.write_weekly(rebuilt.checkpoint(), "bronze", "matches", parts["week"])

    run_to_end(stream_folder(spark, source, schemas.WEB_PAGES), apply, checkpoint)
    return lake.read("bronze", "matches", schemas.MATCH_RECORDS)


# -- chat prompts ---------------------------------------------------------------------

TURN_STATE = schemas.CHAT_TURNS
PROMPTS = columns(conv_id=BIGINT, turn=BIGINT, prompt=STRING)


def chat_prompts_stream(spark: SparkSession, lake: Lake, source: str, checkpoint: str) -> DataFrame:
    """Keep prompts of every user turn current as turns arrive, late ones included."""
    bucket = bucket_of("conv_id")

    def apply(batch: DataFrame, epoch: int) -> None:
        def plan():
            turns = batch.withColumn("bucket", bucket)
            buckets = distinct_numbers(turns, "bucket")
            stored = lake.read_buckets("stream_state", "turns", TURN_STATE, buckets)
            return stored.unionByName(turns).distinct(), {"bucket": buckets}

        turns, parts = planned(lake, checkpoint, epoch, TURN_STATE, plan)
        if parts["bucket"]:
            lake.write_buckets(turns.withColumn("bucket", bucket), "stream_state", "turns")
            lake.write_buckets(chat.chat_prompts(turns).withColumn("bucket", bucket), "marts", "chat_prompts")

    run_to_end(stream_folder(spark, source, schemas.CHAT_TURNS), apply, checkpoint)
    return lake.read("marts", "chat_prompts", PROMPTS)
