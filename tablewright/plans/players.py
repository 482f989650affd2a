"""League player jobs: cumulative player dimension and its type-2 history.

Stored tables:

- ``players``: one row per player and season snapshot (``current_season``)
  with static attributes, the stats history array, scoring class, seasons
  since last played and an active flag; partitioned by ``current_season``.
- ``players_scd``: validity intervals of scoring class and active flag; each
  as-of table is a ``current_season`` partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators import cumulative as cum
from tablewright.operators import scd
from tablewright.operators.quality import assert_primary_key
from tablewright.plans.common import FIRST_SEASON, LAST_SEASON, empty, store_for
from tablewright.sources import (
    ProgressLog,
    append,
    read_partition,
    read_store,
    read_table,
    replace_table,
    write_partition,
)

_STATIC_DDL = ", ".join(f"{a} string" for a in cum.STATIC_ATTRS)
PLAYERS_DDL = (
    f"player_name string, {_STATIC_DDL}, season_stats array<{cum.HISTORY_TYPE}>, "
    "current_season int"
)
PLAYERS_TIERED_DDL = (
    PLAYERS_DDL + ", scoring_class string, years_since_last_season int, is_active boolean"
)
PLAYERS_SCD_DDL = (
    "player_name string, scoring_class string, is_active boolean, "
    "start_season int, end_season int, current_season int"
)
SNAPSHOT_KEY = ("player_name", "current_season")
SCD_KEY = ("player_name", "start_season")


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def player_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "player_seasons")


def player_snapshots(
    spark: SparkSession, source_dir: str, start: int = FIRST_SEASON, end: int = LAST_SEASON
) -> DataFrame:
    """Every season's player snapshot (all-time static attributes), computed lazily."""
    return cum.cumulate_backfill(player_seasons(spark, source_dir), start, end)


def players_backfill(
    spark: SparkSession,
    source_dir: str,
    start: int = FIRST_SEASON,
    end: int = LAST_SEASON,
    store: str | None = None,
) -> DataFrame:
    """Replace the players table with every season's snapshot, built in one job."""
    root = store_for(spark, "players", store)
    schema = _schema(PLAYERS_TIERED_DDL)
    snapshots = player_snapshots(spark, source_dir, start, end)
    replace_table(snapshots, root, ["current_season"], schema, check=lambda rows: assert_primary_key(rows, SNAPSHOT_KEY, "players"))
    return read_store(spark, root, schema)


def _step(spark, source_dir, season, store, tiered, name) -> DataFrame:
    root = store_for(spark, name, store)
    schema = _schema(PLAYERS_TIERED_DDL if tiered else PLAYERS_DDL)
    log = ProgressLog(spark, root)
    rows = player_seasons(spark, source_dir)
    prev_season = season - 1
    if prev_season < FIRST_SEASON:
        prev = empty(spark, schema)
    elif str(prev_season) in log.done():
        prev = read_partition(spark, root, schema, "current_season", prev_season)
    else:
        prev = cum.cumulative_snapshot(rows, prev_season, tiered=tiered)
    step = cum.cumulate_step(prev, rows, season, tiered=tiered)
    write_partition(step, root, "current_season", season, periods=[season])
    return read_partition(spark, root, schema, "current_season", season)


def players_cumulate_step(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON, store: str | None = None
) -> DataFrame:
    """Advance the cumulative player table to ``season`` and store that partition."""
    return _step(spark, source_dir, season, store, False, "players_cumulated")


def players_cumulate_tiered_step(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON, store: str | None = None
) -> DataFrame:
    """The step with scoring class, seasons since last played and an active flag."""
    return _step(spark, source_dir, season, store, True, "players")


def players_season_loop(
    spark: SparkSession,
    source_dir: str,
    start: int = FIRST_SEASON,
    end: int = LAST_SEASON,
    store: str | None = None,
) -> DataFrame:
    """Run the tiered step season after season, resuming after the last complete one."""
    root = store_for(spark, "players_loop", store)
    for season in ProgressLog(spark, root).pending(range(start, end + 1)):
        players_cumulate_tiered_step(spark, source_dir, season, root)
    return read_store(spark, root, _schema(PLAYERS_TIERED_DDL))


def players_history_unnest(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """One season's snapshot turned back into one row per player and season played."""
    snapshot = cum.cumulate_backfill(
        player_seasons(spark, source_dir), FIRST_SEASON, season, emit_from=season
    )
    return cum.history_unnest(snapshot)


def players_growth_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player and snapshot, latest season's points over the first season's."""
    return cum.history_growth_ratio(player_snapshots(spark, source_dir))


def season_scoring_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player-season labelled with its scoring class."""
    return cum.season_scoring(player_seasons(spark, source_dir))


def player_season_spine(
    spark: SparkSession, source_dir: str, start: int = FIRST_SEASON, end: int = LAST_SEASON
) -> DataFrame:
    """Every player and season from first appearance to ``end``, with presence."""
    return cum.period_spine(player_seasons(spark, source_dir), start, end)


def players_static_disagreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players whose latest known attributes differ from their all-time maxima."""
    return cum.static_disagreement(player_seasons(spark, source_dir))


def players_scd_streaks(spark: SparkSession, source_dir: str, as_of: int = 2021) -> DataFrame:
    """Change flags and streak numbers of scoring class and activity up to ``as_of``."""
    return scd.scd2_streaks(player_snapshots(spark, source_dir, FIRST_SEASON, as_of))


def _intervals_checked(rows: DataFrame) -> None:
    assert_primary_key(rows, SCD_KEY, "players_scd")


def players_scd_backfill(
    spark: SparkSession, source_dir: str, as_of: int = 2021, store: str | None = None
) -> DataFrame:
    """Store the type-2 table as of ``as_of``, built from the season snapshots."""
    root = store_for(spark, "players_scd", store)
    schema = _schema(PLAYERS_SCD_DDL)
    table = scd.scd2_backfill(player_snapshots(spark, source_dir, FIRST_SEASON, as_of), as_of)
    write_partition(table, root, "current_season", as_of, periods=[as_of], check=_intervals_checked)
    return read_partition(spark, root, schema, "current_season", as_of)


def players_scd_backfill_literal(
    spark: SparkSession, source_dir: str, as_of: int = 2021
) -> DataFrame:
    """The as-written build where every interval is one season long."""
    snapshots = player_snapshots(spark, source_dir, FIRST_SEASON, as_of)
    return scd.scd2_backfill_literal(snapshots, as_of)


def _snapshot_at(spark, source_dir, season) -> DataFrame:
    return cum.cumulate_backfill(
        player_seasons(spark, source_dir), FIRST_SEASON, season, emit_from=season
    )


def players_scd_incremental(
    spark: SparkSession, source_dir: str, as_of: int = LAST_SEASON, store: str | None = None
) -> DataFrame:
    """Extend the type-2 table by one season from its previous state and the new snapshot."""
    root = store_for(spark, "players_scd", store)
    schema = _schema(PLAYERS_SCD_DDL)
    log = ProgressLog(spark, root)
    if str(as_of - 1) in log.done():
        prev = read_partition(spark, root, schema, "current_season", as_of - 1)
    else:
        snaps = player_snapshots(spark, source_dir, FIRST_SEASON, as_of - 1)
        prev = scd.scd2_backfill(snaps, as_of - 1)
    table = scd.scd2_incremental(prev, _snapshot_at(spark, source_dir, as_of), as_of)
    write_partition(table, root, "current_season", as_of, periods=[as_of], check=_intervals_checked)
    return read_partition(spark, root, schema, "current_season", as_of)


def players_scd_incremental_literal(
    spark: SparkSession, source_dir: str, as_of: int = LAST_SEASON
) -> DataFrame:
    """The as-written one-season increment over the as-of ``as_of - 1`` table."""
    prev = scd.scd2_backfill(player_snapshots(spark, source_dir, FIRST_SEASON, as_of - 1), as_of - 1)
    return scd.scd2_incremental_literal(prev, _snapshot_at(spark, source_dir, as_of), as_of)


def players_scd_current(spark: SparkSession, source_dir: str, as_of: int = LAST_SEASON) -> DataFrame:
    """The current view of the type-2 table: each player's open interval as of ``as_of``."""
    snaps = player_snapshots(spark, source_dir, FIRST_SEASON, as_of)
    return scd.scd2_backfill(snaps, as_of).where(F.col("end_season") == as_of)


def players_scd_expand(spark: SparkSession, source_dir: str, as_of: int = 2021) -> DataFrame:
    """The type-2 table as of ``as_of`` expanded back into one row per player and season."""
    snaps = player_snapshots(spark, source_dir, FIRST_SEASON, as_of)
    return scd.scd2_expand(scd.scd2_backfill(snaps, as_of))


def players_scd_season_loop(
    spark: SparkSession,
    source_dir: str,
    start: int = FIRST_SEASON,
    end: int = LAST_SEASON,
    store: str | None = None,
) -> DataFrame:
    """Maintain the type-2 table season after season, resuming after a stop.

    Season snapshots that ``<store>/players`` lacks are stored there first; each season
    then reads one snapshot partition and the previous as-of partition.
    """
    root = store_for(spark, "players_scd_loop", store)
    scd_root = f"{root}/players_scd"
    players_root = f"{root}/players"
    snap_schema = _schema(PLAYERS_TIERED_DDL)
    scd_schema = _schema(PLAYERS_SCD_DDL)
    missing = ProgressLog(spark, players_root).pending(range(start, end + 1))
    if missing:
        new = player_snapshots(spark, source_dir, start, end).where(F.col("current_season").isin(missing))
        append(new.to(snap_schema), players_root, ["current_season"], periods=missing)
    snapshots = read_store(spark, players_root, snap_schema)
    log = ProgressLog(spark, scd_root)
    for season in log.pending(range(start, end + 1)):
        if season == start:
            table = scd.scd2_backfill(snapshots, start)
        else:
            prev = read_partition(spark, scd_root, scd_schema, "current_season", season - 1)
            snap = snapshots.where(F.col("current_season") == season)
            table = scd.scd2_incremental(prev, snap, season)
        write_partition(table, scd_root, "current_season", season, periods=[season], check=_intervals_checked)
    return read_partition(spark, scd_root, scd_schema, "current_season", end)


# Relational statements of the player jobs. ``grid`` is every player and
# snapshot season; each snapshot joins the player's seasons up to it.
_PS = "(SELECT DISTINCT * FROM player_seasons)"
_STRUCT = (
    "{'season': p.season, 'gp': p.gp, 'pts': CAST(p.pts AS DOUBLE), "
    "'reb': CAST(p.reb AS DOUBLE), 'ast': CAST(p.ast AS DOUBLE)}"
)
_TIER = (
    "CASE WHEN {p} > 20 THEN 'star' WHEN {p} > 15 THEN 'good' "
    "WHEN {p} > 10 THEN 'average' ELSE 'bad' END"
)
_ATTRS = ("height", "college", "country", "draft_year", "draft_round", "draft_number")
_LATEST = ", ".join(
    f"arg_max(p.{a}, p.season) FILTER (WHERE p.{a} IS NOT NULL) AS {a}" for a in _ATTRS
)
_MAXES = ", ".join(f"MAX({a}) AS {a}" for a in _ATTRS)
_ATTR_LIST = ", ".join(_ATTRS)

PLAYER_GRID_SQL = f"""
SELECT player_name, CAST(g.t AS INTEGER) AS s
FROM (SELECT player_name, MIN(season) AS f FROM player_seasons GROUP BY player_name) a,
     range(greatest(a.f, 1996), 2023) AS g(t)
"""

PLAYERS_BACKFILL_SQL = f"""
WITH ps AS {_PS},
grid AS ({PLAYER_GRID_SQL}),
hist AS (
  SELECT g.player_name, g.s,
         list({_STRUCT} ORDER BY p.season) FILTER (WHERE p.season IS NOT NULL) AS season_stats
  FROM grid g LEFT JOIN ps p
    ON p.player_name = g.player_name AND p.season BETWEEN 1996 AND g.s
  GROUP BY g.player_name, g.s
),
statics AS (SELECT player_name, {_MAXES} FROM ps GROUP BY player_name)
SELECT h.player_name, {", ".join("st." + a for a in _ATTRS)},
       COALESCE(h.season_stats, []) AS season_stats, h.s AS current_season,
       {_TIER.format(p="h.season_stats[-1].pts")} AS scoring_class,
       h.s - h.season_stats[-1].season AS years_since_last_season,
       h.season_stats[-1].season = h.s AS is_active
FROM hist h JOIN statics st ON st.player_name = h.player_name
"""

PLAYERS_STEP_BASE_SQL = f"""
WITH ps AS {_PS},
grid AS ({PLAYER_GRID_SQL})
SELECT g.player_name, {_LATEST},
       list({_STRUCT} ORDER BY p.season) AS season_stats, g.s AS current_season
FROM grid g JOIN ps p ON p.player_name = g.player_name AND p.season <= g.s
GROUP BY g.player_name, g.s
"""

PLAYERS_SEASON_LOOP_SQL = (
    f"SELECT player_name, {_ATTR_LIST}, season_stats, current_season, "
    + _TIER.format(p="season_stats[-1].pts")
    + " AS scoring_class, current_season - season_stats[-1].season AS years_since_last_season, "
    "season_stats[-1].season = current_season AS is_active FROM ("
    + PLAYERS_STEP_BASE_SQL
    + ") t"
)

PLAYERS_CUMULATE_STEP_SQL = (
    "SELECT * FROM (" + PLAYERS_STEP_BASE_SQL + ") t WHERE current_season = 2022"
)

PLAYERS_CUMULATE_TIERED_STEP_SQL = (
    "SELECT * FROM (" + PLAYERS_SEASON_LOOP_SQL + ") t WHERE current_season = 2022"
)

PLAYERS_HISTORY_UNNEST_SQL = """
SELECT DISTINCT player_name, season, gp, CAST(pts AS DOUBLE) AS pts,
       CAST(reb AS DOUBLE) AS reb, CAST(ast AS DOUBLE) AS ast
FROM player_seasons WHERE season BETWEEN 1996 AND 2022
"""

PLAYERS_GROWTH_RATIO_SQL = (
    "SELECT player_name, current_season, "
    "season_stats[-1].pts / CASE WHEN season_stats[1].pts = 0 THEN 1 "
    "ELSE season_stats[1].pts END AS ratio FROM ("
    + PLAYERS_BACKFILL_SQL
    + ") t"
)

SEASON_SCORING_CLASS_SQL = f"""
SELECT DISTINCT player_name, season, CAST(pts AS DOUBLE) AS pts,
       {_TIER.format(p="pts")} AS scoring_class
FROM player_seasons
"""

PLAYER_SEASON_SPINE_SQL = f"""
WITH grid AS ({PLAYER_GRID_SQL})
SELECT g.player_name, g.s AS season,
       EXISTS (SELECT 1 FROM player_seasons p
               WHERE p.player_name = g.player_name AND p.season = g.s) AS has_row
FROM grid g
"""

PLAYERS_STATIC_DISAGREEMENT_SQL = (
    "WITH ps AS " + _PS + ", per AS (SELECT player_name, "
    + ", ".join(
        f"arg_max({a}, season) FILTER (WHERE {a} IS NOT NULL) AS l_{a}, MAX({a}) AS m_{a}"
        for a in _ATTRS
    )
    + " FROM ps GROUP BY player_name) "
    + " UNION ALL ".join(
        f"SELECT player_name, '{a}' AS attribute, l_{a} AS latest_value, m_{a} AS max_value "
        f"FROM per WHERE l_{a} IS DISTINCT FROM m_{a}"
        for a in _ATTRS
    )
)

_SNAPSHOT_STATES_SQL = (
    "SELECT player_name, current_season, scoring_class, is_active FROM ("
    + PLAYERS_BACKFILL_SQL
    + ") b WHERE current_season <= @AS_OF@"
)

_STREAKS_SQL = """
WITH s AS ({states}),
flagged AS (
  SELECT *, CASE
    WHEN lag(current_season) OVER w IS NULL THEN 0
    WHEN scoring_class IS NOT DISTINCT FROM lag(scoring_class) OVER w
     AND is_active IS NOT DISTINCT FROM lag(is_active) OVER w THEN 0
    ELSE 1 END AS changed
  FROM s WINDOW w AS (PARTITION BY player_name ORDER BY current_season)
)
SELECT player_name, current_season, scoring_class, is_active, changed,
       CAST(SUM(changed) OVER (PARTITION BY player_name ORDER BY current_season) AS INTEGER)
         AS streak
FROM flagged
"""

PLAYERS_SCD_STREAKS_SQL = _STREAKS_SQL.format(states=_SNAPSHOT_STATES_SQL.replace("@AS_OF@", "2021"))

_SCD_SQL = """
SELECT player_name, scoring_class, is_active, CAST(MIN(current_season) AS INTEGER) AS start_season,
       CAST(MAX(current_season) AS INTEGER) AS end_season, {as_of} AS current_season
FROM ({streaks}) t
GROUP BY player_name, streak, scoring_class, is_active
"""

PLAYERS_SCD_BACKFILL_SQL = _SCD_SQL.format(
    as_of=2021, streaks=_STREAKS_SQL.format(states=_SNAPSHOT_STATES_SQL.replace("@AS_OF@", "2021"))
)

PLAYERS_SCD_INCREMENTAL_SQL = _SCD_SQL.format(
    as_of=2022, streaks=_STREAKS_SQL.format(states=_SNAPSHOT_STATES_SQL.replace("@AS_OF@", "2022"))
)

PLAYERS_SCD_BACKFILL_LITERAL_SQL = (
    "SELECT player_name, scoring_class, is_active, current_season AS start_season, "
    "current_season AS end_season, 2021 AS current_season FROM ("
    + _SNAPSHOT_STATES_SQL.replace("@AS_OF@", "2021")
    + ") t"
)

PLAYERS_SCD_CURRENT_SQL = (
    "SELECT * FROM (" + PLAYERS_SCD_INCREMENTAL_SQL + ") t WHERE end_season = 2022"
)

PLAYERS_SCD_EXPAND_SQL = _SNAPSHOT_STATES_SQL.replace("@AS_OF@", "2021")
