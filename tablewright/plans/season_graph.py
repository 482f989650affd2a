"""The league graph kept season by season: new games add to it, and nothing old is read again.

Stored tables, below one folder: ``vertices/game``, ``vertices/player``, ``edges/plays_in`` and ``edges/pair``. Their rows are those
of the graph jobs, with the season that added them and the one that last changed their properties.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.llm.seen import Seen
from tablewright.operators import graph as ops
from tablewright.operators.quality import assert_primary_key
from tablewright.plans.common import LAST_SEASON, store_for
from tablewright.sources import ProgressLog, append, read_store, read_table, replace_table

_SEASONS = "properties string, added_season int, changed_season int"
VERTICES_DDL = f"identifier string, type string, {_SEASONS}"
EDGES_DDL = (
    "subject_identifier string, subject_type string, object_identifier string, object_type string, "
    f"edge_type string, {_SEASONS}"
)


class Part(NamedTuple):
    """A table of the graph: how its rows follow from games and their lines, and, if later games change them, their properties."""

    table: str
    name: str
    ddl: str
    key: Sequence[str]
    rows: Callable[[DataFrame, DataFrame], DataFrame]
    properties: str | None = None


PARTS = (
    Part("vertices", "game", VERTICES_DDL, ops.VERTEX_KEY, lambda games, lines: ops.game_vertices(games)),
    Part("vertices", "player", VERTICES_DDL, ops.VERTEX_KEY, lambda games, lines: ops.player_vertices(lines), ops.PLAYER_PROPERTIES),
    Part("edges", "plays_in", EDGES_DDL, ops.EDGE_KEY, lambda games, lines: ops.plays_in_edges(lines)),
    Part("edges", "pair", EDGES_DDL, ops.EDGE_KEY, lambda games, lines: ops.player_pair_edges(lines), ops.PAIR_PROPERTIES),
)


def season_graph(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The stored ``vertices`` or ``edges``."""
    first, second = (
        read_store(spark, f"{store}/{table}/{part.name}", StructType.fromDDL(part.ddl)) for part in PARTS if part.table == table
    )
    return first.unionByName(second)


def graph_season_append(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON, store: str | None = None
) -> DataFrame:
    """Bring the stored graph of games and players to ``season`` and report what that added and changed.

    New games and their edges are appended; players and pairs take the season's counts and points on top of
    those they hold. Every table's log says which seasons it has, so a stopped run goes on where it was and a
    rerun changes nothing. An empty store first gets all earlier seasons, with the lines of unknown games, and one that
    is behind catches up season by season.
    """
    root = store_for(spark, "season_graph", store)
    games, details = (read_table(spark, source_dir, name) for name in ("games", "game_details"))

    def lines(kept: str, which: str) -> DataFrame:
        return details.join(games.where(which).select("game_id").distinct(), "game_id", kept)

    for part in PARTS:
        path, schema = f"{root}/{part.table}/{part.name}", StructType.fromDDL(part.ddl)

        def dated(rows: DataFrame, added: int | None, schema: StructType = schema) -> DataFrame:
            seasons = {"added_season": F.lit(added).cast("int"), "changed_season": F.lit(None).cast("int")}
            return rows.withColumns(seasons).to(schema)

        def checked(rows: DataFrame, part: Part = part) -> None:
            assert_primary_key(rows, part.key, part.name)

        done = {int(year) for year in ProgressLog(spark, path).done()}
        if not done:
            old = part.rows(games.where(F.col("season") < season), lines("left_anti", f"season >= {season}"))
            replace_table(dated(old, None), path, periods=[season - 1], check=checked)
            done = {season - 1}
        for year in range(max(done) + 1, season + 1):
            new = dated(part.rows(games.where(F.col("season") == year), lines("left_semi", f"season = {year}")), year)
            if part.properties is None:
                append(new, path, periods=[year], check=checked)
            else:
                # Most rows keep their properties: they are copied without a shuffle, and their keys were checked when they came.
                key = F.xxhash64(*part.key)
                touched = Seen(new.select(key.alias("key")), again=False).has(key)
                held = read_store(spark, path, schema)
                grown = ops.grow(held.where(touched), new, part.key, part.properties, year).to(schema).union(held.where(~touched))
                done.add(year)
                replace_table(grown, path, periods=sorted(done), check=lambda rows, touched=touched, checked=checked: checked(rows.where(touched)))

    counts = [
        F.count_if(F.coalesce(F.col("added_season") == season, F.lit(False))).alias("n_added"),
        F.count_if(F.coalesce(F.col("changed_season") == season, F.lit(False))).alias("n_changed"),
        F.count(F.lit(1)).alias("n_total"),
    ]
    vertices, edges = (
        season_graph(spark, root, table).groupBy(F.lit(table).alias("table_name"), F.col(kind).alias("kind")).agg(*counts)
        for table, kind in (("vertices", "type"), ("edges", "edge_type"))
    )
    return vertices.unionByName(edges)
