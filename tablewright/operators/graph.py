"""Property graph of the league: vertex and edge tables with JSON properties.

Vertices are keyed by ``(identifier, type)``; edges by subject, object and
edge type. Identifiers are integer ids written as decimal text; properties
are JSON objects that keep NULL fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions import json_object, json_text, ratio_unit_guard
from tablewright.sources import append, read_store, replace_table

VERTEX_TYPES = ("player", "team", "game")
EDGE_TYPES = ("plays_against", "shares_team", "plays_in", "plays_on")
VERTEX_KEY = ("identifier", "type")
EDGE_KEY = ("subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type")


def _edge(subject, subject_type, obj, object_type, edge_type, properties):
    return [
        subject.cast("string").alias("subject_identifier"),
        F.lit(subject_type).alias("subject_type"),
        obj.cast("string").alias("object_identifier"),
        F.lit(object_type).alias("object_type"),
        (edge_type if not isinstance(edge_type, str) else F.lit(edge_type)).alias("edge_type"),
        properties.alias("properties"),
    ]


def game_vertices(games: DataFrame) -> DataFrame:
    """Game vertices: home and away points and the winning team (visitor unless home won)."""
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(
        F.col("visitor_team_id")
    )
    return games.dropDuplicates(["game_id"]).select(
        F.col("game_id").cast("string").alias("identifier"),
        F.lit("game").alias("type"),
        json_object(
            pts_home=F.col("pts_home"), pts_away=F.col("pts_away"), winning_team=winner
        ).alias("properties"),
    )


def player_vertices(details: DataFrame) -> DataFrame:
    """Player vertices: greatest name, box-score line count, total points, distinct teams."""
    per_player = details.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("number_of_games"),
        F.sum("pts").alias("total_points"),
        F.array_sort(F.collect_set("team_id")).alias("teams"),
    )
    return per_player.select(
        F.col("player_id").cast("string").alias("identifier"),
        F.lit("player").alias("type"),
        json_object(
            player_name=F.col("player_name"),
            number_of_games=F.col("number_of_games"),
            total_points=F.col("total_points"),
            teams=F.col("teams"),
        ).alias("properties"),
    )


def team_vertices(teams: DataFrame) -> DataFrame:
    """Team vertices, one per team id."""
    return teams.dropDuplicates(["team_id"]).select(
        F.col("team_id").cast("string").alias("identifier"),
        F.lit("team").alias("type"),
        json_object(
            abbreviation=F.col("abbreviation"),
            nickname=F.col("nickname"),
            city=F.col("city"),
            arena=F.col("arena"),
            year_founded=F.col("yearfounded"),
        ).alias("properties"),
    )


def player_games(details: DataFrame) -> DataFrame:
    """One box-score line per player and game, hash-partitioned by game."""
    return details.repartition("game_id").dropDuplicates(["player_id", "game_id"])


def plays_in_edges(details: DataFrame) -> DataFrame:
    """Player-to-game edges with position, points and team."""
    lines = details.dropDuplicates(["player_id", "game_id"])
    props = json_object(
        start_position=F.col("start_position"),
        pts=F.col("pts"),
        team_id=F.col("team_id"),
        team_abbreviation=F.col("team_abbreviation"),
    )
    return lines.select(
        *_edge(F.col("player_id"), "player", F.col("game_id"), "game", "plays_in", props)
    )


def player_pair_edges(details: DataFrame) -> DataFrame:
    """Player-to-player edges per game pair, from the greater id to the smaller.

    Teammates (equal abbreviations) share a team; everyone else, including a
    NULL abbreviation, plays against. Pairs come from a self-join on the game
    with ``a > b``; a game's roster bounds its pairs. Both sides reuse one
    exchange by game. Few pairs repeat within a task's games, so they are dealt
    by pair before they are summed: a task that joins games holds no sums.
    """
    lines = player_games(details).select("game_id", "player_id", "team_abbreviation", "pts")
    a, b = lines.alias("a"), lines.alias("b")
    same_team = F.coalesce(F.col("a.team_abbreviation") == F.col("b.team_abbreviation"), F.lit(False))
    pair = ("subject", "object", "same_team")
    pairs = a.join(
        b, (F.col("a.game_id") == F.col("b.game_id")) & (F.col("a.player_id") > F.col("b.player_id"))
    ).select(
        F.col("a.player_id").alias("subject"),
        F.col("b.player_id").alias("object"),
        same_team.alias("same_team"),
        F.col("a.pts").alias("subject_pts"),
        F.col("b.pts").alias("object_pts"),
    )
    agg = pairs.repartition(*pair).groupBy(*pair).agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum("subject_pts").alias("subject_points"),
        F.sum("object_pts").alias("object_points"),
    )
    edge_type = F.when(F.col("same_team"), F.lit("shares_team")).otherwise(F.lit("plays_against"))
    props = json_object(
        num_games=F.col("num_games"),
        subject_points=F.col("subject_points"),
        object_points=F.col("object_points"),
    )
    return agg.select(
        *_edge(F.col("subject"), "player", F.col("object"), "player", edge_type, props)
    )


def plays_on_edges(details: DataFrame, teams: DataFrame) -> DataFrame:
    """Player-to-team edges for teams listed in ``teams``: games played and points for it."""
    per_team = (
        details.dropDuplicates(["player_id", "game_id"])
        .groupBy("player_id", "team_id")
        .agg(F.count(F.lit(1)).alias("num_games"), F.sum("pts").alias("total_points"))
    )
    listed = teams.select("team_id", "abbreviation").dropDuplicates(["team_id"])
    joined = per_team.join(listed, "team_id")
    props = json_object(
        num_games=F.col("num_games"),
        total_points=F.col("total_points"),
        team_abbreviation=F.col("abbreviation"),
    )
    return joined.select(
        *_edge(F.col("player_id"), "player", F.col("team_id"), "team", "plays_on", props)
    )


def _subject_join(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    v, e = vertices.alias("v"), edges.alias("e")
    return v.join(
        e,
        (F.col("v.identifier") == F.col("e.subject_identifier"))
        & (F.col("v.type") == F.col("e.subject_type")),
    )


def max_edge_property(
    vertices: DataFrame, edges: DataFrame, label: str = "player_name", prop: str = "pts"
) -> DataFrame:
    """Greatest integer edge property per vertex label, over outgoing edges; NULLs first."""
    joined = _subject_join(vertices, edges)
    return (
        joined.groupBy(json_text("v.properties", label).alias(label))
        .agg(F.max(json_text("e.properties", prop).try_cast("int")).alias(f"max_{prop}"))
        .orderBy(F.col(f"max_{prop}").desc_nulls_first())
    )


def neighbor_report(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per player-to-player edge: subject name, games per point, edge points and games as text."""
    to_players = edges.where(F.col("object_type") == "player")
    games = json_text("properties", "number_of_games").cast("double")
    points = json_text("properties", "total_points").cast("double")
    # Once for each vertex, as it has many edges.
    subjects = vertices.select(
        "identifier", "type", json_text("properties", "player_name").alias("player_name"), ratio_unit_guard(games, points).alias("games_per_point")
    )
    return _subject_join(subjects, to_players).select(
        "player_name",
        F.col("e.object_identifier").alias("object_identifier"),
        F.col("e.edge_type").alias("edge_type"),
        "games_per_point",
        json_text("e.properties", "subject_points").alias("subject_points"),
        json_text("e.properties", "num_games").alias("num_games"),
    )


def distances(edges: DataFrame, source: str, store: str) -> DataFrame:
    """(identifier, distance) of every vertex that ``edges`` connect with ``source``, whichever way they point.

    One round for each distance: neighbours of the last vertices found, less those known. Each round appends
    its vertices to a table below ``store``, so no plan grows with the rounds and a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    both = edges.select(F.col("subject_identifier").alias("identifier"), F.col("object_identifier").alias("next"))
    replace_table(both.union(both.select("next", "identifier")), f"{store}/links")
    links, distance = read_store(spark, f"{store}/links", both.schema), 0
    schema = StructType.fromDDL("identifier string, distance int")
    replace_table(spark.createDataFrame([(source, 0)], schema), f"{store}/reached", ["distance"])
    while True:
        reached = read_store(spark, f"{store}/reached", schema)
        last = reached.where(F.col("distance") == distance).select("identifier")
        if last.isEmpty():
            return reached
        found = links.join(last, "identifier").select(F.col("next").alias("identifier")).distinct()
        distance += 1
        found = found.join(reached.select("identifier"), "identifier", "left_anti")
        append(found.withColumn("distance", F.lit(distance)), f"{store}/reached", ["distance"])


PLAYER_PROPERTIES = "player_name string, number_of_games long, total_points long, teams array<long>"
PAIR_PROPERTIES = "num_games long, subject_points long, object_points long"


def _joined(a: Column, b: Column, kind: str) -> Column:
    """One value for two sets of rows: numbers add up, texts give the greatest, arrays their sorted union."""
    if kind == "array":
        return F.array_sort(F.array_union(a, b))
    return F.greatest(a, b) if kind == "string" else F.coalesce(a + b, a, b)


def grow(held: DataFrame, delta: DataFrame, key: Sequence[str], properties: str, season: int) -> DataFrame:
    """``held`` vertices or edges with those of another season's rows added to them.

    Both have the key and properties, JSON of the fields named in ``properties``, which are aggregates: those of old and
    new rows together follow from both, so old rows needn't be read again. added_season and changed_season
    tell when a row came and when its properties last changed.
    """
    old, new = F.col("h.properties"), F.col("d.properties")
    fields = {
        f.name: _joined(F.from_json(old, properties)[f.name], F.from_json(new, properties)[f.name], f.dataType.typeName())
        for f in StructType.fromDDL(properties).fields
    }
    both = old.isNotNull() & new.isNotNull()
    merged = held.alias("h").join(delta.alias("d"), list(key), "full_outer").select(
        *key,
        F.when(both, json_object(**fields)).otherwise(F.coalesce(old, new)).alias("properties"),
        F.when(old.isNull(), season).otherwise(F.col("h.added_season")).alias("added_season"),
        F.col("h.changed_season").alias("_changed"),
        old.alias("_old"),
    )
    changed = F.when(F.col("_old") != F.col("properties"), season).otherwise(F.col("_changed"))
    return merged.withColumn("changed_season", changed).drop("_changed", "_old")
