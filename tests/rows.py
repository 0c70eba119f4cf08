"""Test data builders. All teams, players, IDs and payloads are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopmart.models.lineage import Mart
from hoopmart.schemas import INPUT_TABLES

NAN = float("nan")
OPENING_DAY = date(2022, 10, 17)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    if isinstance(schema, str):
        schema = INPUT_TABLES.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def inputs(spark, **rows_by_table):
    """Return a DataFrame for every input table, empty unless rows are provided."""
    return {
        name: make_df(spark, name, rows_by_table.get(name, [])) for name in INPUT_TABLES
    }


def make_mart(spark, **rows_by_table):
    return Mart(inputs(spark, **rows_by_table))


def date_at_offset(offset):
    """Return the date ``offset`` days after opening day, which is a Monday."""
    return OPENING_DAY + timedelta(days=offset)


def timestamp_at_hour(hour):
    return datetime(2022, 10, 17, tzinfo=UTC) + timedelta(hours=hour)


def make_game(
    game_id,
    home_id,
    away_id,
    home_points=100,
    away_points=90,
    on=0,
    season=22022,
    **overrides,
):
    row = {"game_id": game_id, "pts_hg": home_points, "pts_ag": away_points}
    for suffix, team_id in (("hg", home_id), ("ag", away_id)):
        row[f"team_id_{suffix}"], row[f"team_name_{suffix}"] = (
            team_id,
            f"Team {team_id}",
        )
        row[f"season_id_{suffix}"], row[f"game_date_{suffix}"] = season, date_at_offset(
            on
        )
    return row | overrides


def make_stat_line(
    game_id, team_id, player_id, pts=10, clock="20:00", reb=1, ast=1, **overrides
):
    keys = {"game_id": game_id, "team_id": team_id, "player_id": player_id}
    return keys | {"pts": pts, "min": clock, "reb": reb, "ast": ast} | overrides


def make_payload(headers, rows):
    return json.dumps(
        {"resultSets": [{"name": "Lines", "headers": headers, "rowSet": rows}]}
    )


def make_game_log_response(
    response_id, hour, rows, league="L1", season="2022-23", kind="Regular Season"
):
    """Build a response from (game ID, team, matchup, points) rows, or a failed fetch's raw text."""
    if isinstance(rows, list):
        headers = ["GAME_ID", "TEAM_ID", "MATCHUP", "PTS", "SEASON_ID", "GAME_DATE"]
        rows = make_payload(headers, [[*row, "22022", "2022-10-17"] for row in rows])
    return (response_id, timestamp_at_hour(hour), league, season, kind, rows)


def make_box_score_response(response_id, hour, request_id, rows):
    """Build a response from (team, player, points) rows, or a failed fetch's raw text."""
    if isinstance(rows, list):
        headers = ["GAME_ID", "TEAM_ID", "PLAYER_ID", "PTS"]
        rows = make_payload(headers, [[request_id, *row] for row in rows])
    return (response_id, timestamp_at_hour(hour), request_id, rows)


def make_delivery(delivery_id, hour, game_id, team_id, matchup, pts=100, **overrides):
    keys = {
        "delivery_id": delivery_id,
        "received_at": timestamp_at_hour(hour),
        "game_id": game_id,
    }
    fields = {"team_id": team_id, "matchup": matchup, "pts": pts, "season_id": 22022}
    return (
        keys
        | fields
        | {"game_date": int(timestamp_at_hour(23).timestamp()) * 1000}
        | overrides
    )


def both_sides(game_id, home_id=1, away_id=2, home_points=100, away_points=90):
    return [
        (game_id, home_id, "H vs. A", home_points),
        (game_id, away_id, "A @ H", away_points),
    ]


def make_season(season_id, label=None):
    return {"season_id": season_id, "season_label": label or str(season_id)}


def make_league_with_quality_issues(spark):
    """Build inputs for four games whose stat lines contain one of each checked quality issue."""
    return inputs(
        spark,
        games=[
            make_game("1", 10, 20, 40, 34, fg_pct_hg=0.5, fg_pct_ag=0.25),
            make_game("2", 20, 10, 26, 20, on=2, fg_pct_hg=0.75, fg_pct_ag=NAN),
            make_game("3", 30, 20, 35, 12, on=9),
            make_game("4", 10, 30, 9, 8, on=370, season=22023),
        ],
        players_fact=[
            make_stat_line("1", 10, 1, 30, "36:30", 5, 4),
            make_stat_line("1", 10, 2, 10, "48:00", 3, 2),
            make_stat_line("1", 20, 3, 29, "30:15", 7, 1),
            make_stat_line("1", 20, 4, None, None, None, None),
            make_stat_line("2", 10, 1, 20, "53:00", 7, 6),
            make_stat_line("2", 20, 3, 20, "24.000000:45", 5, 3),
            make_stat_line("2", 20, 4, 0, "0:30", 0, 0),
            make_stat_line("3", 30, 1, 31, "40:00", 9, 2),
            make_stat_line("3", 30, 99, 4, "10:00", 1, 1),
            make_stat_line("4", 10, 2, 9, "61:00", 2, 1),
            make_stat_line("4", 30, 1, 8, "20:00", 1, 0),
        ],
        players=[{"id": n, "full_name": f"Player {n}"} for n in (1, 2, 3, 4)],
        teams=[
            {"id": n, "full_name": f"Team {n}", "abbreviation": f"T{n}"}
            for n in (10, 20, 30)
        ],
        seasons=[make_season(2022, "2022/23")],
        lookup_files=[("tiers.csv", "tier,low\nhigh,20\n")],
    )
