"""Input table schemas. All columns are nullable: keys are validated by checks, not enforced."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Suffixes of the away and home columns in a wide game row.
AWAY = "ag"
HOME = "hg"


def table(**columns: DataType) -> StructType:
    """Build a schema with the given columns, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to data types, as accepted by ``table``."""
    return {field.name: field.dataType for field in schema}


def deduplicate_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Append underscores to empty, duplicate and reserved names. Case-insensitive, like Spark."""
    seen, unique_names = {"", *reserved}, []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


_SHOOTING_STATS = (
    "fgm",
    "fga",
    "fg_pct",
    "fg3m",
    "fg3a",
    "fg3_pct",
    "ftm",
    "fta",
    "ft_pct",
)
_NON_SHOOTING_STATS = ("oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf")

# One team's stats for one game.
SIDE = table(
    season_id=BIGINT,
    team_id=BIGINT,
    team_abbreviation=STRING,
    team_name=STRING,
    game_date=DATE,
    matchup=STRING,
    wl=STRING,
    min=BIGINT,
    pts=BIGINT,
    **{name: DOUBLE if name.endswith("_pct") else BIGINT for name in _SHOOTING_STATS},
    **dict.fromkeys(_NON_SHOOTING_STATS, BIGINT),
    plus_minus=DOUBLE,
)

TEAM_GAMES = table(game_id=STRING, **columns_of(SIDE))

GAMES = table(
    game_id=STRING,
    **{
        f"{field.name}_{side}": field.dataType
        for field in SIDE
        for side in (AWAY, HOME)
    },
)

# Delivered rows store the game date as epoch milliseconds.
GAME_LOG = table(
    delivery_id=BIGINT,
    received_at=TIMESTAMP,
    **(columns_of(TEAM_GAMES) | {"game_date": BIGINT}),
)

PLAYERS_FACT = table(
    game_id=STRING,
    team_id=BIGINT,
    team_abbreviation=STRING,
    team_city=STRING,
    player_id=BIGINT,
    player_name=STRING,
    nickname=STRING,
    start_position=STRING,
    remark=STRING,
    min=STRING,
    **dict.fromkeys(
        (*_SHOOTING_STATS, *_NON_SHOOTING_STATS, "pts", "plus_minus"), DOUBLE
    ),
)

# Box-score columns whose feed header differs from the column name.
BOX_SCORE_HEADERS = {"tov": "TO", "remark": "COMMENT"}

PLAYERS = table(
    id=BIGINT, full_name=STRING, first_name=STRING, last_name=STRING, is_active=BOOLEAN
)

TEAMS = table(
    id=BIGINT,
    full_name=STRING,
    abbreviation=STRING,
    nickname=STRING,
    city=STRING,
    state=STRING,
    year_founded=BIGINT,
)

TEAMS_DICTIONARY = table(
    team_id=BIGINT,
    team_abbr=STRING,
    team_name=STRING,
    conference=STRING,
    division=STRING,
)

SEASONS = table(
    season_id=BIGINT,
    season_label=STRING,
    start_year=BIGINT,
    end_year=BIGINT,
    is_active=BOOLEAN,
)

SCORING_TIERS = table(
    tier=STRING, min_points=BIGINT, max_points=BIGINT, description=STRING
)

LOOKUP_FILES = table(file_name=STRING, file_text=STRING)

GAME_LOG_RESPONSES = table(
    response_id=BIGINT,
    fetched_at=TIMESTAMP,
    league=STRING,
    season=STRING,
    season_type=STRING,
    payload=STRING,
)

BOX_SCORE_RESPONSES = table(
    response_id=BIGINT, fetched_at=TIMESTAMP, game_id=STRING, payload=STRING
)

SEASON_PAGES = table(
    fetch_id=BIGINT, fetched_at=TIMESTAMP, url=STRING, status=IntegerType(), html=STRING
)

INPUT_TABLES = {
    "games": GAMES,
    "players_fact": PLAYERS_FACT,
    "players": PLAYERS,
    "teams": TEAMS,
    "seasons": SEASONS,
    "teams_dictionary": TEAMS_DICTIONARY,
    "scoring_tiers": SCORING_TIERS,
    "lookup_files": LOOKUP_FILES,
    "game_log": GAME_LOG,
    "game_log_responses": GAME_LOG_RESPONSES,
    "box_score_responses": BOX_SCORE_RESPONSES,
    "season_pages": SEASON_PAGES,
}
