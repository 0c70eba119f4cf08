"""Run checks and audits on a folder of input tables. A check passes if it finds no violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.models.lineage import SOURCES, Mart
from hoopmart.operators.reshape import union_batches, explode_variants
from hoopmart.quality import audits, consistency, feeds
from hoopmart.quality.rules import Check, report
from hoopmart.quality.suite import CheckSuite
from hoopmart.sources.game_log import get_complete_games
from hoopmart.sources.responses import FEEDS
from hoopmart.sources.tables import InputFolder
from hoopmart.storage.scratch import stage, temporary_stages
from hoopmart.storage.warehouse import Warehouse

_FACT_KEYS = ["game_id", "player_id", "team_id"]


@temporary_stages()
def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 32 standard checks and return their failure counts as a materialized table."""
    mart = Mart.from_folder(spark, data_dir)
    mart["fct_player_games"] = stage(mart["fct_player_games"])
    return Warehouse.scratch(spark).replace("quality_report", CheckSuite.run(mart))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column."""
    return report(_load_suite(spark, data_dir).not_null()).drop("rule", "passed")


def check_unique_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids in the player and team dimensions."""
    return union_batches(
        _violations_by_value(check, "id").drop("column_name")
        for check in _load_suite(spark, data_dir).unique_dimension_keys()
    )


def check_unique_fact_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate composite keys in the fact table."""
    return _load_suite(spark, data_dir).unique_fact_key().violations()


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned fact rows, once per unmatched player or team foreign key."""
    mart = Mart.from_folder(spark, data_dir)
    mart["fct_player_games"] = stage(mart["fct_player_games"].select(*_FACT_KEYS))
    return union_batches(
        check.violations().select(
            F.lit(check.column_name).alias("column_name"), *_FACT_KEYS
        )
        for check in CheckSuite(mart).relationships()
    )


def check_stat_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per out-of-range stat in the fact table, using a single scan."""
    checks = _load_suite(spark, data_dir).stat_ranges()
    variants = [
        {
            "column_name": F.lit(check.column_name),
            "observed": F.when(check.broken, F.col(check.column_name)),
        }
        for check in checks
    ]
    violations = explode_variants(checks[0].rows, *variants, keep=_FACT_KEYS).filter(
        F.col("observed").isNotNull()
    )
    return violations.select("column_name", *_FACT_KEYS, "observed")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid home/away, result and starting position codes, with their row counts."""
    suite = _load_suite(spark, data_dir)
    checks = [suite.side_codes(), *suite.source_codes()]
    return union_batches(_violations_by_value(check, "observed") for check in checks)


def check_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games whose fact rows do not cover both the home and away sides."""
    return _load_suite(spark, data_dir).both_sides().violations()


def check_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose minutes played exceed regulation time."""
    return _load_suite(spark, data_dir).minutes().violations()


def check_points_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team games whose total player points do not reconcile with the team score."""
    return _load_suite(spark, data_dir).points_reconcile().violations()


def check_unique_player_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (game, player) pairs in the fact table, including null player ids."""
    return _load_suite(spark, data_dir).unique_player_game().violations()


def check_season_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the player season table and the player report."""
    violations = union_batches(
        check.violations().withColumn("table_name", F.lit(check.table_name))
        for check in _load_suite(spark, data_dir).season_grain()
    )
    season = F.coalesce("season", F.col("season_id").cast("string")).alias("season")
    return violations.select("table_name", season, "player_id", "team_id", "row_count")


def check_line_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box-score lines with internally inconsistent stats."""
    return consistency.find_line_inconsistencies(
        InputFolder(spark, data_dir)["players_fact"]
    )


def check_sides_agree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored games with inconsistent home and away values."""
    return consistency.find_game_inconsistencies(InputFolder(spark, data_dir)["games"])


def clock_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the clock formats in box-score lines and report whether each can be parsed."""
    return consistency.profile_clock_formats(
        InputFolder(spark, data_dir)["players_fact"]
    )


def game_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored values that merging the delivered games would change."""
    inputs = InputFolder(spark, data_dir)
    return feeds.find_game_corrections(
        inputs["games"], get_complete_games(inputs["game_log"])
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game-log delivery delays and correction counts per season."""
    return feeds.compute_delivery_delays(InputFolder(spark, data_dir)["game_log"])


def box_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-player changes between consecutive fetches of a box score."""
    return feeds.find_box_score_corrections(
        InputFolder(spark, data_dir)["box_score_responses"]
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and extra headers in the responses of each feed."""
    inputs = InputFolder(spark, data_dir)
    return union_batches(
        feeds.detect_schema_drift(inputs[feed.landing_table], feed) for feed in FEEDS
    )


def dropped_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the box-score lines excluded from the player report, by reason."""
    mart = Mart.from_folder(spark, data_dir)
    table_names = ("players_fact", "games_union", "dim_players", "dim_teams", "seasons")
    return audits.audit_dropped_lines(*[mart[name] for name in table_names])


def lookup_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-check box-score lines using columns and bounds from a manually maintained file."""
    inputs = InputFolder(spark, data_dir)
    return audits.build_range_report(
        inputs["players_fact"], audits.read_range_rules(inputs["lookup_files"])
    )


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every warehouse source column."""
    inputs = InputFolder(spark, data_dir)
    return union_batches(audits.profile_columns(inputs[name], name) for name in SOURCES)


def _load_suite(spark: SparkSession, data_dir: str) -> CheckSuite:
    return CheckSuite(Mart.from_folder(spark, data_dir))


def _violations_by_value(check: Check, value_alias: str) -> DataFrame:
    return check.violations().select(
        F.lit(check.table_name).alias("table_name"),
        F.lit(check.column_name).alias("column_name"),
        F.col(check.column_name).alias(value_alias),
        "row_count",
    )
