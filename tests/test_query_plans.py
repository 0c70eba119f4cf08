"""Properties of the physical plans that decide how the jobs behave on large input."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hoopmart.analytics import queries as analytics
from hoopmart.models.lineage import CURATED, MODELS, Mart
from hoopmart.operators.joins import flag_matches, repeated_join
from hoopmart.operators.sizing import MAX_BROADCAST_ROWS, broadcast_if_small
from hoopmart.plans import ingest
from hoopmart.quality.rules import report
from hoopmart.quality.suite import CheckSuite
from hoopmart.session import FORCE_SKEW_SPLIT
from hoopmart.sources import queries as sources
from hoopmart.sources.responses import BOX_SCORE_FEED, decode, parse
from hoopmart.sources.season_pages import season_tables
from tests.settings import NO_BROADCASTS, LOW_SKEW_THRESHOLDS, settings

UNTRUNCATED_PLAN_CONF = {
    "spark.sql.debug.maxToStringFields": "999",
    "spark.sql.maxMetadataStringLength": "9999",
}


@pytest.fixture
def tables(spark, data_dir):
    return Mart.from_folder(spark, data_dir)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        with settings(spark, UNTRUNCATED_PLAN_CONF):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the physical plan of every Parquet write and ``toArrow`` call during a test."""
    plans = []

    def capture_plans(cls, method_name, get_df):
        action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    capture_plans(type(spark.range(0)), "toArrow", lambda df: df)
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        yield plans


def count_exchanges_above(plan, scan_text):
    """Count the exchanges between the plan root and the scan node containing ``scan_text``."""
    depth, count = len(plan), 0
    for line in reversed(plan[: plan.index(scan_text)].splitlines()):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            depth = indent
            count = count + ("Exchange" in line)
    return count


def test_models_and_checks_avoid_forced_broadcasts_and_python_udfs(
    spark, tables, plan_of
):
    with settings(spark, NO_BROADCASTS):
        plans = [plan_of(tables[name]) for name in (*MODELS, *CURATED)]
        plans.append(plan_of(report(CheckSuite(tables).standard_checks())))
    assert not re.findall("Broadcast|Cartesian|Python|MapIn|Window", "".join(plans))


def test_games_union_scans_once_and_prunes_columns(tables, plan_of):
    plan = plan_of(tables["games_union"].select("points"))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "pts_ag:bigint,pts_hg:bigint"
    ]
    assert "Exchange" not in plan


def test_null_points_filter_is_pushed_down(tables, plan_of):
    assert re.search(
        r"PushedFilters: \[[^]]*IsNotNull\(pts\)", plan_of(tables["fct_player_games"])
    )


def test_clock_strings_and_json_rows_are_parsed_once(tables, plan_of):
    assert plan_of(tables["clean_player_games"]).count("RLIKE") == 1
    decoded_df = decode(parse(tables["box_score_responses"]), BOX_SCORE_FEED)
    assert plan_of(decoded_df).count("from_json(ArrayType") == 1


def test_season_leaders_applies_window_group_limit_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(analytics.season_leaders(spark, data_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_flag_matches_uses_skew_join_for_hot_key(spark, plan_of):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(60_000).select("id", key)
    with settings(spark, LOW_SKEW_THRESHOLDS):
        flagged_df = flag_matches(
            skewed_df, skewed_df.where("id < 5000"), ["key"], "known"
        )
        assert len(flagged_df.collect()) == 60_000
        assert "skew=true" in plan_of(flagged_df)


@pytest.mark.parametrize("forced", ["true", "false"])
def test_player_report_uses_skew_join_for_skewed_game_id(
    spark, tables, plan_of, forced
):
    stat_exprs = [f"double(id) AS {name}" for name in ("pts", "reb", "ast")]
    game_id = "string(if(id % 3 = 0, 0, id)) AS game_id"
    facts_df = spark.range(60_000).selectExpr(
        game_id, "1L AS player_id", "1L AS team_id", *stat_exprs
    )
    tables["fct_player_games"] = facts_df
    tables["games_union"] = spark.range(50).selectExpr(
        "string(id) AS game_id", "2022 AS season_id"
    )
    tables["dim_players"] = spark.range(3).selectExpr(
        "id AS player_id", "'' AS full_name"
    )
    tables["dim_teams"] = spark.range(3).selectExpr("id AS team_id", "'' AS team_name")
    with settings(spark, LOW_SKEW_THRESHOLDS | {FORCE_SKEW_SPLIT: forced}):
        player_report_df = tables["rpt_player_season_stats"]
        assert len(player_report_df.collect()) == 1
        assert "skew=true" in plan_of(player_report_df)


def test_repeated_join_salts_hot_key_and_shuffles_only_vector(spark, plan_of):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id % 100) AS key")
    vector_df = spark.range(100).selectExpr("id AS key", "id * 2 AS value")
    with (
        settings(spark, NO_BROADCASTS),
        repeated_join(skewed_df, ["key"], MAX_BROADCAST_ROWS + 1, task_rows=50) as join,
    ):
        joined_df = join(vector_df).withColumn("task", F.spark_partition_id())
        pdf = joined_df.toPandas()
        plan_above_cache = plan_of(joined_df).partition("InMemoryTableScan")[0]
    assert sorted(pdf.id) == list(range(6000)) and (pdf.value == 2 * pdf.key).all()
    assert pdf.task.value_counts().max() < 1500
    assert "Exchange" not in plan_above_cache


def test_only_inputs_within_row_limit_are_broadcast(spark):
    small_df = spark.range(100_000)
    large_df = spark.range(10**12)
    assert broadcast_if_small(small_df, 100_000) is not small_df
    assert broadcast_if_small(large_df, MAX_BROADCAST_ROWS + 1) is large_df


def test_payload_is_parsed_once_and_shuffled_once(spark, tables, warehouse, plans_run):
    with settings(spark, NO_BROADCASTS):
        ingest.ingest_box_scores(tables, warehouse)
    payload_plans = [
        plan
        for plan in plans_run
        if re.search("responses.parquet.*payload:string", plan)
    ]
    assert [plan.count("regexp_replace(payload") > 0 for plan in payload_plans] == [
        True,
        True,
    ]
    assert sum("regexp_replace(payload" in plan for plan in plans_run) == 2
    assert [
        count_exchanges_above(plan, "payload:string") for plan in payload_plans
    ] == [0, 1]


def test_pivot_aggregates_once(spark, data_dir, plans_run):
    sources.pivot_game_sides(spark, data_dir)
    assert "".join(plans_run).count("partial_max_by") == 1
    assert sum("partial_min" in plan for plan in plans_run) == 1


def test_check_suite_scans_fact_table_four_times(spark, tables, warehouse, plans_run):
    tables["fct_player_games"] = warehouse.replace("facts", tables["fct_player_games"])
    for name in ("fct_player_season", "rpt_player_season_stats"):
        tables[name] = warehouse.replace(name, tables[name])
    plans_run.clear()
    assert CheckSuite.run(tables).count() == 32
    assert "".join(plans_run).count("/facts.parquet") == 4


def test_status_filter_is_pushed_down_to_html_scan(tables, plan_of):
    plan = plan_of(season_tables(tables["season_pages"]))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(status,200\).*html:string", plan)
