"""Tests for the physical plan properties that let queries scale to large, skewed tables."""

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.jobs.history import save_typed_copy
from quotemill.jobs.output import OutputPaths
from quotemill.operators.joins import salted_join
from quotemill.operators.mentions import NameIndex, expand_to_tickers
from quotemill.operators.pair_correlation import correlate_pairs
from quotemill.plans import (
    archive,
    forecasts,
    history,
    indicators,
    market,
    responses,
    streams,
    summary,
)
from quotemill.sources import files
from tests.helpers import (
    get_data_dir,
    bar_date,
    make_df,
    plans,
    get_shuffled_columns,
    collect_tuples,
)


def get_physical_plan(query, spark) -> str:
    return (
        query(spark, get_data_dir("sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        indicators.moving_averages,
        indicators.rsi_episodes,
        summary.dashboard_chart,
        forecasts.training_matrix,
        forecasts.linear_baseline,
        history.adjusted_history,
        history.period_bars,
        market.risk_profile,
    ],
)
def test_bars_are_deduplicated_before_single_shuffle_by_ticker(spark, query):
    plan = re.sub(r"#\d+", "", get_physical_plan(query, spark))
    assert re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan) == [
        "ticker",
        "ticker, trade_date",
    ]
    assert "partial_max_by" in plan
    assert not re.search("SinglePartition|Python|Arrow|Join", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark):
    expected_schema = (
        "ReadSchema: struct<row_id:bigint,ticker:string,trade_date:date,close:double>"
    )
    assert expected_schema in get_physical_plan(indicators.band_breakouts, spark)
    plan = get_physical_plan(archive.approx_unscored_words, spark)
    assert "EqualTo(language,pt)" in plan and "content" not in plan


@pytest.mark.parametrize(
    "query", [archive.news_match, archive.daily_sentiment, archive.sentiment_at_bars]
)
def test_name_matching_udf_runs_once_before_any_shuffle(spark, query):
    downstream, upstream = get_physical_plan(query, spark).split("ArrowEvalPython")
    assert "Exchange" not in upstream[: upstream.index("FileScan")]
    assert not re.search("NestedLoop|Cartesian", downstream)


@pytest.mark.parametrize(
    "query", [archive.latest_headlines, market.top_movers, summary.dashboard_kpis]
)
def test_top_n_queries_apply_map_side_window_group_limit(spark, query):
    assert re.search(r"WindowGroupLimit .*, Partial", get_physical_plan(query, spark))


def test_response_bodies_are_parsed_in_one_pass(spark, computed):
    articles = responses.news_json_scan(spark, get_data_dir("sf0.001"))
    assert plans(*computed, articles).count("news_responses.parquet") == 1
    assert (
        get_physical_plan(responses.approx_news_reach, spark).count(
            "coalesce(transform(array(from_json("
        )
        == 1
    )


def test_large_company_list_join_avoids_content_shuffle_and_skew(
    spark, configure, computed
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    companies = spark.range(9_000).selectExpr(
        "string(id) as ticker", "concat('Firm ', id, ' SA') as name"
    )
    articles = spark.range(9_000).selectExpr(
        "id as article_id",
        "concat('On firm ', if(id < 3000, 0, id), ' sa today') as content",
        *(
            "'pt' as language",
            "'' as title",
            "'' as source_name",
            "timestamp(null) as published_at",
        ),
    )
    matches = NameIndex(companies, max_broadcast_characters=0).ticker_mentions(articles)
    shuffled_columns = get_shuffled_columns(*computed, matches)
    assert "name_key" in shuffled_columns and "content" not in shuffled_columns
    partition_sizes = [
        row[1] for row in matches.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9_000 and max(partition_sizes) < 2_250


def test_name_with_many_share_classes_does_not_skew_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    companies = spark.range(20_000).selectExpr(
        "string(id) as ticker", "if(id < 0, 'Beta', 'Alfa') as name"
    )
    expanded = expand_to_tickers(
        make_df(spark, "name_key string, day int", [("alfa", 1), ("alfa", 2)]),
        companies,
    )
    partition_sizes = [
        row[1] for row in expanded.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 10_000


def test_refresh_scans_files_once_without_shuffling_raw_text(
    spark, configure, computed
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    history.history_refresh(spark, get_data_dir("sf0.001"))
    assert plans(*computed).count("FileScan binaryFile") == 1
    shuffled_columns = get_shuffled_columns(*computed)
    assert "close" in shuffled_columns and not shuffled_columns & {
        "content",
        "lines",
        "line",
    }


def test_company_view_filters_to_requested_tickers_before_shuffle(spark, computed):
    summary.dashboard_company_view(spark, get_data_dir("sf0.001"))
    (plan,) = (plans(df) for df in computed if "price_history" in plans(df))
    assert "LeftSemi" in plan[plan.index("hashpartitioning(ticker, trade_date") :]


def test_pair_correlation_shuffles_returns_once_per_block_pair(spark, computed):
    returns = np.random.default_rng(1).normal(size=(12, 30))
    rows = [
        (f"T{ticker:02}", bar_date(day + 1), value)
        for (ticker, day), value in np.ndenumerate(returns)
    ]
    ticker_pairs = [
        (f"T{a:02}", f"T{b:02}") for a, b in itertools.combinations(range(12), 2)
    ]
    pairs = make_df(
        spark,
        "ticker_a string, ticker_b string",
        [*ticker_pairs, ("T11", "unknown"), ("x", "y")],
    )
    actual = correlate_pairs(
        pairs,
        make_df(spark, "ticker string, trade_date date, day_return double", rows),
        20,
        5,
    )
    expected = [*np.corrcoef(returns)[np.triu_indices(12, 1)], None, None]
    assert [
        row[2] for row in collect_tuples(actual, *pairs.columns, "correlation")
    ] == pytest.approx(expected)
    assert not re.search(r"hashpartitioning\(ticker_[ab]", plans(actual))
    assert "series" not in get_shuffled_columns(*computed)


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(30_000).selectExpr("id", "if(id < 10000, 0, id) as key")
    joined = salted_join(skewed_df, spark.range(30_000).toDF("key"), ["key"], "id")
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 30_000 / 8 * 1.2
    )


def test_streaming_history_upsert_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr("quotemill.session._HELD_BYTES", 8 << 10, raising=False)
    merged = streams.stream_history_upsert(spark, get_data_dir("sf0.001"))
    downstream, upstream = plans(merged).split("Exchange")
    assert "max_by" in downstream and "Aggregate" not in upstream
    stored_bytes = sum(files.size(spark, path) for path in merged.inputFiles())
    assert int(re.search(r"trade_date, (\d+)\)", upstream)[1]) >= stored_bytes // (
        8 << 10
    )


def test_small_history_files_are_packed_into_few_partitions(
    spark, configure, computed, tmp_path
):
    settings = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.openCostInBytes": "4m",
    }
    configure(settings)
    cores = spark.sparkContext.defaultParallelism
    company_rows = [(f"T{i}", f"Company {i}", i) for i in range(20 * cores)]
    (tmp_path / "history").mkdir()
    for ticker, _, close in company_rows:
        (tmp_path / "history" / f"{ticker}_historico.csv").write_text(
            f"Date,Close\n{bar_date(1)},{close}\n"
        )
    companies = make_df(spark, "companies", company_rows)
    feed = make_df(spark, "quote_feed", [])
    bars = save_typed_copy(
        companies, feed, bar_date(1), OutputPaths(str(tmp_path))
    ).bars
    assert dict(collect_tuples(bars, "ticker", "close")) == {
        ticker: close for ticker, _, close in company_rows
    }
    leaf_nodes = computed[1]._jdf.queryExecution().analyzed().collectLeaves()
    assert leaf_nodes.last().rdd().getNumPartitions() <= cores + 1
    assert {key: spark.conf.get(key) for key in settings} == settings
