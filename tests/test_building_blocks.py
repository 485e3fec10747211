"""Tests that compare skew-resistant operators with brute force, using thresholds low enough to trigger splitting."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotemill.operators import co_mentions
from quotemill.operators.bars import quotes_to_bars
from quotemill.operators.components import connected_components
from quotemill.operators.joins import (
    asof_join,
    generate_candidate_pairs,
    can_broadcast,
    salted_join,
    bloom_prefilter,
)
from quotemill.operators.ordering import keep_latest, with_global_row_number
from quotemill.operators.revisions import track_versions
from quotemill.plans import history_sql
from quotemill.schemas import BAR_SCHEMA
from quotemill.sources.tables import read_table
from tests.helpers import (
    assert_tables_equal,
    bar_date,
    make_df,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_keep_latest_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "key string, seq int, a int, b int",
        [("k", 1, 1, 1), ("k", 3, None, 3), ("k", 2, 2, None)],
    )
    assert collect_tuples(keep_latest(df, ["key"], "seq"), "seq", "a", "b") == [
        (3, None, 3)
    ]


def test_global_row_number_spans_partitions(spark, many_partitions):
    values = random.Random(1).sample(range(10_000), 300)
    df = make_df(spark, "value int, size int", [(value, 2) for value in values])
    assert collect_tuples(
        with_global_row_number(df, ["value"], "place"), "place", "value"
    ) == list(enumerate(sorted(values), 1))
    weighted = with_global_row_number(df, [F.desc("value")], "place", weight="size")
    assert collect_tuples(weighted, "place", "value") == list(
        zip(range(1, 600, 2), sorted(values, reverse=True))
    )


@pytest.mark.parametrize("broadcast_limit", ["1m", "10"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, configure, how, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    df = make_df(
        spark,
        "id int, key string",
        list(enumerate(["hot"] * 900 + [None] * 300 + ["rare", "unknown"])),
    )
    lookup = make_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 5), ("rare", 2), ("unused", 3), (None, 4)],
    )
    assert_tables_equal(
        salted_join(df, lookup, ["key"], "id", how), df.join(lookup, "key", how)
    )


@pytest.mark.parametrize("broadcast_limit", ["1m", "-1"])
def test_salted_join_evaluates_input_once(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    df = (
        spark.range(2_000)
        .mapInArrow(count_rows, "id bigint")
        .withColumn("key", F.col("id") % 3)
    )
    assert (
        salted_join(df, spark.range(3).toDF("key"), ["key"], "id").count()
        == rows_evaluated.value
        == 2_000
    )


def test_can_broadcast_accounts_for_string_and_array_sizes(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert can_broadcast(spark.range(10).selectExpr("id", "'short'"))
    assert not can_broadcast(spark.range(10).selectExpr("id", "repeat('long', 50)"))
    assert not can_broadcast(spark.range(10).selectExpr("sequence(1, 100)"))


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(0, 20_000, 100)
    filtered = bloom_prefilter(spark.range(20_000), keys, "id", words=64)
    assert keys.subtract(filtered).isEmpty() and filtered.count() < 2_000


@pytest.mark.parametrize(
    ("forward", "expected"),
    [(False, [None, 10, 10, None, None]), (True, [10, 10] + [None] * 3)],
)
def test_asof_join_matches_nearest_row_even_if_value_is_null(spark, forward, expected):
    left_df = make_df(
        spark, "ticker string, day date", [("A", bar_date(i)) for i in range(1, 6)]
    )
    right_rows = [
        ("A", bar_date(2), 10),
        ("A", bar_date(4), None),
        ("B", bar_date(3), 30),
    ]
    joined = asof_join(
        left_df,
        make_df(spark, "ticker string, day date, value int", right_rows),
        "day",
        forward,
    )
    assert [value for _, value in collect_tuples(joined, "day", "value")] == expected


def test_large_bucket_generates_each_candidate_pair_once(spark):
    buckets = {"large": range(30), "small": range(2), "lone": range(1)}
    members = make_df(
        spark,
        "bucket string, id int",
        [(name, id_) for name, ids in buckets.items() for id_ in ids],
    )
    pairs = generate_candidate_pairs(
        members, ["bucket"], "id", block_rows=4
    ).selectExpr("bucket", "a.id as a", "b.id as b")
    expected = [
        (name, *pair)
        for name, ids in buckets.items()
        for pair in itertools.combinations(ids, 2)
    ]
    assert collect_tuples(pairs, "bucket", "a", "b") == expected


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(2).sample(range(200), 200)
    hub_edges = [(500, spoke) for spoke in range(300, 400)]
    edges = make_df(
        spark,
        "one int, other int",
        [*itertools.pairwise(chain), *hub_edges, *hub_edges, (900, 900), (702, 701)],
    )
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([*range(300, 400), 500], 300)
        | {701: 701, 702: 701}
    )
    assert collect_tuples(connected_components(edges), "node", "component") == sorted(
        expected.items()
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_co_mention_counts_match_brute_force(spark, min_shared):
    rng = random.Random(3)
    articles = [
        sorted(
            rng.sample("abcdefghijklmnopqrstuvwxyz", rng.choice([1, 1, 2, 3, 4, 14]))
        )
        for _ in range(40)
    ]
    articles += rng.choices(articles, k=20)
    rows = [
        (article_id, name)
        for article_id, names in enumerate(articles)
        for name in names
    ]
    counts = Counter(
        pair
        for names in articles
        for pair in itertools.combinations_with_replacement(names, 2)
    )
    pairs = co_mentions.find_co_mentioned_names(
        make_df(spark, "article_id bigint, name_key string", rows),
        min_shared,
        block_rows=3,
    )
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_shared
    )
    assert collect_tuples(pairs, "name_a", "name_b", "shared_articles") == expected


def test_articles_mentioning_all_companies_are_counted_without_pair_explosion(spark):
    # Generating all name pairs for these two articles would produce ten billion rows.
    high_fanout_mentions = spark.range(100_000).selectExpr(
        "explode(array(1L, 2L)) as article_id", "string(id) as name_key"
    )
    regular_mentions = make_df(
        spark, "article_id bigint, name_key string", [(3, "7"), (3, "8")]
    )
    pairs = co_mentions.find_co_mentioned_names(
        high_fanout_mentions.union(regular_mentions)
    )
    assert collect_tuples(pairs, "name_a", "name_b", "shared_articles") == [
        ("7", "7", 3),
        ("7", "8", 3),
        ("8", "8", 3),
    ]


def test_duplicate_articles_generate_name_pairs_once(spark):
    # Generating name pairs for every duplicate would produce 250 million rows.
    duplicates = spark.range(2_000 * 500).selectExpr(
        "id div 500 as article_id", "string(id % 500) as name_key"
    )
    counts = (
        co_mentions.find_co_mentioned_names(duplicates)
        .groupBy("shared_articles")
        .count()
    )
    assert collect_tuples(counts, "shared_articles", "count") == [
        (2_000, 500 * 501 // 2)
    ]


@pytest.mark.parametrize("slice_rows", [2, 7])
def test_track_versions_merges_hot_key_versions_across_slices(spark, slice_rows):
    rng = random.Random(4)
    closes = [
        close
        for _ in range(60)
        for close in [rng.choice([1.0, 2.0, None])] * rng.choice([1, 1, 2, 20])
    ]
    deliveries = list(
        zip(sorted(rng.sample(range(-99, 2 * len(closes)), len(closes))), closes)
    )
    rows = [
        {"ticker": "A", "trade_date": bar_date(1), "seq": seq, "close": close}
        for seq, close in deliveries
    ]
    runs = [
        list(run)
        for _, run in itertools.groupby(deliveries, key=lambda delivery: delivery[1])
    ]
    to_seqs = [run[0][0] for run in runs[1:]] + [None]
    expected = [
        (version, *run[0], to_seq, len(run))
        for version, (run, to_seq) in enumerate(zip(runs, to_seqs), 1)
    ]
    versions = track_versions(
        make_df(spark, f"{BAR_SCHEMA}, seq bigint", rows), slice_rows
    )
    assert (
        collect_tuples(versions, "version", "from_seq", "close", "to_seq", "deliveries")
        == expected
    )


def test_track_versions_handles_mixed_hot_and_regular_keys(spark, odd_dir):
    versions = track_versions(
        quotes_to_bars(read_table(spark, odd_dir, "quote_feed")), slice_rows=3
    )
    assert_tables_equal(versions, run_sql(history_sql.BAR_VERSIONS, odd_dir))
