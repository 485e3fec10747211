"""Find companies that are mentioned in the same news articles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.components import connected_components
from quotemill.operators.joins import BLOCK_ROWS, generate_candidate_pairs, salted_join
from quotemill.operators.mentions import get_name_keys
from quotemill.operators.ordering import top_n_per_key
from quotemill.session import checkpoint

MIN_SHARED_ARTICLES = 3


def find_co_mentioned_names(
    mentions: DataFrame,
    min_shared: int = MIN_SHARED_ARTICLES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return all pairs `name_a` <= `name_b` that share at least `min_shared` articles, with the shared count.

    Each name is also paired with itself through its own articles, which links its share classes.

    This is a set overlap join with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each name's suffix
    holds up to `min_shared - 1` of its articles, those that mention the most names; the rest form its prefix.
    Any qualifying pair still shares an article in both prefixes, so a round-up of thousands of companies
    generates no candidate pairs. Suffix articles are counted afterwards, for the candidates only.
    """
    members = checkpoint(_group_by_name_set(mentions))
    prefixes = checkpoint(
        salted_join(
            members,
            _compute_prefix_limits(members, min_shared),
            ["name_key"],
            "line_up",
        )
        .filter((F.col("crowding") <= F.col("limit")) & (F.col("crowding.names") > 1))
        .drop("crowding")
    )

    # Both prefixes are complete up to the lower limit, so only the suffix of the name with that limit is left to check.
    a, b = F.col("a"), F.col("b")
    a_has_lower_limit = a["limit"] <= b["limit"]
    candidates = (
        generate_candidate_pairs(prefixes, ["line_up"], "name_key", block_rows)
        .groupBy(
            a["name_key"].alias("name_a"),
            b["name_key"].alias("name_b"),
            F.when(a_has_lower_limit, a).otherwise(b)["set_aside"].alias("set_aside"),
            F.when(a_has_lower_limit, b).otherwise(a)["name_key"].alias("name_key"),
        )
        .agg(F.sum(a["articles"]).alias("in_prefixes"))
    )
    pairs = (
        candidates.withColumn("line_up", F.explode_outer("set_aside"))
        .join(members, ["line_up", "name_key"], "left")
        .groupBy("name_a", "name_b")
        .agg(
            (F.max("in_prefixes") + F.coalesce(F.sum("articles"), F.lit(0))).alias(
                "shared_articles"
            )
        )
    )
    self_pairs = members.groupBy("name_key").agg(
        F.col("name_key").alias("name_b"), F.sum("articles")
    )
    return checkpoint(
        pairs.union(self_pairs).filter(F.col("shared_articles") >= min_shared)
    )


def _group_by_name_set(mentions: DataFrame) -> DataFrame:
    """Return one row per name in each distinct name set, with the set's ID (`line_up`) and its `articles` count.

    An article duplicated under many IDs is therefore paired only once. The size of each collected name
    list is bounded by the length of the article's text.
    """
    return (
        mentions.groupBy("article_id")
        .agg(F.sort_array(F.collect_list("name_key")).alias("names"))
        .groupBy("names")
        .agg(F.min("article_id").alias("line_up"), F.count("*").alias("articles"))
        .withColumn("crowding", F.struct(F.size("names").alias("names"), "line_up"))
        .select("line_up", "articles", "crowding", F.explode("names").alias("name_key"))
    )


def _compute_prefix_limits(members: DataFrame, min_shared: int) -> DataFrame:
    """Compute each name's prefix `limit` and the IDs of the name sets in its suffix (`set_aside`).

    The limit is the largest sort key (`crowding`) in the prefix, or null if the name has too few articles.
    """
    is_in_prefix = (
        F.sum("articles").over(Window.partitionBy("name_key").orderBy("place"))
        >= min_shared
    )
    return (
        top_n_per_key(members, ["name_key"], [F.desc("crowding")], min_shared)
        .withColumn("is_kept", is_in_prefix)
        .groupBy("name_key")
        .agg(
            F.max(F.when(F.col("is_kept"), F.col("crowding"))).alias("limit"),
            F.sort_array(
                F.collect_list(F.when(~F.col("is_kept"), F.col("line_up")))
            ).alias("set_aside"),
        )
    )


def expand_to_ticker_pairs(name_pairs: DataFrame, companies: DataFrame) -> DataFrame:
    """Expand the output of `find_co_mentioned_names` to ticker pairs, with `ticker_a` < `ticker_b`."""
    name_keys = get_name_keys(companies)
    left_ticker = F.col("one")
    right_ticker = F.col("other")
    with_left_ticker = salted_join(
        name_pairs, name_keys.toDF("one", "name_a"), ["name_a"], "name_b"
    )
    return (
        salted_join(
            with_left_ticker, name_keys.toDF("other", "name_b"), ["name_b"], "one"
        )
        .filter((F.col("name_a") != F.col("name_b")) | (left_ticker < right_ticker))
        .select(
            F.least(left_ticker, right_ticker).alias("ticker_a"),
            F.greatest(left_ticker, right_ticker).alias("ticker_b"),
            "shared_articles",
        )
    )


def find_co_mention_groups(name_pairs: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's degree (`links`) and the minimum ticker and size of its connected component.

    The graph is built on names weighted by their ticker counts, so ticker pairs are never materialised.
    """
    name_keys = get_name_keys(companies)
    name_stats = name_keys.groupBy("name_key").agg(
        F.min("ticker").alias("lowest"), F.count("*").alias("tickers")
    )
    is_self_pair = F.col("name_a") == F.col("name_b")
    edges = name_pairs.filter(~is_self_pair).select("name_a", "name_b")
    neighbours = (
        name_pairs.select("name_a", "name_b")
        .union(edges.select("name_b", "name_a"))
        .toDF("node", "name_key")
    )
    weighted_neighbours = salted_join(neighbours, name_stats, ["name_key"], "node")
    # Every linked name is its own neighbour, so subtract 1 to exclude the company itself.
    degrees = weighted_neighbours.groupBy("node").agg(
        (F.sum("tickers") - 1).alias("links")
    )
    members = checkpoint(
        degrees.join(connected_components(edges), "node", "left")
        .select(
            F.col("node").alias("name_key"),
            "links",
            F.coalesce("component", "node").alias("component"),
        )
        .join(name_stats, "name_key")
    )
    group_stats = members.groupBy("component").agg(
        F.min("lowest").alias("group_ticker"), F.sum("tickers").alias("group_size")
    )
    with_group_stats = salted_join(members, group_stats, ["component"], "name_key")
    return salted_join(
        name_keys, with_group_stats, ["name_key"], "ticker", "left"
    ).select(
        "ticker",
        F.coalesce("group_ticker", "ticker").alias("group_ticker"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )
