"""Language and tool popularity: rankings, shares and trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    lag,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from tallyloom.analyses.headline import TOP_IDES, TOP_LANGUAGES
from tallyloom.layout import LIST_QUESTIONS, MIN_GROUP_SIZE
from tallyloom.operators.aggregates import (
    count_values,
    filter_by_min_group_size,
    aggregate_by_set_member,
)
from tallyloom.operators.cleaning import (
    explode_answers,
    explode_questions,
    trim_and_drop_missing,
    with_item_sets,
)
from tallyloom.operators.ordering import descending_order, top_k_per_group
from tallyloom.operators.pagerank import pagerank
from tallyloom.operators.scans import with_running_totals
from tallyloom.workspace import checkpoint


def mention_ranking(
    responses: DataFrame, questions: Sequence[str] = LIST_QUESTIONS
) -> DataFrame:
    """Rank all items of each list question by mentions, including rare write-ins, with their cumulative share."""
    counts = count_values(
        explode_questions(responses, [], questions), "question", "item"
    )
    order = descending_order("mentions", "item")
    ranked = with_running_totals(
        counts, ["question"], order, place=lit(1), covered=col("mentions")
    )
    share = col("covered") / col("total_covered")
    return ranked.select(
        "question", "item", "mentions", "place", share.alias("cumulative_share")
    )


def top_languages_by_country(responses: DataFrame, k: int = TOP_LANGUAGES) -> DataFrame:
    """Return the top ``k`` languages per country, with their share of that country's mentions."""
    answers = trim_and_drop_missing(responses, ["country"]).select(
        "country", "languages"
    )
    counts = checkpoint(
        count_values(
            explode_answers(answers, "languages", name="language"),
            "country",
            "language",
        )
    )
    totals = counts.groupBy("country").agg(F.sum("mentions").alias("total"))
    top_ranked = top_k_per_group(
        counts, ["country"], descending_order("mentions", "language"), k
    )
    share = col("mentions") / col("total")
    return top_ranked.join(totals, "country").select(
        "country", "place", "language", "mentions", share.alias("share")
    )


def top_ides_by_language(
    responses: DataFrame, k: int = TOP_IDES, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return the top ``k`` IDEs among the users of each language."""
    users = with_item_sets(responses, ["languages", "ides"]).select(
        explode("languages").alias("language"), "ides"
    )
    counts = aggregate_by_set_member(
        users, "ides", "ide", ["language"], users=count("*")
    ).withColumnRenamed("base_users", "base")
    eligible = filter_by_min_group_size(counts, "base", min_count)
    top_ranked = top_k_per_group(
        eligible, ["language"], descending_order("users", "ide"), k
    )
    return top_ranked.select(
        "language",
        "place",
        "ide",
        "users",
        "base",
        (col("users") / col("base")).alias("share"),
    )


def language_trend(responses: DataFrame, min_count: int = MIN_GROUP_SIZE) -> DataFrame:
    """Compute users, share, rank and share change per wave for languages with at least ``min_count`` total users."""
    item_sets = with_item_sets(responses, ["languages"])
    counts = aggregate_by_set_member(
        item_sets, "languages", "language", ["wave"], users=count("*")
    )
    waves = counts.select(collect_set(struct("wave", "base_users"))).scalar()
    eligible = (
        counts.groupBy("language")
        .agg(
            F.sum("users").alias("n"),
            map_from_entries(collect_list(struct("wave", "users"))).alias("by_wave"),
        )
        .filter(col("n") >= min_count)
    )
    share = col("users") / col("base_users")
    previous_share = lag(share).over(Window.partitionBy("language").orderBy("wave"))
    series = checkpoint(
        eligible.withColumn("waves", waves)
        .select("language", "by_wave", inline("waves"))
        .select(
            "language",
            "wave",
            "base_users",
            zeroifnull(try_element_at("by_wave", "wave")).alias("users"),
        )
        .withColumns({"share": share, "share_change": share - previous_share})
    )
    # Rank distinct user counts to bound the window: m mentions yield at most sqrt(2m), regardless of language count.
    preceding = (
        Window.partitionBy("wave")
        .orderBy(desc("users"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        series.groupBy("wave", "users")
        .count()
        .withColumn("place", zeroifnull(F.sum("count").over(preceding)) + 1)
    )
    return series.join(ranks, ["wave", "users"]).select(
        "language", "wave", "users", "share", col("place").cast("int"), "share_change"
    )


def language_loyalty(
    responses: DataFrame, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute, per language, the share of users who want to keep using it and of non-users who want to adopt it."""
    item_sets = with_item_sets(responses, ["languages", "wanted_languages"])
    is_used, is_wanted = (
        array_contains(column, col("language"))
        for column in ("languages", "wanted_languages")
    )
    counts = aggregate_by_set_member(
        item_sets.withColumn("named", array_union("languages", "wanted_languages")),
        "named",
        "language",
        n=count("*"),
        users=count_if(is_used),
        stayers=count_if(is_used & is_wanted),
    )
    n_potential_users = col("n") - col("users")
    return filter_by_min_group_size(counts, "n", min_count).select(
        "language",
        "users",
        "stayers",
        n_potential_users.alias("newcomers"),
        try_divide("stayers", "users").alias("loyalty"),
        try_divide(n_potential_users, col("base_n") - col("users")).alias("appeal"),
    )


def language_pull_rank(responses: DataFrame, damping: float = 0.85) -> DataFrame:
    """Run PageRank on the graph with edges from each language a respondent uses to each new language they want."""
    item_sets = with_item_sets(responses, ["languages", "wanted_languages"])
    wanted_only = array_except("wanted_languages", "languages")
    patterns = item_sets.groupBy(
        sort_array("languages").alias("used"), sort_array(wanted_only).alias("new")
    ).count()
    edges = patterns.withColumn("source", explode("used")).withColumn(
        "target", explode("new")
    )
    ranked = pagerank(
        edges.groupBy("source", "target").agg(F.sum("count").alias("weight")), damping
    )
    return ranked.withColumnRenamed("node", "language")
