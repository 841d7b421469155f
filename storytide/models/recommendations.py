"""Recommend domains to comment authors by audience-based collaborative filtering.

Each author belongs to the audience of their favourite domain, chosen by a TF-IDF-style preference
score. If a domain has several commenters but is nobody's favourite, they all form its audience. An
audience scores each domain by the share of its members who commented on it.

An author's candidates come from the audience of every domain they share with another author,
weighted by their preference for that domain, and from the global audience. A candidate's affinity
is its maximum weighted share across these audiences. The best unseen domains are therefore always
near the top of those audiences' rankings, so the exact top `n` is found without an author-domain or
domain-domain cross join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.operators.relational import top_per_key, union_all
from storytide.operators.sequences import with_preceding_sum
from storytide.operators.silver import latest_stories
from storytide.operators.skew import (
    repartition_by_key,
    get_hot_key_threshold,
    salted_join,
    broadcast_or_salted_join,
    tiled_join,
)
from storytide.operators.timeline import latest_poll_time
from storytide.operators.trends import TOP_N
from storytide.session import materialize, materialize_with_metric
from storytide.sources.dataset import Dataset

HOLDOUT_WINDOW = timedelta(hours=48)

# Smoothing pseudo-count added to each audience's size, to shrink the shares of small audiences.
AUDIENCE_PRIOR = 5

GLOBAL_AUDIENCE = "everyone"


def count_author_domain_comments(
    snapshots: DataFrame, comments: DataFrame
) -> DataFrame:
    """Count `comments` per author and story domain."""
    story_domains = latest_stories(snapshots).select("story_id", "domain")
    with_domain = salted_join(
        comments.select("comment_id", "story_id", "author"), story_domains, ["story_id"]
    )
    return (
        with_domain.dropna()
        .groupBy("author", "domain")
        .agg(F.count("*").alias("comments"))
    )


def _build_author_profiles(interactions: DataFrame) -> DataFrame:
    """Return author-audience rows with `domain`, `weight`, `is_member` and domain count `seen`."""
    author_count = interactions.select("author").distinct().count()
    reader_counts = interactions.groupBy("domain").agg(F.count("*").alias("readers"))
    reader_counts, domain_count = materialize_with_metric(reader_counts, F.count("*"))
    preference_score = F.col("comments") * F.log1p(
        F.lit(author_count) / F.col("readers")
    )
    with_readers = broadcast_or_salted_join(
        interactions, reader_counts, domain_count, ["domain"]
    )
    scored = materialize(with_readers.withColumn("fondness", preference_score))
    # Prefer shared domains: a single-reader domain's audience gives no candidates to other authors.
    sort_key = F.struct((F.col("readers") > 1).alias("is_shared"), "fondness", "domain")
    aggregates = F.count("*").alias("seen"), F.max(sort_key).alias("favourite")
    authors = materialize(scored.groupBy("author").agg(*aggregates))
    favourite_domains = authors.select(
        "favourite.domain", F.lit(True).alias("has_fans")
    ).distinct()
    flagged = broadcast_or_salted_join(
        scored, favourite_domains, domain_count, ["domain"], "left"
    )
    is_fallback_member = F.col("has_fans").isNull() & (F.col("readers") > 1)
    domain_profiles = broadcast_or_salted_join(
        flagged, authors, author_count, ["author"]
    ).select(
        "author",
        "seen",
        F.concat(F.lit("fans of "), "domain").alias("audience"),
        F.sqrt(F.col("fondness") / F.col("favourite.fondness")).alias("weight"),
        ((F.col("domain") == F.col("favourite.domain")) | is_fallback_member).alias(
            "is_member"
        ),
        "domain",
    )
    return domain_profiles.union(
        authors.select(
            "author", "seen", *map(F.lit, (GLOBAL_AUDIENCE, 1.0, True, None))
        )
    )


def _compute_audience_shares(
    interactions: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Compute the smoothed `share` of each audience's members who commented on each domain."""
    audience_sizes = memberships.groupBy("audience").agg(F.count("*").alias("members"))
    commenter_counts = (
        tiled_join(interactions, memberships, ["author"])
        .groupBy("audience", "domain")
        .count()
    )
    share = (F.col("count") / (F.col("members") + AUDIENCE_PRIOR)).alias("share")
    return salted_join(
        materialize(commenter_counts), audience_sizes, ["audience"]
    ).select("audience", "domain", share)


def _rank_unseen_domains(
    candidates: DataFrame, candidate_count: int, profiles: DataFrame, n: int
) -> DataFrame:
    """Rank each author's top `n` candidate domains, excluding those they have commented on.

    Candidates grow quadratically with `seen`, so very active authors are split across partitions
    to avoid skew.
    """
    seen_domains = profiles.filter(F.col("domain").isNotNull()).select(
        "author", "seen", "domain"
    )
    salt_buckets = F.ceil(
        F.col("seen")
        * (F.col("seen") + n)
        / get_hot_key_threshold(candidates.sparkSession)
    )
    salted = union_all([candidates, seen_domains]).withColumn(
        "part", F.pmod(F.xxhash64("domain"), salt_buckets)
    )
    scored = (
        repartition_by_key(salted.drop("seen"), ["author", "part"], candidate_count)
        .groupBy("author", "part", "domain")
        .agg(
            F.max("affinity").alias("affinity"),
            F.bool_or(F.isnull("affinity")).alias("is_own"),
        )
    )
    order = [F.desc("affinity"), "domain"]
    top_per_bucket = top_per_key(
        scored.filter(~F.col("is_own")), ["author", "part"], order, n
    )
    return top_per_key(
        top_per_bucket.select("author", "domain", "affinity"), ["author"], order, n
    )


def recommend_domains(comment_counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each author's top `n` unseen domains by `affinity`.

    `comment_counts` is the output of `count_author_domain_comments`.
    """
    interactions = materialize(comment_counts)
    profiles = materialize(_build_author_profiles(interactions))
    shares = materialize(
        _compute_audience_shares(
            interactions, profiles.filter("is_member").select("author", "audience")
        )
    )
    with_ones = shares.withColumn("one", F.lit(1))
    ranked_shares = with_preceding_sum(
        with_ones, ["audience"], [F.desc("share"), "domain"], "one", "place"
    )
    domain_counts, audience_count = materialize_with_metric(
        shares.groupBy("audience").count(), F.count("*")
    )
    candidate_limit = F.least(F.col("seen") + n, "count")
    with_counts = broadcast_or_salted_join(
        profiles.drop("domain"), domain_counts, audience_count, ["audience"]
    )
    candidate_count = with_counts.agg(F.sum(candidate_limit)).first()[0] or 0
    rank_lookups = with_counts.withColumn(
        "place", F.explode(F.sequence(F.lit(0).cast("long"), candidate_limit - 1))
    )
    candidates = salted_join(
        rank_lookups, ranked_shares, ["audience", "place"], count=candidate_count
    ).select(
        "author", "seen", "domain", (F.col("weight") * F.col("share")).alias("affinity")
    )
    return _rank_unseen_domains(candidates, candidate_count, profiles, n).select(
        "author", "rank", "domain", "affinity"
    )


def run_recommend_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new domains to each commenter, holding out the last two days for evaluation.

    Returns one row per commenter and rank, with a domain that similar users have commented on but
    the commenter has not.
    """
    data = Dataset(spark, data_dir)
    cutoff = latest_poll_time(data.snapshots) - HOLDOUT_WINDOW
    training_comments = data.comments.filter(F.col("submitted_at") < cutoff)
    return recommend_domains(
        count_author_domain_comments(data.snapshots, training_comments)
    )
