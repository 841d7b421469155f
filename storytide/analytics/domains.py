"""Reports on the sites that stories link to. Domains are matched exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.functions.instants import utc_date
from storytide.operators.corpus import drop_stopwords, tokenize
from storytide.operators.relational import max_with_key, top_per_key
from storytide.operators.silver import latest_linked_stories
from storytide.operators.skew import lookup_join
from storytide.operators.trends import TOP_N
from storytide.session import materialize
from storytide.sources.dataset import Dataset


def domain_daily_rollup(snapshots: DataFrame) -> DataFrame:
    """Roll up stories, authors, points and top story by domain and day, by domain, and overall."""
    stories = latest_linked_stories(snapshots).withColumn(
        "submitted_date", utc_date("submitted_at")
    )
    level = (
        F.when(F.grouping("domain") == 1, "all")
        .when(F.grouping("submitted_date") == 1, "domain")
        .otherwise("day")
    )
    totals = stories.rollup("domain", "submitted_date").agg(
        F.count("*").alias("stories"),
        F.count_distinct("author").alias("authors"),
        F.sum("score").alias("points"),
        max_with_key("score", "story_id")["story_id"].alias("best_story_id"),
        level.alias("level"),
    )
    return totals.select("level", *totals.columns[:-1])


def domain_keywords(
    snapshots: DataFrame, stopwords: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the top `n` title keywords per domain by TF-IDF, treating domains as documents."""
    titles = materialize(latest_linked_stories(snapshots).select("domain", "title"))
    domain_count = titles.select("domain").distinct().count()
    counts = tokenize(titles, "title").groupBy("domain", "keyword").count()
    term_freqs = drop_stopwords(counts, stopwords).withColumnRenamed(
        "count", "occurrences"
    )
    doc_freqs = term_freqs.groupBy("keyword").agg(F.count("*").alias("domains"))
    tfidf = lookup_join(term_freqs, doc_freqs, ["keyword"]).withColumn(
        "weight", F.col("occurrences") * F.log(F.lit(domain_count) / F.col("domains"))
    )
    # Round so that equal weights, such as 2 ln 3 and ln 9, tie despite floating-point error.
    order_by = [F.rint(F.col("weight") * 1e9).desc(), "keyword"]
    top_keywords = top_per_key(tfidf, ["domain"], order_by, n)
    return top_keywords.select("domain", "rank", "keyword", "occurrences", "weight")


def run_domain_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each domain's stories per day, with domain subtotals and a grand total.

    `level` identifies the aggregation level. Each row has the story count, distinct authors, points
    and top-scoring story, showing whether a site is popular or only promoted by one submitter.
    """
    return domain_daily_rollup(Dataset(spark, data_dir).snapshots)


def run_domain_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each domain by its five most distinctive title keywords.

    One row per domain and rank. Keywords used by fewer domains get higher weights, so the list
    reflects each site's topics.
    """
    data = Dataset(spark, data_dir)
    return domain_keywords(data.snapshots, data.stopwords)
