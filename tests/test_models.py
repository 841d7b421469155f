"""Evaluate the models on held-out data."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from storytide import catalog
from storytide.models import forecast, outlook, recommendations, topics
from storytide.schemas import COMMENTS, SNAPSHOTS
from storytide.session import create_local_dataframe
from storytide.sources.dataset import Dataset
from storytide.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    ago,
    comment,
    sql_definition_rows,
    frame,
    extract_expected_keywords,
    override_spark_conf,
    snapshot,
    sql_rows,
    collect_sorted_tuples,
    write_dataset,
)


def test_outcomes_cover_exactly_the_first_day(spark):
    rows = [
        snapshot(1, ago(hours=30), score=1),
        snapshot(1, ago(hours=6), score=8, story_type="top"),
        snapshot(2, ago(hours=30), score=-4),
        snapshot(2, ago(hours=6, microseconds=-1), score=99, story_type="top"),
    ]
    outcomes_df = outlook.build_first_day_outcomes(frame(spark, SNAPSHOTS, rows))
    assert collect_sorted_tuples(outcomes_df, "score", "peak_score", "reached_top") == [
        (-4, 0, False),
        (1, 8, True),
    ]


def test_train_test_split_leaves_one_day_gap(spark):
    stories_df = frame(
        spark, SNAPSHOTS, [snapshot(days, ago(days=days)) for days in range(6)]
    )
    split = outlook.split_train_test(stories_df, NOW)
    assert collect_sorted_tuples(split.learning, "story_id") == [(5,)]
    assert collect_sorted_tuples(split.held_out, "story_id") == [(2,), (3,)]


def test_top_listing_classifier_exceeds_minimum_auc(spark, samples):
    rows = collect_sorted_tuples(
        outlook.run_predict_top_listing(spark, f"{samples}/sf0.1")
    )
    positives, negatives = (
        [p for _, reached_top, p in rows if reached_top is label]
        for label in (True, False)
    )
    assert all(0 <= probability <= 1 for probability in positives + negatives)
    assert (
        fmean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        > 0.62
    )


def test_peak_score_model_beats_mean_baseline(spark, sample_dir):
    rows = collect_sorted_tuples(outlook.run_predict_peak_score(spark, sample_dir))
    log_scores = [
        (math.log1p(peak), math.log1p(predicted)) for _, peak, predicted in rows
    ]
    mean = fmean(peak for peak, _ in log_scores)
    mse = fmean((peak - predicted) ** 2 for peak, predicted in log_scores)
    assert math.sqrt(mse / fmean((peak - mean) ** 2 for peak, _ in log_scores)) < 0.75


def test_models_predict_without_training_data(spark, tmp_path):
    story = snapshot(
        1, ago(days=2), score=2**31 - 1, comment_count=-5, submitted_at=NOW
    )
    data_dir = write_dataset(tmp_path, story_snapshots=[story, snapshot(2, NOW)])
    assert collect_sorted_tuples(outlook.run_predict_top_listing(spark, data_dir)) == [
        (1, False, 0.5)
    ]
    [(_, _, predicted)] = collect_sorted_tuples(
        outlook.run_predict_peak_score(spark, data_dir)
    )
    assert 0 <= predicted < math.inf


def test_titles_in_same_topic_share_more_keywords(spark, sample_dir):
    warehouse = Warehouse.scratch(spark, Dataset(spark, sample_dir))
    rows = collect_sorted_tuples(topics.build_story_topics(warehouse))
    story_keywords = [
        (row["story_id"], row["keyword"])
        for row in sql_definition_rows("title_keywords", sample_dir)
    ]
    assert {story_id: count for story_id, count, _ in rows} == Counter(
        story_id for story_id, _ in story_keywords
    )

    def compute_mean_overlap(group_by_story):
        story_counts = Counter(
            (group_by_story[story_id], keyword) for story_id, keyword in story_keywords
        )
        pair_count = sum(
            math.comb(size, 2) for size in Counter(group_by_story.values()).values()
        )
        return sum(math.comb(count, 2) for count in story_counts.values()) / pair_count

    topic_by_story = {story_id: topic for story_id, _, topic in rows}
    topic_sizes = Counter(topic_by_story.values())
    assert (
        set(topic_sizes) == set(range(20)) and max(topic_sizes.values()) < len(rows) / 4
    )
    assert compute_mean_overlap(topic_by_story) > 4 * compute_mean_overlap(
        dict.fromkeys(topic_by_story, 0)
    )
    assert warehouse.versioned_table(topics.TOPIC_KEYWORDS).read().count() == 200


def test_topics_do_not_depend_on_partitioning(spark):
    rng = random.Random(1)
    story_keywords = [
        (story_id, f"word{n}")
        for story_id in range(200)
        for n in rng.sample(range(30), 4)
    ]
    models = []
    for num_partitions in ("1", "7"):
        rng.shuffle(story_keywords)
        with override_spark_conf(
            spark, {"spark.sql.shuffle.partitions": num_partitions}
        ):
            keywords_df = create_local_dataframe(
                spark, story_keywords, "story_id long, keyword string"
            )
            models.append(
                collect_sorted_tuples(
                    topics.fit_topics(keywords_df, topics=3, iterations=2)
                )
            )
    assert models[0] == models[1]


def test_forecast_ignores_spikes_and_target_day(spark, warehouse):
    daily_counts = {-1: 50, 0: 9, 1: 30, 2: 2, 3: 2, 4: 2, 5: 1, 6: 3, 7: 1, 8: 50}
    rows = [
        comment(day, "comet the " * count, ago(days=day))
        for day, count in daily_counts.items()
    ]
    rows += [comment(20, "rare " * 6, ago(days=2)), comment(21, None, ago(days=2))]
    stopwords_df = warehouse.stopwords.read()
    forecast_df = forecast.forecast_keywords(
        frame(spark, COMMENTS, rows), stopwords_df, NOW
    )
    assert collect_sorted_tuples(forecast_df) == [("comet", 30, 9, 2.0)]


def test_forecast_beats_previous_day_baseline(spark, sample_dir):
    rows = collect_sorted_tuples(forecast.run_forecast_keywords(spark, sample_dir))
    baseline_error = sum(abs(previous - actual) for _, previous, actual, _ in rows)
    assert (
        sum(abs(predicted - actual) for _, _, actual, predicted in rows)
        < 0.85 * baseline_error
    )


def get_author_domains(data_dir):
    """Return each author's domains for the training period and the test period (last two days)."""
    sql = f"""
        SELECT DISTINCT c.author, domain,
            c.submitted_at < (SELECT max(polled_at) FROM story_snapshots) - INTERVAL 2 DAYS AS early
        FROM story_comments AS c JOIN ({catalog.build_sql_definition("latest_stories")}) USING (story_id)
        WHERE c.author IS NOT NULL AND domain IS NOT NULL
    """
    train_domains = defaultdict(set)
    test_domains = defaultdict(set)
    for row in sql_rows(sql, data_dir):
        (train_domains if row["early"] else test_domains)[row["author"]].add(
            row["domain"]
        )
    return train_domains, test_domains


def get_validated_recommendations(spark, data_dir):
    """Return each author's recommended domains, asserting they are complete, unseen and ranked."""
    train_domains, _ = get_author_domains(data_dir)
    known_domains = set().union(*train_domains.values())
    entries_by_author = defaultdict(list)
    for author, *entry in collect_sorted_tuples(
        recommendations.run_recommend_domains(spark, data_dir)
    ):
        entries_by_author[author].append(entry)
    assert set(entries_by_author) == {
        author for author in train_domains if known_domains - train_domains[author]
    }
    for author, entries in entries_by_author.items():
        ranks, domains, affinities = zip(*entries)
        assert ranks == tuple(
            range(1, min(5, len(known_domains - train_domains[author])) + 1)
        )
        assert len(set(domains) & (known_domains - train_domains[author])) == len(ranks)
        assert list(affinities) == sorted(affinities, reverse=True)
    return {
        author: {domain for _, domain, _ in entries}
        for author, entries in entries_by_author.items()
    }


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    train_domains, test_domains = get_author_domains(sample_dir)
    author_counts = Counter(
        domain for domains in train_domains.values() for domain in domains
    )
    popular_domains = sorted(
        author_counts, key=lambda domain: (-author_counts[domain], domain)
    )
    baseline = {
        author: [d for d in popular_domains if d not in train_domains[author]][:5]
        for author in train_domains
    }

    def count_hits(recommended):
        return sum(
            not test_domains[author].isdisjoint(recommended[author])
            for author in recommended
        )

    assert count_hits(
        get_validated_recommendations(spark, sample_dir)
    ) > 1.2 * count_hits(baseline)


def test_recommendations_handle_few_unseen_domains(spark, awkward_dir):
    assert get_validated_recommendations(spark, awkward_dir)


def test_low_weight_shared_domain_contributes_to_recommendations(spark):
    interactions = [
        ("ann", "yarn.example", 10),
        ("cy", "yarn.example", 1),
        ("ann", "both.example", 1),
    ]
    interactions += [
        ("bob", "zoo.example", 10),
        ("dee", "zoo.example", 1),
        ("bob", "both.example", 1),
    ]
    interactions += [(f"reader{n}", f"site{n % 50}.example", 1) for n in range(150)]
    interactions_df = create_local_dataframe(
        spark, interactions, "author string, domain string, comments long"
    )
    rows = collect_sorted_tuples(recommendations.recommend_domains(interactions_df))
    top_domains = {author: domain for author, rank, domain, _ in rows if rank == 1}
    assert (top_domains["ann"], top_domains["bob"]) == ("zoo.example", "yarn.example")


def exact_similarities(texts, stopwords):
    """Return a per-keyword cosine similarity function and all keywords that have a context."""
    cooccurrences = Counter()
    for text in texts:
        tokens = [
            "".join(extract_expected_keywords(word, stopwords))
            for word in re.split(r"[\t-\r ]+", text)
        ]
        pairs = [*zip(tokens, tokens[1:]), *zip(tokens, tokens[2:])]
        cooccurrences.update(
            pair for a, b in pairs if a and b and a != b for pair in ((a, b), (b, a))
        )
    marginals = Counter(keyword for keyword, _ in cooccurrences.elements())
    total = cooccurrences.total()
    vectors = defaultdict(dict)
    inverted_index = defaultdict(dict)
    for (keyword, context), count in cooccurrences.items():
        lift = count / marginals[context] * total / marginals[keyword]
        if lift > 1:
            weight = math.ceil(math.log(lift) * math.log1p(count) * 1000)
            vectors[keyword][context] = inverted_index[context][keyword] = weight
    norms = {
        keyword: math.hypot(*vector.values()) for keyword, vector in vectors.items()
    }

    def compute_similarities(keyword):
        dot_products = Counter()
        for context, weight in vectors[keyword].items():
            for other, other_weight in inverted_index[context].items():
                dot_products[other] += weight * other_weight
        del dot_products[keyword]
        return {
            other: dot_products[other] / norms[keyword] / norms[other]
            for other in dot_products
        }

    return compute_similarities, sorted(marginals)


def recall(rows, similarity_fn, keywords):
    """Return recall@5, asserting that each neighbour list is full, sorted and correctly scored."""
    neighbours, hits = defaultdict(dict), []
    for keyword, _, other, similarity in rows:
        neighbours[keyword][other] = similarity
    for keyword in keywords:
        expected, actual = similarity_fn(keyword), neighbours[keyword]
        top_scores = sorted(expected.values())[-5:]
        assert len(actual) == len(top_scores) and [*actual.values()] == sorted(
            actual.values(), reverse=True
        )
        assert actual == pytest.approx({other: expected[other] for other in actual})
        hits += [expected[other] >= top_scores[0] - 1e-12 for other in actual]
    return fmean(hits)
