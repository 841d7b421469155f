"""Test graph algorithms and the similarity join against brute-force results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from storytide.analytics.authors import run_author_influence
from storytide.analytics.themes import run_keyword_communities
from storytide.operators.graphs import (
    detect_communities,
    connected_components,
    resolve_roots,
)
from storytide.operators.similarity import find_similar_sets
from storytide.session import create_local_dataframe
from tests.support import (
    comment,
    sql_definition_rows,
    snapshot,
    collect_sorted_tuples,
    write_dataset,
)


def groups(node_labels):
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return sorted(nodes_by_label.values(), key=min)


def test_resolve_roots_handles_deep_chains_branches_and_cycles(spark):
    randrange = random.Random(3).randrange
    parents = {n: n - 1 for n in range(1, 130)} | {
        n: randrange(n) for n in range(130, 200)
    }
    cyclic_parents = {300: 300, 301: 302, 302: 303, 303: 301, 304: 303}
    depths, descendant_counts = {}, Counter()
    for node in parents:
        ancestors = [parents[node]]
        while ancestors[-1] in parents:
            ancestors.append(parents[ancestors[-1]])
        depths[node] = len(ancestors)
        descendant_counts.update(ancestors)
    edges_df = create_local_dataframe(
        spark, (parents | cyclic_parents).items(), "node long, parent long"
    )
    assert collect_sorted_tuples(resolve_roots(edges_df)) == [
        *(
            (node, parent, 0, depths[node], descendant_counts[node])
            for node, parent in parents.items()
        ),
        *((node, parent, None, None, None) for node, parent in cyclic_parents.items()),
    ]


def test_connected_components_finds_long_path_star_and_pair(spark):
    edges = [
        *pairwise(range(150)),
        *((200, n) for n in range(200, 260)),
        (301, 300),
        (300, 301),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "source long, target long")
    )
    assert groups(collect_sorted_tuples(components_df)) == [
        set(range(150)),
        set(range(200, 260)),
        {300, 301},
    ]


def test_author_influence_matches_weighted_pagerank(spark, tmp_path):
    story_authors = {1: "ada", 2: "Ada", 3: "bo", 4: None, 5: "silent"}
    choice = random.Random(2).choice
    comments = [
        (choice(["ada", "Ada", "bo", "", None]), choice([1, 1, *story_authors, 99]))
        for _ in range(60)
    ]
    data_dir = write_dataset(
        tmp_path,
        story_snapshots=[
            snapshot(story_id, author=author)
            for story_id, author in story_authors.items()
        ],
        story_comments=[
            comment(n, author=a, story_id=s) for n, (a, s) in enumerate(comments)
        ],
    )
    author_pairs = (
        (commenter, story_authors.get(story_id)) for commenter, story_id in comments
    )
    edges = [(a, b) for a, b in author_pairs if None not in (a, b) and a != b]
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    authors = sorted(out_degree | in_degree)
    rank = dict.fromkeys(authors, 1 / len(authors))
    for _ in range(20):
        base_rank = (
            0.15 + 0.85 * sum(rank[a] for a in authors if not out_degree[a])
        ) / len(authors)
        contributions = {
            name: sum(rank[a] / out_degree[a] for a, b in edges if b == name)
            for name in authors
        }
        rank = {name: base_rank + 0.85 * contributions[name] for name in authors}
    expected = [
        (name, pytest.approx(rank[name], 1e-12), in_degree[name]) for name in authors
    ]
    assert collect_sorted_tuples(run_author_influence(spark, data_dir)) == expected


def test_detect_communities_separates_weakly_linked_cliques(spark):
    cliques = [range(0, 6), range(6, 12), range(12, 18)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)] + [
        (5, 6, 1)
    ]
    communities_df = detect_communities(
        create_local_dataframe(spark, edges, "source int, target int, weight long")
    )
    assert groups(collect_sorted_tuples(communities_df, "node", "label")) == [
        set(clique) for clique in cliques
    ]


def test_keyword_communities_have_high_modularity(spark, sample_dir):
    rows = collect_sorted_tuples(run_keyword_communities(spark, sample_dir))
    community = {keyword: label for keyword, label, _ in rows}
    degrees = Counter()
    volumes = Counter()
    internal_degree = 0
    for pair in sql_definition_rows("keyword_pairs", sample_dir):
        endpoints = (pair["keyword_a"], pair["keyword_b"])
        weight = pair["together"]
        internal_degree += (
            2 * weight * (community[endpoints[0]] == community[endpoints[1]])
        )
        for node in endpoints:
            degrees[node] += weight
            volumes[community[node]] += weight
    total_degree = degrees.total()
    assert {keyword: degree for keyword, _, degree in rows} == degrees
    assert {min(group) for group in groups(community.items())} == set(
        community.values()
    )
    assert (
        internal_degree / total_degree
        - sum((volume / total_degree) ** 2 for volume in volumes.values())
        > 0.5
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similarity_join_matches_brute_force_across_set_sizes(
    spark, any_skew, threshold
):
    rng, sets = random.Random(4), []
    for size in [*range(3, 36), 60, 120]:
        base = rng.sample(range(4 * size), size)
        sets.append(set(base))
        for _ in range(4):
            subset = rng.sample(base, max(3, size - rng.randrange(size // 4 + 2)))
            sets.append(
                {*subset, *rng.sample(range(999), rng.randrange(size // 4 + 1))}
            )
    sets_df = create_local_dataframe(
        spark, enumerate(map(list, sets)), "set_id long, elements array<int>"
    )
    similar_pairs = collect_sorted_tuples(find_similar_sets(sets_df, threshold, 3))
    assert sorted(
        (min(a, b), max(a, b), similarity) for a, b, similarity in similar_pairs
    ) == [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= threshold * len(a | b)
    ]
