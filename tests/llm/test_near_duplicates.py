import random
from collections import Counter
from itertools import combinations

import pytest

from stockferry.llm import queries
from stockferry.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from stockferry.llm.prefix_join import PrefixJoin
from stockferry.llm.sql import NEAR_DUPLICATE_GROUPS_SQL
from stockferry.runtime import Workspace
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, run_duckdb_query
from tests.support import to_multiset


def brute_force_jaccard_pairs(sets, threshold_percent):
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in pairs
        if overlap and 100 * overlap >= threshold_percent * union
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def create_shingles_df(spark, sets):
    return spark.createDataFrame(
        [(node, list(shingles)) for node, shingles in sets.items()],
        "node long, shingles array<long>",
    )


def generate_near_duplicate_texts():
    """Generate groups of texts, each a small edit of an earlier one, so many pairs fall near any similarity threshold."""
    rng, texts = random.Random(5), []
    for size in (3, 7, 12, 30, 60, 60, 150, 400):
        variants = [
            f"{generate_text(len(texts), size)} {generate_text('shared', size // 3)}".split()
        ]
        for _ in range(24):
            words = list(rng.choice(variants))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.choice([0, 0, 1, 2])] = generate_text(
                rng.random(), rng.choice([0, 1, 2])
            ).split()
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    rng.shuffle(texts)
    return texts


def test_report_matches_reference_sql(spark, small_dir):
    assert to_multiset(
        queries.group_near_duplicates(spark, small_dir)
    ) == run_duckdb_query(NEAR_DUPLICATE_GROUPS_SQL, small_dir)


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_reference_sql_on_edited_texts_and_edge_cases(spark):
    docs = documents(
        spark,
        enumerate(
            [
                *generate_near_duplicate_texts(),
                *EDGE_CASE_TEXTS * 2,
                *[generate_text("hot", 30)] * 100,
            ],
            -50,
        ),
    )
    clusters_df = cluster_near_duplicates(docs, SimilarityConfig(4, 85))
    assert to_multiset(
        clusters_df, "key.doc_id", "n_shingles", "leader.doc_id"
    ) == run_duckdb_query(NEAR_DUPLICATE_GROUPS_SQL, documents=docs)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = list(
        dict.fromkeys(
            text for text in generate_near_duplicate_texts() if text.count(" ") > 4
        )
    )
    sets = {
        n: set(zip(*(text.split()[offset:] for offset in range(5))))
        for n, text in enumerate(texts)
    }
    actual = find_similar_pairs(
        documents(spark, [*enumerate(texts), (999, texts[7].upper())])
    ).collect()
    assert Counter((*sorted(row[:2]), row.similarity) for row in actual) == Counter(
        (*pair, similarity)
        for pair, similarity in {
            **brute_force_jaccard_pairs(sets, 80),
            (7, 999): 1.0,
        }.items()
    )


@pytest.mark.parametrize("percent", [50, 85])
def test_prefix_join_matches_brute_force_with_small_vocabulary_and_tiles(
    spark, percent
):
    rng = random.Random(percent)
    sets = {
        node: set(rng.sample(range(24), rng.choice([1, 2, 3, 12, 20, 21, 22])))
        for node in range(150)
    }
    sets |= {200: set(range(100, 117)), 201: set(range(100, 120))}
    expected_edges = brute_force_jaccard_pairs(sets, percent)
    with Workspace(spark) as workspace:
        join = PrefixJoin(
            create_shingles_df(spark, sets), percent, workspace, tile_postings=8
        )
        assert Counter(
            tuple(sorted(row[:2])) for row in join.links().collect()
        ) == Counter(list(expected_edges))
        assert {node: node for node in sets} | dict(
            join.components().collect()
        ) == reference_connected_components(sets, expected_edges)


def test_prefix_is_extended_only_while_posting_lists_are_short(spark):
    common = set(range(92))
    sets = {
        node: common | set(range(node * 100, node * 100 + 40))
        for node in range(10, 400)
    }
    sets |= {node: common | set(range(100, 111)) | {-node} for node in (1, 2)}
    sets |= {node: set(range(200, 303)) | {-node} for node in (3, 4)}
    with Workspace(spark) as workspace:
        matches = dict(
            PrefixJoin(create_shingles_df(spark, sets), 85, workspace)
            .ranked.select("node", "matches")
            .collect()
        )
    assert matches == {1: 4, 2: 4, 3: 8, 4: 8}


def test_dense_cluster_is_connected_without_enumerating_all_pairs(spark, monkeypatch):
    sets = {node: {*range(60), -node} for node in range(1, 601)}
    candidate_counts = []
    original_stash = Workspace.stash

    def count_candidates(workspace, df):
        materialized_df = original_stash(workspace, df)
        candidate_counts.append(
            materialized_df.count() if "needed" in materialized_df.columns else 0
        )
        return materialized_df

    monkeypatch.setattr(Workspace, "stash", count_candidates)
    with Workspace(spark) as workspace:
        assert to_multiset(
            PrefixJoin(create_shingles_df(spark, sets), 85, workspace).components(),
            "component",
        ) == {(1,): 600}
    assert sum(candidate_counts) == 599


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    retained_rows = [
        (2, text, "en"),
        (2, generate_text(2, 9)),
        (4, None),
        (5, ""),
        (6, ""),
        (None, "alone"),
        (7, "twice"),
    ]
    duplicate_rows = [(3, f"{text} more"), (None, text.upper()), (7, "twice")]
    assert to_multiset(
        drop_near_duplicates(documents(spark, retained_rows + duplicate_rows))
    ) == to_multiset(documents(spark, retained_rows))


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
