"""Test graph, edit-distance and similarity searches against brute force. Names, addresses and numbers are synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest

from stockferry.matching.linkage import link_clients
from stockferry.matching.queries import (
    cluster_duplicate_producers,
    find_near_miss_names,
    link_clients_to_target,
    merge_duplicate_clients,
    plan_migration_groups,
)
from stockferry.operators.components import connected_components
from stockferry.operators.edit_distance import join_within_one_edit
from stockferry.operators.set_similarity import find_candidate_pairs, find_similar_sets
from stockferry.runtime import Workspace
from stockferry.schemas import INTEGER, LEGACY_CLIENT, TEXT, columns
from stockferry.sources.snapshot import Snapshot
from tests.support import to_multiset, create_df, write_snapshot

STORED_CLIENT_SCHEMA = columns(
    id=INTEGER, name=TEXT, billing_address=TEXT, description=TEXT
)


def reference_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def levenshtein_distance(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        levenshtein_distance(a[1:], b) + 1,
        levenshtein_distance(a, b[1:]) + 1,
        levenshtein_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.mark.parametrize("chunk_edges", [1, 100, 10_000])
def test_components_of_long_chain_star_and_isolated_pair(spark, chunk_edges):
    chain = random.Random(1).sample(range(-1000, 1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(2000, 2300)),
        (7000, 7001),
        (7001, 7000),
    ]
    components_df = connected_components(
        create_df(spark, columns(a=INTEGER, b=INTEGER), [*edges, (9000, 9000)]),
        chunk_edges,
    )
    assert to_multiset(components_df) == Counter(
        (node, min(component))
        for node, component in reference_connected_components(edges).items()
    )


def test_components_ignore_self_loops(spark):
    assert (
        connected_components(
            create_df(spark, columns(a=INTEGER, b=INTEGER), [(1, 1)])
        ).collect()
        == []
    )


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_producer_clusters_match_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    edges = []
    for row in Snapshot(spark, data_dir).source.producers.collect():
        name = "".join((row.producer_name or "").lower().split())
        phone = re.sub("[^0-9]", "", row.contact_no or "")
        edges += [
            (row.id, ("name", name) if name else row.id),
            (row.id, ("phone", phone) if phone[6:] else row.id),
        ]
    clusters = {
        node: [n for n in component if isinstance(n, int)]
        for node, component in reference_connected_components(edges).items()
    }
    expected = Counter(
        (node, min(ids), len(ids))
        for node, ids in clusters.items()
        if isinstance(node, int)
    )
    assert to_multiset(cluster_duplicate_producers(spark, data_dir)) == expected


def test_name_never_matches_phone_number(spark, tmp_path):
    data_dir = write_snapshot(
        tmp_path, old_producer=[(1, "9995550100"), (2, "x", None, "999 555 0100")]
    )
    assert set(to_multiset(cluster_duplicate_producers(spark, data_dir))) == {
        (1, 1, 1),
        (2, 2, 1),
    }


@pytest.mark.usefixtures("as_if_large")
def test_migration_groups_match_reference(spark, tmp_path):
    rng = random.Random(2)
    edges = [
        (rng.choice(["", " "]) + str(rng.randint(0, 90)), rng.randint(0, 90))
        for _ in range(80)
    ]
    edges += [("3", 3)] * 40
    receipts = [
        (n, *edge) for n, edge in enumerate([*edges, (None, 500), ("500", None)])
    ]
    expected = Counter()
    for node, component in reference_connected_components(
        (item.strip(), producer) for item, producer in edges
    ).items():
        producers = [member for member in component if isinstance(member, int)]
        group_stats = (
            min(producers),
            len(producers),
            len(component) - len(producers),
            sum(p in component for _, p in edges),
        )
        if isinstance(node, int):
            expected[node, *group_stats] += 1
    assert (
        to_multiset(
            plan_migration_groups(
                spark, write_snapshot(tmp_path, old_product_entry=receipts)
            )
        )
        == expected
    )


def test_join_within_one_edit_matches_brute_force(spark):
    texts = [
        "".join(letters)
        for size in range(4)
        for letters in product("aé🎁", repeat=size)
    ]
    input_dfs = [
        create_df(spark, columns(**{col_name: TEXT}), [(text,) for text in texts])
        for col_name in ("typed", "known")
    ]
    expected = Counter(
        (a, b, levenshtein_distance(a, b))
        for a in texts
        for b in texts
        if levenshtein_distance(a, b) <= 1
    )
    assert (
        to_multiset(join_within_one_edit(input_dfs[0], "typed", input_dfs[1], "known"))
        == expected
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10), Fraction(1)])
def test_set_similarity_finds_all_equal_sets_and_nearly_all_similar_ones(
    spark, threshold
):
    rng, sets = random.Random(3), {}
    for cluster in range(25):
        base = rng.sample(range(-60, 60), rng.randint(2, 24))
        for variant in range(6):
            subset = rng.sample(base, max(1, len(base) - rng.choice([0, 0, 1, 3])))
            sets[f"{variant}-{cluster}"] = {
                *subset,
                *rng.sample(range(900), rng.choice([0, 0, 1, 3])),
            }
    sets |= {"seven": set(range(1000, 1007)), "ten": set(range(1000, 1010))}
    jaccard_scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    }
    expected = Counter(
        (a, b, float(score))
        for (a, b), score in jaccard_scores.items()
        if score >= threshold and min(len(sets[a]), len(sets[b])) >= 3
    )
    rows = [
        (owner, element) for owner, elements in sets.items() for element in elements
    ]
    actual = to_multiset(
        find_similar_sets(
            create_df(spark, columns(owner=TEXT, element=INTEGER), rows * 2),
            threshold,
            3,
        )
    )
    assert actual <= expected and len(actual) >= 0.95 * len(expected)
    assert all(similarity < 1 for *_, similarity in expected - actual)


def test_sets_sharing_only_frequent_elements_yield_few_candidates(spark):
    rng = random.Random(5)
    rows = [
        (str(owner), element, 20)
        for owner in range(2000)
        for element in rng.sample(range(150), 20)
    ]
    with Workspace(spark) as workspace:
        elements_df = create_df(
            spark, columns(owner=TEXT, element=INTEGER, size=INTEGER), rows
        )
        assert (
            find_candidate_pairs(elements_df, Fraction(7, 10), workspace).count() < 200
        )


def test_linkage_recovers_known_pairs_and_downweights_frequent_values(spark):
    rng = random.Random(4)

    def random_word():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))

    def generate_client(client_id):
        name = (
            "Walk-in" if client_id % 3 == 0 else f"{random_word()} {random_word()} Shop"
        )
        return (
            name,
            "1 Market Hall" if client_id % 5 == 0 else f"{random_word()} Lane",
            rng.choice([None, f"Card {random_word()}"]),
        )

    def add_noise(name, address, description):
        pos = rng.randrange(len(name) - 1)
        typos = [
            name.upper(),
            name[:pos] + name[pos + 1 :],
            name[:pos] + name[pos + 1] + name[pos] + name[pos + 2 :],
        ]
        return (
            rng.choice([name, name, *typos]),
            rng.choice([address] * 4 + [f"{random_word()} Road", None]),
            description,
        )

    clients = [generate_client(client_id) for client_id in range(900)]
    stored_clients = [
        (client_id, *add_noise(*clients[client_id])) for client_id in range(450)
    ]
    links = link_clients(
        create_df(spark, LEGACY_CLIENT, [*clients, (None,)]),
        create_df(spark, STORED_CLIENT_SCHEMA, stored_clients),
    ).collect()
    matches = {
        (link.name, link.address, link.description): link.target_id
        for link in links
        if link.is_match
    }
    true_positives = {
        record for record, target_id in matches.items() if clients[target_id] == record
    }
    named_clients = {record for record in clients[:450] if record[0] != "Walk-in"}
    assert sum(link.source_rows for link in links) == len(clients)
    assert len(true_positives) / len(matches) >= 0.98
    assert len(true_positives & named_clients) / len(named_clients) >= 0.98


@pytest.mark.usefixtures("as_if_large")
def test_linkage_handles_edge_case_rows(spark, awkward_dir):
    links = link_clients_to_target(spark, awkward_dir).collect()
    assert len({link[:3] for link in links}) == len(links) > 0
    assert all(
        0 <= link.probability <= 1 and (link.target_id is not None or not link.is_match)
        for link in links
    )


def test_near_misses_differ_only_in_unicode_form_case_or_whitespace(spark, tmp_path):
    stored_parties = [
        (2, "client", "CAF\xc9 LOOM"),
        (1, "client", "Caf\xe9loom "),
        (3, "client", "Kiln"),
    ]
    stored_parties.append((4, "producer", "acme"))
    clients = [("Cafe\N{COMBINING ACUTE ACCENT} Loom",)] * 2 + [
        (" Kiln",),
        ("Acme",),
        (" ",),
        (None,),
    ]
    near_misses_df = find_near_miss_names(
        spark, write_snapshot(tmp_path, old_client=clients, new_party=stored_parties)
    )
    assert list(to_multiset(near_misses_df)) == [
        ("client", clients[0][0], 2, 1, "Caf\xe9loom ")
    ]


def test_master_client_uses_most_frequent_value_of_each_field(spark, tmp_path):
    clients = [
        ("Red Loom", "Lane 2", ""),
        ("Red Loom ", "Lane 1", None),
        ("REDLOOM", " ", None),
        ("Kiln",),
        (" ",),
    ]
    data_dir = write_snapshot(
        tmp_path, old_client=clients, old_producer=[(1, "red  loom")]
    )
    assert sorted(to_multiset(merge_duplicate_clients(spark, data_dir))) == [
        ("kiln", "Kiln", None, None, 1, False),
        ("redloom", "Red Loom", "Lane 1", None, 3, True),
    ]


def test_sets_sharing_a_common_subset_yield_few_candidates(spark):
    sets = {
        str(owner): [*range(12), *range(100 * owner, 100 * owner + 8)]
        for owner in range(1, 401)
    }
    rows = [
        (owner, element, 20) for owner, elements in sets.items() for element in elements
    ]
    with Workspace(spark) as workspace:
        elements_df = create_df(
            spark, columns(owner=TEXT, element=INTEGER, size=INTEGER), rows
        )
        assert (
            find_candidate_pairs(elements_df, Fraction(7, 10), workspace).count() < 40
        )


def test_set_exceeding_task_limit_still_matches_smaller_set(spark, monkeypatch):
    monkeypatch.setattr("stockferry.operators.set_similarity.TASK_ELEMENTS", 39)
    rows = [
        (owner, element)
        for owner, size in (("large", 40), ("small", 38))
        for element in range(size)
    ]
    pairs_df = find_similar_sets(
        create_df(spark, columns(owner=TEXT, element=INTEGER), rows), Fraction(7, 10)
    )
    assert to_multiset(pairs_df) == Counter([("large", "small", 0.95)])
