"""Tests for the graph and market basket queries against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from labmeter import plans
from labmeter.operators.components import connected_components
from tests.builders import at, close_event, device, make_lab, user
from tests.compare import collect_sorted, sql_rows


@pytest.fixture(params=["messy", "sample"])
def folder(request, messy, samples):
    return messy if request.param == "messy" else samples / "sf0.01"


def reference_components(edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_handles_chain_star_and_isolated_nodes_across_partitions(
    spark,
):
    edges = [
        *pairwise(f"link{n}" for n in range(400)),
        *(("hub", f"spoke{n}") for n in range(200)),
    ]
    edges += [
        ("", ""),
        ("alone", "alone"),
        ("spoke1", "hub"),
        ("a\0b", "a"),
        ("a\0c", "a\0c"),
    ]
    random.Random(0).shuffle(edges)
    members = defaultdict(set)
    for node, component in collect_sorted(
        connected_components(spark.createDataFrame(edges, "a string, b string"))
    ):
        members[component].add(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, set(reference_components(edges).values()))
    )


def test_device_sharing_clusters(spark, folder):
    edges = sql_rows(
        folder,
        """-- uses: sessions
        SELECT DISTINCT fqdn, lower(username), handset_id FROM sessions""",
    )
    components = reference_components(
        ((t, "user", u), (t, "device", d)) for t, u, d in edges if None not in (u, d)
    )
    expected = []
    for node, component in components.items():
        serials = [name for _, node_type, name in component if node_type == "device"]
        expected.append(
            (*node, min(serials), len(component) - len(serials), len(serials))
        )
    assert collect_sorted(plans.device_sharing_clusters(spark, folder)) == sorted(
        expected
    )


def test_user_identity_clusters(spark, folder):
    users = sql_rows(folder, "SELECT fqdn, name, email FROM lab_users")
    components = reference_components(
        (name.lower(), (email or name).lower()) for _, name, email in users
    )
    logins_by_person = defaultdict(list)
    for fqdn, name, _ in users:
        logins_by_person[min(components[name.lower()])].append((fqdn, name))
    expected = [
        (*login, person, len(logins), len({fqdn for fqdn, _ in logins}))
        for person, logins in logins_by_person.items()
        for login in logins
    ]
    assert collect_sorted(plans.user_identity_clusters(spark, folder)) == sorted(
        expected
    )


def test_identity_clusters_ignore_missing_emails_and_match_email_to_username(spark):
    users = [
        user("a", email=""),
        user("b", email=""),
        user("c", email=None),
        user("D", email="C"),
    ]
    clusters_df = plans.user_identity_clusters(spark, make_lab(spark, lab_users=users))
    expected = [("D", "c", 2), ("a", "a", 1), ("b", "b", 1), ("c", "c", 2)]
    assert collect_sorted(clusters_df, "username", "person", "logins") == expected


def reference_pagerank(weights: dict[tuple[str, str], int]) -> dict[str, float]:
    nodes = {node for edge in weights for node in edge}
    out_weights = {
        node: sum(w for (source, _), w in weights.items() if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_share = sum(
            scores[node] for node in nodes if not out_weights[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_booking_delegation_rank(spark, folder):
    graphs = defaultdict(dict)
    for fqdn, source, target, weight in sql_rows(
        folder,
        """SELECT fqdn, lower(reserved_to) AS a, lower(username) AS b, count(DISTINCT reservation_id) AS n
        FROM reservation_events WHERE status = 'Success' AND event_type = 'RESERVATION_ADD' AND a <> b
        GROUP BY ALL HAVING n > 0""",
    ):
        graphs[fqdn][source, target] = weight
    scores = {
        (fqdn, name): s
        for fqdn, weights in graphs.items()
        for name, s in reference_pagerank(weights).items()
    }
    in_degrees = Counter(
        (fqdn, target) for fqdn, weights in graphs.items() for _, target in weights
    )

    actual = collect_sorted(plans.booking_delegation_rank(spark, folder))
    assert actual == [
        (*key, pytest.approx(scores[key], rel=1e-12), in_degrees[key])
        for key in sorted(scores)
    ]


def test_device_model_bundles(spark, folder):
    baskets = sql_rows(
        folder,
        """-- uses: sessions
        SELECT list_sort(list(DISTINCT model))
        FROM sessions s JOIN devices d ON d.fqdn = s.fqdn AND d.name = s.handset_id
        WHERE username IS NOT NULL AND model IS NOT NULL
        GROUP BY s.fqdn, lower(username), date_trunc('month', event_time)""",
    )
    counts = Counter(
        itemset
        for (basket,) in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    expected = [
        (";".join(itemset), len(itemset), count, count / len(baskets))
        for itemset, count in counts.items()
        if count >= 3 and count * 500 >= len(baskets)
    ]
    assert expected
    assert collect_sorted(plans.device_model_bundles(spark, folder)) == sorted(expected)


@pytest.mark.parametrize(
    "users, one_in, bundles", [(2, 500, 0), (3, 500, 1), (9, 3, 1), (10, 3, 0)]
)
def test_bundle_requires_min_count_and_min_support(spark, users, one_in, bundles):
    events = [
        close_event(at(0), username=f"u{n}", handset_id="a") for n in range(users)
    ]
    events += [row | {"handset_id": "b"} for row in events[:3]]
    lab = make_lab(
        spark,
        device_events=events,
        devices=[device("a", model="A"), device("b", model="B")],
    )
    assert plans.device_model_bundles(spark, lab, one_in=one_in).count() == bundles
