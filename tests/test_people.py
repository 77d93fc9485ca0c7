"""Test duplicate person detection and connected components against brute-force results."""

import random
from itertools import combinations, pairwise

import pytest

from dealmart.common import joins
from dealmart.common.components import connected_components
from dealmart.queries import audits, inputs
from tests.tables import make_df


def brute_force_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: root for node, root in labels.items() if node != root}


def collect_components(spark, edges):
    rows = connected_components(make_df(spark, edges, "a int, b int")).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = list(pairwise(random.Random(1).sample(range(100), 100)))
    star = [(500, node) for node in range(400, 600)]
    cycle = [(701, 702), (702, 703), (703, 701), (701, 703)]
    edges = chain + star + cycle
    assert collect_components(
        spark, [*edges, (None, 1), (701, None)]
    ) == brute_force_components(edges)


def test_connected_components_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    edges = [(9, 1), (9, 2), (2, 7), (5, 6)]
    assert collect_components(spark, edges) == brute_force_components(edges)


def collect_people(spark, folder):
    def normalize(*texts):
        return [text and text.strip(" ").lower() for text in texts]

    people = {}
    for row in inputs.read_leads(spark, folder).collect():
        contact_id = row.converted_contact_id if row.is_converted else None
        people["Leads", row.id] = (
            *normalize(row.full_name, row.email, row.company),
            contact_id,
        )
    for row in inputs.read_contacts(spark, folder).collect():
        people["Contacts", row.id] = (
            *normalize(row.full_name, row.email, row.account_name),
            row.id,
        )
    return people


def is_same_person(left, right):
    same_name, same_email, same_company, same_contact = (
        bool(a) and a == b for a, b in zip(left, right)
    )
    return (same_name and (same_email or same_company)) or same_contact


@pytest.mark.parametrize("data", ["business_dir", "awkward_dir"])
def test_duplicate_people_match_pairwise_comparison(spark, request, data):
    folder = request.getfixturevalue(data)
    people = collect_people(spark, folder)
    matches = [
        (a, b)
        for a, b in combinations(people, 2)
        if is_same_person(people[a], people[b])
    ]
    duplicates = audits.audit_duplicate_people(spark, folder).collect()
    assert duplicates and {
        row[:2]: row[2:] for row in duplicates
    } == brute_force_components(matches)
