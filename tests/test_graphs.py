import random
from collections import Counter
from itertools import pairwise

import pytest

from starmart.operators import salting
from starmart.operators.components import connected_components
from starmart.operators.hierarchy import subtree_totals, resolve_roots
from tests.comparison import assert_rows


def generate_parent_map() -> dict:
    """Build a parent map with shuffled IDs, random edges and long chains ending in a root, missing parent or cycle."""
    rng = random.Random(11)
    parents = {n: n - 1 for n in range(400)} | {
        0: None,
        150: 999,
        200: 236,
        330: 330,
        340: 343,
    }
    parents |= {n: rng.randrange(380, 600) for n in range(400, 600)}
    id_map = dict(enumerate(rng.sample(range(1000), 1000))) | {None: None}
    return {id_map[node]: id_map[parent] for node, parent in parents.items()}


HIERARCHIES = {
    "tangled": generate_parent_map(),
    "bare loops": {n: (n + 1) % 21 for n in range(21)} | {30: 31, 31: 30},
    "no links": {1: None, 2: 7},
}


@pytest.fixture(autouse=True, params=["small", "salted"])
def table_size(request, monkeypatch):
    """Run every test with and without the salted joins used for large graphs."""
    if request.param == "salted":
        monkeypatch.setattr(salting, "SMALL_TABLE_ROWS", 0)
        monkeypatch.setattr(salting, "_MIN_SAMPLED_ROWS", 1)


def get_ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_resolve_roots_matches_ancestor_traversal(frame, parents):
    expected = []
    for node in parents:
        path = get_ancestor_path(parents, node)
        next_parent = parents[path[-1]]
        resolution = (
            "rooted" if next_parent is None else "broken",
            path[-1],
            len(path) - 1,
        )
        expected.append(
            (node, *(("loop", None, None) if next_parent in parents else resolution))
        )
    assert_rows(
        resolve_roots(frame("id INT, boss INT", list(parents.items())), "id", "boss"),
        expected,
    )


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_subtree_totals_count_each_descendant_once(frame, parents):
    totals = Counter()
    for node in parents:
        totals.update(dict.fromkeys(get_ancestor_path(parents, node), node - 50))
    nodes = frame(
        "id INT, boss INT, weight BIGINT",
        [(node, parent, node - 50) for node, parent in parents.items()],
    )
    assert_rows(
        subtree_totals(nodes, "id", "boss", ["weight"]),
        [(n, n - 50, totals[n]) for n in parents],
    )


def test_subtree_totals_handle_overflow_in_cycle(frame):
    chain = [(n, n - 1 if n > 1 else None, 0) for n in range(1, 10)]
    totals = subtree_totals(
        frame("id INT, boss INT, weight BIGINT", [(0, 0, 2**62), *chain]),
        "id",
        "boss",
        ["weight"],
    )
    assert_rows(totals.filter("id = 0"), [(0, 2**62, 2**62)])


def test_connected_components_match_naive_union_find(frame):
    rng = random.Random(13)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(rng.randrange(300, 700), rng.randrange(300, 700)) for _ in range(250)]
    edges += [(900, n) for n in range(800, 850)] * 2 + [(950, 950)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    assert_rows(
        connected_components(frame("a INT, b INT", [*edges, (None, 951)]), "a", "b"),
        [
            (node, min(component), len(component))
            for node, component in components.items()
            if len(component) > 1
        ],
    )
