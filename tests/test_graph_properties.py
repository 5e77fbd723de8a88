"""Graph operators against brute force on seeded random friend lists.

The random lists include one-way listings, repeated ids, self-listings, a
hub listed by most users and users split over several lines.
"""

from __future__ import annotations

import itertools
import random
from collections import deque

import pytest
from tests.inputs import make_lines

from kinship.operators import estimate, graph, traversal
from kinship.plans import reports
from kinship.sources import adjacency


def random_lines(seed: int, users: int = 60):
    rnd = random.Random(seed)
    friends = {u: set() for u in range(1, users + 1)}
    for u in range(2, users + 1):
        if rnd.random() < 0.85:  # the hub, id 1
            friends[u].add(1)
            friends[1].add(u)
    for _ in range(users * 3):
        a, b = rnd.randint(2, users), rnd.randint(2, users)
        if abs(a - b) < 8:  # local groups
            friends[a].add(b)
            if rnd.random() < 0.9:
                friends[b].add(a)
    lines = []
    for u, fs in friends.items():
        ids = sorted(fs)
        if rnd.random() < 0.1:
            ids.append(u)  # self-listing
        if ids and rnd.random() < 0.1:
            ids.append(ids[0])  # repeated id
        rnd.shuffle(ids)
        cut = rnd.randint(0, len(ids))
        for part in (ids[:cut], ids[cut:]):
            if part:
                lines.append(f"{u}\t{','.join(str(i) for i in part)}")
    rnd.shuffle(lines)
    return lines, friends


def brute(friends):
    two_way = {(a, b) for a in friends for b in friends[a] if a < b and a in friends.get(b, set())}
    shared = {p: sorted((friends[p[0]] & friends[p[1]]) - {p[0], p[1]}) for p in two_way}
    t = {u: set() for u in friends}
    for a, b in two_way:
        t[a].add(b)
        t[b].add(a)
    triangles = [c for c in itertools.combinations(sorted(friends), 3)
                 if all(tuple(sorted(e)) in two_way for e in itertools.combinations(c, 2))]
    return two_way, shared, t, triangles


@pytest.fixture(scope="module", params=[1, 2])
def case(spark, request):
    lines, friends = random_lines(request.param)
    # drop self-listings from the truth: friend sets exclude the user
    clean = {u: {f for f in fs if f != u} for u, fs in friends.items()}
    edges = adjacency.friend_edges(make_lines(spark, lines))
    return lines, clean, edges, brute(clean)


def test_shared_friends(spark, case):
    lines, friends, edges, (two_way, shared, _, _) = case
    got = {(r.user_a, r.user_b): r.mutual_friends for r in reports.mutual_friends(make_lines(spark, lines)).collect()}
    want = {p: ",".join(map(str, m)) for p, m in shared.items() if m}
    assert got == want


def test_two_way_and_support(spark, case):
    _, _, edges, (two_way, shared, _, _) = case
    got = {(r.user_a, r.user_b): r.mutual_count for r in graph.friendship_support(edges).collect()}
    assert got == {p: len(m) for p, m in shared.items()}


def test_triangles(spark, case):
    _, _, edges, (_, _, _, triangles) = case
    assert graph.triangle_count(edges).first().triangles == len(triangles)
    per_user = {r.user_id: r.triangles for r in graph.triangles_per_user(edges).collect()}
    assert sum(per_user.values()) == 3 * len(triangles)
    for u, n in per_user.items():
        assert n == sum(1 for t in triangles if u in t)
    assert estimate.approx_triangle_count(edges).first().triangles == len(triangles)


def test_components_and_hops(spark, case):
    _, friends, edges, (two_way, _, t, _) = case
    directed = graph.both_directions(graph.two_way_friendships(edges))
    nodes = directed.select("user_id").union(edges.select("friend_id")).distinct()
    comp = {r.user_id: r.component_id for r in traversal.connected_components(nodes, directed).collect()}
    for u, c in comp.items():
        seen, todo = {u}, deque([u])
        while todo:
            for v in t.get(todo.popleft(), ()):
                if v not in seen:
                    seen.add(v)
                    todo.append(v)
        assert c == min(seen)
    hops = {r.user_id: r.hops for r in traversal.hops_from(2, directed).collect()}
    dist, todo = {2: 0}, deque([2])
    while todo:
        x = todo.popleft()
        for v in t.get(x, ()):
            if v not in dist:
                dist[v] = dist[x] + 1
                todo.append(v)
    assert hops == dist


def test_friends_of_friends_estimate(spark, case):
    _, _, edges, (two_way, _, t, _) = case
    got = {r.user_id: r.reach for r in estimate.approx_friends_of_friends(graph.two_way_friendships(edges)).collect()}
    for u, n in got.items():
        exact = len((t[u] | {w for v in t[u] for w in t[v]}) - {u})
        assert abs(n - exact) <= 0.05 * exact


def test_plans_use_no_python_or_cartesian(spark, case):
    lines = make_lines(spark, case[0])
    for df in (reports.mutual_friends(lines), reports.top_mutual_pairs(lines)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan
    plan = reports.top_mutual_pairs(lines)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def brute_recommendations(friends, t, k=10):
    out = {}
    for u in friends:
        cands = {c for x in t.get(u, ()) for c in t.get(x, ())} - friends[u] - {u}
        ranked = sorted(((len(t[u] & t[c]), c) for c in cands), key=lambda p: (-p[0], p[1]))[:k]
        if ranked:
            out[u] = [(c, n) for n, c in ranked]
    return out
