"""Golden results of the four reports on small hand-worked graphs."""

from __future__ import annotations

from tests.inputs import SMALL_ADJACENCY, SMALL_PROFILES, make_lines, ring_inputs

from kinship.plans import reports


def _small(spark):
    return make_lines(spark, SMALL_ADJACENCY), make_lines(spark, SMALL_PROFILES)


def test_mutual_friends_small(spark):
    adj, _ = _small(spark)
    rows = sorted(tuple(r) for r in reports.mutual_friends(adj).collect())
    assert rows == [
        (0, 1, "2,3"),
        (0, 2, "1,10"),
        (0, 3, "1"),
        (0, 10, "2"),
        (1, 2, "0"),
        (1, 3, "0"),
        (2, 10, "0"),
    ]


def test_top_mutual_pairs_small(spark):
    adj, _ = _small(spark)
    rows = [tuple(r) for r in reports.top_mutual_pairs(adj).orderBy("position").collect()]
    assert rows == [
        (1, 0, 1, 2, "2,3"),
        (2, 0, 2, 2, "1,10"),
        (3, 0, 3, 1, "1"),
        (4, 0, 10, 1, "2"),
        (5, 1, 2, 1, "0"),
        (6, 1, 3, 1, "0"),
        (7, 2, 10, 1, "0"),
    ]


def test_top_mutual_pairs_cut(spark):
    adj, _ = _small(spark)
    rows = [tuple(r)[:4] for r in reports.top_mutual_pairs(adj, k=3).orderBy("position").collect()]
    assert rows == [(1, 0, 1, 2), (2, 0, 2, 2), (3, 0, 3, 1)]


def test_mutual_friend_details_small(spark):
    adj, prof = _small(spark)
    rows = sorted(tuple(r) for r in reports.mutual_friend_details(adj, prof).collect())
    assert rows == [
        (0, 1, "[Cy: Camden,Di: Dover]"),
        (0, 2, "[Bo: Boise,Ivy: Ithaca]"),
        (0, 3, "[Bo: Boise]"),
        (0, 10, "[Cy: Camden]"),
        (1, 2, "[Ada: Austin]"),
        (1, 3, "[Ada: Austin]"),
        (2, 10, "[Ada: Austin]"),
        (7, 10, "[]"),
    ]


def test_lowest_avg_friend_age_small(spark):
    adj, prof = _small(spark)
    rows = [
        tuple(r)
        for r in reports.lowest_avg_friend_age(adj, prof, "2023-02-28", k=3).orderBy("position").collect()
    ]
    assert rows == [
        (1, 7, "8 Fig St, Hilo, HI", 27),
        (2, 10, "9 Box St, Ithaca, NY", 22),
        (3, 5, "6 Bay St, Fargo, ND", 20),
    ]


def test_avg_friend_age_small(spark):
    adj, prof = _small(spark)
    got = {r.user_id: r.avg_age for r in reports.avg_friend_age(adj, prof, "2023-02-28").collect()}
    assert got == {0: 31, 1: 32, 2: 30, 3: 32, 4: 46, 5: 20, 7: 27, 10: 22}


def test_fewer_users_than_k(spark):
    adj, prof = _small(spark)
    assert reports.lowest_avg_friend_age(adj, prof, "2023-02-28", k=15).count() == 8


def test_ring(spark):
    adj_text, prof_text = ring_inputs()
    adj, prof = make_lines(spark, adj_text), make_lines(spark, prof_text)
    assert reports.mutual_friends(adj).count() == 0
    assert reports.top_mutual_pairs(adj).count() == 0
    details = reports.mutual_friend_details(adj, prof).collect()
    assert len(details) == 16 and {r.details for r in details} == {"[]"}
    rows = [
        (r.user_id, r.avg_age)
        for r in reports.lowest_avg_friend_age(adj, prof, "2023-02-28").orderBy("position").collect()
    ]
    assert rows == [
        (13, 33), (12, 32), (11, 31), (10, 30), (9, 29), (8, 28), (0, 28), (15, 27),
        (7, 27), (6, 26), (5, 25), (4, 24), (3, 23), (2, 22), (1, 21),
    ]
