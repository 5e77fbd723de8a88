"""Each dirty-input rule on the small graph: one change, expected effect."""

from __future__ import annotations

from tests.inputs import SMALL_ADJACENCY, SMALL_PROFILES, make_lines
from kinship.plans import reports
from kinship.sources import adjacency, profiles

AS_OF = "2023-02-28"


def _replace(lines, prefix, new):
    return [new if line.startswith(prefix) else line for line in lines]


def _mutual(spark, adj_lines):
    return sorted(tuple(r) for r in reports.mutual_friends(make_lines(spark, adj_lines)).collect())


def _details(spark, adj_lines, prof_lines=SMALL_PROFILES):
    df = reports.mutual_friend_details(make_lines(spark, adj_lines), make_lines(spark, prof_lines))
    return {(r.user_a, r.user_b): r.details for r in df.collect()}


def _means(spark, adj_lines, prof_lines=SMALL_PROFILES):
    df = reports.avg_friend_age(make_lines(spark, adj_lines), make_lines(spark, prof_lines), AS_OF)
    return {r.user_id: r.avg_age for r in df.collect()}


def test_repeated_id(spark):
    changed = _replace(SMALL_ADJACENCY, "3\t", "3\t0,1,1")
    assert _mutual(spark, changed) == _mutual(spark, SMALL_ADJACENCY)
    assert _details(spark, changed) == _details(spark, SMALL_ADJACENCY)
    assert _means(spark, changed)[3] == 97 // 3


def test_self_loop(spark):
    changed = _replace(SMALL_ADJACENCY, "3\t", "3\t0,1,3")
    assert _mutual(spark, changed) == _mutual(spark, SMALL_ADJACENCY)
    assert _details(spark, changed) == _details(spark, SMALL_ADJACENCY)
    assert _means(spark, changed)[3] == 108 // 3


def test_missing_profile(spark):
    prof = [p for p in SMALL_PROFILES if not p.startswith("3,")]
    assert _details(spark, SMALL_ADJACENCY, prof)[(0, 1)] == "[Cy: Camden,null]"
    assert _means(spark, SMALL_ADJACENCY, prof)[0] == 81 // 3
    rows = reports.lowest_avg_friend_age(make_lines(spark, SMALL_ADJACENCY), make_lines(spark, prof), AS_OF)
    assert {r.user_id: r.address for r in rows.collect()}[3] == ""


def test_padded_and_bad_tokens(spark):
    changed = _replace(SMALL_ADJACENCY, "3\t", "3\t00,x,1,")
    assert _mutual(spark, changed) == _mutual(spark, SMALL_ADJACENCY)
    reasons = {r.line_id: r.reason for r in adjacency.rejected_adjacency_lines(make_lines(spark, changed)).collect()}
    assert reasons == {4: "bad_token", 7: "field_count"}


def test_short_profile_keeps_label(spark):
    prof = _replace(SMALL_PROFILES, "3,", "3,Di,x,4 Fir St,Dover,DE")
    assert _details(spark, SMALL_ADJACENCY, prof)[(0, 1)] == "[Cy: Camden,Di: Dover]"
    assert 3 not in {r.user_id for r in _ages(spark, prof)}


def _ages(spark, prof):
    from kinship.operators import people

    return people.user_ages(profiles.load_profiles(make_lines(spark, prof)), AS_OF).collect()


def test_colon_in_street(spark):
    prof = _replace(SMALL_PROFILES, "7,", "7,Hal,x,Unit 1: Fig St,Hilo,HI,x,x,x,10/10/2010")
    rows = reports.lowest_avg_friend_age(make_lines(spark, SMALL_ADJACENCY), make_lines(spark, prof), AS_OF, k=3)
    assert {r.user_id: r.address for r in rows.collect()}[7] == "Unit 1: Fig St, Hilo, HI"


def test_split_list(spark):
    changed = [line for line in SMALL_ADJACENCY if not line.startswith("0\t")] + ["0\t1,2", "0\t3,10"]
    assert _mutual(spark, changed) == _mutual(spark, SMALL_ADJACENCY)
    assert _means(spark, changed) == _means(spark, SMALL_ADJACENCY)


def test_third_tab_field(spark):
    lines = make_lines(spark, SMALL_ADJACENCY + ["8\t1\t2"])
    assert 8 not in {r.user_id for r in adjacency.load_friend_graph(lines).collect()}
    loose = {tuple(r) for r in adjacency.loose_listings(lines).collect()}
    assert (8, 1) in loose and (8, 2) in loose


def test_lenient_dates(spark):
    base = "9,Zed,x,1 A St,Ames,IA,x,x,x,"
    lines = make_lines(spark, [base + d for d in ["02/30/1990", "13/01/1990", "n/a", "00/00/1999", " 1/5/1980 00:00", "01/01/0000"]])
    got = [r.dob for r in profiles.clean_birth_dates(lines).orderBy("line_id").collect()]
    assert [str(d) if d else None for d in got] == ["1990-03-02", "1991-01-01", None, "1998-11-30", "1980-01-05", None]


def test_byte_order_mark_and_padding(spark):
    lines = make_lines(spark, ["﻿0\t1, 2\r", " 1\t0,2 ", "2\t0,1\t", "\t"])
    got = {r.user_id: r.friends for r in adjacency.load_friend_graph(lines).collect()}
    # the trailing tab of line 3 is trimmed away, leaving two fields
    assert got == {0: [1, 2], 1: [0, 2], 2: [0, 1]}
    reasons = {r.line_id: r.reason for r in adjacency.rejected_adjacency_lines(lines).collect()}
    assert reasons == {4: "blank"}


def test_leap_day_age(spark):
    got = {r.user_id: r.age for r in _ages(spark, SMALL_PROFILES)}
    assert got[2] == 22 and got[0] == 33 and got[1] == 32
