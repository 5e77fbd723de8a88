"""Text in, text out: landing lines written as text files and read back give
the same parse and the same reports as the tables they came from."""

from __future__ import annotations

import os

from tests.inputs import SMALL_ADJACENCY, SMALL_PROFILES, make_lines

from kinship.plans import reports
from kinship.sources import adjacency, profiles
from kinship.sources.text import read_lines, write_lines


def _rows(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_round_trip(spark, scratch_dir):
    adj = make_lines(spark, SMALL_ADJACENCY + ["4\t5,6,x", "   "])
    prof = make_lines(spark, SMALL_PROFILES + ["ID,FIRST,LAST"])
    write_lines(adj, "line", os.path.join(scratch_dir, "adj"))
    write_lines(prof, "line", os.path.join(scratch_dir, "prof"))
    adj_back = read_lines(spark, os.path.join(scratch_dir, "adj"))
    prof_back = read_lines(spark, os.path.join(scratch_dir, "prof"))
    assert _rows(adjacency.load_friend_graph(adj_back)) == _rows(adjacency.load_friend_graph(adj))
    assert _rows(profiles.load_profiles(prof_back)) == _rows(profiles.load_profiles(prof))
    assert _rows(reports.mutual_friends(adj_back)) == _rows(reports.mutual_friends(adj))
    assert _rows(reports.lowest_avg_friend_age(adj_back, prof_back)) == _rows(
        reports.lowest_avg_friend_age(adj, prof)
    )
    # "6\t" (an empty list), "4\t5,6,x" (a bad token) and a blank line
    assert adjacency.rejected_adjacency_lines(adj_back).count() == 3


def test_saved_results_and_report_text(spark, scratch_dir):
    from kinship.sources.text import read_results, write_results

    # Made-up saved output: a committed part file and a cut-off attempt file.
    done = os.path.join(scratch_dir, "saved", "part-r-00000")
    left = os.path.join(scratch_dir, "saved", "_temporary", "0", "part-r-00000")
    os.makedirs(os.path.dirname(left))
    with open(done, "w", encoding="utf-8") as handle:
        handle.write("1,2\t2\t5,7\n3,4\t1\t9\n")
    with open(left, "w", encoding="utf-8") as handle:
        handle.write("5,6\t3\t1,2")
    rows = _rows(read_results(spark, os.path.join(scratch_dir, "saved"), "pair_counts").drop("line_id"))
    assert rows == [(1, 2, 2, (5, 7)), (3, 4, 1, (9,))]
    adj = make_lines(spark, SMALL_ADJACENCY)
    out = os.path.join(scratch_dir, "q1")
    write_results(reports.mutual_friends(adj), out, "mutual_friends")
    back = read_lines(spark, out)
    assert sorted(r.line for r in back.collect())[:2] == ["0,1\t2,3", "0,10\t2"]
