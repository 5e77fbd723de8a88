"""The report batch writes the four reports as text, in their line layouts,
and refuses to run when an output folder already exists."""

from __future__ import annotations

import glob
import os

import pytest
from tests.inputs import SMALL_ADJACENCY, SMALL_PROFILES, make_lines

from kinship.plans import batch


def _read(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            lines.extend(handle.read().splitlines())
    return lines


def test_report_batch_small(spark, scratch_dir):
    adj_path = os.path.join(scratch_dir, "adjacency_lines.parquet")
    prof_path = os.path.join(scratch_dir, "profile_lines.parquet")
    make_lines(spark, SMALL_ADJACENCY).write.parquet(adj_path)
    make_lines(spark, SMALL_PROFILES).write.parquet(prof_path)
    out = os.path.join(scratch_dir, "out")
    counts = {r.report: r.rows for r in batch.run_reports(spark, adj_path, prof_path, out, "2023-02-28").collect()}
    assert counts == {"mutual_friends": 7, "top_mutual_pairs": 7, "mutual_friend_details": 8, "lowest_avg_friend_age": 8}
    assert _read(os.path.join(out, "mutual_friend_details")) == [
        "0,1\t[Cy: Camden,Di: Dover]",
        "0,10\t[Cy: Camden]",
        "0,2\t[Bo: Boise,Ivy: Ithaca]",
        "0,3\t[Bo: Boise]",
        "1,2\t[Ada: Austin]",
        "1,3\t[Ada: Austin]",
        "2,10\t[Ada: Austin]",
        "7,10\t[]",
    ]
    assert _read(os.path.join(out, "top_mutual_pairs"))[:2] == ["0,1\t2\t2,3", "0,2\t2\t1,10"]
    fourth = _read(os.path.join(out, "lowest_avg_friend_age"))
    assert fourth[-3:] == ["7\t8 Fig St, Hilo, HI, 27", "10\t9 Box St, Ithaca, NY, 22", "5\t6 Bay St, Fargo, ND, 20"]
    with pytest.raises(FileExistsError):
        batch.run_reports(spark, adj_path, prof_path, out, "2023-02-28")
