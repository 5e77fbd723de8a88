"""Reports from text files equal those from tables, and a strict run refuses reports with bad ids."""

from __future__ import annotations

import os

import pytest
from tests.inputs import SMALL_ADJACENCY, SMALL_PROFILES, make_lines

from kinship.operators import graph
from kinship.plans import batch
from kinship.sources import strict


def _text_files(folder, lines, files):
    os.makedirs(folder)
    for i in range(files):
        with open(os.path.join(folder, f"part-{i}.txt"), "w", encoding="utf-8", newline="") as out:
            out.write("".join(f"{line}\n" for line in lines[i::files]))


def _tables(spark, folder, adjacency, profiles):
    paths = [os.path.join(folder, name) for name in ("adjacency_lines.parquet", "profile_lines.parquet")]
    make_lines(spark, adjacency).write.parquet(paths[0])
    make_lines(spark, profiles).write.parquet(paths[1])
    return paths


@pytest.mark.parametrize("files", [1, 4])
def test_text_reports_equal_table_reports(spark, tmp_path, files):
    # A carriage return inside a short profile's last field is no line end.
    profiles = [*SMALL_PROFILES, "11,Zoë,x,3 \r Way,Łódź"]
    adjacency = ["﻿11\t0,1\r", "0\t11", "1\t11", *SMALL_ADJACENCY]
    _text_files(str(tmp_path / "friends"), adjacency, files)
    _text_files(str(tmp_path / "people"), profiles, files)
    arguments = str(tmp_path / "friends"), str(tmp_path / "people"), str(tmp_path / "out")
    written = batch.run_text_reports(spark, *arguments, "2023-02-28")
    assert all(str(tmp_path / "out") in path for path in written.inputFiles())
    lines = written.collect()
    paths = _tables(spark, str(tmp_path), adjacency, profiles)
    counts = {r.report: r.rows for r in batch.run_reports(spark, *paths, str(tmp_path / "again"), "2023-02-28").collect()}
    again = batch.report_lines(spark, {name: str(tmp_path / "again" / name) for name in batch.REPORTS}).collect()
    assert sorted(lines) == sorted(again)
    assert counts == {name: sum(r.report == name for r in lines) for name in batch.REPORTS}
    assert ("mutual_friend_details", "0,1\t[Cy: Camden,Di: Dover,Zoë: Łódź]") in [tuple(r) for r in lines]
    tops = [r.line for r in lines if r.report == "top_mutual_pairs"]
    assert [int(line.split("\t")[1]) for line in tops] == sorted((int(line.split("\t")[1]) for line in tops), reverse=True)
    with pytest.raises(FileExistsError):
        batch.run_text_reports(spark, *arguments, "2023-02-28")


def test_shared_friends_are_searched_once(spark, tmp_path, monkeypatch):
    searches, search = [], graph.shared_neighbours
    monkeypatch.setattr(graph, "shared_neighbours", lambda *tables: searches.append(1) or search(*tables))
    paths = _tables(spark, str(tmp_path), SMALL_ADJACENCY, SMALL_PROFILES)
    batch.run_reports(spark, *paths, str(tmp_path / "out"))
    assert len(searches) == 1


def test_strict_run(spark, tmp_path):
    good = _tables(spark, str(tmp_path / "good"), SMALL_ADJACENCY, SMALL_PROFILES)
    rows = {r.report: (r.bad_lines, r.rows) for r in batch.run_strict_reports(spark, *good, str(tmp_path / "a")).collect()}
    assert rows == {"mutual_friends": (0, 7), "top_mutual_pairs": (0, 7), "mutual_friend_details": (0, 8), "lowest_avg_friend_age": (0, 8)}
    bad = _tables(spark, str(tmp_path / "bad"), [*SMALL_ADJACENCY, "8\tx"], ["ID,FIRST", "", *SMALL_PROFILES])
    rows = {r.report: (r.bad_lines, r.rows) for r in batch.run_strict_reports(spark, *bad, str(tmp_path / "b")).collect()}
    assert rows == {name: (3 if name == "lowest_avg_friend_age" else 1, None) for name in batch.REPORTS}
    assert not (tmp_path / "b").exists()


def test_bad_ids(spark):
    """Each made-up line with what the reading of pairs and the loose reading say of it."""
    lines = {
        "1\t2,3": (False, False),
        "﻿1\t2,3,,": (False, False),
        "1\t2,,3": (True, True),
        "1\t,2": (True, True),
        " 1\t2\r": (False, True),
        "1 \t2": (True, True),
        "1\t 2": (True, True),
        "x": (False, False),
        "x\t": (False, False),
        "1\t2\tx": (False, True),
        "1\t" + ",".join(["2"] * 50_000): (False, False),
        "1\t" + ",".join(["2"] * 50_000) + ",x": (True, True),
        "1\t1234567890123456789": (True, True),
        "": (False, False),
    }
    found = make_lines(spark, list(lines)).select("line", strict.bad_pair_list("line"), strict.bad_loose_list("line")).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == lines
