"""Text written for others: erased archives and numbered exports, on made-up lines."""

from __future__ import annotations

import pytest

from kinship.operators.erasure import erase_accounts
from kinship.plans import batch
from kinship.sources.profiles import load_profiles
from kinship.sources.text import read_lines
from tests.inputs import make_lines

# Line as archived, and without the closed accounts 7 and 8; None for the line of a closed user.
ERASED = [
    ("5\t7,9,7", "5\t9"),
    ("5\t7", "5\t"),
    ("7\t5", None),
    ("﻿ 0007 ,4\t5", None),
    ("﻿ 5\t9, 07 ,x,,8\t8,1\r", "﻿ 5\t9,x,\t1\r"),
    ("x\t7,77,8,70", "x\t77,70"),
    ("5,7\t", "5\t"),
    ("5\t9,9,\t \r", "5\t9,9,\t \r"),
    ("", ""),
    (" \t ", " \t "),
    (None, None),
]


def test_erases_ids_and_nothing_else(spark):
    closed = spark.createDataFrame([(7,), (8,)], "user_id long")
    lines = make_lines(spark, [line for line, _ in ERASED])
    rows = {r.line_id: r for r in erase_accounts(lines, closed).collect()}
    for i, (line, want) in enumerate(ERASED, 1):
        assert rows[i].dropped == (want is None and line is not None), line
        assert rows[i].dropped or rows[i].line == want
    again = erase_accounts(erase_accounts(lines, closed).where("not dropped"), closed).collect()
    assert not any(r.dropped or r.erased for r in again)
    assert {r.line_id: r.line for r in again} == {i: r.line for i, r in rows.items() if not r.dropped}


def test_archive_is_written_with_its_counts(spark, scratch_dir):
    archive = make_lines(spark, ["1\t2,3", "2\t1", "3\t1,2"], "old/a.txt")
    today, nobody = make_lines(spark, ["1\t2"]), load_profiles(make_lines(spark, []))
    left = batch.run_erasure(archive, today, nobody, f"{scratch_dir}/out")
    assert sorted(r.line for r in left.collect()) == ["1\t2", "2\t1"]
    assert sorted(r.line for r in read_lines(spark, f"{scratch_dir}/out/lines").collect()) == ["1\t2", "2\t1"]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out/counts").collect()] == [(1, 1, 1)]
    with pytest.raises(FileExistsError):
        batch.run_erasure(archive, today, nobody, f"{scratch_dir}/out")


def test_export_numbers_people_with_birth_dates(spark, scratch_dir):
    people = ["10,Ann: B,x,Unit 4: 1 Elm,Rye,NY,x,x,x,1/5/1980", "9000000000,Bo,x,2 Oak,,ID,x,x,x,02/29/2000", "30,Cy,x,3 Ash,Ayr,NJ,x,x,x,n/a"]
    friendships = spark.createDataFrame([(10, 30), (10, 9000000000)], "user_a long, user_b long")
    rows = batch.run_export(friendships, load_profiles(make_lines(spark, people)), f"{scratch_dir}/out").collect()
    want = {
        ("friends", 10, "1\t2"),
        ("friends", 9000000000, "2\t1"),
        ("profiles", 10, "1,Ann  B,,Unit 4  1 Elm,Rye,NY,,,,01/05/1980"),
        ("profiles", 9000000000, "2,Bo,,2 Oak,,ID,,,,02/29/2000"),
    }
    assert set(map(tuple, rows)) == want and len(rows) == 4
    for name in ("friends", "profiles"):
        written = {r.line for r in read_lines(spark, f"{scratch_dir}/out/{name}").collect()}
        assert written == {line for file, _, line in want if file == name}
