"""Duplicate accounts against comparing all pairs of made-up accounts."""

from __future__ import annotations

import datetime as dt
import random
import re

from kinship.operators.linkage import duplicate_accounts

SCHEMA = "user_id long, name string, street string, city string, dob date"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def made_up_accounts():
    pick = random.Random(9)
    days = [dt.date(1980, 2, 29), dt.date(1999, 1, 1), None]
    rows = []
    for i in range(260):
        if i % 3 and rows:
            _, name, street, city, dob = pick.choice(rows)
            text = list(street or "")
            for _ in range(pick.randint(0, 3)):
                at = pick.randint(0, len(text))
                text[at : at + pick.randint(0, 1)] = pick.choice(["", "x", "é", " "])
            rows.append((i, name, "".join(text), city, dob))
        else:
            street = "".join(pick.choices("ab 1", k=pick.randint(0, 12))) if i % 5 else None
            rows.append((i, pick.choice(["Ann", "", None]), street, pick.choice(["Rome", "ROME ", None]), pick.choice(days)))
    return rows


def test_all_pairs(spark):
    rows = made_up_accounts()
    texts = {i: (re.sub(r"[\x00-\x20]+", " ", " ".join(x or "" for x in (n, s, c))).strip().lower(), dob) for i, n, s, c, dob in rows if dob}
    near = {i: [j for j in texts if i != j and texts[i][1] == texts[j][1] and edits(texts[i][0], texts[j][0]) <= 2] for i in texts}
    person = {i: i for i in texts if near[i]}
    for _ in person:
        person = {i: min(person[i], *(person[j] for j in near[i])) for i in person}
    got = duplicate_accounts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len(person) and dict(map(tuple, got)) == person


def test_no_accounts(spark):
    assert duplicate_accounts(spark.createDataFrame([], SCHEMA)).collect() == []
