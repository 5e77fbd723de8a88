"""Inputs shared by the tests: landing-lines frames and hand-worked graphs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def make_lines(spark, lines, source_file="landing/file-0.txt", start=None):
    """A landing-lines frame from text lines (one file, consecutive ids)."""
    start = start or dt.datetime(2023, 2, 27, 12, 0, 0)
    rows = [(i + 1, source_file, start, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


# The hand-worked graph: a friendless user (6), an isolated pair (4, 5), a
# pair with nothing in common (7, 10), an id that sorts differently as text
# (10), a leap-day birthday (2) and an unpadded date (3).
SMALL_ADJACENCY = [
    "0\t1,2,3,10",
    "1\t0,2,3",
    "2\t0,1,10",
    "3\t0,1",
    "4\t5",
    "5\t4",
    "6\t",
    "7\t10",
    "10\t0,2,7",
]

SMALL_PROFILES = [
    "0,Ada,x,1 Elm St,Austin,TX,x,x,x,02/28/1990",
    "1,Bo,x,2 Oak St,Boise,ID,x,x,x,03/01/1990",
    "2,Cy,x,3 Ash St,Camden,NJ,x,x,x,02/29/2000",
    "3,Di,x,4 Fir St,Dover,DE,x,x,x,1/5/1980",
    "4,Ed,x,5 Yew St,Erie,PA,x,x,x,12/31/2002",
    "5,Flo,x,6 Bay St,Fargo,ND,x,x,x,07/04/1976",
    "6,Gus,x,7 Gum St,Gary,IN,x,x,x,01/01/1960",
    "7,Hal,x,8 Fig St,Hilo,HI,x,x,x,10/10/2010",
    "10,Ivy,x,9 Box St,Ithaca,NY,x,x,x,06/15/1995",
]


def ring_inputs():
    """User i in 0..15 has friends (i +- 1) mod 16, born 1 January of 2003 - i."""
    adjacency = [f"{i}\t{(i - 1) % 16},{(i + 1) % 16}" for i in range(16)]
    profile = [f"{i},N{i},x,{i} Ring Rd,Loop,LP,x,x,x,01/01/{2003 - i}" for i in range(16)]
    return adjacency, profile
