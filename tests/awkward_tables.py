"""Edge-case values for random tables that still satisfy their key and NOT NULL constraints.

Values come from small pools, so ties, constant series and values exactly on a threshold are common.
All data is synthetic, and the file contents are intentionally malformed.
"""

from __future__ import annotations

import math
from datetime import datetime
from random import Random

INT_MAX = 2**31 - 1
START_TIME = datetime(2025, 1, 1)

REGIONS = [
    "basin",
    "Basin",
    "basin ",
    "sund_øst",
    'a,"b"\nc',
    "",
    "flat",
    "late",
    "sparse",
    "step",
]
PORTS = ["Alfa", "alfa", "Bravo, Pier 3", "Чуруск", "\U0001f6a2 Quay", "￦ Dock"]
ROUTES = ["polar"] * 5 + [
    "canal_east",
    "canal_west",
    "direct",
    "cape",
    "Polar",
    "polar ",
]
DISTANCES = [
    75,
    90,
    100,
    100,
    150,
    180,
    200,
    1999,
    2000,
    2001,
    5000,
    5001,
    0,
    -75,
    -100,
    None,
]
DISTANCES += [INT_MAX, INT_MAX - 1, INT_MAX - 2, -INT_MAX - 1]
CORRIDORS = [-7, 0, *range(2**40, 2**40 + 22)]

HEADERS = [
    ("year, mo, source_dataset, extent, area", "{year}, 3, sat, {extent}, 1.0"),
    ("﻿ Obs-Year ,Ice Extent,extent_error", "{year},{extent},0.1"),
    ('"note, long", "EXTENT" ,"Year"', '"a ""b"", c", "{extent}" ,"{year}"'),
    ("extent_by_year", "{extent}"),
    ("year;extent", "{year};{extent}"),
    ("year,area", "{year},{extent}"),
]
YEAR_TEXTS = [
    "1981",
    "1995",
    "2010",
    "2010.7",
    " 2011\t",
    "2.024e3",
    "+2025",
    "2024",
    "-3.9",
    "1980",
]
YEAR_TEXTS += [
    "2147483647.5",
    "2147483648",
    "n/a",
    "",
    "NaN",
    "2014d",
    "0x7E0",
    "1e999",
]
EXTENT_TEXTS = [
    "4.00005",
    "1.0005",
    "7.0001",
    "3",
    ".5",
    "5.",
    "1.2e+01",
    "24.99996",
    "0.00004",
    "6.5",
]
EXTENT_TEXTS += [
    "0",
    "25",
    "-9999",
    "NaN",
    "inf",
    "",
    "4f",
    "1e999",
    "1e-999",
    "4 5",
    "1_0",
]
JUNK_LINES = [
    "",
    "  ",
    "\t",
    "# note",
    " # not a comment",
    ",",
    '"',
    "1999",
    '2012,"4.5',
]
