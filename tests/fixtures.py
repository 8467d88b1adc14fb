"""Small hand-built snapshots used by the tests.

All pages, titles and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

PAGE_SCHEMA = (
    "page_id bigint, snapshot date, page_namespace int, page_title string, page_touched string, loaded_at timestamp"
)
LINK_SCHEMA = "pl_from bigint, snapshot date, pl_from_namespace int, pl_namespace int, pl_title string"
MEMBER_SCHEMA = "cl_from bigint, snapshot date, cl_to string"

S1 = dt.date(2023, 8, 1)
S2 = dt.date(2023, 9, 1)
LOADED = dt.datetime(2023, 8, 2, 1, 0, 0)

BASE_PAGES = [
    (1, 0, "Alpha", "20230801001000"),
    (2, 0, "Beta", "20230801000000"),
    (3, 0, "Gamma", "20230801000500"),
    (4, 14, "Alpha", "20230801010000"),
    (5, 0, "Café", "20230801000500"),
    (6, 0, "alpha", "20230801000100"),
    (7, 0, "O'Neil_(x)", "20230801000200"),
]
BASE_LINKS = [
    (1, 0, "Beta"), (1, 0, "Beta"), (1, 0, "Gamma"), (1, 0, "Missing"),
    (2, 0, "Alpha"), (2, 14, "Alpha"),
    (3, 0, "Café"), (3, 0, "Gamma"),
    (4, 0, "Alpha"),
    (5, 0, "alpha"),
    (6, 0, "Gamma"),
    (99, 0, "Alpha"),
]
BASE_MEMBERS = [
    (2, "Big"), (3, "Big"), (6, "Big"), (7, "Big"),
    (1, "Mid"), (1, "Mid"), (2, "Mid"), (5, "Mid"),
    (4, "Small"), (5, "Small"),
    (5, "Solo"), (98, "Solo"), (99, "Solo"),
]


def pages(spark, rows, snapshot=S1, loaded=LOADED):
    return spark.createDataFrame([(i, snapshot, ns, t, touched, loaded) for i, ns, t, touched in rows], PAGE_SCHEMA)


def links(spark, rows, snapshot=S1):
    return spark.createDataFrame([(f, snapshot, 0, ns, t) for f, ns, t in rows], LINK_SCHEMA)


def members(spark, rows, snapshot=S1):
    return spark.createDataFrame([(f, snapshot, c) for f, c in rows], MEMBER_SCHEMA)
