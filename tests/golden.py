"""The small end-to-end example used by several tests (rows invented for the tests)."""

from __future__ import annotations

import datetime as dt

# Two rating files: the first opens with a line before any header and holds a bad
# rating and an impossible date; the second has an empty block, a short line, a
# blank line and an extra field.
RATING_FILES = {
    "combined_data_1.txt": [
        "900,5,2005-01-01",
        "1:",
        "10,5,2005-12-31",
        "11,4,2005-12-31",
        "12,3,2005-06-01",
        "2:",
        "10,4,2005-12-31",
        "11,x,2005-06-01",
        "12,2,2005-02-30",
    ],
    "combined_data_2.txt": [
        "3:",
        "4:",
        "10,5,2004-03-01",
        "13,2",
        "",
        "5:",
        "11,1,2005-12-31,extra",
    ],
}

# Catalogue with an unquoted comma, an unrated movie and a non-numeric year.
TITLE_FILES = {
    "movie_titles.csv": [
        "1,2001,Alpha",
        "2,2001,Beta, Part Two",
        "3,1999,Unrated",
        "4,NULL,Gamma",
        "5,1999,Delta",
    ]
}

_REVIEW_FIELDS = ("marketplace", "customer_id", "product_id", "product_title", "star_rating", "review_date")
# Reviews: a customer id shared with the other source, one title under two ids, one
# id under two titles, a case variant, unparseable values and a non-US review.
REVIEWS = [
    dict(zip(_REVIEW_FIELDS, values), review_id=f"R{i:013d}")
    for i, values in enumerate([
        ("US", "10", "B01", "Alpha", "5", "2015-08-31"),
        ("US", "20", "B01", "Alpha", "4", "2015-08-31"),
        ("US", "20", "B02", "Alpha", "3", "2014-01-01"),
        ("US", "20", "B03", "Omega", "5", "2015-08-31"),
        ("US", "21", "B04", "gamma", "2", "2015-08-31"),
        ("US", "21", "B03", "Omega (DVD)", "n/a", "unknown"),
        ("UK", "22", "B05", "Delta", "5", "2016-01-01"),
    ])
]

D = dt.date
EXPECTED_RATINGS = [
    ("10", "1", 5, D(2005, 12, 31), "Alpha", 2001, "netflix"),
    ("11", "1", 4, D(2005, 12, 31), "Alpha", 2001, "netflix"),
    ("12", "1", 3, D(2005, 6, 1), "Alpha", 2001, "netflix"),
    ("10", "2", 4, D(2005, 12, 31), "Beta", 2001, "netflix"),
    ("10", "4", 5, D(2004, 3, 1), "Gamma", None, "netflix"),
    ("11", "5", 1, D(2005, 12, 31), "Delta", 1999, "netflix"),
    ("10", "B01", 5, D(2015, 8, 31), "Alpha", 2015, "amazon"),
    ("20", "B01", 4, D(2015, 8, 31), "Alpha", 2015, "amazon"),
    ("20", "B02", 3, D(2014, 1, 1), "Alpha", 2014, "amazon"),
    ("20", "B03", 5, D(2015, 8, 31), "Omega", 2015, "amazon"),
    ("21", "B04", 2, D(2015, 8, 31), "gamma", 2015, "amazon"),
    ("21", "B03", None, None, "Omega (DVD)", None, "amazon"),
]
