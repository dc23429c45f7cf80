from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, size string, `_h` int"


@pytest.fixture(scope="session")
def table(spark):
    """Documents from (doc_id, text[, source]) rows, with columns that clash
    with names the operators use themselves."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or ""), 7, "size", 8) for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)

    return make


#: Null, empty and blank texts, null ids and sources, and wholly repeated rows.
ODD = [
    (1, None), (2, ""), (3, " \n\t"), (4, "a"), (5, "a b"), (None, "a b c d"), (None, None, None), (6, "a b c d", None),
    (7, "x y z " * 2000), (7, "x y z " * 2000), (8, "x y  z " * 2000), (9, "A B C"), (9, "other text of the same id"),
]


@pytest.fixture(params=["odd", "empty"])
def odd_table(request, table):
    return table(ODD if request.param == "odd" else [])
