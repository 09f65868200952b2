"""Readers and writers round-trip their data."""

import os

from shelfwise.schemas import BOOK_DETAILS, REVIEWS
from shelfwise.sources import documents

# Made-up review texts chosen to stress the delimited format.
AWKWARD_TEXTS = [
    None, "", " lead and trail ", "tab\there", "new\nline", '"unclosed start', "\\N", "null",
    "back\\slash", '"', "ünï ñ 中", "\r\n", 'a""b', " ",
]


def _review_rows(spark):
    rows = [
        (i, "B000000001", "[0, 1]", 5, t, "01 2, 2014", "R1", "Name", t, 1388620800)
        for i, t in enumerate(AWKWARD_TEXTS)
    ]
    return spark.createDataFrame(rows, REVIEWS)


def test_json_array_files_load_one_row_per_element(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/d")
    with open(f"{tmp_dir}/d/a.json", "w") as f:
        f.write('[\n {"id": "1", "asin": "B1", "book_title": "T", "author_names": "A"},\n'
                ' {"id": "2", "asin": "B2", "book_title": null}\n]\n')
    rows = documents.read_json_array(spark, f"{tmp_dir}/d", BOOK_DETAILS).orderBy("id").collect()
    assert [(r.id, r.asin, r.book_title) for r in rows] == [("1", "B1", "T"), ("2", "B2", None)]


def test_loose_json_lines(spark):
    # Made-up dump lines in the loose dialect, including broken ones.
    lines = spark.createDataFrame(
        [
            (1, "{'asin': 'B1', 'price': 'n/a', 'title': None, 'salesRank': {'Books': 3}}"),
            (2, "  {'asin': 'B2', 'price': 2.5, 'categories': [['Books', \"Children's\"]], 'related': {'also_bought': ['B1', None]}}  "),
            (3, "{'asin': 'B3', 'price': 1.0, 'imU"),
            (4, ""),
            (5, "[1, 2]"),
        ],
        "line_no long, line string",
    )
    got = {r.line_no: r for r in documents.parse_loose_documents(lines).collect()}
    assert not got[1].bad and got[1].price is None and got[1].title is None and got[1].salesRank == {"Books": 3}
    assert not got[2].bad and got[2].price == 2.5 and got[2].categories == [["Books", "Children's"]]
    assert got[2].also_bought == ["B1", None]
    assert got[3].bad and got[4].bad and got[5].bad and got[3].asin is None
