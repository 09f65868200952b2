"""Large files with records that span lines, read by many tasks: the same rows as from one task."""

import json
import os

import pytest

from shelfwise.schemas import REVIEWS
from shelfwise.sources import documents

# Made-up texts that hold separators, quotes and brackets of both formats.
TEXTS = [None, "", 'say "so"\n\nthen', "a\tb", "\n", '"', '""\n"', "} ] {\n[", "back\\", '\\"}', "ünï 中\r\n", "word " * 60, "\n}" * 90]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def reviews(spark):
    rows = [(n, "B1", None, n % 5, TEXTS[n % len(TEXTS)], "d", "R", TEXTS[n * 7 % len(TEXTS)], "s", n) for n in range(150)]
    return spark.createDataFrame(rows, REVIEWS).coalesce(2)


def test_other_elements_raise_and_broken_ends_give_nulls(spark, tmp_dir):
    for name, text in (("number", '[1, {"id": 2}]'), ("open", '[{"id": 1}, {"id": "2')):
        os.makedirs(f"{tmp_dir}/{name}")
        with open(f"{tmp_dir}/{name}/a.json", "w") as file:
            file.write(text)
    with pytest.raises(Exception, match="not an object"):
        documents.read_json_array(spark, f"{tmp_dir}/number", "id long").collect()
    read = documents.read_json_array(spark, f"{tmp_dir}/open", "id long").collect()
    assert sorted(r["id"] or 0 for r in read) == [0, 1]
