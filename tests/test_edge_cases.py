"""Hand-written expectations for cases that whole-table comparisons can miss."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.csvfields import csv_fields
from fleetlens.operators.graph import identity_groups
from fleetlens.operators.metrics import money_sum
from fleetlens.sources import sinks


@pytest.mark.parametrize(
    "line, fields",
    [
        (",a,b", [None, "a", "b"]),
        (",,b", [None, None, "b"]),
        ('"x, ""y""",,', ['x, "y"', None, None]),
        ("a", ["a"]),
        ("", [None]),
    ],
)
def test_empty_first_fields_keep_their_place(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(csv_fields(F.col("line"))).first()[0] == fields


def test_report_text_keeps_outer_spaces(spark, scratch):
    path = sinks.export_csv(spark.createDataFrame([(" Airport ",)], "name string"), scratch, "report")
    back = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
    assert back.option("ignoreTrailingWhiteSpace", False).csv(path).first().name == " Airport "


def test_earlier_results_survive_a_later_publish(spark, scratch):
    def publish(n):
        path = sinks.write_table(spark.range(n), scratch, "numbers")
        sinks.register_table(spark, "numbers", path, "publishing")
        return spark.read.parquet(path)

    with ThreadPoolExecutor(3) as pool:
        results = list(pool.map(publish, [1, 2, 3]))
    assert [r.count() for r in results] == [1, 2, 3]
    publish(5)
    assert spark.table("publishing.numbers").count() == 5
    assert [r.count() for r in results] == [1, 2, 3]


def test_groups_that_do_not_settle_are_an_error(spark):
    users = spark.createDataFrame([("U1", "a@x.example", None), ("U2", "a@x.example", None)], "user_id string, email string, driver_license_number string")
    with pytest.raises(RuntimeError):
        identity_groups(users, max_rounds=0)


def test_one_odd_amount_leaves_the_other_amounts_exact(spark):
    """Ten tenths make one whole in any order, also beside a fraction of a cent."""
    amounts = spark.createDataFrame([(0.1,)] * 10 + [(0.125,), (None,)], "amount double").repartition(4)
    assert amounts.agg(money_sum(F.col("amount"))).first()[0] == 1.125
    assert amounts.where("amount IS NULL").agg(money_sum(F.col("amount"))).first()[0] is None
