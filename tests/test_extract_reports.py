"""Hand-worked results of jobs that report on the extract and its histories."""

import datetime as dt

import pytest

from nextproduct.operators.ranking import path_counts
from nextproduct.plans import extract_jobs, feature_jobs

COLUMNS = (
    "source_file string, line_no bigint, extracted_at timestamp, customer_id bigint, subscription_id string, product string, "
    "status string, monthly_price string, installed_at string, deactivated_at string, ended_at string, reactivated_at string, "
    "first_service_at string, billing_period string, spare_field string"
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two made-up deliveries; the second repeats one of its lines."""
    first, second = dt.datetime(2017, 3, 1), dt.datetime(2017, 4, 1)

    def line(file, number, day, customer, subscription, installed):
        return (file, number, day, customer, subscription, "Site", "Ativo", "10,00", installed, *[None] * 6)

    rows = [
        line("a.csv", 1, first, 1, "s1", "2016-12-31"),
        line("b.csv", 1, second, 2, "s2", "2017-03-25"),
        line("b.csv", 2, second, 3, "s3", "2017-03-24"),
        line("b.csv", 2, second, 3, "s3", "2017-03-24"),
        line("b.csv", 3, second, 4, "s4", None),
        line("b.csv", 4, second, 5, "s5", "2017-01-31"),
    ]
    folder = tmp_path_factory.mktemp("reports")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/subscription_rows.parquet")
    return str(folder)


def test_late_arrivals_leave_out_the_first_load(spark, tables):
    late = extract_jobs.late_arrivals(spark, tables)
    assert sorted((r.subscription_id, r.days_late) for r in late.collect()) == [("s3", 8), ("s5", 60)]
    assert [r.subscription_id for r in extract_jobs.late_arrivals(spark, tables, tolerance_days=8).collect()] == ["s5"]


def test_tenure_counts_calendar_months(spark, tables):
    tenure = feature_jobs.tenure_months(spark, tables)
    months = {r.subscription_id: r.tenure for r in tenure.collect()}
    assert months == {"s1": 3, "s2": 0, "s3": 0, "s4": None, "s5": 2}


def test_paths_are_padded_and_keep_null_products(spark):
    histories = spark.createDataFrame([(1, ["A"]), (2, ["A", "B"]), (3, ["A", "B", "C"]), (4, ["A", None])], "customer_id bigint, history array<string>")
    counted = {(r.level, tuple(r.path)): r.customers for r in path_counts(histories).where("level <= 3").collect()}
    assert counted == {
        (2, ("A", None)): 2, (2, ("A", "B")): 2,
        (3, ("A", None, None)): 2, (3, ("A", "B", None)): 1, (3, ("A", "B", "C")): 1,
    }
