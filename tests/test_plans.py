"""Tests for physical plan properties that cannot be verified from query results on small datasets."""

import re

import pytest

from tests.support.frames import parse_utc
from tillhouse.queries import checks, cleaning, customers, sales, summaries, trial
from tillhouse.sources import lookup_store


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query", [cleaning.route_lines, cleaning.repair_dates_and_prices]
)
def test_cleaning_avoids_shuffles_and_python_udfs(spark, small_dir, plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query(spark, small_dir)))


def test_route_filter_does_not_reparse_strings(spark, small_dir, plan_of):
    parsing_plan = plan_of(cleaning.type_lines(spark, small_dir))
    assert plan_of(summaries.daily_sales_summary(spark, small_dir)).count(
        "RLIKE"
    ) == parsing_plan.count("RLIKE")


def test_daily_summary_prunes_description_column(spark, small_dir, plan_of):
    (read_schema,) = re.findall(
        "ReadSchema: .*", plan_of(summaries.daily_sales_summary(spark, small_dir))
    )
    assert "invoice_date" in read_schema and "description" not in read_schema


@pytest.mark.parametrize(
    "query, pushed",
    [
        (sales.operational_charges, "In(stock_code"),
        (checks.find_null_addresses, "IsNull(ip_address)"),
        (checks.find_unexpected_negatives, "LessThan(amount"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, small_dir, plan_of, query, pushed):
    assert pushed in re.search("PushedFilters: .*", plan_of(query(spark, small_dir)))[0]


def test_top_n_queries_apply_limit_before_shuffle(spark, small_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(customers.top_customers(spark, small_dir))
    assert "row_number(), 3, Partial" in plan_of(
        customers.top_customers_per_day(spark, small_dir)
    )


def test_lookup_prunes_month_partitions(spark, small_dir, plan_of):
    warehouse = trial.create_seeded_warehouse(spark, small_dir, "clean_transactions")
    lookup_store.write_lookup_store(warehouse)
    plan = plan_of(
        lookup_store.lookup_transactions(
            warehouse, (parse_utc("2023-03-25"), parse_utc("2023-04-05")), "7"
        )
    )
    assert re.search("PartitionFilters: .*2023-03-01.*2023-04-01", plan)
    assert "EqualTo(customer_id,7)" in plan
