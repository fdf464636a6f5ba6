from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from forecourt.functions.dates import (
    calendar_date,
    date_id_from_date,
    period,
    week_start,
)
from forecourt.functions.sales import model_category, normalise_name, revenue_per_unit
from forecourt.functions.values import row_hash
from forecourt.schemas import BIGINT, SALE, STRING, conform_to_schema, build_schema
from tests.support import make_df, make_sale, sales, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(request, spark):
    """Yield a helper that evaluates an expression on a string column, with ANSI mode on or off."""

    def evaluate(column_name, expression, inputs) -> dict:
        df = make_df(spark, zip(inputs), build_schema(**{column_name: STRING}))
        return dict(df.select(column_name, expression).collect())

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def test_model_category_is_model_id_prefix_before_first_hyphen(apply):
    expected = {
        "Van-1": "Van",
        "A-B-C": "A",
        "Van": "Van",
        "Van\N{EN DASH}1": "Van\N{EN DASH}1",
    }
    expected |= {"": "", "-1": "", None: None}
    assert apply("model_id", model_category(), expected) == expected


def test_calendar_date_parses_only_valid_zero_padded_date_ids(apply):
    invalid = [
        "DT20230229",
        "DT202411",
        "DT20241301",
        "dt20240101",
        "DT20240101 ",
        "DT20240101\n",
    ]
    invalid += [
        "DT00000101",
        "DT2024-1-1",
        "DT+2024011",
        "DT2024011 ",
        "DT2024011T",
        "",
        None,
    ]
    expected = {"DT20240229": date(2024, 2, 29), "DT99991231": date(9999, 12, 31)}
    expected |= dict.fromkeys(invalid)
    assert apply("date_id", calendar_date(), expected) == expected


def test_derives_date_id_period_and_week_start_from_date(apply):
    round_trip_ids = {"DT09990102": "DT09990102"}
    assert (
        apply("date_id", date_id_from_date(calendar_date()), round_trip_ids)
        == round_trip_ids
    )
    periods = {"DT20240229": "2024-02", "DT9": "other"}
    assert apply("date_id", period(), periods) == periods
    mondays = {"DT20240107": date(2024, 1, 1), "DT20240108": date(2024, 1, 8)}
    assert apply("date_id", week_start(calendar_date()), mondays) == mondays


def test_normalise_name_affects_only_ascii_letters_and_spaces(apply):
    expected = {
        "  Acme   CARS ": "acme cars",
        "ÉCLAIR": "Éclair",
        "a\tb ": "a\tb ",
        "  ": "",
    }
    assert apply("name", normalise_name("name"), expected) == expected


def test_revenue_per_unit_is_null_for_zero_units_or_null_revenue(spark):
    rows = [(7, 2), (-7, -2), (7, 0), (None, 1)]
    df = make_df(spark, rows, build_schema(revenue=BIGINT, units_sold=BIGINT))
    prices = [price for (price,) in df.select(revenue_per_unit()).collect()]
    assert prices == [3.5, 3.5, None, None]


def test_row_hash_distinguishes_null_positions(spark):
    pairs = [(1, None), (None, 1), (None, None), (1, 1)]
    df = make_df(spark, pairs, build_schema(a=BIGINT, b=BIGINT))
    assert df.select(row_hash(["a", "b"])).distinct().count() == 4


def test_conform_to_schema_maps_by_name_and_rejects_incompatible_schema(spark):
    sales_df = sales(spark, make_sale())
    drifted_df = (
        sales_df.select(*reversed(sales_df.columns))
        .withColumn("REVENUE", F.col("revenue").cast("int"))
        .withColumnRenamed("sale_year", "Year")
        .withColumn("Day", F.lit("Monday"))
    )
    assert (
        conform_to_schema(drifted_df, SALE).collect()
        == sales_df.drop("loaded_at").collect()
    )
    with pytest.raises(ValueError, match="revenue"):
        conform_to_schema(sales_df.drop("revenue"), SALE)
    with pytest.raises(AnalysisException):
        conform_to_schema(sales_df.withColumn("revenue", F.lit("much")), SALE)
