"""Checks around the price models, and scoring of the raw export."""

import math

import pytest

from lodgekit.plans import cleaning, model_checks, models


def test_cleansed_columns_keep_their_rules(spark, sf001):
    table = cleaning.cleansed_rows(spark, sf001)
    got = {r.column_name: r for r in model_checks.cleansed_table_checks(spark, sf001).collect()}
    assert [r.column_name for r in sorted(got.values(), key=lambda r: r.position)] == table.columns
    assert all(r.ok for r in got.values())
    prices = [r.price for r in table.select("price").collect()]
    assert (got["price"].min_value, got["price"].max_value) == (min(prices), max(prices))
    assert got["id"].min_value is None


def test_broken_rules_are_reported(spark, sf001):
    table = cleaning.cleansed_rows(spark, sf001).limit(5)
    broken = table.replace(1.0, 2.0, ["beds_na"]).selectExpr(
        "* except (host_is_superhost, price, bedrooms, beds_na, minimum_nights, room_type)",
        "'' AS host_is_superhost",
        "double('NaN') AS price",
        "double(NULL) AS bedrooms",
        "2.0D AS beds_na",
        "366.0D AS minimum_nights",
        "'' AS room_type",
    )
    got = {r.column_name: r for r in model_checks.check_cleansed(broken).collect()}
    bad = {"host_is_superhost", "price", "bedrooms", "beds_na", "minimum_nights"}
    assert {c for c, r in got.items() if not r.ok} == bad
    assert got["room_type"].missing == got["price"].missing == 5 and got["price"].max_value is None


def test_specification_fits_categories_unlike_those_it_was_saved_with(spark, sf001):
    rows = models.with_log_label(cleaning.cleansed_rows(spark, sf001))
    spec = models.boosted_price_pipeline(rows, rounds=2)
    scrapes = sorted(r.scrape_id for r in rows.select("scrape_id").distinct().collect())
    # one room type alone, then more room types than the default number of bins
    for room_type in ("'Entire home/apt'", "concat('type ', id % 40)"):
        changed = rows.selectExpr("* except (room_type)", f"{room_type} AS room_type")
        past, new, scored, rmse, _, log_error = model_checks.backtest(spec, changed, scrapes[:1], scrapes[1])
        assert past == changed.where(f"scrape_id = {scrapes[0]}").count()
        assert 0 < scored <= new and rmse > 0 and log_error > 0
