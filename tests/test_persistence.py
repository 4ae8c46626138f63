"""Written tables and saved pipelines: overwrite, reload, and refuse unfitted stages."""

import pytest
from pyspark.ml import PipelineModel

from lodgekit.plans import cleaning, features, models


def test_unfitted_pipeline_is_refused(spark, sf001):
    models.save_unfitted_boosted_spec(spark, sf001).collect()
    with pytest.raises(ValueError, match="not fitted"):
        models.load_fitted_pipeline(cleaning.derived_path(spark, sf001, "specs", "price_boosted"))


def test_train_only_medians_reload_with_the_pipeline(spark, sf001):
    rows = {r.column_name: r.median for r in features.train_only_medians(spark, sf001).collect()}
    stage = PipelineModel.load(cleaning.derived_path(spark, sf001, "models", "train_medians")).stages[0]
    assert stage.getMedians() == rows


def test_clean_listings_rerun_leaves_one_copy(spark, sf001):
    first = cleaning.clean_listings(spark, sf001).count()
    second = cleaning.clean_listings(spark, sf001).count()
    stored = cleaning.cleansed_rows(spark, sf001).count()
    assert first == second == stored


def test_quarantine_and_cleansed_rows_partition_the_input(spark, sf001):
    total = cleaning.snapshots(spark, sf001).count()
    kept = cleaning.clean_listings(spark, sf001).count()
    rejected = cleaning.quarantine_bad_listings(spark, sf001).count()
    assert kept + rejected == total
    funnel = cleaning.cleaning_funnel(spark, sf001).orderBy("step").collect()
    assert funnel[0].rows_in == total and funnel[-1].rows_out == kept
    for before, after in zip(funnel, funnel[1:]):
        assert after.rows_in == before.rows_out


def test_superhost_rules_partition_the_input(spark, sf001):
    total = cleaning.snapshots(spark, sf001).count()
    parts = [
        cleaning.superhost_null_rows(spark, sf001).count(),
        cleaning.superhost_invalid_rows(spark, sf001).count(),
        cleaning.valid_superhost_rows(spark, sf001).count(),
    ]
    assert sum(parts) == total


CSV_SAMPLE = 'id,name,flag,n\n1,"two\nlines",t,3\n2,"say ""hi"", ok",f,4\n3,"",t,\n'


def test_multiline_csv_with_doubled_quotes(spark, tmp_path):
    from lodgekit.sources.csv_files import read_csv_export

    (tmp_path / "sample.csv").write_text(CSV_SAMPLE)
    df = read_csv_export(spark, str(tmp_path / "sample.csv"), infer_schema=True)
    assert dict(df.dtypes) == {"id": "int", "name": "string", "flag": "string", "n": "int"}
    rows = sorted(df.collect())
    assert [tuple(r) for r in rows] == [(1, "two\nlines", "t", 3), (2, 'say "hi", ok', "f", 4), (3, None, "t", None)]
    shifted = read_csv_export(spark, str(tmp_path / "sample.csv"), infer_schema=True, escape="\\")
    assert dict(shifted.dtypes)["n"] == "string"


def test_parquet_overwrite_round_trip(spark, tmp_path):
    from lodgekit.sources.tables import write_and_reload

    df = spark.range(10).selectExpr("id", "id * 2.5 AS v")
    path = str(tmp_path / "t")
    write_and_reload(spark, df, path)
    back = write_and_reload(spark, df.filter("id < 4"), path)
    assert sorted(back.collect()) == sorted(df.filter("id < 4").collect())


def test_upsert_in_two_runs_equals_one_run(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from lodgekit.plans import snapshots

    rows = cleaning.snapshots(spark, sf001)
    middle = rows.agg(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), 0.5)).first()[0]
    early = rows.filter(F.unix_micros(F.col("loaded_at").cast("timestamp")) <= middle)
    two_runs = str(tmp_path / "two")
    snapshots.upsert_current_listings(spark, early, two_runs)
    snapshots.upsert_current_listings(spark, rows, two_runs)
    rerun = snapshots.upsert_current_listings(spark, rows, two_runs)
    once = snapshots.upsert_current_listings(spark, rows, str(tmp_path / "one"))
    assert sorted(rerun.collect()) == sorted(once.collect())


def test_parsers_agree_with_ansi_off(spark):
    from pyspark.sql import functions as F

    from lodgekit.functions.parsing import leading_number, parse_decimal_or_nan, parse_price

    df = spark.createDataFrame([("$1,250.00",), ("USD 85",), (" 4.90",), ("N/A",), ("1.5 baths",), (None,)], "v string")
    exprs = [parse_price(F.col("v")), parse_decimal_or_nan(F.col("v")), leading_number(F.col("v"))]
    on = [tuple(r) for r in df.select(*exprs).collect()]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = [tuple(r) for r in df.select(*exprs).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert on == off


def test_loads_may_arrive_newest_first(spark, sf001, tmp_path):
    from lodgekit.plans import snapshots

    rows = cleaning.snapshots(spark, sf001)
    newest = rows.filter("loaded_at >= TIMESTAMP_NTZ'2024-09-01'")
    backwards, once = str(tmp_path / "backwards"), str(tmp_path / "once")
    snapshots.upsert_current_listings(spark, newest, backwards)
    table = snapshots.upsert_current_listings(spark, rows.filter("loaded_at < TIMESTAMP_NTZ'2024-09-01'"), backwards)
    assert sorted(table.collect()) == sorted(snapshots.upsert_current_listings(spark, rows, once).collect())


def test_sources_keep_their_own_tables_and_models(spark, sf001, odd):
    first = models.price_model_linear(spark, sf001)
    before = sorted(first.collect())
    models.price_model_linear(spark, odd).collect()
    cleaning.clean_listings(spark, sf001)
    assert sorted(first.collect()) == before
    again = {(r.id, r.scrape_id): r.prediction for r in models.score_saved_linear_model(spark, sf001).collect()}
    assert all(again[r.id, r.scrape_id] == pytest.approx(r.prediction) for r in before)
    metrics = models.price_model_linear_metrics(spark, sf001).first()
    squares = [(r.price - r.prediction) ** 2 for r in before]
    assert metrics.rows_scored == len(before)
    assert metrics.rmse == pytest.approx((sum(squares) / len(squares)) ** 0.5)


def test_rows_without_a_constant_category_are_not_scored(spark):
    from pyspark.ml import Pipeline

    rows = [(t, "a", "b" if i % 2 else "c", "t", float(i)) for i, t in enumerate(["t", None] * 10)]
    columns = ["host_is_superhost", "host_identity_verified", "room_type", "instant_bookable", "beds"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns[:-1]) + ", beds double")
    for stages in (
        models.one_hot_stages(["beds"], models.usable_categoricals(df)),
        models.indexed_stages(["beds"]),
    ):
        fitted = Pipeline(stages=stages).fit(df)
        assert fitted.transform(df).count() == 10


def test_bracketed_medians_are_exact(spark):
    import random

    from lodgekit.operators.quantiles import bracketed_medians

    draw = random.Random(5)
    values = [draw.gauss(0, 1) for _ in range(20_000)]
    df = spark.createDataFrame([(v, None) for v in values] + [(float("nan"), None)], "a double, b double")
    assert bracketed_medians(df, ["a", "b"], max_values=50) == {"a": sorted(values)[9_999], "b": None}
