"""Checks around the price models: their input table, their accuracy side by side and over time."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgekit.operators.metrics import regression_metrics
from lodgekit.plans import models
from lodgekit.plans.cleaning import (
    cleansed_rows,
    derived_path,
    price_positive,
    snapshots,
    stay_within_limit,
    superhost_valid,
)
from lodgekit.plans.schema import IMPUTED_COLUMNS, LABEL, flag_name


def _missing(field: T.StructField) -> Column:
    """NULL, NaN in a double column, or the empty string in a text column."""
    value = F.col(field.name)
    if isinstance(field.dataType, T.DoubleType):
        return value.isNull() | F.isnan(value)
    if isinstance(field.dataType, T.StringType):
        return value.isNull() | (value == "")
    return value.isNull()


def check_cleansed(table: DataFrame) -> DataFrame:
    """One row per column: its gaps, its range, and whether it keeps the cleaning rules.

    All columns are checked in one aggregation.  A column without a rule is always ``ok``.
    """
    rules = {
        "host_is_superhost": superhost_valid(),
        "price": price_positive(),
        "minimum_nights": stay_within_limit(),
        **{flag_name(c): F.col(flag_name(c)).isin(0.0, 1.0) for c in IMPUTED_COLUMNS},
    }
    measures, entries = [], []
    for i, field in enumerate(table.schema):
        missing = _missing(field)
        keeps_rule = rules.get(field.name, ~missing if field.name in IMPUTED_COLUMNS else F.lit(True))
        number = F.lit(None).cast("double")
        if isinstance(field.dataType, T.DoubleType):
            number = F.when(~missing, F.col(field.name))
        measures += [
            F.count_if(missing).alias(f"missing{i}"),
            F.min(number).alias(f"min{i}"),
            F.max(number).alias(f"max{i}"),
            F.count_if(~F.coalesce(keeps_rule, F.lit(False))).alias(f"broken{i}"),
        ]
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.col(f"missing{i}").alias("missing"),
                F.col(f"min{i}").alias("min_value"),
                F.col(f"max{i}").alias("max_value"),
                (F.col(f"broken{i}") == 0).alias("ok"),
            )
        )
    return table.agg(*measures).select(F.inline(F.array(*entries)))


def cleansed_table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, ranges and cleaning rules of the cleansed table as it was written."""
    return check_cleansed(cleansed_rows(spark, tables_dir))


def mean_price_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of predicting the mean price of the training rows that the models can use."""
    model = models.saved_linear_model(spark, tables_dir)
    usable = PipelineModel(model.stages[:-1])
    train, test = models.train_test(cleansed_rows(spark, tables_dir))
    mean = usable.transform(train).agg(F.avg(LABEL)).first()[0]
    return models.held_out_metrics(test, usable.transform(test).withColumn("prediction", F.lit(mean).cast("double")))


def price_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of every price model and of the mean price, and which model to score with.

    Models already fitted for this source are not fitted again.  The one with the lowest RMSE
    is saved as ``price_chosen``, overwriting; the mean is a yardstick and is never chosen.
    """
    families = {
        "boosted": ("price_boosted", models.price_model_boosted),
        "glm": ("price_glm", models.glm_price),
        "linear": ("price_linear", models.price_model_linear),
        "random_forest": ("price_forest", models.random_forest_price),
    }
    found = {
        family: models.model_metrics(spark, tables_dir, name, fit).first()
        for family, (name, fit) in families.items()
    }
    chosen = min(found, key=lambda f: (found[f].rmse is None, found[f].rmse, f))
    best = models.load_fitted_pipeline(derived_path(spark, tables_dir, "models", families[chosen][0]))
    best.write().overwrite().save(derived_path(spark, tables_dir, "models", "price_chosen"))
    found["mean"] = mean_price_metrics(spark, tables_dir).first()
    return spark.createDataFrame(
        [(f, m.rows_in, m.rows_scored, m.rmse, m.r2, f == chosen) for f, m in found.items()],
        "model string, rows_in bigint, rows_scored bigint, rmse double, r2 double, chosen boolean",
    )


def backtest(spec: Pipeline, rows: DataFrame, earlier: list[int], scrape_id: int) -> tuple:
    """Fit ``spec`` on the ``earlier`` scrapes and measure it on the rows of ``scrape_id``."""
    past = rows.where(F.col("scrape_id").isin(earlier))
    new = rows.where(F.col("scrape_id") == scrape_id)
    scored = models.fit_pipeline(spec, past).transform(new).select(LABEL, "prediction").persist()
    try:
        metrics = regression_metrics(scored).first()
        log_error = scored.agg(F.avg(F.abs(F.log("prediction") - F.log(LABEL)))).first()[0]
    finally:
        scored.unpersist()
    return past.count(), new.count(), metrics.n, metrics.rmse, metrics.r2, log_error


def price_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the saved boosted specification, fitted on all earlier scrapes, prices each scrape.

    The specification is loaded and fitted anew for every scrape, so categories and row counts
    are those of the scrapes before it.  One fit per scrape is the work asked for; each runs
    distributed over its rows.
    """
    models.save_unfitted_boosted_spec(spark, tables_dir)
    spec = Pipeline.load(derived_path(spark, tables_dir, "specs", "price_boosted"))
    rows = models.with_log_label(cleansed_rows(spark, tables_dir))
    dates = snapshots(spark, tables_dir).groupBy("scrape_id").agg(F.min("last_scraped").alias("last_scraped"))
    scrapes = dates.join(rows.select("scrape_id").distinct(), "scrape_id").orderBy("last_scraped", "scrape_id").collect()
    results = [
        (s.scrape_id, s.last_scraped, *backtest(spec, rows, [e.scrape_id for e in scrapes[:i]], s.scrape_id))
        for i, s in enumerate(scrapes)
        if i > 0
    ]
    return spark.createDataFrame(
        results,
        "scrape_id bigint, last_scraped date, train_rows bigint, rows_in bigint, rows_scored bigint, "
        "rmse double, r2 double, log_error double",
    )
