"""Price models over the cleansed listings table.

All models are MLlib pipelines fitted on the training listings of the hash split and scored
on the held-out ones.  Category dictionaries are fitted inside the pipeline, on training
rows only.  Rows with a NULL or NaN numeric feature are neither trained on nor scored, and
rows whose category is NULL or unseen in training are not scored (``handleInvalid="skip"``).
Every job saves its fitted pipeline (overwriting) and writes a one-row report of rows in,
rows scored, RMSE and R-squared next to it.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions.hashing import md5_hash_number
from lodgekit.operators.columns import double_columns
from lodgekit.operators.held import spread_rows
from lodgekit.operators.least_squares import feature_moments
from lodgekit.operators.metrics import regression_metrics
from lodgekit.plans.cleaning import cleansed_rows, derived_path
from lodgekit.plans.schema import CATEGORICAL_COLUMNS, LABEL
from lodgekit.sources import versioned

log = logging.getLogger(__name__)

SEED = 42
TRAIN_PERCENT = 80
OUTPUT = ["id", "scrape_id", "price", "prediction"]


def usable_categoricals(train: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> list[str]:
    """Categorical columns with at least two distinct training values.

    A column with one value carries no information and cannot be one-hot encoded with a
    dropped last slot; a column with none cannot be indexed.  One aggregation decides.
    """
    row = train.agg(*[F.count_distinct(c).alias(c) for c in columns]).first()
    kept = [c for c in columns if row[c] >= 2]
    if len(kept) < len(columns):
        log.info("Leaving out constant categorical columns: %s", sorted(set(columns) - set(kept)))
    return kept


def _index_cols(categoricals: list[str]) -> list[str]:
    return [f"{c}_index" for c in categoricals]


def _ohe_cols(categoricals: list[str]) -> list[str]:
    return [f"{c}_ohe" for c in categoricals]


def numeric_inputs(df: DataFrame) -> list[str]:
    """Double columns other than price and the log label, in schema order."""
    return double_columns(df.schema, exclude=[LABEL, "label", "prediction"])


def with_hash_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("__bucket", F.pmod(md5_hash_number("id", SEED), F.lit(100)))


def train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (hash bucket below 80) and test rows of the cleansed table."""
    bucketed = with_hash_bucket(df)
    return (
        bucketed.filter(F.col("__bucket") < TRAIN_PERCENT),
        bucketed.filter(F.col("__bucket") >= TRAIN_PERCENT),
    )


def indexer() -> StringIndexer:
    """Indexes every category column, so a NULL or unseen value excludes its row in any model."""
    return StringIndexer(
        inputCols=CATEGORICAL_COLUMNS,
        outputCols=_index_cols(CATEGORICAL_COLUMNS),
        handleInvalid="skip",
        stringOrderType="frequencyDesc",
    )


def one_hot_stages(numeric: list[str], categoricals: list[str] = CATEGORICAL_COLUMNS) -> list:
    """Index all categories, one-hot ``categoricals`` (k-1 slots), assemble them before numerics."""
    encoder = OneHotEncoder(
        inputCols=_index_cols(categoricals), outputCols=_ohe_cols(categoricals), dropLast=True
    )
    assembler = VectorAssembler(
        inputCols=_ohe_cols(categoricals) + numeric, outputCol="features", handleInvalid="skip"
    )
    return [indexer(), encoder, assembler] if categoricals else [indexer(), assembler]


def indexed_stages(numeric: list[str]) -> list:
    """Index all categories and assemble them, as categories, with the numerics."""
    assembler = VectorAssembler(
        inputCols=_index_cols(CATEGORICAL_COLUMNS) + numeric, outputCol="features", handleInvalid="skip"
    )
    return [indexer(), assembler]


def max_bins_for(df: DataFrame, floor: int = 32) -> int:
    """Tree bins large enough for the widest category dictionary (one small aggregation)."""
    row = df.agg(*[F.count_distinct(c).alias(c) for c in CATEGORICAL_COLUMNS]).first()
    return max([floor] + [int(row[c]) for c in CATEGORICAL_COLUMNS])


def fit_pipeline(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit on ``train``, giving tree stages a bin for every category found there.

    The pipeline itself holds no setting that depends on rows, so a saved one fits any data.
    Trees read their rows once per level, hundreds of times in all, so these are spread evenly first.
    """
    trees = [stage for stage in pipeline.getStages() if stage.hasParam("maxBins")]
    held = (spread_rows(train) if trees else train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(held, {stage.maxBins: max_bins_for(held) for stage in trees})
    finally:
        held.unpersist()


def held_out_metrics(test: DataFrame, scored: DataFrame) -> DataFrame:
    """One row: rows in, rows scored, RMSE and R2 of held-out predictions in price units."""
    rows_in = F.lit(test.count()).cast("bigint").alias("rows_in")
    return regression_metrics(scored, "price", "prediction").select(
        rows_in, F.col("n").cast("bigint").alias("rows_scored"), "rmse", "r2"
    )


def fit_and_score(
    spark: SparkSession, tables_dir: str, name: str, pipeline: Pipeline, df: DataFrame
) -> tuple[PipelineModel, DataFrame]:
    """Fit on training rows, save the fitted pipeline (overwriting), score the test rows.

    The scored rows are written once, as a new version; the report and the caller read them.
    """
    train, test = train_test(df)
    model = fit_pipeline(pipeline, train)
    model.write().overwrite().save(derived_path(spark, tables_dir, "models", name))
    scored = versioned.commit_new_version(
        spark, derived_path(spark, tables_dir, "predictions", name), model.transform(test).select(*OUTPUT)
    )
    summary = versioned.commit_new_version(
        spark, derived_path(spark, tables_dir, "reports", name), held_out_metrics(test, scored).coalesce(1)
    )
    log.info("%s: %s", name, summary.first())
    return model, scored


def model_metrics(spark: SparkSession, tables_dir: str, name: str, fit) -> DataFrame:
    """The newest report of a model for this source; the model is fitted if there is none."""
    path = derived_path(spark, tables_dir, "reports", name)
    if versioned.latest_commit(spark, path)[0] == 0:
        fit(spark, tables_dir)
    return versioned.read_latest(spark, path)


def price_model_linear_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the linear price model, with rows in and rows scored."""
    return model_metrics(spark, tables_dir, "price_linear", price_model_linear)


def price_model_boosted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the boosted price model, with rows in and rows scored."""
    return model_metrics(spark, tables_dir, "price_boosted", price_model_boosted)


def linear_price_pipeline(
    df: DataFrame,
    reg_param: float = 0.0,
    elastic_net: float = 0.0,
    categoricals: list[str] = CATEGORICAL_COLUMNS,
) -> Pipeline:
    lr = LinearRegression(
        featuresCol="features",
        labelCol=LABEL,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        fitIntercept=True,
    )
    return Pipeline(stages=one_hot_stages(numeric_inputs(df), categoricals) + [lr])


def price_model_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unregularised least squares on price; saved, then scored on held-out listings."""
    df = cleansed_rows(spark, tables_dir)
    cats = usable_categoricals(train_test(df)[0])
    _, scored = fit_and_score(spark, tables_dir, "price_linear", linear_price_pipeline(df, categoricals=cats), df)
    return scored


# Smallest share of the training rows that a leaf of the boosted trees may hold.
LEAF_SHARE = 0.005


def boosted_price_pipeline(
    df: DataFrame, rounds: int = 100, label: str = "label", leaf_share: float = LEAF_SHARE
) -> Pipeline:
    """Boosted trees on log price: 100 rounds, rate 0.1, depth 5 (at most 32 leaves), seed 42.

    Indices enter as categorical features; zero is an ordinary value.  MLlib's trees have no
    L2 shrinkage of leaf values, so a leaf holding one 30x price outlier would keep its full
    log residual and, after ``exp``, predict thousands for any test row landing there; a
    minimum leaf size (``leaf_share``) regularises instead.  The last stage maps log
    predictions back to price units, so a reloaded model returns prices.
    """
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol=label,
        predictionCol="log_prediction",
        maxIter=rounds,
        stepSize=0.1,
        maxDepth=5,
        minWeightFractionPerNode=leaf_share,
        seed=SEED,
    )
    back = SQLTransformer(statement="SELECT *, exp(log_prediction) AS prediction FROM __THIS__")
    return Pipeline(stages=indexed_stages(numeric_inputs(df)) + [gbt, back])


def with_log_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.log(F.col(LABEL)))


def price_model_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees on log price; the fitted pipeline (with back-transform) is saved."""
    df = with_log_label(cleansed_rows(spark, tables_dir))
    _, scored = fit_and_score(spark, tables_dir, "price_boosted", boosted_price_pipeline(df), df)
    return scored


def random_forest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random forest on price as another model family."""
    df = cleansed_rows(spark, tables_dir)
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol=LABEL,
        numTrees=40,
        maxDepth=8,
        seed=SEED,
    )
    pipeline = Pipeline(stages=indexed_stages(numeric_inputs(df)) + [forest])
    _, scored = fit_and_score(spark, tables_dir, "price_forest", pipeline, df)
    return scored


def glm_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Gaussian generalised linear model with identity link and intercept on price."""
    df = cleansed_rows(spark, tables_dir)
    glm = GeneralizedLinearRegression(
        featuresCol="features", labelCol=LABEL, family="gaussian", link="identity", fitIntercept=True
    )
    cats = usable_categoricals(train_test(df)[0])
    pipeline = Pipeline(stages=one_hot_stages(numeric_inputs(df), cats) + [glm])
    _, scored = fit_and_score(spark, tables_dir, "price_glm", pipeline, df)
    return scored


def load_fitted_pipeline(path: str) -> PipelineModel:
    """Load a saved pipeline and check that every stage is fitted."""
    model = PipelineModel.load(path)
    for i, stage in enumerate(model.stages):
        if isinstance(stage, Estimator):
            raise ValueError(
                f"Stage {i} ({type(stage).__name__}) of the pipeline at {path} is not fitted; "
                "fit the pipeline before scoring with it."
            )
    return model


def saved_linear_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved linear price pipeline, fitting and saving it first if none exists yet."""
    path = derived_path(spark, tables_dir, "models", "price_linear")
    try:
        spark.read.json(f"{path}/metadata").limit(1).collect()
    except AnalysisException:
        log.info("No saved linear pipeline at %s; fitting one.", path)
        price_model_linear(spark, tables_dir)
    return load_fitted_pipeline(path)


def score_saved_linear_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch scoring: every cleansed row through the saved linear pipeline.

    The scored rows are written as a new version of this source's scored table.
    """
    model = saved_linear_model(spark, tables_dir)
    df = cleansed_rows(spark, tables_dir)
    scored = model.transform(df).select(*OUTPUT)
    return versioned.commit_new_version(spark, derived_path(spark, tables_dir, "scored_listings"), scored)


def save_unfitted_boosted_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist the unfitted boosted pipeline, overwriting, to be fitted later on any rows.

    Returns one row per stage of the reloaded specification.
    """
    path = derived_path(spark, tables_dir, "specs", "price_boosted")
    boosted_price_pipeline(with_log_label(cleansed_rows(spark, tables_dir))).write().overwrite().save(path)
    stages = Pipeline.load(path).getStages()
    rows = [
        (i, type(s).__name__, s.uid, path, sorted(p.name for p in s.extractParamMap()))
        for i, s in enumerate(stages)
    ]
    return spark.createDataFrame(
        rows, "stage int, stage_class string, uid string, path string, params array<string>"
    )


# ---------------------------------------------------------------------------------------------
# model selection
# ---------------------------------------------------------------------------------------------

TUNE_TARGET_R2 = 0.90
TUNE_CANDIDATES = [0.0, 0.01, 0.1, 1.0]
VALIDATION_PERCENT = 16


def tune_until_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit ridge candidates in order, stopping once validation R-squared reaches 0.90.

    Validation rows are the training listings whose hash bucket is below 16.  One pass over the
    encoded rows sums up what every candidate needs; each is then solved without reading them again.
    """
    df = cleansed_rows(spark, tables_dir)
    train, _ = train_test(df)
    fit_rows = train.filter(F.col("__bucket") >= VALIDATION_PERCENT)
    encoder = Pipeline(stages=one_hot_stages(numeric_inputs(df), usable_categoricals(fit_rows))).fit(fit_rows)
    part = F.when(F.col("__bucket") >= VALIDATION_PERCENT, "fit").otherwise("valid")
    moments = feature_moments(encoder.transform(train), part, vector_to_array("features"), F.col(LABEL))
    results = []
    for number, reg in enumerate(TUNE_CANDIDATES, start=1):
        r2 = moments["fit"].solve(reg_param=reg).scores(moments["valid"])[0] if "valid" in moments else None
        results.append((number, float(reg), r2))
        if r2 is not None and r2 >= TUNE_TARGET_R2:
            break
    best = max(results, key=lambda r: (r[2] if r[2] is not None else float("-inf"), -r[0]))
    rows = [(n, reg, r2, n == best[0]) for n, reg, r2 in results]
    return spark.createDataFrame(
        rows, "candidate_no int, reg_param double, validation_r2 double, chosen boolean"
    )


CV_REG_PARAMS = [0.0, 0.1, 1.0]
CV_ELASTIC_NET = [0.0, 0.5]
CV_FOLDS = 3


def cross_validated_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-fold cross-validation of the linear pipeline over a small grid.

    Folds follow the listing-id hash (mod 3), so all scrapes of a listing share a fold.  The
    chosen setting is refitted on all training rows and saved, overwriting.
    """
    df = cleansed_rows(spark, tables_dir)
    train, _ = train_test(df)
    train = train.withColumn("fold", F.pmod(md5_hash_number("id", SEED), F.lit(CV_FOLDS)).cast("int"))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = linear_price_pipeline(df, categoricals=usable_categoricals(train))
    lr = pipeline.getStages()[-1]
    grid = (
        ParamGridBuilder()
        .addGrid(lr.regParam, CV_REG_PARAMS)
        .addGrid(lr.elasticNetParam, CV_ELASTIC_NET)
        .build()
    )
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="rmse"),
        foldCol="fold",
        numFolds=CV_FOLDS,
        parallelism=4,
        seed=SEED,
    )
    try:
        model = cv.fit(train)
    finally:
        train.unpersist()
    model.bestModel.write().overwrite().save(derived_path(spark, tables_dir, "models", "price_linear_cv"))
    rows = [
        (float(pm[lr.regParam]), float(pm[lr.elasticNetParam]), float(m))
        for pm, m in zip(grid, model.avgMetrics)
    ]
    best = min(rows, key=lambda r: (r[2], r[0], r[1]))
    return spark.createDataFrame(
        [(r, e, m, (r, e, m) == best) for r, e, m in rows],
        "reg_param double, elastic_net double, mean_rmse double, chosen boolean",
    )


def split_gain_shares(ensemble, n_features: int) -> list[float]:
    """Each feature's share of the total split gain over all trees of a fitted ensemble.

    The gain of a split is its impurity reduction times the rows it splits (the reduction of
    the squared-error sum), added up over every tree without per-tree normalisation, so the
    early trees that capture most of the signal weigh the most.  Walks the fitted trees'
    nodes on the driver; their number is bounded by rounds x leaves.
    """
    totals = [0.0] * n_features
    for tree in ensemble.trees:
        stack = [tree._java_obj.rootNode()]
        while stack:
            node = stack.pop()
            if node.getClass().getSimpleName() != "InternalNode":
                continue
            feature = node.split().featureIndex()
            totals[feature] += float(node.gain()) * float(node.impurityStats().count())
            stack += [node.leftChild(), node.rightChild()]
    grand = sum(totals)
    return [t / grand if grand > 0 else 0.0 for t in totals]


def rank_features(rows: DataFrame, count: int, rounds: int = 100) -> list[tuple[int, str, float]]:
    """``(rank, feature, importance)`` of the features with the largest shares of split gain.

    Leaves may be of any size here: a minimum would keep a feature from explaining its own rare
    values, and others would be credited for them.  Indexed categories are single slots, so
    every slot maps back to its source column.
    """
    model = fit_pipeline(boosted_price_pipeline(rows, rounds, LABEL, leaf_share=0.0), rows)
    names = CATEGORICAL_COLUMNS + numeric_inputs(rows)
    shares = split_gain_shares(model.stages[-2], len(names))
    ranked = sorted(zip(names, shares), key=lambda t: (-t[1], t[0]))[:count]
    return [(i, name, float(share)) for i, (name, share) in enumerate(ranked, start=1)]


def feature_importance_top(spark: SparkSession, tables_dir: str, count: int = 1) -> DataFrame:
    """Features ranked by their share of boosted-tree split gain for price; keep the top ``count``.

    The model is that of :func:`price_model_boosted` but for its minimum leaf size, fitted on all
    cleansed rows with price itself as the label.  Cleansed prices keep their outliers, which weigh on the ranking.
    """
    ranked = rank_features(cleansed_rows(spark, tables_dir), count)
    return spark.createDataFrame(ranked, "rank int, feature string, importance double")
