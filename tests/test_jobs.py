"""Laws of the listing jobs that have no SQL statement."""

import math
import os

import duckdb
from pyspark.sql import functions as F

from lodgekit.plans import cleaning, features, models, reviews, snapshots


def price_list(tables_dir):
    con = duckdb.connect()
    return [
        r[0]
        for r in con.execute(
            f"""SELECT TRY_CAST(regexp_replace(replace(replace(price,'$',''),',',''),'^\\s+|\\s+$','','g') AS DOUBLE) p
                FROM read_parquet('{tables_dir}/listing_snapshots.parquet')"""
        ).fetchall()
    ]


def test_approx_price_quantiles_within_rank_error(spark, sf001):
    prices = sorted(p for p in price_list(sf001) if p is not None and p > 0)
    n = len(prices)
    rows = snapshots.approx_price_quantiles(spark, sf001).orderBy("probability").collect()
    assert [r.probability for r in rows] == [0.01, 0.25, 0.5, 0.75, 0.99]
    for r in rows:
        ranks = [i + 1 for i, p in enumerate(prices) if p == r.price]
        target = math.ceil(r.probability * n)
        assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1


def test_approx_distinct_close_to_exact(spark, sf001):
    est = {r.scrape_id: r for r in snapshots.approx_distinct_listings(spark, sf001).collect()}
    exact = {r.scrape_id: r for r in snapshots.snapshot_row_counts(spark, sf001).collect()}
    hosts = {
        r.scrape_id: r.h
        for r in cleaning.snapshots(spark, sf001).groupBy("scrape_id").agg(F.count_distinct("host_id").alias("h")).collect()
    }
    for s, r in est.items():
        assert abs(r.listings - exact[s].listings) <= 0.1 * exact[s].listings
        assert abs(r.hosts - hosts[s]) <= 0.1 * hosts[s]
        if hosts[s] < 100:
            assert r.hosts == hosts[s]


def test_splits_partition_cleansed_rows(spark, sf001):
    n = cleaning.clean_listings(spark, sf001).count()
    for job in (features.hash_train_test_split, features.random_train_test_split, features.stratified_split):
        df = job(spark, sf001)
        assert df.count() == n
        share = df.filter(F.col("split") == "test").count() / n
        assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / n)
    by_listing = features.hash_train_test_split(spark, sf001).groupBy("id").agg(F.count_distinct("split").alias("k"))
    assert by_listing.filter("k > 1").count() == 0


def test_linear_model_beats_mean_and_reloads(spark, sf001):
    scored = models.price_model_linear(spark, sf001)
    rows = scored.collect()
    train, _ = models.train_test(cleaning.clean_listings(spark, sf001))
    mean_price = train.agg(F.avg("price")).first()[0]
    rmse = math.sqrt(sum((r.price - r.prediction) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((r.price - mean_price) ** 2 for r in rows) / len(rows))
    assert rmse < base
    again = {(r.id, r.scrape_id): r.prediction for r in models.score_saved_linear_model(spark, sf001).collect()}
    for r in rows:
        assert abs(again[(r.id, r.scrape_id)] - r.prediction) < 1e-6
    report = features.rows_scored_report(spark, sf001).filter("split = 'test'").first()
    assert report.rows_scored == len(rows)


def test_feature_that_alone_sets_the_price_ranks_first(spark, sf001):
    rows = cleaning.cleansed_rows(spark, sf001).withColumn("price", F.exp("accommodates"))
    ((rank, feature, importance),) = models.rank_features(rows, 1, rounds=5)
    assert (rank, feature) == (1, "accommodates") and 0.9 < importance <= 1


def export_records(text):
    """Records of one export CSV text under the export's quoting rules."""
    out, fields, field, i = [], [], [], 0
    n = len(text)
    at_start = True
    while i < n:
        ch = text[i]
        if at_start and ch == '"':
            i += 1
            while i < n:
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        field.append('"')
                        i += 2
                        continue
                    if i + 1 >= n or text[i + 1] in ",\r\n":
                        i += 1
                        break
                field.append(text[i])
                i += 1
            at_start = False
            continue
        if ch == ",":
            fields.append("".join(field)); field = []; at_start = True; i += 1
        elif ch in "\r\n":
            fields.append("".join(field)); field = []; at_start = True
            out.append(fields); fields = []
            i += 2 if text[i:i + 2] == "\r\n" else 1
        else:
            field.append(ch); at_start = False; i += 1
    if field or fields:
        fields.append("".join(field)); out.append(fields)
    return out


def test_review_sentiment_counts_every_review_once(spark, sf001):
    got = reviews.review_sentiment_per_listing(spark, sf001)
    distinct_reviews = reviews.reviews(spark, sf001).select("review_id").distinct().count()
    assert got.agg(F.sum("reviews")).first()[0] == distinct_reviews


def test_each_review_row_is_scored(spark):
    # made-up review comments for the test
    rows = [
        (1, 10, "Great GREAT stay, awful noise"),
        (2, 10, None),
        (3, 11, "   "),
        (4, 11, "très bien, great"),
        (5, 12, ""),
        (1, 10, "Great GREAT stay, awful noise"),
    ]
    df = spark.createDataFrame(rows, "review_id long, listing_id long, comments string")
    terms = spark.createDataFrame(
        [("great", 1.0), ("awful", -1.0), ("très", 0.5)], "term string, weight double"
    )
    got = sorted((r.review_id, r.matched, float(r.weight_sum)) for r in reviews.review_scores(df, terms).collect())
    want = [(1, 3, 1.0), (1, 3, 1.0), (2, 0, 0.0), (3, 0, 0.0), (4, 2, 1.5), (5, 0, 0.0)]
    assert got == want


def test_constant_categories_are_left_out_of_model_inputs(spark):
    schema = "host_is_superhost string, host_identity_verified string, room_type string, instant_bookable string"
    rows = [("t", None, "Entire home/apt", "f"), ("t", None, "Private room", "t"), ("t", None, "Private room", "f")]
    df = spark.createDataFrame(rows, schema)
    assert models.usable_categoricals(df) == ["room_type", "instant_bookable"]
