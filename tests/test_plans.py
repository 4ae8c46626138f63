"""Guards on physical plans: pushdown, pruning, no shuffles where none are needed, no cross joins."""

from lodgekit.plans import cleaning, features, reviews, snapshots


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleansing_pass_is_one_pruned_pushed_down_scan(spark, sf001):
    cleansed, _ = cleaning.cleanse(spark, sf001)
    plan = executed_plan(cleansed)
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(host_is_superhost), In(host_is_superhost, [f,t])]" in plan
    assert "description" not in plan and "amenities" not in plan


def test_jobs_plan_no_cross_joins(spark, sf001):
    jobs = [
        snapshots.landmark_distances,
        snapshots.price_outlier_flags,
        snapshots.listing_churn,
        snapshots.neighbourhood_price_stats,
        reviews.review_count_reconciliation,
        reviews.review_sentiment_per_listing,
        reviews.orphan_reviews,
        features.group_median_impute,
        features.regression_metrics,
    ]
    for job in jobs:
        plan = executed_plan(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_hot_key_joins_broadcast_their_small_side(spark, sf001):
    for job in (features.regression_metrics, snapshots.price_outlier_flags, features.group_median_impute):
        plan = executed_plan(job(spark, sf001))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, job.__name__
