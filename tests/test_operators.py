"""Operators against brute-force versions on rows built here."""

import random

import pytest

from lodgekit.operators.encode import fit_dictionaries, one_hot_block
from lodgekit.operators.held import spread_rows, tasks_for
from lodgekit.operators.impute import learn_medians
from lodgekit.operators.metrics import regression_metrics
from lodgekit.operators.quantiles import lower_quantile
from lodgekit.operators.split import stratified_hash_split


def test_lower_quantile_is_smallest_value_covering_share(spark):
    rng = random.Random(7)
    values = [float(rng.randint(0, 40)) for _ in range(500)] + [float("nan")] * 3
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    clean = sorted(v for v in values if v == v)
    for p in [0.2, 1 / 3, 0.5, 2 / 3, 0.8]:
        got = df.agg(lower_quantile("v", p)).first()[0]
        want = next(v for v in clean if sum(1 for x in clean if x <= v) >= p * len(clean))
        assert got == want


def test_median_of_one_to_four_is_two_and_empty_column_fails(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "v double")
    assert learn_medians(df, ["v"]) == {"v": 2.0}
    empty = spark.createDataFrame([(None,)], "v double")
    with pytest.raises(ValueError, match="'v'"):
        learn_medians(empty, ["v"])


def test_dictionary_and_one_hot(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "c string")
    labels = fit_dictionaries(df, ["c"])["c"]
    assert labels == ["b", "a", "c"]
    probe = spark.createDataFrame([("b",), ("a",), ("c",), ("z",), (None,)], "c string")
    got = [r[0] for r in probe.select(one_hot_block("c", labels)).collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0], [0.0, 0.0]]
    single = fit_dictionaries(spark.createDataFrame([("x",)], "c string"), ["c"])["c"]
    assert probe.select(one_hot_block("c", single)).first()[0] == []


def test_regression_metrics_edge_cases(spark):
    schema = "price double, prediction double"
    empty = regression_metrics(spark.createDataFrame([], schema)).first()
    assert (empty.n, empty.rmse, empty.r2) == (0, None, None)
    constant = regression_metrics(spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], schema)).first()
    assert constant.rmse == 1.0 and constant.r2 is None
    worse = regression_metrics(spark.createDataFrame([(1.0, 3.0), (3.0, 1.0)], schema)).first()
    assert worse.r2 < 0


def brute_force_split(rows, share=0.8):
    """Sort each stratum by (hash, id, scrape_id) and take the first round-half-up share."""
    out = []
    for s in {r[2] for r in rows}:
        members = sorted((r for r in rows if r[2] == s), key=lambda r: (r[3], r[0], r[1]))
        k = int(share * len(members) + 0.5)
        out += [(r[0], r[1], r[2], "train" if i < k else "test") for i, r in enumerate(members)]
    return sorted(out)


def split_rows(spark, rows, partitions):
    df = spark.createDataFrame(rows, "id long, scrape_id long, stratum int, h long").repartition(partitions)
    got = stratified_hash_split(df, "stratum", "h", ["id", "scrape_id"]).collect()
    return sorted((r.id, r.scrape_id, r.stratum, r.split) for r in got)


def test_stratified_split_matches_sorting_each_stratum(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        stratum = rng.choice([0, 0, 0, 1, 2])  # one hot stratum
        h = rng.randrange(0, 2**32) if i % 7 else 123456789  # many equal hashes
        rows.append((i, i % 5, stratum, h))
    rows += rows[:40]  # copies
    assert split_rows(spark, rows, 7) == brute_force_split(rows)


def test_stratified_split_cuts_through_a_hot_group_of_copies(spark):
    # one record delivered 500 times sits across the 80% boundary of its stratum
    rows = [(i, 1, 0, 1000 + i) for i in range(100)]
    rows += [(5000, 1, 0, 5000)] * 500
    rows += [(9000 + i, 1, 0, 9000 + i) for i in range(100)]
    rows += [(20000 + i, 2, 1, 7 * i) for i in range(10)]
    got = split_rows(spark, rows, 9)
    assert got == brute_force_split(rows)
    hot = [r for r in got if r[0] == 5000]
    assert sum(1 for r in hot if r[3] == "train") == 460


@pytest.mark.parametrize(
    ("count", "cores", "tasks"),
    [(0, 12, 1), (15_000, 12, 1), (60_000, 12, 3), (1_400_000, 12, 24), (8_400_000, 12, 84), (300_000, 1000, 15)],
)
def test_tasks_keep_all_cores_busy_within_bounds(count, cores, tasks):
    assert tasks_for(count, cores) == tasks


def test_rows_of_one_file_are_spread_evenly_for_repeated_passes(spark):
    rows = spread_rows(spark.range(0, 90_000, 1, 1))
    sizes = rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(sizes) > 1 and max(sizes) - min(sizes) <= len(sizes)
    assert rows.agg({"id": "sum"}).first()[0] == sum(range(90_000))
