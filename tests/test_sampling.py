"""Sampling and id assignment: exact sizes, reproducibility, and the draw law."""

from __future__ import annotations

import itertools

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import sampling


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sample_weighted_is_exact_and_reproducible(spark, sf01):
    imp = spark.read.parquet(f"{sf01}/impressions.parquet")
    weight = 1.0 / F.sqrt(F.col("position"))
    a = sampling.sample_weighted(imp, 500, weight, 7)
    b = sampling.sample_weighted(imp.repartition(13), 500, weight, 7)
    rows_a = _rows(a)
    assert len(rows_a) == 500
    assert rows_a == _rows(b)
    assert a.exceptAll(imp).count() == 0
    assert _rows(sampling.sample_weighted(imp, 500, weight, 8)) != rows_a


def test_non_positive_or_null_weights_never_drawn(spark):
    # made-up rows: weights 0, -1 and null are not eligible
    df = spark.createDataFrame([(1, 0.0), (2, -1.0), (3, None), (4, 2.0), (5, 1.0)], "id long, w double")
    out = sampling.sample_weighted(df, 10, F.col("w"), 1).collect()
    assert sorted(r["id"] for r in out) == [4, 5]


def _successive_probabilities(weights, n):
    probs = [0.0] * len(weights)
    for perm in itertools.permutations(range(len(weights)), n):
        p, left = 1.0, sum(weights)
        for i in perm:
            p *= weights[i] / left
            left -= weights[i]
        for i in perm:
            probs[i] += p
    return probs


def test_inclusion_frequencies_follow_successive_sampling(spark):
    weights = [1.0, 2.0, 3.0, 4.0]
    seeds = 4000
    rows = spark.createDataFrame([(i, w) for i, w in enumerate(weights)], "id long, w double")
    # one sample for each seed, in one pass
    keyed = sampling.scored_rows(rows.crossJoin(spark.range(seeds).withColumnRenamed("id", "seed")), F.col("w"), F.col("seed"))
    top = keyed.withColumn("r", F.row_number().over(Window.partitionBy("seed").orderBy("_score"))).where("r <= 2")
    freq = {r["id"]: r["count"] / seeds for r in top.groupBy("id").count().collect()}
    expected = _successive_probabilities(weights, 2)
    for i, p in enumerate(expected):
        assert abs(freq.get(i, 0.0) - p) < 0.03, (i, freq, expected)


def test_equal_rows_are_drawn_independently(spark):
    seeds = 4000
    rows = spark.createDataFrame([(1,), (1,), (2,)], "id long").crossJoin(spark.range(seeds).withColumnRenamed("id", "seed"))
    keyed = sampling.scored_rows(rows, F.lit(1.0), F.col("seed"))
    top = keyed.withColumn("r", F.row_number().over(Window.partitionBy("seed").orderBy("_score"))).where("r <= 2")
    assert abs(top.where("id = 2").count() / seeds - 2 / 3) < 0.03


def test_rows_with_many_copies_are_numbered_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_COPIES", 10)
    rows = spark.range(57).select(F.when(F.col("id") < 50, 7).otherwise(F.col("id")).alias("v"), F.lit(None).cast("string").alias("w"))
    got = sorted(tuple(r) for r in sampling.numbered_copies(rows).select("v", "_copy").collect())
    assert got == sorted([(7, k) for k in range(1, 51)] + [(v, 1) for v in range(50, 57)])
    sample = sampling.sample_exact(rows, 20, 5)
    assert sample.count() == 20 and _rows(sample) == _rows(sampling.sample_exact(rows.repartition(7), 20, 5))


def test_sample_exact_returns_all_when_n_is_large(spark, sf001):
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    out = sampling.sample_exact(listings, 10 ** 6, 3)
    assert out.count() == listings.count()
    assert out.exceptAll(listings).count() == 0


def test_resample_weighted_draws_n_with_replacement(spark, sf001):
    out = jobs.resample_weighted(spark, sf001)
    rows = out.collect()
    assert [r["draw"] for r in sorted(rows, key=lambda r: r["draw"])] == list(range(1, 5001))
    members = spark.read.parquet(f"{sf001}/members.parquet")
    again = sampling.resample_weighted(members.repartition(5).select("user_id", "is_seller", "signup_date"),
                                       5000, F.when(F.col("is_seller") == 1, 4).otherwise(1), jobs.SAMPLE_SEED)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in rows)
    weights = members.select(F.when(F.col("is_seller") == 1, 4).otherwise(1).alias("w")).collect()
    seller_share = sum(r["w"] for r in weights if r["w"] == 4) / sum(r["w"] for r in weights)
    drawn_share = sum(1 for r in rows if r["is_seller"] == 1) / len(rows)
    assert abs(drawn_share - seller_share) < 0.05


def test_append_with_ids_gives_dense_new_ids(spark):
    # made-up members: two existing, three new ones in no particular order
    existing = spark.createDataFrame([(5, "a"), (9, "b")], "user_id long, email string")
    new = spark.createDataFrame([("z",), (None,), ("m",)], "email string")
    out = sampling.append_with_ids(existing, new, "user_id", [F.col("email").asc_nulls_first()])
    got = sorted((r["user_id"], r["email"]) for r in out.collect())
    assert got == [(5, "a"), (9, "b"), (10, None), (11, "m"), (12, "z")]


def test_dense_numbers_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(9)
    out = sampling.dense_numbers(df, [F.col("v")], weight="v")
    rows = sorted((r["_n"], r["v"], r["_start"]) for r in out.collect())
    assert [n for n, _, _ in rows] == list(range(1, 5001))
    assert [v for _, v, _ in rows] == list(range(5000))
    assert all(start == v * (v - 1) // 2 for _, v, start in rows)


def test_samples_tell_rows_apart_that_differ_little(spark):
    # made-up rows: microseconds, nulls in other columns, and copies
    rows = spark.sql("""select * from values (timestamp'2025-01-01 00:00:00.000001', null, 'a'), (timestamp'2025-01-01 00:00:00.000002', null, 'a'),
                        (null, 'a', null), (null, null, 'a'), (null, null, 'a') as t(at, `first name`, last)""")
    assert sampling.sample_exact(rows, 5, 1).exceptAll(rows).count() == 0 and sampling.sample_exact(rows, 5, 1).count() == 5
    some = sampling.sample_exact(rows, 4, 1)
    assert some.count() == 4 and some.exceptAll(rows).count() == 0
