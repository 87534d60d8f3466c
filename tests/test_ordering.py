"""Global positions against a plain Python sort, with skewed keys, copies and nulls."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F
from setpoint.operators.features import rest_days
from setpoint.operators.form import lagged_form
from setpoint.operators.ordering import in_blocks, with_positions
from setpoint.operators.teams import FORM_METRICS


def test_weighted_positions_match_sorted_order(spark):
    # Made-up rows: one key holds most rows as copies, a few keys are null, weights vary.
    rows = [(1, i % 7, 1) for i in range(300)] + [(2, i, 2) for i in range(40)] + \
        [(None, 3, 1), (None, 1, 5), (0, None, 1)]
    df = spark.createDataFrame(rows, "k int, v int, w bigint")
    got = with_positions(df, ["k", "v"], weight="w", name="pos", total="n").collect()

    def nulls_first(r):
        return (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0)

    # Rows equal in (k, v) are equal in full here, so only their set of positions is fixed.
    expected, before = defaultdict(list), 0
    for r in sorted(rows, key=nulls_first):
        expected[(r[0], r[1])].append(before)
        before += r[2]
    actual = defaultdict(list)
    for r in got:
        actual[(r["k"], r["v"])].append(r["pos"])
        assert r["n"] == before
    assert {k: sorted(v) for k, v in actual.items()} == {k: sorted(v) for k, v in expected.items()}


def test_unweighted_positions_follow_the_order(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("a"), F.col("id").alias("b"))
    got = with_positions(df, ["a", "b"], name="pos").collect()
    ordered = sorted(got, key=lambda r: r["pos"])
    assert [r["pos"] for r in ordered] == list(range(1000))
    assert [(r["a"], r["b"]) for r in ordered] == sorted((r["a"], r["b"]) for r in got)


def test_numbering_ignores_partition_count(spark, sf01):
    from setpoint.plans import ingest

    def numbered():
        return sorted(tuple(r) for r in ingest.chronological_order(spark, sf01).collect())

    base = numbered()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = numbered()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other and len(base) > 0


def test_blocks_leave_form_and_rest_days_unchanged(spark):
    # Made-up games: one team plays in nearly all of them, so its history spans many blocks.
    day = F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") / 3).cast("int"))
    games = spark.range(400).select(
        F.lit(1).alias("pool_id"), day.alias("game_date"), F.col("id").alias("game_num"),
        F.when(F.col("id") % 50 == 0, "C").otherwise("A").alias("home_team"), F.lit("B").alias("away_team"))
    totals = games.select("pool_id", "game_date", "game_num", F.col("home_team").alias("team_std"), *[
        (F.col("game_num") * k % 17).cast("double").alias(m) for k, m in enumerate(FORM_METRICS, 3)])
    for whole, cut in ((lagged_form(totals), lagged_form(totals, block_rows=7)),
                       (rest_days(games), rest_days(games, block_rows=7))):
        assert sorted(map(repr, cut.collect())) == sorted(map(repr, whole.select(*cut.columns).collect()))


def test_no_block_holds_a_frequent_key(spark):
    rows = spark.range(100).withColumn("k", F.lit("hot"))
    sizes = in_blocks(rows, ["k"], ["id"], reach=2, block_rows=10).groupBy("_block").count().collect()
    assert len(sizes) >= 10 and max(r["count"] for r in sizes) <= 12
