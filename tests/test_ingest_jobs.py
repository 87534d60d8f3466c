"""Round trips and reruns of the ingest jobs: stream vs batch, schedule refresh, CSV export."""

from __future__ import annotations

import os
import shutil
import tempfile
from pyspark.sql import functions as F

from compare import assert_same
from setpoint.plans import ingest
from setpoint.sources.tables import BOX_LINE_TEXT_COLUMNS, read_table

STORE = ["date", "season_code", "round", "gnum", "home", "away", "score", "game_meta",
         "player_stats", "team_stats", "pool_id"]


def _rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def _land(ordered, part, landing):
    """Write one slice of the responses as a single Parquet file in the landing folder."""
    scratch = tempfile.mkdtemp(prefix="slice-")
    ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("overwrite").parquet(scratch)
    for f in os.listdir(scratch):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(scratch, f), os.path.join(landing, f"part{part}.parquet"))


def test_batch_upsert_rerun_changes_nothing(spark, sf01):
    a = ingest.game_ingest_batch(spark, sf01)
    b = ingest.game_ingest_batch(spark, sf01)
    assert_same(_rows(a, STORE), _rows(b, STORE))
    keyed = a.groupBy("pool_id", "season_code", "gnum").count()
    stored = read_table(spark, sf01, "game_store").groupBy("pool_id", "season_code", "gnum").count()
    # Only stored repeats can repeat a key; every upserted key appears once.
    assert keyed.where("count > 1").count() <= stored.where("count > 1").count()


def test_schedule_refresh_keeps_other_seasons(spark, sf01):
    out = ingest.schedule_refresh(spark, sf01)
    stored = read_table(spark, sf01, "fixture_store")
    refreshed = {(r[0], r[1]) for r in ingest.refreshed_schedule_rows(read_table(spark, sf01, "season_feeds"))
                 .select("pool_id", "season_code").distinct().collect()}
    kept_expected = stored.where(~F.struct("pool_id", "seasonCode").isin(
        [F.struct(F.lit(p), F.lit(s)) for p, s in refreshed]) if refreshed else F.lit(True)).count()
    kept = out.where(~F.struct("pool_id", "season_code").isin(
        [F.struct(F.lit(p), F.lit(s)) for p, s in refreshed]) if refreshed else F.lit(True)).count()
    assert kept == kept_expected
    assert out.where(F.length("season_code") != 3).count() == 0
    again = ingest.schedule_refresh(spark, sf01)
    assert out.count() == again.count()


def test_csv_round_trip_is_lossless(spark, odd):
    back = ingest.export_lines_csv(spark, odd)
    lines = read_table(spark, odd, "box_lines").select(
        F.col("pool_id").cast("string").alias("pool_id"), "game_date", "tsname", "pname", "set_score",
        "att", "career")
    cols = back.columns
    assert_same(_rows(back, cols), _rows(lines, cols))


def test_exported_lines_of_one_large_part_are_read_by_many_tasks(spark, tmp_path):
    """Made-up lines with line breaks in a cell, all in one stored part."""
    cells = {"pool_id": F.lit(1), "game_date": F.lit("2024-01-02"), "career": F.concat(F.col("id").cast("string"), F.lit(',"a"\nb'))}
    n = 250_000
    spark.range(n).coalesce(1).select(*[
        cells.get(c, F.lit(None).cast("string")).alias(c) for c in ("pool_id", *BOX_LINE_TEXT_COLUMNS)
    ]).write.parquet(str(tmp_path / "box_lines.parquet"))
    back = ingest.export_lines_csv(spark, str(tmp_path))
    assert len(back.inputFiles()) == 3
    assert back.where(F.col("career").endswith(',"a"\nb')).select("career").distinct().count() == back.count() == n


def test_a_kept_schedule_rewrites_refreshed_seasons_only(spark, odd, tmp_path):
    path = tmp_path / "schedule"
    first = sorted(map(repr, ingest.schedule_refresh(spark, odd, str(path)).collect()))
    files = {f.relative_to(path) for f in path.rglob("*.parquet")}
    assert sorted(map(repr, ingest.schedule_refresh(spark, odd, str(path)).collect())) == first
    refreshed = {r[0] for r in ingest.refreshed_schedule_rows(ingest.table(spark, odd, "season_feeds"))
                 .select("season_code").distinct().collect()}
    kept = {f.parent.name.split("=")[1] for f in files & {f.relative_to(path) for f in path.rglob("*.parquet")}}
    assert refreshed and kept and not refreshed & kept
