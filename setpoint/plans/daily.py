"""Jobs that retrain the match models on all results so far and forecast the day's fixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.operators import backtest as bt
from setpoint.operators import features as feat
from setpoint.operators import serving as srv
from setpoint.operators.ingest import flatten_players, typed_box_lines
from setpoint.operators.pairing import GAME_KEY
from setpoint.operators.teams import team_game_totals
from setpoint.plans import ingest
from setpoint.plans.common import DEFAULT_AS_OF, as_date, table
from setpoint.plans.models import fit_models, model_records, training_rows
from setpoint.plans.serving import guided_fixtures, picked_fixtures, serving_totals
from setpoint.sources.model_store import save_model_table
from setpoint.sources.workspace import cut_lineage, write_and_reload


def daily_forecast_run(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The whole day's work: refresh schedule and games, retrain both models, forecast the day.

    Every stage writes its table (schedule, games, player lines, models and
    forecasts) and the next one reads it; a stage that fails ends the run.
    """
    d = as_date(as_of)
    aliases = table(spark, folder, "team_aliases")
    schedule = ingest.schedule_refresh(spark, folder)
    fresh = write_and_reload(flatten_players(ingest.game_ingest_batch(spark, folder)), spark, "player_lines")
    lines = typed_box_lines(table(spark, folder, "box_lines")).unionByName(fresh).where(F.col("game_date") < F.lit(d))
    totals = cut_lineage(team_game_totals(lines, aliases), spark)

    model = fit_models(training_rows(feat.training_features(totals), spark))
    save_model_table(spark, model_records(model))

    fixtures = srv.day_fixtures(schedule.withColumnRenamed("season_code", "seasonCode"), d)
    attached = srv.attach_team_state(fixtures, srv.team_state(totals), aliases)
    return write_and_reload(guided_fixtures(attached, model, aliases).drop("conflict"), spark, "daily_forecasts")


REST_FEATURES = [*feat.FEATURES, "diff_rest"]


def rest_model_forecast(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Forecast the day with models that also know both teams' rest days.

    Both models are trained on the games before the day and saved. Guidance
    follows from the winning probability alone.
    """
    d = as_date(as_of)
    totals = serving_totals(spark, folder, d)
    rated = cut_lineage(feat.rated_games(totals), spark)
    rest = feat.rest_days(rated.select(*GAME_KEY, "home_team", "away_team")).select(*GAME_KEY, "diff_rest")
    rows = rated.dropna(subset=feat.FEATURES).join(rest, GAME_KEY)
    model = fit_models(training_rows(rows, spark, REST_FEATURES), REST_FEATURES)
    save_model_table(spark, model_records(model))

    fixtures = srv.day_fixtures(table(spark, folder, "fixture_store"), d)
    attached = srv.attach_team_state(fixtures, srv.team_state(totals), table(spark, folder, "team_aliases"))
    ok = F.col("status") == "ok"
    rested = attached.withColumn("diff_rest", F.when(
        ok, srv.capped_rest(F.col("home_last_date"), d) - srv.capped_rest(F.col("away_last_date"), d)))
    g = bt.probability_guidance(F.col("p_win"))
    return picked_fixtures(rested, model).select(
        *srv.FIXTURE_KEY, "home_team", "away_team", "status", "diff_rest", "prob_home", "pred_diff", "winner", "p_win",
        *[F.when(ok, g[c]).alias(c) for c in ("expected_score", "risk", "advice")])
