"""Jobs that forecast a day's fixtures from team state, and size stakes on them."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from setpoint.functions.maths import kelly_fraction
from setpoint.functions.scores import is_decided, parse_score
from setpoint.operators import backtest as bt
from setpoint.operators import serving as srv
from setpoint.operators.form import current_form as form_of
from setpoint.operators.market import best_prices, usable_quotes
from setpoint.operators.names import standardize_columns
from setpoint.operators.pairing import pair_sides
from setpoint.operators.scoring import LinearModel, load_linear_model, score_with
from setpoint.operators.teams import distinct_teams, team_game_totals, with_home_division
from setpoint.plans.common import DEFAULT_AS_OF, all_lines, as_date, table
from setpoint.sources.workspace import cut_lineage, write_and_reload

log = logging.getLogger(__name__)


def serving_totals(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Team games of archived and freshly stored lines dated before ``as_of`` (None: all).

    The table feeds the team list, the pairing and the form of one job, so it
    is checkpointed once to the shared folder rather than recomputed per branch.
    """
    lines = all_lines(spark, folder, None if as_of is None else as_date(as_of))
    return cut_lineage(team_game_totals(lines, table(spark, folder, "team_aliases")), spark)


def current_form(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each team's mean form over its last five valid games before ``as_of``."""
    totals = serving_totals(spark, folder, as_of)
    return form_of(pair_sides(totals), distinct_teams(totals))


def team_state(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each team's rating after its last valid game before ``as_of``, that date and form."""
    return srv.team_state(serving_totals(spark, folder, as_of))


def _attached(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = as_date(as_of)
    fixtures = srv.day_fixtures(table(spark, folder, "fixture_store"), d)
    state = srv.team_state(serving_totals(spark, folder, d))
    return srv.attach_team_state(fixtures, state, table(spark, folder, "team_aliases"))


def attach_team_state(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The day's fixtures with both teams' state and a status for unknown teams."""
    return _attached(spark, folder, as_of).select(
        *srv.FIXTURE_KEY, "home_team", "away_team", "home_elo", "away_elo",
        "home_last_date", "away_last_date", "status",
    )


def capped_rest_diff(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Both teams' capped rest days for the day's fixtures, and the difference."""
    d = as_date(as_of)
    a = _attached(spark, folder, d).where(F.col("status") == "ok")
    return a.select(
        *srv.FIXTURE_KEY,
        srv.capped_rest(F.col("home_last_date"), d).alias("home_rest"),
        srv.capped_rest(F.col("away_last_date"), d).alias("away_rest"),
    ).withColumn("diff_rest", F.col("home_rest") - F.col("away_rest"))


def picked_fixtures(attached: DataFrame, model: LinearModel) -> DataFrame:
    """Fixtures with both teams' state, scored, with the pick; without both states these are null."""
    feats = attached.withColumns({
        "diff_elo": F.col("home_elo") - F.col("away_elo"),
        "diff_att": F.col("home_attack_rate") - F.col("away_attack_rate"),
        "diff_block": F.col("home_bs") - F.col("away_bs"),
        "diff_serve": F.col("home_ss") - F.col("away_ss"),
        "diff_recv": F.col("home_receive_rate") - F.col("away_receive_rate"),
        "diff_fault": F.col("away_err") - F.col("home_err"),
    })
    ok = F.col("status") == "ok"
    scored = score_with(feats, model).withColumns({
        "prob_home": F.when(ok, F.col("prob_home")), "pred_diff": F.when(ok, F.col("pred_diff")),
    })
    return bt.pick_winner(scored).withColumns({
        "winner": F.when(ok, F.col("winner")), "p_win": F.when(ok, F.col("p_win")),
        "winner_is_home": F.when(ok, F.col("winner_is_home")),
    })


def guided_fixtures(attached: DataFrame, model: LinearModel, aliases: DataFrame) -> DataFrame:
    """Scored fixtures with pick, the division's guidance and a conflict flag."""
    picked = with_home_division(picked_fixtures(attached, model), aliases)
    ok = F.col("status") == "ok"
    g = bt.division_guidance(F.col("division"), F.col("p_win"), F.col("pred_diff"))
    return picked.select(
        *srv.FIXTURE_KEY, "home_team", "away_team", "division", "home_elo", "away_elo", "status",
        "prob_home", "pred_diff", "winner", "p_win",
        F.when(ok, g["expected_score"]).alias("expected_score"),
        F.when(ok, g["risk"]).alias("risk"),
        F.when(ok, g["advice"]).alias("advice"),
        F.when(ok, bt.model_conflict(F.col("winner_is_home"), F.col("pred_diff"))).alias("conflict"),
    )


def forecasts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scored fixtures of the day with pick, guidance and conflict columns."""
    model = load_linear_model(table(spark, folder, "model_coefs"), "current")
    return guided_fixtures(_attached(spark, folder, as_of), model, table(spark, folder, "team_aliases"))


def forecast_slate(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Forecast every fixture of the day; the slate is written as a table.

    Fixtures lacking team data keep their status and get no forecast; how many
    there are is logged.
    """
    counts = Observation()
    slate = forecasts(spark, folder, as_of).observe(counts, F.count_if(F.col("status") != "ok").alias("lacking"))
    out = write_and_reload(slate, spark, "forecast_slate")
    log.info("fixtures lacking team data: %d", counts.get["lacking"])
    return out


def forecast_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored fixture, forecast as on its own day and written as a table, beside its result.

    A fixture stored for several days is forecast for each.
    """
    fixtures = table(spark, folder, "fixture_store").groupBy(
        "pool_id", F.col("seasonCode").alias("season_code"), "gnum", F.col("gdate").alias("day"),
    ).agg(F.max(F.struct("hname", "aname")).alias("names"), F.max(F.when(is_decided("score"), F.col("score"))).alias("score"))
    named = cut_lineage(standardize_columns(
        fixtures.select(*srv.FIXTURE_KEY, "day", "names.*", parse_score("score")["set_diff"].alias("real_set_diff")),
        table(spark, folder, "team_aliases"), {"hname": "home_team", "aname": "away_team"}), spark)
    asked = named.select("pool_id", "day", F.explode(F.array("home_team", "away_team")).alias("team_std"))
    state = srv.states_on_days(serving_totals(spark, folder, as_of=None), asked)
    model = load_linear_model(table(spark, folder, "model_coefs"), "current")
    picked = picked_fixtures(srv.attach_states(named, state), model)
    return write_and_reload(picked.select(
        *srv.FIXTURE_KEY, F.col("day").alias("gdate"), "home_team", "away_team", "status", "home_elo", "away_elo",
        "prob_home", "pred_diff", "winner", "p_win", "real_set_diff",
        (F.col("winner_is_home") == (F.col("real_set_diff") > 0)).alias("correct")), spark, "forecast_backfill")


def kelly_stakes(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Half-Kelly stakes on forecast winners from each book's latest usable price."""
    d = as_date(as_of)
    f = forecasts(spark, folder, d).where(F.col("status") == "ok").withColumn(
        "side", F.when(F.col("prob_home") > 0.5, "home").otherwise("away")
    )
    cutoff = F.lit(d + dt.timedelta(days=1)).cast("timestamp")
    q = usable_quotes(table(spark, folder, "price_quotes"), before=cutoff)
    j = f.join(q, [*srv.FIXTURE_KEY, "side"])
    return j.select(
        *srv.FIXTURE_KEY, "book", "side", "odds", "p_win",
        kelly_fraction(F.col("p_win"), F.col("odds")).alias("stake"),
    )


def best_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Best current price per game and side, and the market overround."""
    return best_prices(table(spark, folder, "price_quotes"))
