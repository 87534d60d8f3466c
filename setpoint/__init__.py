"""setpoint: volleyball league analytics as Spark DataFrame jobs.

Landed schedule and box-score feeds are ingested incrementally, player lines
are rolled up to team games, Elo ratings and recent form are replayed per
pool, match models are fitted from distributed sufficient statistics, and
forecasts, guidance and calibration backtests are produced as DataFrames.
"""
