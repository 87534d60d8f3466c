"""Saving and loading a fitted model as a small coefficient table (one row per feature)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from setpoint.sources.workspace import new_location

MODEL_SCHEMA = (
    "position int, feature string, mean double, scale double, win_weight double, "
    "margin_weight double, win_intercept double, margin_intercept double, alpha double"
)


def save_model_table(spark: SparkSession, records: list[tuple], path: str | None = None) -> DataFrame:
    """Write the coefficient rows as Parquet, reload them and verify the round trip."""
    path = path or new_location(spark, "model")
    spark.createDataFrame(records, MODEL_SCHEMA).coalesce(1).write.parquet(path)
    loaded = load_model_table(spark, path)
    back = sorted(tuple(r) for r in loaded.collect())
    want = sorted(tuple(r) for r in records)
    for got, exp in zip(back, want):
        for g, e in zip(got, exp):
            same = g == e or (isinstance(g, float) and isinstance(e, float) and math.isclose(g, e, rel_tol=0, abs_tol=0))
            if not same:
                raise ValueError(f"model table did not round-trip: {got} != {exp}")
    if len(back) != len(want):
        raise ValueError("model table lost rows on reload")
    return loaded


def load_model_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)
