"""Trial dimension, rod geometry and thermocouple uncertainty lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.spec import INCH_TO_M, ROD_SENSORS, TC_SIGMA, TRIAL_META


def trial_dimension(trials: DataFrame) -> DataFrame:
    """Trials with their documented defaults: good true, plot false, comment empty."""
    return trials.select(
        "trial_id",
        "trial_date",
        "group",
        "rod",
        "coupon",
        "sample",
        "joint",
        F.coalesce(F.col("good"), F.lit(True)).alias("good"),
        F.coalesce(F.col("plot"), F.lit(False)).alias("plot"),
        F.coalesce(F.col("comment"), F.lit("")).alias("comment"),
    )


def trial_attributes(trials: DataFrame) -> DataFrame:
    """The narrow part of the trial dimension that is copied onto runs."""
    return trial_dimension(trials).select("trial_id", *TRIAL_META)


def attach_trial_metadata(runs: DataFrame, trials: DataFrame) -> DataFrame:
    """Copy each run's trial attributes onto it; runs of unknown trials are dropped.

    The trial side is one narrow row per trial.  The planner broadcasts it while
    its estimated size is under the broadcast threshold and otherwise joins by
    shuffle, where adaptive execution may still switch to a broadcast from the
    measured size; no hint forces a broadcast of a table that grows with scale.
    """
    return runs.join((trial_attributes(trials)), "trial_id", "inner")



def assign_uncertainty(rod_sensors: DataFrame, tc_sigma: dict[str, float] = TC_SIGMA) -> DataFrame:
    """Measurement uncertainty of every rod thermocouple from its thermocouple type."""
    sigma = None
    for tc, value in tc_sigma.items():
        cond = F.col("tc_type") == F.lit(tc)
        sigma = F.when(cond, F.lit(value)) if sigma is None else sigma.when(cond, F.lit(value))
    return rod_sensors.select("rod", "sensor", sigma.cast("double").alias("sigma")).dropDuplicates(["rod", "sensor"])


def sensor_geometry(trials: DataFrame, rod_sensors: DataFrame, coupons: DataFrame) -> DataFrame:
    """Positions (metres from the boiling surface) of each trial's rod thermocouples, with their uncertainty.

    A trial gets rows only when both its rod and its coupon match exactly.
    """
    sensors = (
        rod_sensors.dropDuplicates(["rod", "sensor"]).join(assign_uncertainty(rod_sensors), ["rod", "sensor"])
    )
    coupon_len = (coupons.dropDuplicates(["coupon"]).select("coupon", "length_in"))
    return (
        trials.select("trial_id", "rod", "coupon")
        .join(sensors, "rod")
        .join(coupon_len, "coupon")
        .filter(F.col("sensor").isin(ROD_SENSORS))
        .select(
            "trial_id",
            "sensor",
            ((F.col("position_in") + F.col("length_in")) * F.lit(INCH_TO_M)).alias("x_m"),
            "sigma",
        )
    )


def attach_sensor_geometry(trials: DataFrame, rod_sensors: DataFrame, coupons: DataFrame) -> DataFrame:
    """One row per trial and rod sensor with its position in metres."""
    return sensor_geometry(trials, rod_sensors, coupons).select("trial_id", "sensor", "x_m")

