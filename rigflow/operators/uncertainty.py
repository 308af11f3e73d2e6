"""Sensor uncertainty scaled to confidence half-widths of run means."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.operators.dimension import assign_uncertainty
from rigflow.spec import FIT, ROD_SENSORS
from rigflow.functions.stats import two_sided_t

ERR_COLUMNS = [f"{s}_err" for s in ROD_SENSORS]


def rod_sigmas(rod_sensors: DataFrame) -> DataFrame:
    """One row per rod with ``sigma_T_1`` ... ``sigma_T_5``."""
    sig = assign_uncertainty(rod_sensors)
    return sig.groupBy("rod").agg(
        *[F.max(F.when(F.col("sensor") == s, F.col("sigma"))).alias(f"sigma_{s}") for s in ROD_SENSORS]
    )


def confidence_interval(
    runs: DataFrame,
    rod_sensors: DataFrame,
    records: int = FIT.records,
    confidence: float = FIT.confidence,
    shared_surface_error: bool = False,
) -> DataFrame:
    """Per run (with its trial's ``rod``), each rod sensor's sigma scaled to a confidence half-width.

    ``T_i_err = sigma_i * t / sqrt(records)`` with ``t`` the two-sided Student
    value for ``records`` degrees of freedom, using the configured record count
    whatever a run actually holds.  With ``shared_surface_error`` every sensor
    takes the surface-side sensor's value, as legacy results files hold it.
    """
    scale = two_sided_t(confidence, records) / math.sqrt(records)
    joined = runs.select("run_id", "rod").join((rod_sigmas(rod_sensors)), "rod", "left")
    source = {s: (ROD_SENSORS[-1] if shared_surface_error else s) for s in ROD_SENSORS}
    return joined.select(
        "run_id", *[(F.col(f"sigma_{source[s]}") * F.lit(scale)).alias(f"{s}_err") for s in ROD_SENSORS]
    )
