"""Derived physical properties of records: water temperature and rod conductivity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.functions.interpolate import interpolate_column
from rigflow.functions.thermo import KELVIN_OFFSET, blended_water_temperature, row_mean, saturation_temperature_c
from rigflow.spec import WATER_SENSORS


def add_water_mean(records: DataFrame, out: str = "T_w_mean") -> DataFrame:
    """Mean of the water-bath sensors per record, skipping missing ones."""
    return records.withColumn(out, row_mean(WATER_SENSORS))


def add_saturation_temperature(records: DataFrame, p: str = "P", out: str = "T_sat") -> DataFrame:
    """Boiling point of water (degrees C) at each record's bath pressure (psi)."""
    return records.withColumn(out, saturation_temperature_c(p))


def add_blended_water_temperature(records: DataFrame) -> DataFrame:
    """``T_w`` = mean of measured and saturation temperature, ``T_w_diff`` = their gap."""
    t_w, t_w_diff = blended_water_temperature(WATER_SENSORS, "P")
    return records.withColumns({"T_w": t_w, "T_w_diff": t_w_diff})


def add_conductivity(records: DataFrame, conductivity: DataFrame, material: str = "copper") -> DataFrame:
    """Conductivity ``k`` of the rod at its mean temperature ``T_K`` = (T_1 + T_5)/2 in kelvin.

    Interpolated linearly in the material's table; null outside the table or
    when either sensor is missing.
    """
    table = conductivity.filter(F.col("material") == F.lit(material))
    with_t = records.withColumn("T_K", (F.col("T_1") + F.col("T_5")) / F.lit(2.0) + F.lit(KELVIN_OFFSET))
    return interpolate_column(with_t, "T_K", table, "temp_k", "k", "k")


def add_record_properties(records: DataFrame, conductivity: DataFrame) -> DataFrame:
    """Blended water temperature, its disagreement and copper conductivity per record."""
    return add_conductivity(add_blended_water_temperature(records), conductivity)
