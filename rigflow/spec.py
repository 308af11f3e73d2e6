"""Declared columns, validity rules and constants of the rig.

Everything an operator needs to know about the rig lives here, so the
operators themselves stay generic over keys, ordering and column roles.
"""

from __future__ import annotations

from dataclasses import dataclass

# Twelve logged measures, in log order.
MEASURES = ["V", "I", "T_0", "T_1", "T_2", "T_3", "T_4", "T_5", "T_w1", "T_w2", "T_w3", "P"]
# Rod thermocouples, T_1 farthest from the boiling surface and T_5 nearest.
ROD_SENSORS = ["T_1", "T_2", "T_3", "T_4", "T_5"]
# Base temperature plus rod thermocouples: the "rod temperature" role.
ROD_TEMPERATURES = ["T_0"] + ROD_SENSORS
WATER_SENSORS = ["T_w1", "T_w2", "T_w3"]

# Valid ranges of the repairable columns, bounds included, in rule order.
RANGE_RULES: list[tuple[str, float, float]] = [
    ("T_w1", 95.0, 101.0),
    ("T_w2", 95.0, 101.0),
    ("T_w3", 95.0, 101.0),
    ("P", 12.0, 15.0),
]

# Logged-record table: declared Spark SQL types and required (non-null) columns.
READINGS_SCHEMA: list[tuple[str, str]] = [
    ("run_id", "bigint"),
    ("trial_id", "bigint"),
    ("run_start", "timestamp_ntz"),
    ("line_no", "int"),
    ("time", "timestamp_ntz"),
    *[(m, "double") for m in MEASURES],
    ("ingested_at", "timestamp_ntz"),
]
READINGS_REQUIRED = ["run_id", "trial_id", "run_start", "line_no", "ingested_at"]

# Raw log header text -> column name; headers are "<source> (<units>)".
LOG_HEADERS: dict[str, str] = {
    "time": "time",
    "V (V)": "V",
    "I (A)": "I",
    "T0cal (C)": "T_0",
    "T1cal (C)": "T_1",
    "T2cal (C)": "T_2",
    "T3cal (C)": "T_3",
    "T4cal (C)": "T_4",
    "T5cal (C)": "T_5",
    "Tw1cal (C)": "T_w1",
    "Tw2cal (C)": "T_w2",
    "Tw3cal (C)": "T_w3",
    "Pcal (psi)": "P",
}

# Units of run-level columns, used for labels and exports.
UNITS: dict[str, str] = {
    "V": "V",
    "I": "A",
    **{c: "C" for c in ["T_0", *ROD_SENSORS, *WATER_SENSORS, "T_w", "T_w_diff", "T_s"]},
    **{f"{c}_err": "C" for c in [*ROD_SENSORS, "T_s"]},
    "P": "psi",
    "q_s": "W/cm^2",
    "q_s_err": "W/cm^2",
    "k": "W/m-K",
    "k_err": "W/m-K",
    "h_w": "W/m^2-K",
    "h_w_err": "W/m^2-K",
    "h_a": "W/m^2-K",
    "h_a_err": "W/m^2-K",
    "DT": "K",
    "DT_err": "K",
}

# Display names that differ from the column name, and plot roles for export
# (X, Y, error bars E and M; every other column is N).
DISPLAY_NAMES: dict[str, str] = {"q_s": "q''_s", "q_s_err": "q''s_err", "DT": "∆T", "DT_err": "∆T_err"}
PLOT_ROLES: dict[str, str] = {"q_s": "Y", "q_s_err": "E", "DT": "X", "DT_err": "M"}

# Allowed trial attribute values; sample may also be null.
TRIAL_ATTRIBUTES: dict[str, list[str]] = {
    "group": ["control", "porous", "hybrid"],
    "rod": ["W", "X", "Y", "R"],
    "coupon": [f"A{i}" for i in range(10)],
    "sample": ["B3"],
    "joint": ["paste", "epoxy", "solder", "none"],
}
TRIAL_META = ["group", "rod", "coupon", "sample", "joint", "good", "plot"]

# Thermocouple uncertainty by type, degrees C.
TC_SIGMA: dict[str, float] = {"K": 2.2, "T": 1.0}

PSI_TO_MPA = 0.00689475729
INCH_TO_M = 0.0254
KELVIN_OFFSET = 273.15

# Results table, in column order.
RESULT_COLUMNS: list[tuple[str, str]] = [
    ("trial_id", "bigint"),
    ("run_start", "timestamp_ntz"),
    ("run_id", "bigint"),
    ("group", "string"),
    ("rod", "string"),
    ("coupon", "string"),
    ("sample", "string"),
    ("joint", "string"),
    ("good", "boolean"),
    ("plot", "boolean"),
    ("n_records", "int"),
    ("V", "double"),
    ("I", "double"),
    ("T_0", "double"),
    ("T_1", "double"),
    ("T_1_err", "double"),
    ("T_2", "double"),
    ("T_2_err", "double"),
    ("T_3", "double"),
    ("T_3_err", "double"),
    ("T_4", "double"),
    ("T_4_err", "double"),
    ("T_5", "double"),
    ("T_5_err", "double"),
    ("T_w1", "double"),
    ("T_w2", "double"),
    ("T_w3", "double"),
    ("P", "double"),
    ("T_w", "double"),
    ("T_w_diff", "double"),
    ("T_s", "double"),
    ("T_s_err", "double"),
    ("q_s", "double"),
    ("q_s_err", "double"),
    ("k", "double"),
    ("k_err", "double"),
    ("h_w", "double"),
    ("h_w_err", "double"),
    ("h_a", "double"),
    ("h_a_err", "double"),
    ("DT", "double"),
    ("DT_err", "double"),
]
FIT_ERRORS = ["T_s_err", "q_s_err", "h_a_err"]
T_W_DIFF_LIMIT = 1.6


@dataclass(frozen=True)
class RodModel:
    """Steady one-dimensional fin model of the rod.

    The rod is immersed in water up to ``x_wa`` (metres from the boiling
    surface), to which it loses heat by the coefficient ``h_w`` at ``t_water``,
    and exposed to air at ``t_ambient`` beyond it.  ``q_s`` is in
    W/cm^2, so the surface gradient is ``1e4 * q_s / k``.
    """

    r: float = 0.0047625
    x_wa: float = 0.0381
    t_ambient: float = 25.0
    k_default: float = 400.0
    h_w: float = 0.0
    t_water: float = 100.0


@dataclass(frozen=True)
class FitSettings:
    """How many tail records a run is averaged over and the confidence level."""

    records: int = 9
    confidence: float = 0.95


RIG_MODEL = RodModel()
FIT = FitSettings()

# The wide runs table: run keys and record position, trial attributes, then
# every results column, so stages can exchange one layout.
RUNS_WIDE_COLUMNS: list[tuple[str, str]] = [
    ("trial_id", "bigint"),
    ("run", "timestamp_ntz"),
    ("line_no", "int"),
    ("time", "timestamp_ntz"),
    *[(c, t) for c, t in RESULT_COLUMNS if c not in ("trial_id", "run_start", "run_id", "n_records")],
]
