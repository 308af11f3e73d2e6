"""Scalar physical-property expressions, built only from Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigflow.spec import KELVIN_OFFSET, PSI_TO_MPA

# IAPWS-IF97 region 4 coefficients n1 ... n10 of the saturation equation.
IAPWS_REGION4 = [
    1167.0521452767,
    -724213.16703206,
    -17.073846940092,
    12020.82470247,
    -3232555.0322333,
    14.91510861353,
    -4823.2657361591,
    405113.40542057,
    -0.23855557567849,
    650.17534844798,
]
# Pressure range of the saturation line, MPa: triple point to critical point.
SATURATION_P_MIN = 0.000611213
SATURATION_P_MAX = 22.064


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql(c: str | Column) -> str | None:
    """SQL text of a plain column name, or None for a Column expression."""
    return f"`{c}`" if isinstance(c, str) else None


def row_mean(cols: list[str | Column]) -> Column:
    """Mean of the non-null values among ``cols`` in one row; null when all are null."""
    names = [_sql(c) for c in cols]
    if all(names):
        total = " + ".join(f"coalesce({n}, 0D)" for n in names)
        count = " + ".join(f"CASE WHEN {n} IS NULL THEN 0 ELSE 1 END" for n in names)
        return F.expr(f"CASE WHEN ({count}) > 0 THEN ({total}) / ({count}) END")
    columns = [col_of(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in columns), F.lit(0.0))
    count = sum((c.isNotNull().cast("int") for c in columns), F.lit(0))
    return F.when(count > 0, total / count)


def psi_to_mpa(p: str | Column) -> Column:
    return col_of(p) * F.lit(PSI_TO_MPA)



def saturation_temperature_sql(p_mpa: str) -> str:
    """SQL text of the IAPWS-IF97 region 4 saturation temperature (K) at pressure ``p_mpa`` (MPa)."""
    n1, n2, n3, n4, n5, n6, n7, n8, n9, n10 = (f"{v!r}D" for v in IAPWS_REGION4)
    b = f"power({p_mpa}, 0.25D)"
    e = f"({b} * {b} + {n3} * {b} + {n6})"
    f = f"({n1} * {b} * {b} + {n4} * {b} + {n7})"
    g = f"({n2} * {b} * {b} + {n5} * {b} + {n8})"
    d = f"(2D * {g} / (-{f} - sqrt({f} * {f} - 4D * {e} * {g})))"
    t = f"(({n10} + {d} - sqrt(({n10} + {d}) * ({n10} + {d}) - 4D * ({n9} + {n10} * {d}))) / 2D)"
    return f"CASE WHEN {p_mpa} BETWEEN {SATURATION_P_MIN!r}D AND {SATURATION_P_MAX!r}D THEN {t} END"


def saturation_temperature_k(p_mpa: str | Column) -> Column:
    """Saturation temperature of water in kelvin at pressure ``p_mpa`` (MPa).

    IAPWS-IF97 region 4 backward equation, closed form, as one SQL expression.
    Null outside the saturation line's pressure range or for a null pressure.
    """
    if isinstance(p_mpa, str):
        return F.expr(saturation_temperature_sql(f"`{p_mpa}`"))
    n1, n2, n3, n4, n5, n6, n7, n8, n9, n10 = (F.lit(v) for v in IAPWS_REGION4)
    p = p_mpa
    beta = F.pow(p, 0.25)
    b2 = beta * beta
    e = b2 + n3 * beta + n6
    f = n1 * b2 + n4 * beta + n7
    g = n2 * b2 + n5 * beta + n8
    d = F.lit(2.0) * g / (-f - F.sqrt(f * f - F.lit(4.0) * e * g))
    t = (n10 + d - F.sqrt((n10 + d) * (n10 + d) - F.lit(4.0) * (n9 + n10 * d))) / F.lit(2.0)
    return F.when(p.between(SATURATION_P_MIN, SATURATION_P_MAX), t)


def saturation_temperature_c(p_psi: str | Column) -> Column:
    """Boiling point of water in degrees C at a pressure given in psi."""
    if isinstance(p_psi, str):
        p = f"(`{p_psi}` * {PSI_TO_MPA!r}D)"
        return F.expr(f"({saturation_temperature_sql(p)}) - {KELVIN_OFFSET!r}D")
    return saturation_temperature_k(psi_to_mpa(p_psi)) - F.lit(KELVIN_OFFSET)


def blended_water_temperature(water: list[str], p_psi: str) -> tuple[Column, Column]:
    """Water temperature as the mean of measured and saturation temperature, and their gap.

    Returns ``(T_w, T_w_diff)``; both are null when either input is null.
    """
    wm = row_mean(water)
    ts = saturation_temperature_c(p_psi)
    return (wm + ts) / F.lit(2.0), F.abs(wm - ts)
