"""Applying a user's pandas table function to each group of records."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rigflow.session import ship_code


def _recast(func: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType, order_by: list[str]):
    names = [f.name for f in schema.fields]

    def run(group: pd.DataFrame) -> pd.DataFrame:
        if order_by:
            group = group.sort_values(order_by, kind="stable").reset_index(drop=True)
        out = func(group)
        missing = [n for n in names if n not in out.columns]
        for n in missing:
            out[n] = None
        return out[names]

    return run


def apply_per_group(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    order_by: list[str] | None = None,
) -> DataFrame:
    """Apply ``func`` to each group's rows (sorted by ``order_by``) and recast to ``schema``.

    Each group arrives as one pandas frame in one task, so keys must bound the
    group size (a run, not the whole table).  Columns the function leaves out
    are null; extra ones are dropped; Arrow casts to the declared types.
    """
    ship_code()
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return df.groupBy(*keys).applyInPandas(_recast(func, schema, order_by or []), schema)


def run_increments(group: pd.DataFrame) -> pd.DataFrame:
    """Per record of one run: seconds since the run's first timed record and change of T_0 since the previous record."""
    times = pd.to_datetime(group["time"])
    elapsed = (times - times.min()).dt.total_seconds()
    return pd.DataFrame(
        {
            "run_id": group["run_id"],
            "line_no": group["line_no"],
            "elapsed_s": elapsed,
            "dT_0": group["T_0"].diff(),
        }
    )


RUN_INCREMENTS_SCHEMA = "run_id bigint, line_no int, elapsed_s double, dT_0 double"
