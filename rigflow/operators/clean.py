"""Record cleaning, tails and projections of logged records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigflow.spec import FIT, MEASURES, ROD_TEMPERATURES


def nan_to_null(df: DataFrame, cols: list[str] = MEASURES) -> DataFrame:
    """Read NaN as missing in ``cols``; infinities are kept."""
    return df.withColumns({c: F.expr(f"CASE WHEN isnan(`{c}`) THEN NULL ELSE `{c}` END") for c in cols if c in df.columns})


def is_empty_record(cols: list[str] = MEASURES, time_col: str = "time"):
    """True for a record without a time or without any measurement."""
    all_null = " AND ".join(f"`{c}` IS NULL" for c in cols)
    return F.expr(f"`{time_col}` IS NULL OR ({all_null})")


def drop_empty_records(readings: DataFrame, key: list[str] = ["run_id", "line_no"]) -> DataFrame:
    """Clean logged records.

    NaN becomes null, identical rows count once and records without a time or
    without any of the twelve measures are removed.  Copies of a record share
    its key, so deduplicating on the key removes exactly the repeated rows;
    the deduplication is a hash aggregate, so copies collapse map-side before
    the shuffle even when one record is repeated very often.
    """
    cleaned = nan_to_null(readings).filter(~is_empty_record())
    return cleaned.dropDuplicates(key)


def tail_per_run(
    records: DataFrame,
    n: int = FIT.records,
    group: list[str] = ["run_id"],
    order: str = "line_no",
) -> DataFrame:
    """Keep the ``n`` records with the greatest ``order`` in each group.

    ``row_number() <= n`` is planned as a window group limit that also runs
    before the shuffle, so each map task forwards at most ``n`` rows per group
    and a very long run costs no more shuffle than a short one.
    """
    w = Window.partitionBy(*group).orderBy(F.col(order).desc())
    return records.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def clean_tail_per_run(readings: DataFrame, n: int = FIT.records) -> DataFrame:
    """The last ``n`` clean records of each run, straight from logged records with copies.

    Copies share their line, so the limit counts lines (``dense_rank``).  It is planned as a window
    group limit before the shuffle: of a full record set only the tails and their copies are
    shuffled, and the copies are removed among them without another shuffle.
    """
    w = Window.partitionBy("run_id").orderBy(F.col("line_no").desc())
    ranked = nan_to_null(readings).filter(~is_empty_record()).withColumn("__line", F.dense_rank().over(w))
    return ranked.filter(F.col("__line") <= n).drop("__line").dropDuplicates(["run_id", "line_no"])


def head_per_run(
    records: DataFrame,
    n: int,
    group: list[str] = ["run_id"],
    order: str = "line_no",
) -> DataFrame:
    """Keep the ``n`` records with the smallest ``order`` in each group."""
    w = Window.partitionBy(*group).orderBy(F.col(order).asc())
    return records.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def select_by_role(records: DataFrame, role: list[str] = ROD_TEMPERATURES, keys: list[str] = ["run_id", "line_no", "time"]) -> DataFrame:
    """Project records to their keys and the columns of one role."""
    return records.select(*keys, *role)


def conform_schema(df: DataFrame, declared: list[tuple[str, str]]) -> DataFrame:
    """Declared columns in declared order and types; absent ones are added as nulls, extra ones dropped."""
    present = set(df.columns)
    return df.select(
        *[(F.col(c).cast(t) if c in present else F.lit(None).cast(t)).alias(c) for c, t in declared]
    )
