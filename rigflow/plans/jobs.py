"""Command-line entry points of the batch jobs.

    python -m rigflow.plans.jobs results  --tables DIR --out DIR
    python -m rigflow.plans.jobs runs     --logs FOLDER --tables DIR --out DIR
    python -m rigflow.plans.jobs steps    --logs FOLDER --out DIR
    python -m rigflow.plans.jobs metrics  --tables DIR --out DIR
    python -m rigflow.plans.jobs export   --tables DIR --out DIR
    python -m rigflow.plans.jobs literature --papers FOLDER --out DIR
    python -m rigflow.plans.jobs layout   --tables DIR --database NAME --buckets N [--out DIR]

``--tables`` is a folder of Parquet tables (``readings``, ``trials``,
``rod_sensors``, ``coupons``, ``conductivity``) or ``catalog:<database>``;
``--logs`` a landing folder of raw CSV logs; ``--papers`` a tree of
digitized figures.  Outputs are written under ``--out``.  ``layout`` copies
the tables into a catalog database with readings bucketed by run.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from rigflow.operators import quality
from rigflow.operators import reports as report_ops
from rigflow.operators.repair import repair_report
from rigflow.plans import rig
from rigflow.plans.logs import runs_table_from_records, step_response_from_records
from rigflow.session import build_session, materialize, read_table
from rigflow.sources.folders import literature_folder, scan_log_folder
from rigflow.sources.literature import literature_table
from rigflow.sources.sinks import results_export, write_export, write_metrics_json
from rigflow.sources.stage_csv import write_stage_csv


def run_results(spark: SparkSession, tables: str, out: str) -> None:
    """Validate the logged records, compute the results and write them with their reports."""
    readings = read_table(spark, tables, "readings")
    report = quality.validate_table(readings)
    report.write.mode("overwrite").parquet(os.path.join(out, "input_validation"))
    quality.assert_valid(spark.read.parquet(os.path.join(out, "input_validation")))
    quality.validate_trial_keys(read_table(spark, tables, "trials"), readings).write.mode("overwrite").parquet(
        os.path.join(out, "trial_key_problems")
    )
    repair_report(rig.run_tails(spark, tables)).write.mode("overwrite").parquet(os.path.join(out, "repair_report"))
    quality.validate_ranges(rig.clean_records(spark, tables)).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    results = materialize(rig.boiling_curve(spark, tables))
    results.write.mode("overwrite").parquet(os.path.join(out, "results"))
    write_stage_csv(results, os.path.join(out, "results_csv"), mode="overwrite")
    rig.failing_results(results).write.mode("overwrite").parquet(os.path.join(out, "results_validation"))


def run_parity(spark: SparkSession, tables: str, out: str) -> None:
    """Write the results table in the layout of the legacy tool, to compare old and new outputs."""
    rig.boiling_curve_parity(spark, tables).write.mode("overwrite").parquet(os.path.join(out, "results_parity"))


def run_runs(spark: SparkSession, logs: str, tables: str, out: str) -> None:
    runs = runs_table_from_records(materialize(scan_log_folder(spark, logs), "records"), read_table(spark, tables, "trials"))
    runs.write.mode("overwrite").parquet(os.path.join(out, "runs"))
    write_stage_csv(spark.read.parquet(os.path.join(out, "runs")), os.path.join(out, "runs_csv"), mode="overwrite")


def run_steps(spark: SparkSession, logs: str, out: str) -> None:
    step_response_from_records(materialize(scan_log_folder(spark, logs), "records")).write.mode("overwrite").parquet(os.path.join(out, "step_response"))


def run_metrics(spark: SparkSession, tables: str, out: str) -> None:
    results = materialize(rig.boiling_curve(spark, tables))
    write_metrics_json(report_ops.metrics_json(report_ops.fit_metrics(results)), os.path.join(out, "metrics_json"))


def run_export(spark: SparkSession, tables: str, out: str) -> None:
    write_export(results_export(rig.boiling_curve(spark, tables)), os.path.join(out, "results_export"))


def run_literature(spark: SparkSession, papers_dir: str, out: str) -> None:
    papers, figures = literature_folder(spark, papers_dir)
    literature_table(papers, figures).write.mode("overwrite").parquet(os.path.join(out, "literature"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rigflow", description="Batch jobs of the rig analytics.")
    parser.add_argument("job", choices=["results", "parity", "runs", "steps", "metrics", "export", "literature", "layout"])
    parser.add_argument("--tables")
    parser.add_argument("--logs")
    parser.add_argument("--papers")
    parser.add_argument("--out")
    parser.add_argument("--database")
    parser.add_argument("--buckets", type=int, default=1024)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "results":
        run_results(spark, args.tables, args.out)
    elif args.job == "parity":
        run_parity(spark, args.tables, args.out)
    elif args.job == "runs":
        run_runs(spark, args.logs, args.tables, args.out)
    elif args.job == "steps":
        run_steps(spark, args.logs, args.out)
    elif args.job == "metrics":
        run_metrics(spark, args.tables, args.out)
    elif args.job == "export":
        run_export(spark, args.tables, args.out)
    elif args.job == "layout":
        from rigflow.sources.layout import save_layout

        print(save_layout(spark, args.tables, args.database, args.buckets, args.out))
    else:
        run_literature(spark, args.papers, args.out)


if __name__ == "__main__":
    main()
