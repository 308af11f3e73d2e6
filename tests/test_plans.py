"""Physical plans: no row-at-a-time Python, no single-partition step over records, limits before shuffles."""

import pytest

from rigflow.plans import logs, quality, rig, selection


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    rig.drop_empty_records,
    rig.tail_per_run,
    rig.repair_forward_fill,
    rig.aggregate_by_spec,
    rig.fit_per_run,
    selection.slice_records,
    selection.representative_runs,
    selection.first_threshold_crossing,
    selection.fit_per_record,
    logs.runs_table,
    logs.step_response,
    quality.ingest_quality_report,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_row_python_and_no_single_partition(spark, sf_small, query):
    text = plan(query(spark, sf_small))
    assert "BatchEvalPython" not in text
    assert "SinglePartition" not in text


def test_global_repair_gathers_only_day_summaries(spark, sf_small):
    text = plan(rig.repair_forward_fill_global(spark, sf_small))
    assert text.count("SinglePartition") == 1


def test_tail_limits_before_the_shuffle(spark, sf_small):
    text = plan(rig.tail_per_run(spark, sf_small))
    assert "WindowGroupLimit" in text
    # Operators are listed from the last to the first: the only shuffle comes after a first limit.
    assert text.count("Exchange hashpartitioning") == 1
    assert text.index("Exchange hashpartitioning") < text.rindex("WindowGroupLimit")


def test_filters_reach_the_scan(spark, sf_small):
    text = plan(rig.drop_empty_records(spark, sf_small))
    assert "PushedFilters: [IsNotNull(time)]" in text


def test_bucketed_readings_need_no_record_shuffle(spark, sf_small, tmp_dir):
    from rigflow.sources.layout import save_layout

    ref = save_layout(spark, sf_small, "rig_layout_test", buckets=4, location=f"{tmp_dir}/tables")
    text = plan(rig.tail_per_run(spark, ref))
    assert "Exchange" not in text
    expected = sorted(map(tuple, rig.tail_per_run(spark, sf_small).collect()))
    assert sorted(map(tuple, rig.tail_per_run(spark, ref).collect())) == expected
    results = rig.boiling_curve(spark, ref).count()
    assert results == rig.boiling_curve(spark, sf_small).count()
