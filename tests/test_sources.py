"""Raw logs, digitized literature and CSV stages, with deliberately awkward files."""

import datetime as dt
import json

from rigflow.sources.folders import scan_log_folder
from rigflow.sources.literature import digitized_points, literature_table, sidecar_metadata
from rigflow.sources.logs import parse_logs, run_keys
from rigflow.sources.stage_csv import read_stage_csv, write_stage_csv
from rigflow.plans.logs import RUNS_TABLE_COLUMNS, runs_table_from_files, runs_table_from_records, step_response_from_files, step_response_from_records

LANDED = dt.datetime(2022, 1, 1)


def logs_df(spark, files):
    return spark.createDataFrame([(p, LANDED, c) for p, c in files], "file_path string, landed_at timestamp_ntz, content string")


def test_columns_bind_by_header_text_not_position(spark):
    header_a = "time,V (V),I (A),T0cal (C),T1cal (C),T2cal (C),T3cal (C),T4cal (C),T5cal (C),Tw1cal (C),Tw2cal (C),Tw3cal (C),Pcal (psi)"
    line_a = "2022-01-01 10:00:00.000001,1,2,3,4,5,6,7,8,9,10,11,12"
    # The same record with columns permuted, an extra column, CRLF ends and no final newline.
    header_b = "Pcal (psi),Note,Tw3cal (C),Tw2cal (C),Tw1cal (C),T5cal (C),T4cal (C),T3cal (C),T2cal (C),T1cal (C),T0cal (C),I (A),V (V),time"
    line_b = "12,hello,11,10,9,8,7,6,5,4,3,2,1,2022-01-01 10:00:00.000001"
    files = [("a.csv", f"{header_a}\n{line_a}\n"), ("b.csv", f"{header_b}\r\n{line_b}")]
    rows = {r["file_path"]: r for r in parse_logs(logs_df(spark, files)).collect()}
    cols = ["time", "V", "I", "T_0", "T_1", "T_2", "T_3", "T_4", "T_5", "T_w1", "T_w2", "T_w3", "P"]
    assert [rows["a.csv"][c] for c in cols] == [rows["b.csv"][c] for c in cols]
    assert rows["a.csv"]["time"] == dt.datetime(2022, 1, 1, 10, 0, 0, 1)


def test_missing_columns_empty_fields_nan_and_empty_records(spark):
    header = "time,T0cal (C),Tw1cal (C)"
    body = "\n".join(
        [
            "2022-01-01 10:00:00.000000,1.5,nan",
            ",2.0,3.0",  # no time: dropped
            "2022-01-01 10:00:02.400000,,",  # no measure: dropped
            "2022-01-01 10:00:04.800000,NaN,97",
            ",,",  # an all-empty last record
        ]
    )
    out = parse_logs(logs_df(spark, [("x.csv", header + "\n" + body + "\n")])).orderBy("line_no").collect()
    assert [r["line_no"] for r in out] == [1, 4]
    assert out[0]["T_0"] == 1.5 and out[0]["T_w1"] is None and out[0]["V"] is None
    assert out[1]["T_0"] is None and out[1]["T_w1"] == 97.0


def test_run_keys_from_paths(spark):
    files = [
        ("curves/trial-42/2021-03-04/2021-03-04T08-09-10.csv", "time\n"),
        ("benchmarks/2021-03-04T08-09-10.csv", "time\n"),
        ("curves/trial-x/2021-03-04/2021-03-04T08-09-10.csv", "time\n"),
    ]
    out = run_keys(logs_df(spark, files)).collect()
    assert len(out) == 1
    assert out[0]["trial_id"] == 42 and out[0]["folder_date"] == dt.date(2021, 3, 4)
    assert out[0]["run"] == dt.datetime(2021, 3, 4, 8, 9, 10)


def _step_file(values):
    start = dt.datetime(2022, 1, 1)
    lines = ["time,T0cal (C),T1cal (C),T2cal (C),T3cal (C),T4cal (C),T5cal (C)"]
    for i, v in enumerate(values):
        t = (start + dt.timedelta(seconds=i)).strftime("%Y-%m-%d %H:%M:%S.%f")
        lines.append(f"{t},{v},{i},{i},{i},{i},{i}")
    return "\n".join(lines) + "\n"


def test_step_response_rising_falling_flat_and_short(spark):
    rising = [0.0] * 10 + [float(i) for i in range(1, 11)] + [10.0] * 10
    falling = [10.0 - v for v in rising]
    flat = [5.0] * 30
    short = [0.0, 0.0, 10.0]
    files = [
        ("benchmarks/rise.csv", _step_file(rising)),
        ("benchmarks/fall.csv", _step_file(falling)),
        ("benchmarks/flat.csv", _step_file(flat)),
        ("benchmarks/short.csv", _step_file(short)),
        ("curves/trial-1/2022-01-01/2022-01-01T00-00-00.csv", _step_file(rising)),
    ]
    out = {r["file_path"]: r for r in step_response_from_files(logs_df(spark, files)).collect()}
    assert set(out) == {"benchmarks/rise.csv", "benchmarks/fall.csv", "benchmarks/flat.csv", "benchmarks/short.csv"}
    assert out["benchmarks/rise.csv"]["crossed"] and out["benchmarks/rise.csv"]["T_0"] == 10.0
    assert out["benchmarks/rise.csv"]["T_1"] == 19
    assert out["benchmarks/fall.csv"]["crossed"] and out["benchmarks/fall.csv"]["T_1"] == 19
    assert not out["benchmarks/flat.csv"]["crossed"] and out["benchmarks/flat.csv"]["T_1"] == 0
    # Both level windows hold all three records, so start equals end: not crossed.
    assert not out["benchmarks/short.csv"]["crossed"]


def _project(datasets):
    return json.dumps({"version": [4, 2], "datasetColl": datasets, "axesColl": []})


def test_digitized_points_last_name_wins_and_empty_dataset(spark):
    figures = spark.createDataFrame(
        [
            (
                "paper-1",
                "fig1",
                'fig = "1"\n',
                _project(
                    [
                        {"name": "Plain 'Cu'", "data": [{"x": 1, "y": 2, "value": [1.5, 100.0]}]},
                        {"name": "Empty", "data": []},
                        {"name": "Plain 'Cu'", "data": [{"x": 3, "y": 4, "value": [2.5, 200.0]}, {"x": 5, "y": 6, "value": [3.5, 300.0]}]},
                    ]
                ),
            )
        ],
        "paper_dir string, fig_dir string, meta_toml string, project_json string",
    )
    pts = sorted((r["dataset"], r["point"], r["x"], r["y"]) for r in digitized_points(figures).collect())
    assert pts == [("Plain 'Cu'", 0, 2.5, 200.0), ("Plain 'Cu'", 1, 3.5, 300.0)]


def test_sidecar_metadata_skips_hidden_folders_and_resolves_escapes(spark):
    papers = spark.createDataFrame(
        [("p1", 'year = "2019"\nauthors = "A. \\"Quoted\\" Author"\npaper = "Boiling \\u00e9tude"\n'), (".p2", 'year = "1"\nauthors = "x"\npaper = "y"\n')],
        "paper_dir string, meta_toml string",
    )
    figures = spark.createDataFrame(
        [
            ("p1", "fig1", 'fig = "1a"\n', _project([{"name": "d", "data": [{"x": 0, "y": 0, "value": [1.0, 2.0]}]}])),
            ("p1", ".fig1-checkpoint", 'fig = "1a"\n', _project([])),
            ("p1", "fig1.bak", 'fig = "1a"\n', _project([])),
            (".p2", "fig9", 'fig = "9"\n', _project([])),
        ],
        "paper_dir string, fig_dir string, meta_toml string, project_json string",
    )
    meta = sidecar_metadata(papers, figures).collect()
    assert [(m["paper_dir"], m["fig_dir"]) for m in meta] == [("p1", "fig1")]
    assert meta[0]["authors"] == 'A. "Quoted" Author' and meta[0]["paper"] == "Boiling étude" and meta[0]["fig"] == "1a"
    table = literature_table(papers, figures).collect()
    assert len(table) == 1 and table[0]["ΔT"] == 1.0 and table[0]["q''"] == 2.0


def test_stage_csv_round_trip_is_exact(spark, tmp_dir):
    values = [0.1, 1e-300, 123456789.123456789, -0.0, 2.0 / 3.0, None]
    rows = [(7, dt.datetime(2021, 1, 1, 8, 0), i + 1, dt.datetime(2021, 1, 1, 8, 0, 1, 123456), *([v] * 12)) for i, v in enumerate(values)]
    ddl = ", ".join(f"{c} {t}" for c, t in RUNS_TABLE_COLUMNS)
    df = spark.createDataFrame(rows, ddl)
    write_stage_csv(df, f"{tmp_dir}/runs")
    back = read_stage_csv(spark, f"{tmp_dir}/runs", RUNS_TABLE_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[2]) == sorted(map(tuple, df.collect()), key=lambda r: r[2])


def test_log_and_literature_folders_read_like_tables(spark, sf_small, tmp_dir):
    import os

    import pyarrow.parquet as pq

    from rigflow.sources.folders import literature_folder

    logs = pq.read_table(os.path.join(sf_small, "log_files.parquet")).to_pylist()
    for row in logs:
        path = os.path.join(tmp_dir, "landing", row["file_path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(row["content"])
    scanned = scan_log_folder(spark, os.path.join(tmp_dir, "landing")).orderBy("file_path", "line_no").collect()
    table = spark.read.parquet(os.path.join(sf_small, "log_files.parquet"))
    assert scanned == parse_logs(table).orderBy("file_path", "line_no").collect() and scanned

    papers = pq.read_table(os.path.join(sf_small, "papers.parquet")).to_pylist()
    figures = pq.read_table(os.path.join(sf_small, "figures.parquet")).to_pylist()
    root = os.path.join(tmp_dir, "literature")
    for p in papers:
        os.makedirs(os.path.join(root, p["paper_dir"]), exist_ok=True)
        with open(os.path.join(root, p["paper_dir"], "paper.toml"), "w", encoding="utf-8", newline="") as fh:
            fh.write(p["meta_toml"])
    for f in figures:
        folder = os.path.join(root, f["paper_dir"], f["fig_dir"])
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "fig.toml"), "w", encoding="utf-8", newline="") as fh:
            fh.write(f["meta_toml"])
        with open(os.path.join(folder, "wpd_project.json"), "w", encoding="utf-8", newline="") as fh:
            fh.write(f["project_json"])
    p_df, f_df = literature_folder(spark, root)
    assert {tuple(r) for r in p_df.collect()} == {(p["paper_dir"], p["meta_toml"]) for p in papers}
    assert {tuple(r) for r in f_df.select("paper_dir", "fig_dir", "meta_toml", "project_json").collect()} == {
        (f["paper_dir"], f["fig_dir"], f["meta_toml"], f["project_json"]) for f in figures
    }


def test_stage_csv_keeps_every_text(spark, tmp_dir):
    texts = [" paste", "Epoxy ", "", None, 'a "quoted" word', "two\nlines", "a,b", "back\\slash", '"', "\t"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    write_stage_csv(df, f"{tmp_dir}/texts")
    back = read_stage_csv(spark, f"{tmp_dir}/texts", [("text", "string"), ("id", "bigint")])
    assert {row["id"]: row["text"] for row in back.collect()} == dict(enumerate(texts))


def test_a_scanned_folder_equals_the_same_logs_in_a_table_even_if_logs_are_split(spark, tmp_path):
    start = dt.datetime(2022, 1, 1)
    headers = ["time,T0cal (C),Note,T5cal (C),Pcal (psi)", "Pcal (psi),T0cal (C),time"]
    files = []
    for number, (path, ends) in enumerate([("curves/trial-1/2022-01-01/2022-01-01T00-00-00.csv", "\n"), ("curves/trial-2/2022-01-01/2022-01-01T00-00-01.csv", "\r\n"), ("benchmarks/a b.csv", "\n")]):
        lines = [headers[number % 2]]
        for k in range(700):
            time = (start + dt.timedelta(seconds=k)).strftime("%Y-%m-%d %H:%M:%S.%f") if k % 50 else ""
            lines.append(f"{time},{min(k, 300)},x,nan,{k}" if number % 2 == 0 else f"{k},{k / 3},{time}")
        files.append((path, ends.join(lines) + ends * number))
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(files[-1][1].encode())
    trials = spark.createDataFrame([(1,)], "trial_id long")
    table = logs_df(spark, files)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        records = scan_log_folder(spark, str(tmp_path))
        assert records.rdd.getNumPartitions() > 2 * len(files)
        found = sorted(records.collect(), key=lambda row: (row["file_path"], row["line_no"]))
        # Lines meet their headers without a shuffle.
        assert "Exchange hashpartitioning" not in records._jdf.queryExecution().executedPlan().toString()
        runs, steps = runs_table_from_records(records, trials).collect(), step_response_from_records(records).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = parse_logs(table).orderBy("file_path", "line_no").collect()
    assert [row.asDict() for row in found] == [row.asDict() for row in expected] and len(found) == 3 * 686
    assert sorted(runs) == sorted(runs_table_from_files(table, trials).collect()) and len(runs) == 9
    assert steps == step_response_from_files(table).collect() and steps[0]["crossed"]
