"""Reference SQL (DuckDB dialect) stating what the record-level and run-level queries return.

Each constant is a complete query over the tables registered as views under
their own names.  They are written for clarity, not speed, and serve as
independent statements of the results that the Spark jobs must reproduce.
"""

_MEASURES = ["V", "I", "T_0", "T_1", "T_2", "T_3", "T_4", "T_5", "T_w1", "T_w2", "T_w3", "P"]


def _is_nan(x: str) -> str:
    """NaN test that also holds where DuckDB's isnan misses a NaN read from Parquet."""
    return f"(isnan({x}) OR CAST({x} AS VARCHAR) IN ('nan', '-nan'))"


_NAN_TO_NULL = ",\n    ".join(f'CASE WHEN {_is_nan(chr(34) + m + chr(34))} THEN NULL ELSE "{m}" END AS "{m}"' for m in _MEASURES)
_ALL_NULL = " AND ".join(f'"{m}" IS NULL' for m in _MEASURES)
_COLS = 'run_id, trial_id, run_start, line_no, "time", ' + ", ".join(f'"{m}"' for m in _MEASURES) + ", ingested_at"

CLEAN_CTE = f"""
nulled AS (
  SELECT run_id, trial_id, run_start, line_no, "time",
    {_NAN_TO_NULL},
    ingested_at
  FROM readings
),
clean AS (
  SELECT DISTINCT * FROM nulled WHERE "time" IS NOT NULL AND NOT ({_ALL_NULL})
)"""

TAIL_CTE = (
    CLEAN_CTE
    + """,
tails AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) <= 9
)"""
)

_RULES = [("T_w1", 95, 101), ("T_w2", 95, 101), ("T_w3", 95, 101), ("P", 12, 15)]


def _repair_cte(partition: str) -> str:
    over = f"OVER ({partition} ORDER BY run_start, run_id, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    fills = ",\n    ".join(
        f'last_value(CASE WHEN "{c}" BETWEEN {lo} AND {hi} THEN "{c}" END IGNORE NULLS) {over} AS "{c}"'
        for c, lo, hi in _RULES
    )
    bad = " + ".join(f'CASE WHEN "{c}" BETWEEN {lo} AND {hi} THEN 0 ELSE 1 END' for c, lo, hi in _RULES)
    keep = 'run_id, trial_id, run_start, line_no, "time", "V", "I", "T_0", "T_1", "T_2", "T_3", "T_4", "T_5"'
    return (
        TAIL_CTE
        + f""",
repaired AS (
  SELECT {keep},
    {fills},
    ingested_at,
    CAST({bad} AS INTEGER) AS n_repaired
  FROM tails
)"""
    )


REPAIR_CTE = _repair_cte("PARTITION BY trial_id")
REPAIR_GLOBAL_CTE = _repair_cte("")
_REPAIRED_COLS = _COLS + ", n_repaired"

DROP_EMPTY_RECORDS = f"WITH {CLEAN_CTE}\nSELECT {_COLS} FROM clean"
TAIL_PER_RUN = f"WITH {TAIL_CTE}\nSELECT {_COLS} FROM tails"
REPAIR_FORWARD_FILL = f"WITH {REPAIR_CTE}\nSELECT {_REPAIRED_COLS} FROM repaired"
REPAIR_FORWARD_FILL_GLOBAL = f"WITH {REPAIR_GLOBAL_CTE}\nSELECT {_REPAIRED_COLS} FROM repaired"

_WATER_MEAN = """(coalesce("T_w1", 0) + coalesce("T_w2", 0) + coalesce("T_w3", 0))
    / nullif(("T_w1" IS NOT NULL)::INT + ("T_w2" IS NOT NULL)::INT + ("T_w3" IS NOT NULL)::INT, 0)"""

ROW_MEAN = f"WITH {CLEAN_CTE}\nSELECT run_id, line_no, {_WATER_MEAN} AS T_w_mean FROM clean"


def _tsat(p_psi: str) -> str:
    """IAPWS-IF97 region 4 saturation temperature in degrees C of a pressure in psi."""
    p = f"({p_psi} * 0.00689475729)"
    b = f"pow({p}, 0.25)"
    e = f"({b} * {b} + -17.073846940092 * {b} + 14.91510861353)"
    f = f"(1167.0521452767 * {b} * {b} + 12020.82470247 * {b} + -4823.2657361591)"
    g = f"(-724213.16703206 * {b} * {b} + -3232555.0322333 * {b} + 405113.40542057)"
    d = f"(2 * {g} / (-{f} - sqrt({f} * {f} - 4 * {e} * {g})))"
    t = f"((650.17534844798 + {d} - sqrt((650.17534844798 + {d}) * (650.17534844798 + {d}) - 4 * (-0.23855557567849 + 650.17534844798 * {d}))) / 2)"
    return f"CASE WHEN {p} BETWEEN 0.000611213 AND 22.064 THEN {t} - 273.15 END"


SATURATION_TEMPERATURE = f'WITH {CLEAN_CTE}\nSELECT run_id, line_no, "P", {_tsat(chr(34) + "P" + chr(34))} AS T_sat FROM clean'

_BLEND = f"""blended AS (
  SELECT *, ({_WATER_MEAN} + {_tsat('"P"')}) / 2 AS T_w,
    abs({_WATER_MEAN} - ({_tsat('"P"')})) AS T_w_diff
  FROM repaired
)"""

BLEND_WATER_TEMPERATURE = f"WITH {REPAIR_CTE},\n{_BLEND}\nSELECT run_id, line_no, T_w, T_w_diff FROM blended"

_SEGMENTS = """segments AS (
  SELECT temp_k AS t0, k AS k0, lead(temp_k) OVER (ORDER BY temp_k) AS t1, lead(k) OVER (ORDER BY temp_k) AS k1
  FROM (SELECT DISTINCT temp_k, k FROM conductivity WHERE material = 'copper')
)"""


def _conductivity(source: str) -> str:
    return f"""with_k AS (
  SELECT s.*, ("T_1" + "T_5") / 2 + 273.15 AS T_K,
    (SELECT min(k0 + ((("T_1" + "T_5") / 2 + 273.15) - t0) * (k1 - k0) / (t1 - t0))
       FROM segments
       WHERE t1 IS NOT NULL AND (("T_1" + "T_5") / 2 + 273.15) BETWEEN t0 AND t1) AS k
  FROM {source} s
)"""


INTERPOLATE_PROPERTY = f"WITH {CLEAN_CTE},\n{_SEGMENTS},\n{_conductivity('clean')}\nSELECT run_id, line_no, T_K, k FROM with_k"

CONVERT_UNITS = f"""WITH {CLEAN_CTE}
SELECT run_id, line_no,
  "T_0" + 273.15 AS T_0_K, "T_1" + 273.15 AS T_1_K, "T_2" + 273.15 AS T_2_K, "T_3" + 273.15 AS T_3_K,
  "T_4" + 273.15 AS T_4_K, "T_5" + 273.15 AS T_5_K,
  "T_w1" + 273.15 AS T_w_K1, "T_w2" + 273.15 AS T_w_K2, "T_w3" + 273.15 AS T_w_K3,
  "P" * 0.00689475729 AS P_MPa
FROM clean"""

SELECT_BY_ROLE = f'WITH {CLEAN_CTE}\nSELECT run_id, line_no, "time", "T_0", "T_1", "T_2", "T_3", "T_4", "T_5" FROM clean'

_PROPS_CTE = f"{REPAIR_CTE},\n{_BLEND},\n{_SEGMENTS},\n{_conductivity('blended')}"

RECORD_PROPERTIES = f'WITH {_PROPS_CTE}\nSELECT run_id, line_no, "T_w1", "T_w2", "T_w3", "P", T_w, T_w_diff, k FROM with_k'

_MEANS = ", ".join(f'avg("{m}") AS "{m}"' for m in _MEASURES)
_RUNS_CTE = (
    _PROPS_CTE
    + f""",
runs AS (
  SELECT run_id, min(trial_id) AS trial_id, min(run_start) AS run_start, CAST(count(*) AS INTEGER) AS n_records,
    {_MEANS}, avg(T_w) AS T_w, avg(T_w_diff) AS T_w_diff,
    arg_min(k, CASE WHEN k IS NOT NULL THEN line_no END) AS k,
    coalesce(avg(k), 400.0) AS k_fit
  FROM with_k GROUP BY run_id
)"""
)

AGGREGATE_BY_SPEC = (
    f"WITH {_RUNS_CTE}\nSELECT run_id, trial_id, run_start, n_records, "
    + ", ".join(f'"{m}"' for m in _MEASURES)
    + ", T_w, T_w_diff, k FROM runs"
)

RESOLVE_FIXED_PARAMS = f"WITH {_RUNS_CTE}\nSELECT run_id, k_fit, 0.0 AS h_w FROM runs"

_LABELS = [(m, u) for m, u in zip(_MEASURES, ["V", "A"] + ["C"] * 9 + ["psi"])] + [
    ("T_w", "C"),
    ("T_w_diff", "C"),
    ("k", "W/m-K"),
]
LABEL_UNITS = (
    f"WITH {_RUNS_CTE}\n"
    + "\nUNION ALL\n".join(
        f"SELECT run_id, '{n}' AS name, '{u}' AS units, '{n} ({u})' AS label, \"{n}\" AS value FROM runs WHERE \"{n}\" IS NOT NULL"
        for n, u in _LABELS
    )
)

DESCRIBE_PER_RUN = (
    f"WITH {CLEAN_CTE}\n"
    + "\nUNION ALL\n".join(
        f"""SELECT run_id, '{m}' AS measure, count("{m}") AS n, avg("{m}") AS mean,
  CASE WHEN count("{m}") >= 2 THEN stddev_samp("{m}") END AS std, min("{m}") AS min,
  quantile_cont("{m}", 0.25) AS p25, quantile_cont("{m}", 0.5) AS p50, quantile_cont("{m}", 0.75) AS p75,
  max("{m}") AS max FROM clean GROUP BY run_id"""
        for m in _MEASURES
    )
)

ASSIGN_UNCERTAINTY = """SELECT DISTINCT rod, sensor, CASE tc_type WHEN 'K' THEN 2.2 WHEN 'T' THEN 1.0 END AS sigma FROM rod_sensors"""

TRIAL_DIMENSION = """SELECT trial_id, trial_date, "group", rod, coupon, sample, joint,
  coalesce(good, true) AS good, coalesce(plot, false) AS plot, coalesce(comment, '') AS comment
FROM trials"""

ATTACH_TRIAL_METADATA = f"""WITH {_RUNS_CTE}
SELECT r.run_id, r.trial_id, t."group", t.rod, t.coupon, t.sample, t.joint,
  coalesce(t.good, true) AS good, coalesce(t.plot, false) AS plot
FROM runs r JOIN trials t ON r.trial_id = t.trial_id"""

ATTACH_SENSOR_GEOMETRY = """SELECT t.trial_id, s.sensor, (s.position_in + c.length_in) * 0.0254 AS x_m
FROM trials t
JOIN (SELECT DISTINCT rod, sensor, position_in FROM rod_sensors) s ON t.rod = s.rod
JOIN (SELECT DISTINCT coupon, length_in FROM coupons) c ON t.coupon = c.coupon
WHERE s.sensor IN ('T_1', 'T_2', 'T_3', 'T_4', 'T_5')"""

_SIGMA = """sig AS (
  SELECT rod,
    max(CASE WHEN sensor = 'T_1' THEN sigma END) AS s1, max(CASE WHEN sensor = 'T_2' THEN sigma END) AS s2,
    max(CASE WHEN sensor = 'T_3' THEN sigma END) AS s3, max(CASE WHEN sensor = 'T_4' THEN sigma END) AS s4,
    max(CASE WHEN sensor = 'T_5' THEN sigma END) AS s5
  FROM (SELECT DISTINCT rod, sensor, CASE tc_type WHEN 'K' THEN 2.2 WHEN 'T' THEN 1.0 END AS sigma FROM rod_sensors)
  GROUP BY rod
)"""

CONFIDENCE_INTERVAL = f"""WITH {_RUNS_CTE},
{_SIGMA}
SELECT r.run_id, s.s1 * 2.262157163 / 3 AS T_1_err, s.s2 * 2.262157163 / 3 AS T_2_err,
  s.s3 * 2.262157163 / 3 AS T_3_err, s.s4 * 2.262157163 / 3 AS T_4_err, s.s5 * 2.262157163 / 3 AS T_5_err
FROM runs r JOIN trials t ON r.trial_id = t.trial_id LEFT JOIN sig s ON t.rod = s.rod"""

CONFIDENCE_INTERVAL_PARITY = f"""WITH {_RUNS_CTE},
{_SIGMA}
SELECT r.run_id, s.s5 * 2.262157163 / 3 AS T_1_err, s.s5 * 2.262157163 / 3 AS T_2_err,
  s.s5 * 2.262157163 / 3 AS T_3_err, s.s5 * 2.262157163 / 3 AS T_4_err, s.s5 * 2.262157163 / 3 AS T_5_err
FROM runs r JOIN trials t ON r.trial_id = t.trial_id LEFT JOIN sig s ON t.rod = s.rod"""

UNPIVOT_SENSORS = f"""WITH {REPAIR_CTE},
geo AS (
  SELECT t.trial_id, s.sensor, (s.position_in + c.length_in) * 0.0254 AS x_m,
    CASE s.tc_type WHEN 'K' THEN 2.2 WHEN 'T' THEN 1.0 END AS sigma
  FROM trials t
  JOIN (SELECT DISTINCT rod, sensor, position_in, tc_type FROM rod_sensors) s ON t.rod = s.rod
  JOIN (SELECT DISTINCT coupon, length_in FROM coupons) c ON t.coupon = c.coupon
),
obs AS (
  UNPIVOT (SELECT run_id, line_no, trial_id, "T_1", "T_2", "T_3", "T_4", "T_5" FROM repaired)
  ON "T_1", "T_2", "T_3", "T_4", "T_5" INTO NAME sensor VALUE y
)
SELECT o.run_id, o.line_no, o.sensor, g.x_m, o.y, g.sigma
FROM obs o JOIN geo g ON o.trial_id = g.trial_id AND o.sensor = g.sensor
WHERE o.y IS NOT NULL"""

_FAILED = ", ".join(f"""CASE WHEN "{c}" BETWEEN {lo} AND {hi} THEN NULL ELSE '{c}' END""" for c, lo, hi in _RULES)
VALIDATE_RANGES = f"""WITH {CLEAN_CTE},
flagged AS (
  SELECT run_id, line_no, list_filter([{_FAILED}], lambda x: x IS NOT NULL) AS failed, "T_w1", "T_w2", "T_w3", "P" FROM clean
)
SELECT * FROM flagged WHERE len(failed) > 0"""

RANGE_VIOLATION_REPORT = (
    f"WITH {CLEAN_CTE}\n"
    + "\nUNION ALL\n".join(
        f"""SELECT trial_id, '{c}' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE "{c}" IS NULL) AS n_null,
  count(*) FILTER (WHERE "{c}" IS NOT NULL AND NOT ("{c}" BETWEEN {lo} AND {hi})) AS n_out
FROM clean GROUP BY trial_id"""
        for c, lo, hi in _RULES
    )
)

_ALLOWED = {
    "group": "'control', 'porous', 'hybrid'",
    "rod": "'W', 'X', 'Y', 'R'",
    "coupon": "'A0', 'A1', 'A2', 'A3', 'A4', 'A5', 'A6', 'A7', 'A8', 'A9'",
    "sample": "'B3'",
    "joint": "'paste', 'epoxy', 'solder', 'none'",
}
VALIDATE_TRIAL_KEYS = (
    """SELECT 'unknown_trial' AS kind, trial_id, NULL::VARCHAR AS attribute, NULL::VARCHAR AS value
FROM (SELECT DISTINCT trial_id FROM readings) WHERE trial_id NOT IN (SELECT trial_id FROM trials)
UNION ALL
"""
    + "\nUNION ALL\n".join(
        f"""SELECT 'bad_value', trial_id, '{a}', "{a}" FROM trials WHERE """
        + (f'"{a}" IS NOT NULL AND "{a}" NOT IN ({v})' if a == "sample" else f'"{a}" IS NULL OR "{a}" NOT IN ({v})')
        for a, v in _ALLOWED.items()
    )
)

_RAW_ALL_MISSING = " AND ".join(f'("{m}" IS NULL OR {_is_nan(chr(34) + m + chr(34))})' for m in _MEASURES)
INGEST_QUALITY_REPORT = f"""WITH collapsed AS (
  SELECT {_COLS}, count(*) AS copies FROM readings GROUP BY ALL
),
per_run AS (
  SELECT trial_id, run_id, sum(copies) AS n_rows, sum(copies - 1) AS n_repeated,
    count(*) FILTER (WHERE "time" IS NULL OR ({_RAW_ALL_MISSING})) AS n_dropped,
    max(CASE WHEN ingested_at > run_start + INTERVAL 1 DAY THEN 1 ELSE 0 END) AS late
  FROM collapsed GROUP BY trial_id, run_id
)
SELECT p.trial_id, sum(n_rows)::BIGINT AS n_rows, sum(n_repeated)::BIGINT AS n_repeated, sum(n_dropped)::BIGINT AS n_dropped,
  count(*)::BIGINT AS n_runs, sum(late)::BIGINT AS n_late_runs,
  p.trial_id IN (SELECT trial_id FROM trials) AS known
FROM per_run p GROUP BY p.trial_id"""

_FLAGGED_CTE = (
    CLEAN_CTE
    + """,
flagged AS (
  SELECT run_id, min(trial_id) AS trial_id, min(run_start) AS run_start FROM clean
  GROUP BY run_id HAVING min(trial_id) IN (SELECT trial_id FROM trials WHERE coalesce(plot, false))
)"""
)
FILTER_FLAGGED_TRIALS = f"WITH {_FLAGGED_CTE}\nSELECT run_id, trial_id, run_start FROM flagged"

REPRESENTATIVE_RUNS = f"""WITH {_FLAGGED_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY run_start, run_id) - 1 AS pos,
    count(*) OVER (PARTITION BY trial_id) AS n
  FROM flagged
),
slots AS (
  SELECT 'first' AS slot, 0 AS k UNION ALL SELECT 'middle', 1 UNION ALL SELECT 'last', 2
)
SELECT r.trial_id, s.slot, r.run_id, r.run_start, CAST(r.n AS INTEGER) AS n_runs
FROM ranked r JOIN slots s ON r.pos = CASE s.k WHEN 0 THEN 0 WHEN 1 THEN ((r.n // 2 - 1) % r.n + r.n) % r.n ELSE r.n - 1 END"""

SLICE_RECORDS = f"""WITH {CLEAN_CTE},
numbered AS (
  SELECT trial_id, run_id, line_no, row_number() OVER (PARTITION BY trial_id ORDER BY run_start, run_id, line_no) - 1 AS pos
  FROM clean
)
SELECT trial_id, run_id, line_no, pos, pos IN (4000, 6000) AS picked FROM numbered WHERE pos >= 4000"""

_NORMALIZED_CTE = (
    CLEAN_CTE
    + """,
levels AS (
  SELECT run_id,
    avg(CASE WHEN rn_first <= 10 THEN "T_0" END) AS start_level,
    avg(CASE WHEN rn_last <= 10 THEN "T_0" END) AS end_level
  FROM (
    SELECT run_id, "T_0",
      row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS rn_first,
      row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) AS rn_last
    FROM clean
  ) GROUP BY run_id
),
normalized AS (
  SELECT c.*, CASE WHEN l.end_level <> l.start_level THEN ("T_0" - l.start_level) / (l.end_level - l.start_level) END AS norm
  FROM clean c JOIN levels l USING (run_id)
)"""
)
NORMALIZE_STEP = f'WITH {_NORMALIZED_CTE}\nSELECT run_id, line_no, "T_0", norm FROM normalized'

FIRST_THRESHOLD_CROSSING = f"""WITH {_NORMALIZED_CTE},
chosen AS (
  SELECT run_id, coalesce(min(line_no) FILTER (WHERE norm > 0.9), min(line_no)) AS line_no,
    min(line_no) FILTER (WHERE norm > 0.9) IS NOT NULL AS crossed
  FROM normalized GROUP BY run_id
)
SELECT n.run_id, n.line_no, n."time", n."T_0", n."T_1", n."T_2", n."T_3", n."T_4", n."T_5", c.crossed
FROM normalized n JOIN chosen c ON n.run_id = c.run_id AND n.line_no = c.line_no"""

RUN_KEYS_FROM_PATH = r"""WITH files AS (SELECT DISTINCT file_path FROM log_files),
matched AS (
  SELECT file_path,
    regexp_extract(file_path, '^curves/trial-(\d+)/(\d{4}-\d{2}-\d{2})/(\d{4}-\d{2}-\d{2})T(\d{2})-(\d{2})-(\d{2})\.csv$', ['t', 'd', 'rd', 'h', 'm', 's']) AS p
  FROM files
  WHERE regexp_matches(file_path, '^curves/trial-(\d+)/(\d{4}-\d{2}-\d{2})/(\d{4}-\d{2}-\d{2})T(\d{2})-(\d{2})-(\d{2})\.csv$')
)
SELECT file_path, TRY_CAST(p.t AS BIGINT) AS trial_id, TRY_CAST(p.d AS DATE) AS folder_date,
  TRY_CAST(p.rd || ' ' || p.h || ':' || p.m || ':' || p.s AS TIMESTAMP) AS run,
  TRY_CAST(p.t AS BIGINT) IN (SELECT trial_id FROM trials) AS known
FROM matched"""

SCAN_DIGITIZED_POINTS = """WITH entries AS (
  SELECT paper_dir, fig_dir, e.i AS i, e.name AS name, e.data AS data, e.n AS n
  FROM (
    SELECT paper_dir, fig_dir,
      unnest(list_transform(
        json_transform(json_extract(project_json, '$.datasetColl'), '[{"name": "VARCHAR", "data": [{"value": ["DOUBLE"]}]}]'),
        lambda d, i: {'i': i, 'name': d.name, 'data': d.data, 'n': 0})) AS e
    FROM figures
  )
),
last_entries AS (
  SELECT * FROM entries QUALIFY i = max(i) OVER (PARTITION BY paper_dir, fig_dir, name)
),
points AS (
  SELECT paper_dir, fig_dir, name AS dataset, unnest(range(len(data))) AS point, data FROM last_entries
)
SELECT paper_dir, fig_dir, dataset, CAST(point AS INTEGER) AS point, data[point + 1]."value"[1] AS x, data[point + 1]."value"[2] AS y
FROM points"""

_HEADERS = [
    ("time", "time"),
    ("V", "V (V)"),
    ("I", "I (A)"),
    ("T_0", "T0cal (C)"),
    ("T_1", "T1cal (C)"),
    ("T_2", "T2cal (C)"),
    ("T_3", "T3cal (C)"),
    ("T_4", "T4cal (C)"),
    ("T_5", "T5cal (C)"),
    ("T_w1", "Tw1cal (C)"),
    ("T_w2", "Tw2cal (C)"),
    ("T_w3", "Tw3cal (C)"),
    ("P", "Pcal (psi)"),
]


def _field(col: str, header: str, kind: str) -> str:
    value = f"trim(CASE WHEN list_position(header, '{header}') > 0 THEN fields[list_position(header, '{header}')] END)"
    if kind == "TIMESTAMP":
        return f'TRY_CAST({value} AS TIMESTAMP) AS "{col}"'
    return f'CASE WHEN {_is_nan(f"TRY_CAST({value} AS DOUBLE)")} THEN NULL ELSE TRY_CAST({value} AS DOUBLE) END AS "{col}"'


_PARSED_FIELDS = ",\n    ".join(_field(c, h, "TIMESTAMP" if c == "time" else "DOUBLE") for c, h in _HEADERS)

PARSED_LOGS_CTE = f"""
files AS (SELECT DISTINCT file_path, content FROM log_files),
split_files AS (
  SELECT file_path, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS ls FROM files
),
trimmed AS (
  SELECT file_path, CASE WHEN ls[len(ls)] = '' THEN list_slice(ls, 1, len(ls) - 1) ELSE ls END AS ls FROM split_files
),
file_lines AS (
  SELECT file_path, string_split(ls[1], ',') AS header, unnest(list_slice(ls, 2, len(ls))) AS line,
    unnest(range(1, len(ls))) AS line_no
  FROM trimmed
),
typed AS (
  SELECT file_path, CAST(line_no AS INTEGER) AS line_no, {_PARSED_FIELDS}
  FROM (SELECT *, string_split(line, ',') AS fields FROM file_lines)
),
parsed AS (
  SELECT * FROM typed WHERE "time" IS NOT NULL AND NOT ({_ALL_NULL})
)"""

_MEASURE_LIST = ", ".join(f'"{m}"' for m in _MEASURES)
SCAN_SENSOR_LOGS = f'WITH {PARSED_LOGS_CTE}\nSELECT file_path, line_no, "time", {_MEASURE_LIST} FROM parsed'

_RUN_PATH = r"^curves/trial-(\d+)/(\d{4}-\d{2}-\d{2})/(\d{4}-\d{2}-\d{2})T(\d{2})-(\d{2})-(\d{2})\.csv$"
RUNS_TABLE = f"""WITH {PARSED_LOGS_CTE},
keyed AS (
  SELECT p.*, TRY_CAST(regexp_extract(file_path, '{_RUN_PATH}', 1) AS BIGINT) AS trial_id,
    TRY_CAST(regexp_extract(file_path, '{_RUN_PATH}', 3) || ' ' || regexp_extract(file_path, '{_RUN_PATH}', 4) || ':'
      || regexp_extract(file_path, '{_RUN_PATH}', 5) || ':' || regexp_extract(file_path, '{_RUN_PATH}', 6) AS TIMESTAMP) AS run
  FROM parsed p WHERE regexp_matches(file_path, '{_RUN_PATH}')
)
SELECT trial_id, run, line_no, "time", {_MEASURE_LIST}
FROM keyed
WHERE trial_id IN (SELECT trial_id FROM trials)
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no DESC) <= 9"""

STEP_RESPONSE = f"""WITH {PARSED_LOGS_CTE},
steps AS (SELECT * FROM parsed WHERE starts_with(file_path, 'benchmarks/')),
levels AS (
  SELECT file_path,
    avg(CASE WHEN rn_first <= 10 THEN "T_0" END) AS start_level,
    avg(CASE WHEN rn_last <= 10 THEN "T_0" END) AS end_level
  FROM (
    SELECT file_path, "T_0",
      row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS rn_first,
      row_number() OVER (PARTITION BY file_path ORDER BY line_no DESC) AS rn_last
    FROM steps
  ) GROUP BY file_path
),
normalized AS (
  SELECT s.*, CASE WHEN l.end_level <> l.start_level THEN ("T_0" - l.start_level) / (l.end_level - l.start_level) END AS norm
  FROM steps s JOIN levels l USING (file_path)
),
chosen AS (
  SELECT file_path, coalesce(min(line_no) FILTER (WHERE norm > 0.9), min(line_no)) AS line_no,
    min(line_no) FILTER (WHERE norm > 0.9) IS NOT NULL AS crossed
  FROM normalized GROUP BY file_path
)
SELECT n.file_path, n."time", n."T_0", n."T_1", n."T_2", n."T_3", n."T_4", n."T_5", c.crossed
FROM normalized n JOIN chosen c ON n.file_path = c.file_path AND n.line_no = c.line_no"""

_DECLARED = [
    ("run_id", "bigint", "BIGINT", True),
    ("trial_id", "bigint", "BIGINT", True),
    ("run_start", "timestamp_ntz", "TIMESTAMP", True),
    ("line_no", "int", "INTEGER", True),
    ("time", "timestamp_ntz", "TIMESTAMP", False),
    *[(m, "double", "DOUBLE", False) for m in _MEASURES],
    ("ingested_at", "timestamp_ntz", "TIMESTAMP", True),
]


def _missing(c: str, duck_type: str) -> str:
    return f'"{c}" IS NULL' + (f' OR {_is_nan(chr(34) + c + chr(34))}' if duck_type == "DOUBLE" else "")


VALIDATE_TABLE = (
    f"""WITH collapsed AS (SELECT {_COLS}, count(*) AS copies FROM readings GROUP BY ALL),
dups AS (SELECT coalesce(sum(copies - 1), 0)::BIGINT AS n_dup_rows FROM collapsed)
"""
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", '{t}' AS declared_type,
  (SELECT typeof("{c}") FROM readings LIMIT 1) = '{d}' AS type_ok, {str(r).lower()} AS required,
  (SELECT coalesce(sum(copies) FILTER (WHERE {_missing(c, d)}), 0) FROM collapsed)::BIGINT AS n_null,
  (SELECT n_dup_rows FROM dups) AS n_dup_rows"""
        for c, t, d, r in _DECLARED
    )
)

_HEADER_CASE = " ".join(f"WHEN '{h}' THEN '{c}'" for c, h in _HEADERS)
RENAME_SOURCE_COLUMNS = f"""WITH files AS (SELECT DISTINCT file_path, content FROM log_files),
headers AS (
  SELECT file_path, string_split(split_part(replace(content, chr(13) || chr(10), chr(10)), chr(10), 1), ',') AS h FROM files
)
SELECT file_path, CAST(i AS INTEGER) AS position, h[i] AS header, CASE h[i] {_HEADER_CASE} END AS "column"
FROM (SELECT file_path, h, unnest(range(1, len(h) + 1)) AS i FROM headers)"""

AGGREGATE_FIRST = (
    f"WITH {CLEAN_CTE}\nSELECT run_id, "
    + ", ".join(
        f'arg_min_null("{c}", line_no) AS "{c}_first_row", arg_min("{c}", CASE WHEN "{c}" IS NOT NULL THEN line_no END) AS "{c}_first"'
        for c in ["time", *_MEASURES]
    )
    + " FROM clean GROUP BY run_id"
)
