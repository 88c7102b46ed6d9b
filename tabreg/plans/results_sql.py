"""Reference SQL (DuckDB, over views named like the tables) for the result-file jobs."""

from __future__ import annotations

from tabreg.plans.sqltext import nan_safe

# Relative error: |predict - fact| / fact signed by fact; 0 fact gives +inf (NaN when predict is
# also 0); NULL fact or NaN predict gives NaN.
REL_ERROR = """CASE WHEN fact IS NULL OR isnan(predict) THEN 'NaN'::DOUBLE
            WHEN fact = 0 THEN CASE WHEN predict = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END
            ELSE abs(predict - fact) / fact END"""

ABS_ERROR = """CASE WHEN fact IS NULL OR isnan(predict) THEN 'NaN'::DOUBLE
            ELSE abs(predict - fact) END"""

RUN_NAME = r"""regexp_extract(file_name, '^(.*)\.[^.]*$', 1)"""

_ERRORS = f"SELECT file_name, predict, fact, {REL_ERROR} AS rel_error FROM prediction_runs"

PREDICTION_ERRORS_SQL = f"""
SELECT file_name, predict, fact, {ABS_ERROR} AS abs_error, {REL_ERROR} AS rel_error
FROM prediction_runs
"""

SCAN_RESULT_RUNS_SQL = f"SELECT file_name, {RUN_NAME} AS run, predict, fact FROM prediction_runs"

RUN_NAMES_SQL = f"""
SELECT file_name, {RUN_NAME} AS run, count(*) AS rows FROM prediction_runs GROUP BY file_name
"""

_RANKED = f"""
SELECT file_name, rel_error,
       row_number() OVER (PARTITION BY file_name ORDER BY rel_error ASC NULLS LAST) - 1 AS position,
       count(*) OVER (PARTITION BY file_name) AS n
FROM ({_ERRORS}) e
"""

ERROR_RANKS_SQL = f"SELECT file_name, position, rel_error FROM ({_RANKED}) r"

ERROR_TRIM_SQL = f"""
SELECT file_name, n, (n * 99) // 100 AS kept,
       (SELECT count(*) FROM ({_ERRORS}) e WHERE e.file_name = g.file_name AND isnan(e.rel_error))
         AS nan_rows,
       (SELECT r.rel_error FROM ({_RANKED}) r
         WHERE r.file_name = g.file_name AND r.position = (g.n * 99) // 100 - 1) AS cut_value
FROM (SELECT file_name, count(*) AS n FROM prediction_runs GROUP BY file_name) g
"""

REGRESSION_METRICS_SQL = """
WITH ok AS (
  SELECT file_name, predict, fact FROM prediction_runs
  WHERE predict IS NOT NULL AND NOT isnan(predict) AND fact IS NOT NULL AND NOT isnan(fact)
), m AS (
  SELECT file_name, count(*) AS n, avg(fact) AS mf, avg(predict) AS mp FROM ok GROUP BY file_name
)
SELECT f.file_name, coalesce(m.n, 0) AS n,
       (SELECT avg((o.predict - o.fact) ^ 2) FROM ok o WHERE o.file_name = f.file_name) AS mse,
       sqrt((SELECT avg((o.predict - o.fact) ^ 2) FROM ok o WHERE o.file_name = f.file_name)) AS rmse,
       (SELECT avg((o.predict - m.mf) ^ 2) FROM ok o WHERE o.file_name = f.file_name)
         AS explained_variance,
       (SELECT avg((o.fact - m.mp) ^ 2) FROM ok o WHERE o.file_name = f.file_name)
         AS explained_variance_swapped
FROM (SELECT DISTINCT file_name FROM prediction_runs) f LEFT JOIN m USING (file_name)
"""

ERROR_REPORT_SUMMARY_SQL = f"""
SELECT g.file_name, {RUN_NAME.replace("file_name", "g.file_name")} AS run,
       count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM (SELECT DISTINCT file_name FROM prediction_runs) g
LEFT JOIN (SELECT file_name, rel_error AS v FROM ({_ERRORS}) e WHERE NOT isnan(rel_error)) x
  ON x.file_name = g.file_name
GROUP BY g.file_name
"""

ERROR_REPORT_CURVE_SQL = f"""
SELECT file_name, {RUN_NAME} AS run, position, rel_error
FROM ({_RANKED}) r WHERE position < (n * 99) // 100
"""

ERROR_BY_VALUE_BAND_SQL = """
WITH ok AS (
  SELECT file_name, abs(predict - fact) / fact AS rel_error, abs(predict - fact) AS abs_error,
         CASE WHEN fact < 100000 THEN '<100k' WHEN fact < 250000 THEN '100k-250k'
              WHEN fact < 500000 THEN '250k-500k' WHEN fact < 1000000 THEN '500k-1m'
              ELSE '>=1m' END AS band
  FROM prediction_runs WHERE fact > 0 AND NOT isnan(predict)
)
SELECT file_name, band, count(*) AS n, quantile_cont(rel_error, 0.5) AS q50,
       avg(abs_error) AS mean_abs_error
FROM ok GROUP BY file_name, band
"""

# Every statement tests NaN through the value text (see ``nan_safe``).
PREDICTION_ERRORS_SQL = nan_safe(PREDICTION_ERRORS_SQL)
SCAN_RESULT_RUNS_SQL = nan_safe(SCAN_RESULT_RUNS_SQL)
RUN_NAMES_SQL = nan_safe(RUN_NAMES_SQL)
ERROR_RANKS_SQL = nan_safe(ERROR_RANKS_SQL)
ERROR_TRIM_SQL = nan_safe(ERROR_TRIM_SQL)
REGRESSION_METRICS_SQL = nan_safe(REGRESSION_METRICS_SQL)
ERROR_REPORT_SUMMARY_SQL = nan_safe(ERROR_REPORT_SUMMARY_SQL)
ERROR_REPORT_CURVE_SQL = nan_safe(ERROR_REPORT_CURVE_SQL)
ERROR_BY_VALUE_BAND_SQL = nan_safe(ERROR_BY_VALUE_BAND_SQL)
