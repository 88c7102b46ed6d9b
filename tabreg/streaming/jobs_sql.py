"""Reference SQL (DuckDB) for the final results of the streaming jobs, once all rows arrived."""

from __future__ import annotations

from tabreg.plans.sqltext import nan_safe

DISTINCT_SALES_SQL = """
SELECT DISTINCT parcelid, logerror, transactiondate, file_year, loaded_at FROM parcel_sales
"""

DAILY_SALES_SQL = """
SELECT transactiondate,
       count(*) FILTER (WHERE loaded_at < CAST(transactiondate + INTERVAL 31 DAY AS TIMESTAMP)) AS sales,
       count(*) FILTER (WHERE loaded_at >= CAST(transactiondate + INTERVAL 31 DAY AS TIMESTAMP)) AS late,
       avg(logerror) FILTER (WHERE loaded_at < CAST(transactiondate + INTERVAL 31 DAY AS TIMESTAMP))
         AS mean_logerror
FROM parcel_sales GROUP BY transactiondate
"""

RUN_METRICS_SQL = """
SELECT file_name,
       count(*) FILTER (WHERE ok) AS n,
       avg((predict - fact) ^ 2) FILTER (WHERE ok) AS mse,
       sqrt(avg((predict - fact) ^ 2) FILTER (WHERE ok)) AS rmse
FROM (SELECT file_name, predict, fact,
             predict IS NOT NULL AND NOT isnan(predict) AND fact IS NOT NULL AND NOT isnan(fact) AS ok
      FROM prediction_runs) r
GROUP BY file_name
"""

# Every statement tests NaN through the value text (see ``nan_safe``).
DISTINCT_SALES_SQL = nan_safe(DISTINCT_SALES_SQL)
DAILY_SALES_SQL = nan_safe(DAILY_SALES_SQL)
RUN_METRICS_SQL = nan_safe(RUN_METRICS_SQL)
