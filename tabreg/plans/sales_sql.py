"""Reference SQL (DuckDB, over views named like the tables) for the sales jobs."""

from __future__ import annotations

from tabreg.plans.parcels_sql import PREPARED_ROWS_SQL
from tabreg.plans.sqltext import nan_safe
from tabreg.schema import PREPARED_COLUMNS

SALES_ORPHANS_SQL = """
SELECT parcelid, count(*) AS sales, min(transactiondate) AS first_date,
       max(transactiondate) AS last_date
FROM parcel_sales
WHERE parcelid NOT IN (SELECT parcelid FROM parcel_snapshots)
GROUP BY parcelid
"""

SALES_WITH_PARCELS_SQL = """
SELECT s.parcelid, s.file_year, s.transactiondate, s.logerror, s.loaded_at,
       p.taxvaluedollarcnt, p.calculatedfinishedsquarefeet, p.yearbuilt, p.regionidzip
FROM parcel_sales s JOIN parcel_snapshots p
  ON p.parcelid = s.parcelid AND p.snapshot_year = s.file_year
"""

LATEST_SALE_SQL = """
WITH ranked AS (
  SELECT parcelid, transactiondate, logerror, loaded_at,
         row_number() OVER (PARTITION BY parcelid
                            ORDER BY transactiondate DESC, loaded_at DESC, logerror DESC) AS r
  FROM parcel_sales
), counts AS (
  SELECT parcelid, count(*) AS sales
  FROM (SELECT DISTINCT parcelid, transactiondate, logerror FROM parcel_sales) d
  GROUP BY parcelid
)
SELECT r.parcelid, r.transactiondate, r.logerror, r.loaded_at, c.sales
FROM ranked r JOIN counts c USING (parcelid) WHERE r.r = 1
"""

LOGERROR_BY_ZIP_SQL = """
WITH zips AS (
  SELECT DISTINCT parcelid, snapshot_year, regionidzip FROM parcel_snapshots
)
SELECT z.regionidzip, count(*) AS sales, avg(s.logerror) AS mean_logerror,
       avg(abs(s.logerror)) AS mean_abs_logerror
FROM parcel_sales s JOIN zips z ON z.parcelid = s.parcelid AND z.snapshot_year = s.file_year
GROUP BY z.regionidzip
"""

SALE_TRAINING_ROWS_SQL = f"""
SELECT s.parcelid, p.snapshot_year, s.transactiondate,
       {", ".join(f"p.{c}" for c in PREPARED_COLUMNS)}, s.logerror
FROM parcel_sales s JOIN ({PREPARED_ROWS_SQL}) p
  ON p.parcelid = s.parcelid AND p.snapshot_year = s.file_year
"""

LOGERROR_BY_MONTH_SQL = """
SELECT date_trunc('month', transactiondate)::DATE AS month, count(*) AS sales,
       count(*) FILTER (WHERE loaded_at >= CAST(transactiondate + INTERVAL 31 DAY AS TIMESTAMP)) AS late,
       avg(logerror) AS mean_logerror, avg(abs(logerror)) AS mean_abs_logerror
FROM parcel_sales GROUP BY 1
"""

LOGERROR_BY_VALUE_BAND_SQL = """
WITH v AS (
  SELECT parcelid, snapshot_year, max(taxvaluedollarcnt) AS value
  FROM parcel_snapshots
  WHERE taxvaluedollarcnt IS NOT NULL AND NOT isnan(taxvaluedollarcnt)
  GROUP BY parcelid, snapshot_year
)
SELECT CASE WHEN v.value < 100000 THEN '<100k' WHEN v.value < 250000 THEN '100k-250k'
            WHEN v.value < 500000 THEN '250k-500k' WHEN v.value < 1000000 THEN '500k-1m'
            ELSE '>=1m' END AS band,
       count(*) AS sales, avg(s.logerror) AS mean_logerror, avg(abs(s.logerror)) AS mean_abs_logerror
FROM parcel_sales s JOIN v ON v.parcelid = s.parcelid AND v.snapshot_year = s.file_year
GROUP BY 1
"""

# Every statement tests NaN through the value text (see ``nan_safe``).
SALES_ORPHANS_SQL = nan_safe(SALES_ORPHANS_SQL)
SALES_WITH_PARCELS_SQL = nan_safe(SALES_WITH_PARCELS_SQL)
LATEST_SALE_SQL = nan_safe(LATEST_SALE_SQL)
LOGERROR_BY_ZIP_SQL = nan_safe(LOGERROR_BY_ZIP_SQL)
SALE_TRAINING_ROWS_SQL = nan_safe(SALE_TRAINING_ROWS_SQL)
LOGERROR_BY_MONTH_SQL = nan_safe(LOGERROR_BY_MONTH_SQL)
LOGERROR_BY_VALUE_BAND_SQL = nan_safe(LOGERROR_BY_VALUE_BAND_SQL)
