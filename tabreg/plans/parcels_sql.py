"""Reference SQL (DuckDB, over views named like the tables) for the parcel-snapshot jobs.

Each constant states what one job returns, independently of the Spark plan, and is used to test
that job.
"""

from __future__ import annotations

from tabreg.plans.sqltext import nan_safe

from tabreg.schema import (
    AC_COLUMN,
    LABEL,
    NEURAL_CONTINUOUS,
    PREPARED_COLUMNS,
    PROFILED_COLUMNS,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_TYPES,
)


def _present(column: str) -> str:
    if SNAPSHOT_TYPES.get(column) == "double":
        return f"({column} IS NOT NULL AND NOT isnan({column}))"
    return f"({column} IS NOT NULL)"


def _missing(column: str) -> str:
    return f"NOT {_present(column)}"


_PREPARED_FILTER = " AND ".join(_present(c) for c in PREPARED_COLUMNS if c != AC_COLUMN)
_REBASED_CODE = f"CAST(coalesce({AC_COLUMN}, 5) - 1 AS INTEGER)"

PREPARED_ROWS_SQL = f"""
SELECT parcelid, snapshot_year, {_REBASED_CODE} AS {AC_COLUMN},
       {", ".join(c for c in PREPARED_COLUMNS if c != AC_COLUMN)}
FROM parcel_snapshots
WHERE {_PREPARED_FILTER}
"""

IMPUTED_AC_CODE_SQL = f"""
SELECT parcelid, snapshot_year, {AC_COLUMN}, {_REBASED_CODE} AS ac_code
FROM parcel_snapshots
"""

AC_ONE_HOT_SQL = f"""
SELECT parcelid, snapshot_year,
       list_transform(range(13), lambda i: CASE WHEN i = {_REBASED_CODE} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)
         AS ac_onehot
FROM parcel_snapshots
"""

AC_CODE_DISTRIBUTION_SQL = f"""
SELECT snapshot_year, {_REBASED_CODE} AS ac_code, count(*) AS rows,
       count(*) FILTER (WHERE {AC_COLUMN} IS NULL) AS filled
FROM parcel_snapshots
GROUP BY 1, 2
"""

PREPARED_SHARDS_SQL = f"""
SELECT CASE WHEN snapshot_year = 2016 THEN 'train' ELSE 'test' END AS split,
       {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in PREPARED_COLUMNS)}
FROM ({PREPARED_ROWS_SQL}) p
WHERE snapshot_year IN (2016, 2017)
"""

COUNTY_VOCABULARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fips) - 1 AS INTEGER) AS slot, fips, rows
FROM (SELECT fips, count(*) AS rows FROM ({PREPARED_ROWS_SQL}) p
      WHERE snapshot_year = 2016 GROUP BY fips) v
"""

_VOCAB_LIST = f"(SELECT list(fips ORDER BY fips) FROM ({COUNTY_VOCABULARY_SQL}) v)"

COUNTY_ONE_HOT_SQL = f"""
SELECT parcelid, fips, coalesce(list_contains({_VOCAB_LIST}, fips), false) AS seen,
       list_transform({_VOCAB_LIST}, lambda v: CASE WHEN v = fips THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)
         AS fips_onehot
FROM ({PREPARED_ROWS_SQL}) p
WHERE snapshot_year = 2017
"""

NEURAL_FEATURES_SQL = f"""
SELECT parcelid, snapshot_year,
       list_concat(
         list_transform(range(13), lambda i: CASE WHEN i = {AC_COLUMN} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END),
         list_transform({_VOCAB_LIST}, lambda v: CASE WHEN v = fips THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END),
         [{", ".join(f"CAST({c} AS DOUBLE)" for c in NEURAL_CONTINUOUS)}]
       ) AS features,
       {LABEL} AS label
FROM ({PREPARED_ROWS_SQL}) p
"""

# Completeness of the three shipped presets: L (linear), N (neural), S (feature spec).
_PRESET_COLUMNS = {
    "L": ["basementsqft", "bathroomcnt", "bedroomcnt", "calculatedbathnbr",
          "finishedfloor1squarefeet", "calculatedfinishedsquarefeet", "fullbathcnt",
          "garagetotalsqft", "lotsizesquarefeet", "poolcnt", "roomcnt", "unitcnt", "yearbuilt",
          LABEL],
    "N": list(PREPARED_COLUMNS),
    "S": ["airconditioningtypeid", "bathroomcnt", "bedroomcnt", "buildingqualitytypeid",
          "calculatedbathnbr", "calculatedfinishedsquarefeet", "fips", "regionidzip", "roomcnt",
          "yearbuilt", "taxamount"],
}

PRESET_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS preset, snapshot_year, count(*) AS rows,
       count(*) FILTER (WHERE {" AND ".join(_present(c) for c in cols if c != AC_COLUMN)}) AS complete,
       (count(*) FILTER (WHERE {" AND ".join(_present(c) for c in cols if c != AC_COLUMN)}))
         / count(*) AS complete_fraction
FROM parcel_snapshots GROUP BY snapshot_year"""
    for name, cols in _PRESET_COLUMNS.items()
)

_SPEC_CONTINUOUS = [c for c in _PRESET_COLUMNS["S"] if c != AC_COLUMN]

SPEC_MATRIX_SQL = f"""
SELECT parcelid, snapshot_year,
       list_concat(
         list_transform(range(13), lambda i: CASE WHEN i = {_REBASED_CODE} THEN 1.0::FLOAT ELSE 0.0::FLOAT END),
         [{", ".join(f"CAST({c} AS FLOAT)" for c in _SPEC_CONTINUOUS)}]
       ) AS features
FROM parcel_snapshots
WHERE {" AND ".join(_present(c) for c in _SPEC_CONTINUOUS)}
"""

_ATTRIBUTES = [n for n, _ in SNAPSHOT_COLUMNS if n != "parcelid"]

MISSING_RATE_SQL = "\nUNION ALL\n".join(
    f"""SELECT snapshot_year, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {_missing(c)}) AS missing,
       (count(*) FILTER (WHERE {_missing(c)})) / count(*) AS missing_fraction
FROM parcel_snapshots GROUP BY snapshot_year"""
    for c in _ATTRIBUTES
)

_NUMERIC_ATTRIBUTES = [
    n for n, t in SNAPSHOT_COLUMNS if t in ("int", "bigint", "double") and n not in ("parcelid", LABEL)
]

LABEL_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT snapshot_year, '{c}' AS column_name,
       count(*) FILTER (WHERE {_present(c)} AND {_present(LABEL)}) AS n,
       CASE WHEN count(*) FILTER (WHERE {_present(c)} AND {_present(LABEL)}) >= 2
             AND var_pop(CAST({c} AS DOUBLE)) FILTER (WHERE {_present(c)} AND {_present(LABEL)}) > 0
             AND var_pop({LABEL}) FILTER (WHERE {_present(c)} AND {_present(LABEL)}) > 0
            THEN corr(CAST({c} AS DOUBLE), {LABEL}) FILTER (WHERE {_present(c)} AND {_present(LABEL)})
       END AS correlation,
       (count(*) FILTER (WHERE {_present(c)} AND {_present(LABEL)})) / count(*) AS filled
FROM parcel_snapshots GROUP BY snapshot_year"""
    for c in _NUMERIC_ATTRIBUTES
)

FEATURE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT snapshot_year, '{c}' AS column_name,
       count(CAST({c} AS DOUBLE)) FILTER (WHERE {_present(c)}) AS count,
       avg(CAST({c} AS DOUBLE)) FILTER (WHERE {_present(c)}) AS mean,
       stddev_samp(CAST({c} AS DOUBLE)) FILTER (WHERE {_present(c)}) AS std,
       min(CAST({c} AS DOUBLE)) FILTER (WHERE {_present(c)}) AS min,
       quantile_cont(CAST({c} AS DOUBLE), 0.25) FILTER (WHERE {_present(c)}) AS q25,
       quantile_cont(CAST({c} AS DOUBLE), 0.5) FILTER (WHERE {_present(c)}) AS q50,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) FILTER (WHERE {_present(c)}) AS q75,
       max(CAST({c} AS DOUBLE)) FILTER (WHERE {_present(c)}) AS max
FROM parcel_snapshots GROUP BY snapshot_year"""
    for c in PROFILED_COLUMNS
)

YEAR_OVERLAP_SQL = f"""
WITH per_parcel AS (
  SELECT parcelid, count(*) FILTER (WHERE snapshot_year = 2016) AS a,
         count(*) FILTER (WHERE snapshot_year = 2017) AS b, count(*) AS rows
  FROM ({PREPARED_ROWS_SQL}) p GROUP BY parcelid
), cats AS (
  SELECT CASE WHEN a > 0 AND b = 0 THEN '2016_only'
              WHEN a = 0 AND b > 0 THEN '2017_only'
              WHEN a > 0 AND b > 0 THEN 'both' END AS category, rows
  FROM per_parcel
)
SELECT c.category, count(p.category) AS parcels, coalesce(sum(p.rows), 0) AS rows
FROM (VALUES ('2016_only'), ('2017_only'), ('both')) c(category)
LEFT JOIN cats p ON p.category = c.category
GROUP BY c.category
"""

DUPLICATE_ROWS_SQL = f"""
WITH versions AS (
  SELECT parcelid, snapshot_year, count(*) AS c
  FROM parcel_snapshots
  GROUP BY {", ".join(n for n, _ in SNAPSHOT_COLUMNS)}, snapshot_year
)
SELECT parcelid, snapshot_year, sum(c) AS rows, count(*) AS distinct_rows
FROM versions GROUP BY parcelid, snapshot_year HAVING sum(c) > 1
"""

TAX_VALUE_CHANGE_SQL = f"""
WITH v AS (
  SELECT parcelid,
         max({LABEL}) FILTER (WHERE snapshot_year = 2016 AND {_present(LABEL)}) AS value_2016,
         max({LABEL}) FILTER (WHERE snapshot_year = 2017 AND {_present(LABEL)}) AS value_2017
  FROM parcel_snapshots GROUP BY parcelid
)
SELECT parcelid, value_2016, value_2017,
       CASE WHEN value_2016 <> 0 THEN value_2017 / value_2016 - 1 END AS change
FROM v WHERE value_2016 IS NOT NULL AND value_2017 IS NOT NULL
"""


def _unit_hash(salt: str) -> str:
    return f"CAST(('0x' || substr(md5('{salt}' || CAST(parcelid AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0"


SPLIT_SQL = f"""
SELECT parcelid, CASE WHEN {_unit_hash("split:16:")} < 0.8 THEN 'train' ELSE 'test' END AS split,
       count(*) AS rows
FROM parcel_snapshots GROUP BY parcelid
"""

SAMPLE_SQL = f"""
SELECT parcelid, count(*) AS rows
FROM parcel_snapshots WHERE {_unit_hash("sample:16:")} < 0.1 GROUP BY parcelid
"""

# Every statement tests NaN through the value text (see ``nan_safe``).
PREPARED_ROWS_SQL = nan_safe(PREPARED_ROWS_SQL)
IMPUTED_AC_CODE_SQL = nan_safe(IMPUTED_AC_CODE_SQL)
AC_ONE_HOT_SQL = nan_safe(AC_ONE_HOT_SQL)
AC_CODE_DISTRIBUTION_SQL = nan_safe(AC_CODE_DISTRIBUTION_SQL)
PREPARED_SHARDS_SQL = nan_safe(PREPARED_SHARDS_SQL)
COUNTY_VOCABULARY_SQL = nan_safe(COUNTY_VOCABULARY_SQL)
COUNTY_ONE_HOT_SQL = nan_safe(COUNTY_ONE_HOT_SQL)
NEURAL_FEATURES_SQL = nan_safe(NEURAL_FEATURES_SQL)
PRESET_COMPLETENESS_SQL = nan_safe(PRESET_COMPLETENESS_SQL)
SPEC_MATRIX_SQL = nan_safe(SPEC_MATRIX_SQL)
MISSING_RATE_SQL = nan_safe(MISSING_RATE_SQL)
LABEL_CORRELATION_SQL = nan_safe(LABEL_CORRELATION_SQL)
FEATURE_SUMMARY_SQL = nan_safe(FEATURE_SUMMARY_SQL)
YEAR_OVERLAP_SQL = nan_safe(YEAR_OVERLAP_SQL)
DUPLICATE_ROWS_SQL = nan_safe(DUPLICATE_ROWS_SQL)
TAX_VALUE_CHANGE_SQL = nan_safe(TAX_VALUE_CHANGE_SQL)
SPLIT_SQL = nan_safe(SPLIT_SQL)
SAMPLE_SQL = nan_safe(SAMPLE_SQL)
