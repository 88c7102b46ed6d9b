"""Reference SQL (DuckDB) for the jobs that publish, compare and sample the yearly snapshots."""

from __future__ import annotations

from tabreg.schema import LABEL, PREPARED_COLUMNS, SNAPSHOT_NAMES, SNAPSHOT_TYPES


def _present(name: str) -> str:
    # NaN is told by its text: see sqltext.
    is_double = SNAPSHOT_TYPES[name] == "double"
    return f"{name} IS NOT NULL" + (f" AND {name}::VARCHAR <> 'nan'" if is_double else "")


_PREPARED = " AND ".join(f"({_present(name)})" for name in PREPARED_COLUMNS if name != "airconditioningtypeid")

PUBLISHED_VERSIONS_SQL = f"""
WITH runs(run, year) AS (VALUES (1, 2016), (2, 2016), (3, 2017), (4, NULL)),
prepared AS (SELECT * FROM parcel_snapshots WHERE {_PREPARED})
SELECT run, count(parcelid) AS rows, count(DISTINCT parcelid) AS parcels, coalesce(sum({LABEL}), 0)::DOUBLE AS value_total
FROM runs LEFT JOIN prepared ON snapshot_year = year GROUP BY run
"""

_ONE_ATTRIBUTE = """
SELECT '{name}' AS attribute,
    count(*) FILTER (a IS NULL AND b IS NULL) AS missing, count(*) FILTER (a IS NULL AND b IS NOT NULL) AS appeared,
    count(*) FILTER (a IS NOT NULL AND b IS NULL) AS vanished, count(*) FILTER (a = b) AS same, count(*) FILTER (a <> b) AS changed
FROM (
    SELECT list_sort(list(DISTINCT {name}) FILTER (snapshot_year = 2016 AND {present})) AS a,
        list_sort(list(DISTINCT {name}) FILTER (snapshot_year = 2017 AND {present})) AS b
    FROM parcel_snapshots GROUP BY parcelid
    HAVING count(*) FILTER (snapshot_year = 2016) > 0 AND count(*) FILTER (snapshot_year = 2017) > 0
)
"""
ATTRIBUTE_CHANGES_SQL = " UNION ALL ".join(
    _ONE_ATTRIBUTE.format(name=name, present=_present(name)) for name in SNAPSHOT_NAMES if name != "parcelid"
)

COUNTY_SAMPLE_SQL = """
WITH parcels AS (SELECT DISTINCT fips, parcelid FROM parcel_snapshots WHERE fips IS NOT NULL)
SELECT fips, parcelid FROM parcels
QUALIFY row_number() OVER (PARTITION BY fips ORDER BY md5('county:16:' || parcelid)) <= 1000
"""
