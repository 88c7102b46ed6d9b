"""The jobs on the yearly snapshot files, and the queries that reuse the price models."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.operators.mlp import MLPConfig
from tabreg.plans import file_jobs, linear_jobs, neural
from tabreg.schema import (
    LABEL_POSITION,
    LINEAR_FEATURE_POSITIONS,
    LINEAR_FEATURES,
    PREPARED_COLUMNS,
    SNAPSHOT_HEADER,
    SNAPSHOT_NAMES,
)
from tabreg.sources.tables import snapshot_lines
from tests import bruteforce as bf

PREPARED_POSITIONS = [SNAPSHOT_NAMES.index(name) for name in PREPARED_COLUMNS]


def prepared(tables: str) -> list[tuple]:
    out = []
    for name, line_no, fields in bf.records(tables):
        code, *others = [bf.number(fields[p]) for p in PREPARED_POSITIONS]
        if None not in others:
            out.append((name, line_no, int(float(fields[0])), int(name[11:15]), (5 if code is None else code) - 1, *others))
    return sorted(out)


def linear_data(tables: str, year: str) -> tuple[np.ndarray, np.ndarray]:
    rows = [[bf.number(f[p]) for p in [*LINEAR_FEATURE_POSITIONS, LABEL_POSITION]]
            for name, _, f in bf.records(tables) if f"properties_{year}" in name]
    data = np.array([row for row in rows if None not in row], dtype=float)
    return data[:, :-1], data[:, -1]


def test_prepared_files_match_and_unusable_lines_are_set_aside(spark, sf001, scratch):
    got = file_jobs.prepare_snapshot_files(spark, sf001, out_dir=scratch)
    assert sorted(map(tuple, got.collect())) == prepared(sf001)

    aside = {(r._c0, int(r._c1)): r._c2 for r in spark.read.csv(f"{scratch}/quarantine").collect()}
    records = {(name, no): f for name, no, f in bf.records(sf001)}
    for r in bf.lines(sf001).itertuples(index=False):
        text, key = bf.strip_cr(r.line), (r.file_name, int(r.line_no))
        want = None
        if key in records:
            texts = {SNAPSHOT_NAMES[p]: records[key][p].strip() for p in PREPARED_POSITIONS}
            bad = [n for n, t in texts.items() if t.lower() not in ("", "nan") and not bf.DECIMAL.match(t)]
            want = f"unreadable {bad[0]}" if bad else None
        elif not bf.is_blank(text) and len(bf.fields(text)) != 58:
            want = f"{len(bf.fields(text))} fields"
        assert aside.get(key) == want, key


def test_preparing_one_year_again_keeps_the_other(spark, sf001, scratch):
    lines = snapshot_lines(spark, sf001)
    file_jobs.prepare_lines(lines, scratch)
    count = lambda: {r.snapshot_year: r["count"] for r in spark.read.csv(f"{scratch}/prepared").groupBy("snapshot_year").count().collect()}
    before = count()
    file_jobs.prepare_lines(lines.where(F.col("file_name").contains("_2016_")).limit(200), scratch)
    after = count()
    assert after[2017] == before[2017] and 0 < after[2016] < before[2016]


def test_models_from_a_folder_of_files(spark, sf001, scratch):
    files = os.path.join(scratch, "files")
    os.mkdir(files)
    for name, lines in bf.lines(sf001).sort_values("line_no").groupby("file_name"):
        with open(os.path.join(files, name), "w", newline="") as out:
            out.writelines(f"{line}\n" for line in lines["line"])
    config = MLPConfig(epochs=1)
    got = file_jobs.price_models_from_files(spark, "", files, os.path.join(scratch, "out"), config).first()

    x, y = linear_data(sf001, "2016")
    w = np.linalg.lstsq(x, y, rcond=None)[0]
    ready = {row[:2] for row in prepared(sf001)}
    test = [[bf.number(f[p]) for p in [*LINEAR_FEATURE_POSITIONS, LABEL_POSITION]]
            for name, no, f in bf.records(sf001) if "_2017_" in name and (name, no) in ready]
    test = np.array([row for row in test if None not in row], dtype=float)
    error = test[:, :-1] @ w - test[:, -1]
    train = [row for row in prepared(sf001) if row[3] == 2016]
    assert (got.linear_train_rows, got.neural_train_rows, got.test_rows) == (len(y), len(train), len(test))
    assert got.linear_rmse == pytest.approx(np.sqrt(np.mean(error**2)), rel=1e-6)
    assert got.linear_q50 == pytest.approx(np.median(np.abs(error) / test[:, -1]), rel=1e-6)
    assert got.baseline_rmse == pytest.approx(np.sqrt(np.mean((np.mean([r[-1] for r in train]) - test[:, -1]) ** 2)))
    assert np.isfinite([got.neural_rmse, got.neural_q50]).all()


def test_attribute_value(spark, sf001):
    got = {r.left_out: (r.rmse_2016, r.rmse_2017) for r in linear_jobs.linear_attribute_value(spark, sf001).collect()}
    (x, y), (x2, y2) = linear_data(sf001, "2016"), linear_data(sf001, "2017")
    assert set(got) == {"none", *LINEAR_FEATURES}
    for name, errors in got.items():
        used = [i for i, feature in enumerate(LINEAR_FEATURES) if feature != name]
        w = np.linalg.lstsq(x[:, used], y, rcond=None)[0]
        want = [np.sqrt(np.mean((a[:, used] @ w - b) ** 2)) for a, b in ((x, y), (x2, y2))]
        assert errors == pytest.approx(want, rel=1e-5), name


def test_error_by_county_beats_the_mean(spark, sf001):
    rows = neural.neural_error_by_county(spark, sf001).collect()
    total = lambda name: sum(r.test_rows * r[name] ** 2 for r in rows)
    assert total("rmse") < total("baseline_rmse")
    snapshots = neural.prepared_rows(neural.parcel_snapshots(spark, sf001))
    counts = {(r.snapshot_year, r.fips): r["count"] for r in snapshots.groupBy("snapshot_year", "fips").count().collect()}
    assert {r.fips: (r.train_rows, r.test_rows) for r in rows} == {
        fips: (counts.get((2016, fips), 0), n) for (year, fips), n in counts.items() if year == 2017
    }


def test_unassessed_parcels_are_valued(spark, sf001):
    rows = neural.value_unassessed_parcels(spark, sf001).collect()
    features = [c for c in PREPARED_COLUMNS if c not in ("airconditioningtypeid", "taxvaluedollarcnt")]
    source = neural.parcel_snapshots(spark, sf001).where("snapshot_year = 2017").toPandas()
    want = source[source[features].notna().all(axis=1) & source["taxvaluedollarcnt"].isna()]
    assert sorted(r.parcelid for r in rows) == sorted(want["parcelid"])
    assert np.isfinite([r.predict for r in rows]).all()


def test_preparing_a_year_again_without_rows_empties_it(spark, scratch):
    # Invented lines: a complete record can't be told from these, so both years only fill the quarantine.
    schema = "file_name string, line_no long, line string"
    short = spark.createDataFrame([("properties_2016.csv", 1, "1,2"), ("properties_2017.csv", 1, "1,2")], schema)
    file_jobs.prepare_lines(short, scratch)
    clean = spark.createDataFrame([("properties_2016.csv", 1, SNAPSHOT_HEADER)], schema)
    assert file_jobs.prepare_lines(clean, scratch).count() == 0
    quarantine = spark.read.schema("file_name string, line_no long, reason string").csv(f"{scratch}/quarantine")
    assert [r.snapshot_year for r in quarantine.collect()] == [2017]
