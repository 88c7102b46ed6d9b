"""Small inputs with known answers, one per operator, including odd rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from tabreg.functions.csvtext import split_fields
from tabreg.functions.encoding import impute_and_rebase, one_hot_fixed
from tabreg.functions.errors import rel_error, run_name
from tabreg.functions.values import parse_decimal, parse_decimal_strict
from tabreg.operators import evaluate, linear, schedule
from tabreg.operators.features import Vocabulary, expand_columns, fit_vocabulary
from tabreg.operators.prepare import drop_incomplete
from tabreg.schema import SNAPSHOT_HEADER
from tabreg.sources.csv_io import read_numeric_shards
from tabreg.sources.snapshot_text import snapshot_records


def test_impute_and_rebase_fills_only_missing_codes(spark):
    df = spark.createDataFrame([(1,), (13,), (None,)], "code int")
    got = [r[0] for r in df.select(impute_and_rebase(F.col("code"))).collect()]
    assert got == [0, 12, 4]


def _line(n_fields: int, first: str = "1") -> str:
    return ",".join([first] + ["2"] * (n_fields - 1))


def test_valid_records_keep_only_58_field_rows(spark):
    # Made-up lines for the test: headers, blanks and rows of 57, 58 and 59 fields.
    lines = [
        SNAPSHOT_HEADER,
        SNAPSHOT_HEADER,
        "",
        "   ",
        _line(57),
        _line(58),
        _line(59),
        _line(58, first="parcelid"),
    ]
    df = spark.createDataFrame(
        [("f.csv", i + 1, text) for i, text in enumerate(lines)], "file_name string, line_no long, line string"
    )
    got = [r.line_no for r in snapshot_records(df).collect()]
    assert got == [6]


def test_quoted_field_with_doubled_quote_and_comma(spark):
    # A made-up record whose zoning field holds a quote and a comma.
    fields = ["1"] * 58
    fields[34] = '"a""b,c"'
    df = spark.createDataFrame([(",".join(fields) + "\r",)], "line string")
    from tabreg.functions.csvtext import strip_cr

    out = df.select(split_fields(strip_cr(F.col("line"))).alias("f")).first().f
    assert len(out) == 58
    assert out[34] == 'a"b,c'
    assert out[57] == "1"


def test_split_keeps_spaces_and_empty_fields(spark):
    df = spark.createDataFrame([(",a, b ,,",), ("single",), ('"",x',)], "line string")
    got = [r.f for r in df.select(split_fields(F.col("line")).alias("f")).collect()]
    assert got == [["", "a", " b ", "", ""], ["single"], ["", "x"]]


def test_drop_incomplete_treats_nan_as_missing_and_zero_as_value(spark):
    rows = [
        (None, 1.0, 1.0),
        (1.0, None, 1.0),
        (1.0, float("nan"), 1.0),
        (1.0, 1.0, None),
        (0.0, 0.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "label double, feature double, unused double")
    kept = drop_incomplete(df, ["label", "feature"]).collect()
    assert len(kept) == 2
    assert {(r.label, r.feature) for r in kept} == {(1.0, 1.0), (0.0, 0.0)}


def test_cast_numeric_lenient_and_strict(spark):
    df = spark.createDataFrame([(" 2 ",), ("",), ("x",), ("NaN",), ("1948.0",)], "t string")
    lenient = [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()]
    assert lenient == [2.0, None, None, None, 1948.0]
    strict = df.select(parse_decimal_strict(F.col("t"), F.lit("test row")))
    with pytest.raises(PySparkException, match="unreadable number 'x'"):
        strict.collect()
    ok = df.where(F.col("t") != "x").select(parse_decimal_strict(F.col("t"), F.lit("r")))
    assert [r[0] for r in ok.collect()] == [2.0, None, None, 1948.0]


def test_one_hot_fixed_slots_and_range_errors(spark):
    df = spark.createDataFrame([(0,), (12,)], "c int")
    got = [r[0] for r in df.select(one_hot_fixed(F.col("c"), 13)).collect()]
    assert got[0][0] == 1.0 and sum(got[0]) == 1.0
    assert got[1][12] == 1.0 and sum(got[1]) == 1.0
    for bad in (13, -1):
        with pytest.raises(PySparkException, match="code outside"):
            spark.createDataFrame([(bad,)], "c int").select(one_hot_fixed(F.col("c"), 13)).collect()


def test_observed_vocabulary_is_fitted_on_train_only(spark):
    train = spark.createDataFrame([(10,), (2,), (4,), (4,)], "v int")
    vocab = fit_vocabulary(train, "v")
    assert vocab.values == (2, 4, 10)
    test = spark.createDataFrame([(4,), (7,)], "v int")
    got = [r[0] for r in test.select(vocab.indicators()).collect()]
    assert got == [[0.0, 1.0, 0.0], [0.0, 0.0, 0.0]]
    with pytest.raises(PySparkException, match="not in vocabulary"):
        test.select(vocab.indicators(strict=True)).collect()


def test_expand_columns_splices_in_place(spark):
    df = spark.createDataFrame([(7.0, 8.0, 1, 9.0)], "a double, b double, code int, d double")
    out = expand_columns(df, {"code": one_hot_fixed(F.col("code"), 2)}).first().features
    assert out == [7.0, 8.0, 0.0, 1.0, 9.0]


def test_numeric_shards_ignore_markers_and_empty_parts(spark, scratch):
    # Made-up shard files: a marker, an empty part, parts of one and two rows, a non-csv file.
    folder = os.path.join(scratch, "shards")
    os.makedirs(folder)
    with open(os.path.join(folder, "_SUCCESS"), "w"):
        pass
    with open(os.path.join(folder, "part-0.csv"), "w"):
        pass
    with open(os.path.join(folder, "part-1.csv"), "w") as f:
        f.write("1,2\n")
    with open(os.path.join(folder, "part-2.csv"), "w") as f:
        f.write("3,4\n5,nan\n")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("9,9\n")
    rows = read_numeric_shards(spark, folder, ["a", "b"]).collect()
    assert len(rows) == 3
    assert sorted(r.a for r in rows) == [1.0, 3.0, 5.0]
    assert any(r.b is not None and math.isnan(r.b) for r in rows)


def test_minibatch_schedule_fixed_batches(spark):
    df = spark.createDataFrame([(i, i * 7) for i in range(5)], "parcelid long, row_id long")
    batched = schedule.assign_batches(df, n_shards=1, batch_size=2, seed=16)
    table = schedule.schedule_table(batched, epochs=2, seed=16).collect()
    by_epoch = {}
    for r in table:
        by_epoch.setdefault(r.epoch, {})[r.parcelid] = (r.batch, r.position)
    sizes = {}
    for _, (b, _) in by_epoch[1].items():
        sizes[b] = sizes.get(b, 0) + 1
    assert sorted(sizes.values()) == [1, 2, 2]
    assert {k: v[0] for k, v in by_epoch[1].items()} == {k: v[0] for k, v in by_epoch[2].items()}
    for e in (1, 2):
        assert sorted({v[1] for v in by_epoch[e].values()}) == [0, 1, 2]


def test_epoch_order_matches_schedule_table(spark):
    df = spark.createDataFrame([(i, 1) for i in range(23)], "parcelid long, row_id long")
    batched = schedule.assign_batches(df, n_shards=1, batch_size=4, seed=7)
    table = schedule.schedule_table(batched, epochs=3, seed=7).collect()
    for e in (1, 2, 3):
        spark_order = sorted({(r.position, r.local_batch) for r in table if r.epoch == e})
        local = schedule.epoch_order(7, e, 0, sorted({r.local_batch for r in table}))
        assert [b for _, b in spark_order] == local


def test_descent_and_exact_fits_on_two_points(spark):
    df = spark.createDataFrame([([1.0], 2.0), ([2.0], 4.0)], "features array<double>, label double")
    model, trace = linear.fit_descent(df, ["x"], iterations=2)
    assert trace[0][0] == pytest.approx(5.0)
    assert trace[1][0] == pytest.approx(-0.303301, abs=1e-6)
    assert linear.fit_least_squares(df, ["x"]).weights[0] == pytest.approx(2.0)
    assert linear.fit_ridge(df, ["x"], 0.01).weights[0] == pytest.approx(5 / 2.51)


def test_least_norm_solution_for_repeated_column(spark):
    rows = [([float(i), float(i), 1.0], 3.0 * i + 1.0) for i in range(1, 6)]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    w = linear.fit_least_squares(df, ["a", "b", "c"]).weights
    assert w[0] == pytest.approx(1.5) and w[1] == pytest.approx(1.5) and w[2] == pytest.approx(1.0)


def test_prediction_errors_for_zero_and_negative_facts(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (1.0, -2.0), (float("nan"), 1.0), (1.0, None)],
                               "predict double, fact double")
    got = [r[0] for r in df.select(rel_error(F.col("predict"), F.col("fact"))).collect()]
    assert got[0] == math.inf
    assert math.isnan(got[1])
    assert got[2] == pytest.approx(-1.5)
    assert math.isnan(got[3]) and math.isnan(got[4])


@pytest.mark.parametrize("n, kept", [(1, 0), (4, 3), (100, 99), (101, 99)])
def test_error_trim_counts(spark, n, kept):
    df = spark.createDataFrame([("r", float(i)) for i in range(n)], "file_name string, rel_error double")
    ranked = evaluate.ranked_errors(df, ["file_name"])
    stats = evaluate.trim_stats(ranked, df, ["file_name"]).first()
    assert stats.kept == kept
    assert stats.cut_value == (None if kept == 0 else float(kept - 1))


def test_run_names(spark):
    df = spark.createDataFrame([("a.csv",), ("lr0.1.csv",), ("noext",), ("baseline mean.CSV",)], "f string")
    assert [r[0] for r in df.select(run_name(F.col("f"))).collect()] == ["a", "lr0.1", "", "baseline mean"]


def test_metric_case(spark):
    rows = [("r", 110.0, 100.0), ("r", 180.0, 200.0), ("r", 400.0, 400.0), ("r", 1000.0, 500.0)]
    df = spark.createDataFrame(rows, "file_name string, predict double, fact double")
    m = evaluate.regression_metrics(df, ["file_name"]).first()
    assert m.mse == pytest.approx(62625)
    assert m.rmse == pytest.approx(250.249875)
    assert m.explained_variance == pytest.approx(137625)
    assert m.explained_variance_swapped == pytest.approx(40006.25)
    errors = evaluate.with_errors(df)
    s = evaluate.value_summary(errors, ["file_name"], "rel_error").first()
    assert (s["count"], s.mean, s.std) == (4, pytest.approx(0.3), pytest.approx(0.469042, abs=1e-6))
    assert [s["min"], s.q25, s.q50, s.q75, s["max"]] == [
        pytest.approx(0), pytest.approx(0.075), pytest.approx(0.1), pytest.approx(0.325), pytest.approx(1),
    ]


def test_quartile_next_to_infinity(spark):
    rows = [Row(file_name="r", rel_error=v) for v in [1.0, 2.0, math.inf, math.inf, math.nan]]
    df = spark.createDataFrame(rows, "file_name string, rel_error double")
    s = evaluate.value_summary(df, ["file_name"], "rel_error").first()
    assert s["count"] == 4
    assert s.q25 == pytest.approx(1.75)
    assert s.q50 == math.inf and s.q75 == math.inf and s["max"] == math.inf
    assert math.isnan(s.std)


def test_vocabulary_dataclass_seen(spark):
    vocab = Vocabulary("v", (2, 4))
    df = spark.createDataFrame([(2,), (3,), (None,)], "v int")
    assert [r[0] for r in df.select(vocab.seen()).collect()] == [True, False, False]


def test_text_lines_reader_numbers_lines_per_file(spark, scratch):
    from tabreg.sources.csv_io import read_text_lines

    # Made-up text files for the test.
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("h1,h2\n1,2\n\n3,4\r\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("h1,h2\n" + "".join(f"{i},{i}\n" for i in range(1000)))
    rows = read_text_lines(spark, folder).collect()
    got = {(r.file_name, r.line_no): r.line for r in rows}
    assert got[("a.csv", 1)] == "h1,h2"
    assert got[("a.csv", 3)] == ""
    assert got[("a.csv", 4)] == "3,4"
    assert sorted(no for (name, no) in got if name == "b.csv") == list(range(1, 1002))
    assert got[("b.csv", 1001)] == "999,999"


def test_csv_readers_round_trip_clean_files(spark, scratch, sf001):
    import pandas as pd

    from tabreg.schema import SNAPSHOT_NAMES
    from tabreg.sources.csv_io import read_csv_by_header, read_csv_inferred, read_text_lines
    from tabreg.sources.snapshot_text import header_scan
    from tests import bruteforce as bf

    lines = pd.read_parquet(f"{sf001}/snapshot_lines.parquet")
    good = [
        bf.strip_cr(t) for t in lines.line
        if not bf.is_blank(bf.strip_cr(t)) and len(bf.fields(bf.strip_cr(t))) == 58
        and bf.strip_cr(t) != SNAPSHOT_HEADER
    ]
    folder = os.path.join(scratch, "clean")
    os.makedirs(folder)
    with open(os.path.join(folder, "properties.csv"), "w", newline="") as f:
        f.write(SNAPSHOT_HEADER + "\n" + "\n".join(good) + "\n")
    by_header = read_csv_by_header(spark, folder)
    assert by_header.columns == SNAPSHOT_NAMES
    expected = header_scan(read_text_lines(spark, folder)).drop("file_name", "line_no")
    assert sorted(map(tuple, by_header.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    inferred = read_csv_inferred(spark, folder)
    assert inferred.count() == len(good)
    assert dict(inferred.dtypes)["parcelid"] in ("int", "bigint")


def test_prepare_replaces_each_years_output(spark, scratch, sf001):
    from tabreg.plans import parcels

    out = os.path.join(scratch, "prepared")
    first = parcels.prepare_snapshots(spark, sf001, out).count()
    parcels.prepare_snapshots(spark, sf001, out).count()
    train = spark.read.csv(f"{out}/train", inferSchema=True)
    test = spark.read.csv(f"{out}/test", inferSchema=True)
    assert train.count() + test.count() == first
    assert len(train.columns) == 13 and len(test.columns) == 13


def test_keyed_and_seeded_samples_and_splits(spark):
    from tabreg.functions.hashing import unit_hash
    from tabreg.operators.sampling import sample_rows, split_rows

    df = spark.range(2000).select((F.col("id") % 700).alias("k"), F.col("id"))
    parts = split_rows(df, (0.7, 0.2, 0.1), seed=16, key="k")
    ids = [sorted(r.id for r in p.collect()) for p in parts]
    assert sorted(sum(ids, [])) == list(range(2000))
    keys = [set(r.k for r in p.collect()) for p in parts]
    assert not (keys[0] & keys[1]) and not (keys[1] & keys[2]) and not (keys[0] & keys[2])
    sampled = sample_rows(df, 0.1, seed=16, key="k")
    assert sampled.count() == df.where(unit_hash("sample:16:", F.col("k")) < 0.1).count()
    two = split_rows(df, (0.8, 0.2), seed=5)
    assert two[0].count() + two[1].count() == 2000
    assert sample_rows(df, 0.5, seed=3).count() == sample_rows(df, 0.5, seed=3).count()


def test_labeled_vectors(spark):
    from tabreg.operators.features import labeled_vectors

    df = spark.createDataFrame([(1.0, [2.0, 3.0])], "label double, features array<double>")
    row = labeled_vectors(df).first()
    assert row.label == 1.0 and list(row.features) == [2.0, 3.0]
