"""Queries follow the tables when these are replaced under the same folder."""

import shutil

from salescope.operators.cleaning import fill_numeric


def _copy(data_dir, tmp_path):
    base = tmp_path / "warehouse"
    shutil.copytree(f"{data_dir}/sf0.001", base)
    for path in [base, *base.iterdir()]:
        path.chmod(0o755)
    return base


def test_only_decimal_text_counts_as_a_number(spark):
    rows = spark.createDataFrame([(t,) for t in ("1.5", " 2 ", "-3e1", "NaN", "Infinity", "1d", None, "x")], "v string")
    assert [r.v for r in fill_numeric(rows, ["v"]).collect()] == [1.5, 2.0, -30.0, 0, 0, 0, 0, 0]
