"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import tempfile

from ratewise import cli
from ratewise.plans import inputs
from ratewise.sources.csv import write_csv
from ratewise.sources.tables import read_table
from tests.compare import assert_same_rows


def test_cli_writes_a_report(spark, tables_small):
    out = tempfile.mkdtemp(prefix="ratewise-cli-") + "/activity"
    cli.main(["user_activity", "--tables", tables_small, "--out", out])
    assert spark.read.parquet(out).count() == cli.jobs()["user_activity"](spark, tables_small).count()


def test_sizes_option_parses_configurations():
    assert cli._sizes("1000:small,1000000:large") == [(1000, "small"), (1_000_000, "large")]


def test_jobs_read_csv_tables(spark, tables_small):
    folder = tempfile.mkdtemp(prefix="ratewise-csv-")
    write_csv(inputs.raw(spark, tables_small), f"{folder}/ratings_raw.csv", header=True)
    count = cli.jobs()["rating_histogram"]
    assert_same_rows(*([tuple(r) for r in count(spark, t).collect()] for t in (folder, tables_small)))
