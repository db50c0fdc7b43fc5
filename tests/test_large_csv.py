"""Large CSV files, cut into ranges of a few kilobytes, against the reader of whole files."""

from __future__ import annotations

import os

import duckdb
import pytest

from postlens.sources.csv_exports import read_export_csv
from postlens.sources.large_csv import read_large_csv
from tests.conftest import scale


@pytest.fixture()
def small_ranges(spark):
    names = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ranges_give_the_same_records(spark, out_dir, small_ranges):
    files = duckdb.sql(f"SELECT body FROM '{scale('sf0.01')}/export_files.parquet' ORDER BY length(body) DESC LIMIT 12").fetchall()
    # Made-up file: fields full of line breaks, lone carriage returns and empty lines between records.
    hard = "﻿id,link,content,date\n" + "".join(f'{i},u,"{"a""b" * (i % 5)}{chr(10) * (i % 40)}\r\n,",d{i}{end}' for i, end in enumerate(["\n", "\r\n", "\r", "\n\n", "\r\n\r\n"] * 200))
    for i, body in enumerate([hard, hard.rstrip(), "id,link,content,date\n", *(f[0] for f in files)]):
        text = body if "link" in body.split("\n")[0] and "content" in body.split("\n")[0] else None
        if text is not None:
            with open(os.path.join(out_dir, f"{i:02d}.csv"), "w", newline="", encoding="utf-8") as f:
                f.write(text)
    large = read_large_csv(spark, out_dir)
    assert spark.read.text(out_dir).rdd.getNumPartitions() > 20
    got = rows(large)
    assert len(got) > 2000 and got == rows(read_export_csv(spark, out_dir))


def test_missing_required_header_fails(spark, out_dir):
    with open(os.path.join(out_dir, "bad.csv"), "w", encoding="utf-8") as f:
        f.write("id,link,date\n1,u,2019-01-01 00:00:00\n")
    with pytest.raises(Exception, match="missing required column content"):
        read_large_csv(spark, out_dir).collect()
