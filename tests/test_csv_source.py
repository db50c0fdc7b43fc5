"""CSV exports read back exactly, bound by header name, whatever the column order."""

from __future__ import annotations

import csv
import os

import pandas as pd
import pytest

from postlens.sources.csv_exports import read_export_csv
from tests.conftest import scale

FIELDS = ["id", "link", "content", "date", "retweets", "favorites", "mentions", "hashtags", "geo"]


def test_round_trip_of_export_records(spark, out_dir):
    records = pd.read_parquet(os.path.join(scale("sf0.01"), "post_export.parquet"))
    written = {}
    for i, (name, group) in enumerate(records.groupby("src_file")):
        header = [c for c in FIELDS if group[c].notna().all()]
        if i % 2:
            header = list(reversed(header))
        path = os.path.join(out_dir, f"export_{i:03d}.csv")
        with open(path, "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh)
            w.writerow(header)
            for _, row in group.sort_values("row_no").iterrows():
                w.writerow([row[c] for c in header])
        written[path] = (name, header)
    got = read_export_csv(spark, out_dir).toPandas()
    assert len(got) == len(records)
    for path, (name, header) in written.items():
        mine = got[got.src_file.str.endswith(os.path.basename(path))].sort_values("row_no")
        theirs = records[records.src_file == name].sort_values("row_no")
        assert list(mine.row_no) == list(theirs.row_no)
        for c in header:
            assert list(mine[c]) == list(theirs[c]), (path, c)
        for c in set(FIELDS) - set(header):
            assert mine[c].isna().all()


def test_missing_required_header_fails(spark, out_dir):
    path = os.path.join(out_dir, "bad.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id,link,date\n1,u,2019-01-01 00:00:00\n")
    with pytest.raises(Exception):
        read_export_csv(spark, path).collect()
