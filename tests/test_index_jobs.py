"""Jobs of the coarse index and hit folding, checked against simpler computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from postlens.plans import  upkeep
from tests.conftest import scale


def test_index_lookups_filter_the_stored_index(spark, out_dir):
    upkeep.build_tag_index(spark, scale("sf0.01"), f"{out_dir}/tags")
    found = upkeep.hashtags_via_tag_index(spark, scale("sf0.01"), index_path=f"{out_dir}/tags")
    plan = found._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(kind)" in plan and "post_export" not in plan
    assert {r.id for r in found.collect()} == {r.id for r in upkeep.hashtags_via_tag_index(spark, scale("sf0.01")).collect()}
