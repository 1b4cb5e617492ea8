"""Tests for physical plan properties that determine whether a job scales."""

import re

from quireflow.plans.catalog import all_jobs
from tests.plans import get_plan_text

JOBS = all_jobs()


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, awkward_shop, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_plan_text(JOBS["customer_value_profile"](spark, awkward_shop))
    assert (
        "ReadSchema: struct<record_key:string,customer_email:string,event_type:string>"
        in plan
    )
    assert "ReadSchema: struct<reference_number:string>" in plan
    assert "after_row:struct<email:string>," in plan
    assert "book_ids" not in plan
    assert re.search(r"PushedFilters: .*EqualTo\(event_type,view\)", plan)
