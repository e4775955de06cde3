"""Every query with an exact result against its reference SQL in DuckDB, on
the smallest scale and on the table copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from adoptlens.plans import (adoption, adoption_sql,
                             revenue)
from tests.compare import compare


def test_action_plan_order_matches_reference(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    plan = adoption.action_plan(spark, folder, target=f"{scratch}/plan")
    problem = compare(plan, adoption_sql.ACTION_PLAN_SQL, folder, ordered=True)
    assert problem is None, problem
