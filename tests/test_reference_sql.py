"""Every query with reference SQL equals that SQL, on the small tables and
on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from matchtrip import jobs
from matchtrip.plans.reference_sql import reference_sql
from tests.compare import diff

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name, folder):
    table_dir = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, table_dir)
    problem = diff(result, table_dir, reference_sql()[name])
    assert problem == "", problem
