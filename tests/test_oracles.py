"""Every job with expected-result SQL returns exactly what that SQL returns.

Run on the small table folder and on the odd folder (nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import pytest

from dugout import jobs
from dugout.sql_oracles import all_oracle_sql
from tests.compare import diff

ORACLES = all_oracle_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_expected_sql(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    df = getattr(jobs, name)(spark, root)
    problem = diff(df, root, ORACLES[name])
    assert problem is None, problem
