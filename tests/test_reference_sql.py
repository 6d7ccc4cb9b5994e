"""Every report with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from cartlens.operators.reference_sql import REFERENCE_SQL
from cartlens.plans import jobs
from compare import diff, duck

NAMES = sorted(REFERENCE_SQL)


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: (os.path.join(data_root, name), duck(os.path.join(data_root, name)))
            for name in ("sf0.01", "odd")}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, connections, dataset, name):
    data_dir, con = connections[dataset]
    df = getattr(jobs, name)(spark, data_dir)
    result = con.execute(REFERENCE_SQL[name])
    assert df.columns == [c[0] for c in result.description]
    problems = diff([tuple(r) for r in df.collect()], result.fetchall())
    assert not problems, "\n".join(problems)
