"""Every job that has reference SQL returns exactly the rows the SQL states, at sf0.01."""

import pytest

from feedwatch import jobs
from feedwatch.reference_sql import reference_sql
from helpers import duck_rows, rows_of

CASES = sorted(reference_sql())


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_dir, name):
    base = f"{data_dir}/sf0.01"
    df = getattr(jobs, name)(spark, base)
    cols, expected = duck_rows(base, reference_sql()[name])
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
