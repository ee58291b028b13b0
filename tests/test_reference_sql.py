"""Every job with reference SQL returns exactly the rows the SQL states,
on the small scale and on the copy with nulls, repeats and odd codes."""

from __future__ import annotations

import pytest

from gridpulse import jobs
from gridpulse.operators.sql_reference import BY_NAME

from compare import assert_same_rows

NAMES = sorted(BY_NAME)


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, tiny_dir, name):
    df = getattr(jobs, name)(spark, tiny_dir)
    assert_same_rows(df, tiny_dir, BY_NAME[name])


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, BY_NAME[name])
