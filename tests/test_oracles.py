"""Every job that has DuckDB SQL stating its result matches it, on clean and odd tables."""

from __future__ import annotations

import pytest

from session_analytics.plans import corrections, offered, publishing, reports
from tests.oracle import assert_matches, oracle_names, oracle_text

JOB_MODULES = [reports, offered, publishing, corrections]


def job(name: str):
    for m in JOB_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", oracle_names())
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_job_matches_oracle(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    df = job(name)(spark, folder)
    assert_matches(df, folder, oracle_text(name))
