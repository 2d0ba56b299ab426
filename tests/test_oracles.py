"""Each job with a DuckDB statement returns the same rows as the statement at sf0.01."""

from __future__ import annotations

import pytest

from murmur.plans import (
    language_jobs,
    message_jobs,
    post_jobs,
    sentiment_jobs,
    stream_jobs,
    text_jobs,
    time_jobs,
    trend_jobs,
)
from murmur.plans.oracles import oracle_statements
from tests.compare import diff

MODULES = [text_jobs, time_jobs, trend_jobs, sentiment_jobs, language_jobs, post_jobs, message_jobs, stream_jobs]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


STATEMENTS = oracle_statements()
# Jobs whose input files are built outside the library are checked with their builders.
LIBRARY_JOBS = sorted(n for n in STATEMENTS if job(n) is not None)


def test_every_statement_has_a_job():
    outside = sorted(set(STATEMENTS) - set(LIBRARY_JOBS))
    assert outside == ["csv_bulk_load", "jsonl_bulk_load", "trends_scan"]


@pytest.mark.parametrize("name", LIBRARY_JOBS)
@pytest.mark.parametrize("folder", ["tables_dir", "odd_tables"])
def test_job_matches_statement(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    problems = diff(job(name)(spark, tables_dir), tables_dir, STATEMENTS[name])
    assert not problems, "\n".join(problems)
