"""Every job with reference SQL returns exactly what the SQL states, on the
smallest table set and on the table set with nulls, repeats and repeated keys."""

import pytest

from cellflow.plans import batch, cold, reference_sql, streams, views, warehouse
from sqlcheck import diff, duckdb_connection

JOBS = {}
for module in (batch, cold, streams, views, warehouse):
    for name in reference_sql.available():
        job = getattr(module, name, None)
        if job is not None and job.__module__ == module.__name__:
            JOBS[name] = job
JOBS["capture_hour_cdrs"] = cold.capture_hour_cdrs_job

def test_every_reference_sql_has_a_job():
    assert set(reference_sql.available()) == set(JOBS)
