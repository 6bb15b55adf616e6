"""Test that every batch job handles empty input tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewatch.jobs import discover_jobs


def is_batch_table_job(job):
    parameters = inspect.signature(job).parameters
    required = [
        name for name, param in parameters.items() if param.default is param.empty
    ]
    return required == ["spark", "data_dir"] and "every" not in parameters


@pytest.fixture(scope="module")
def empty_tables(odd_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_tables")
    for path in Path(odd_tables).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), data_dir / path.name)
    return str(data_dir)


def test_batch_jobs_handle_empty_input(spark, empty_tables):
    jobs = {
        name: job for name, job in discover_jobs().items() if is_batch_table_job(job)
    }
    with ThreadPoolExecutor(4) as pool:
        row_counts = pool.map(
            lambda job: len(job(spark, empty_tables).collect()), jobs.values()
        )
    grand_total_counts = {"average_delay_totals": 1}
    assert dict(zip(jobs, row_counts)) == dict.fromkeys(jobs, 0) | grand_total_counts
