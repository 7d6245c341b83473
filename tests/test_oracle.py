"""Every query with a DuckDB statement returns the same rows as DuckDB does."""

import os

import pytest

from mercato import jobs
from mercato.operators.quality import LoadCheckError
from mercato.plans import sql as statements
from tests.oracle import assert_same_rows, duckdb_with_staging

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def staged(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, duckdb_with_staging(folder)


# Jobs that write the whole warehouse and so refuse to run when a key would repeat.
WHOLE_WAREHOUSE = {"warehouse_full_load", "report_suite_run"}


def blocking_conflicts(con) -> bool:
    dupes = con.execute(statements.statement("key_duplicate_report")).fetchall()
    widths = con.execute(statements.statement("width_violation_report")).fetchall()
    blocking = {("dim.customers", "city"), ("dim.customers", "state"), ("dim.sellers", "state")}
    wide = [r for r in widths if (r[0], r[1]) in blocking and r[4]]
    return bool(dupes or wide)


@pytest.mark.parametrize("name", statements.available())
def test_query_matches_duckdb(spark, staged, name):
    folder, con = staged
    if name in WHOLE_WAREHOUSE and blocking_conflicts(con):
        with pytest.raises(LoadCheckError):
            getattr(jobs, name)(spark, folder).collect()
        return
    assert_same_rows(getattr(jobs, name)(spark, folder), con, statements.statement(name))
