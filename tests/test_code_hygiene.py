"""The library keeps data on the cluster: no driver-side collection of data, no Python UDFs, no local checkpoints."""

import pathlib
import re

import starloom

ROOT = pathlib.Path(starloom.__file__).parent

# The only places that bring rows to the driver, each with a fixed bound:
# a job's per-table row counts (at most nine rows) and a table's catalog properties.
BOUNDED_COLLECTS = {
    ("plans/jobs.py", 3),
    ("sources/store.py", 1),
}

FORBIDDEN = re.compile(r"toPandas\(|localCheckpoint|\budf\(|pandas_udf|\.rdd\b|applyInPandas|mapInPandas")


def library_files():
    return [p for p in ROOT.rglob("*.py") if p.name != "duckdb_sql.py" and p.parent.name != "llm"]


def test_no_python_udfs_or_local_checkpoints():
    offenders = [str(p.relative_to(ROOT)) for p in library_files() if FORBIDDEN.search(p.read_text())]
    assert offenders == []


def test_collects_are_only_the_bounded_ones():
    found = set()
    for p in library_files():
        n = p.read_text().count(".collect()")
        if n:
            found.add((str(p.relative_to(ROOT)), n))
    assert found == BOUNDED_COLLECTS
