"""Every report that SQL can state, compared with DuckDB on the same tables.

Runs on the sf0.01 tables and on the small odd copy (nulls, repeated rows,
repeated keys, dirty labels). Rows are compared order-insensitively with
nine significant digits for floating point.
"""

from __future__ import annotations

import os

import pytest

from bizlens.plans import customers, enrollment, finance, healthcare, retail, retail_ml, toolkit, university, warehouse
from oracle import assert_same, duck

# (module, job function name, SQL constant name)
CASES = []
_PREFIX = {
    finance: "fin_", retail: "retail_", retail_ml: "retail_ml_", customers: "cust_",
    healthcare: "health_", university: "uni_", enrollment: "enrollment_", toolkit: "", warehouse: "retail_",
}
_SPECIAL = {
    (finance, "PREPARE_LEDGER_SQL"): "fin_prepare",
    (retail, "PREPARE_ORDER_LINES_SQL"): "retail_prepare",
    (university, "INTEGRITY_SQL"): "uni_integrity",
    (enrollment, "USER_SESSIONS_SQL"): "audit_log_sessions",
}
for _mod, _prefix in _PREFIX.items():
    for _name in sorted(dir(_mod)):
        if not _name.endswith("_SQL") or _name.startswith("_") or _name.endswith("PREPARED_SQL"):
            continue
        _job = _SPECIAL.get((_mod, _name), _prefix + _name[:-4].lower())
        assert hasattr(_mod, _job), (_mod.__name__, _name, _job)
        CASES.append(pytest.param(_mod, _job, _name, id=f"{_mod.__name__.split('.')[-1]}.{_job}"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), request.param)
    return path, duck(path)


@pytest.mark.parametrize("mod,job,sql", CASES)
def test_matches_duckdb(spark, tables, mod, job, sql):
    path, con = tables
    assert_same(getattr(mod, job)(spark, path), con, getattr(mod, sql))
