import pytest

from ghg_ledger.plans.inventory_run import STAGES, get_run_progress, run_inventory
from ghg_ledger.queries.administration import inventory_run_resumable
from tests.support import connect_duckdb


def test_rejects_unknown_stages(warehouse):
    with pytest.raises(ValueError, match="no_such_stage"):
        run_inventory(warehouse, "unused", ["no_such_stage"])
