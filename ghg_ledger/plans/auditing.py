"""The audit row that every run of a job leaves in ``log_etapas``."""

import json
import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import wraps
from typing import Any, TypeVar

from ghg_ledger.sources.tables import create_literal_df
from ghg_ledger.table_names import AUDIT_LOG
from ghg_ledger.warehouse import Warehouse

logger = logging.getLogger(__name__)

_AUDIT_DDL = (
    "log_id bigint, etapa string, version_id bigint, sector string, resultado string, "
    "mensaje string, detalle string, duracion_ms int"
)


@dataclass(frozen=True)
class Outcome:
    """What a finished job has to tell; ``counters`` must be fit for JSON."""

    message: str
    counters: Mapping[str, Any] = field(default_factory=dict)
    result: str = "ok"


Job = TypeVar("Job", bound=Callable[..., Outcome])


def warning_if(problem: object) -> str:
    """Return the result of a job that finished with or without a problem."""
    return "warning" if problem else "ok"


def log_outcome(
    warehouse: Warehouse,
    stage: str,
    outcome: Outcome,
    seconds: float,
    version_id: int | None = None,
    sector: str | None = None,
) -> int:
    """Append one audit row and return its id; ``detalle`` also names the run and the seconds taken."""
    log_id = warehouse.next_id(AUDIT_LOG)
    detail = json.dumps(
        {
            **outcome.counters,
            "tiempo_seg": round(seconds, 1),
            "ejecucion": warehouse.run.name,
        }
    )
    row = (
        log_id,
        stage,
        version_id,
        sector,
        outcome.result,
        outcome.message,
        detail,
        int(1000 * seconds),
    )
    warehouse.append(AUDIT_LOG, create_literal_df(warehouse.spark, [row], _AUDIT_DDL))
    level = logging.INFO if outcome.result == "ok" else logging.WARNING
    logger.log(level, "audit row %d, %s: %s %s", log_id, stage, outcome.message, detail)
    return log_id


def audited(
    stage: str, sector: str | None = None, of_active_version: bool = False
) -> Callable[[Job], Job]:
    """Make a job, which takes the warehouse first, log its outcome under ``stage``, or its failure as an ``error``.

    Several jobs share a stage, so ``detalle`` names the job under ``trabajo``. It holds a failure's whole text under
    ``errores``; ``mensaje`` is the first line of that.
    """

    def decorate(job: Job) -> Job:
        @wraps(job)
        def run_and_log(warehouse: Warehouse, *args: Any, **kwargs: Any) -> Outcome:
            started = time.monotonic()
            version = warehouse.active_version() if of_active_version else None

            def log(outcome: Outcome) -> None:
                named = replace(
                    outcome, counters={"trabajo": job.__name__, **outcome.counters}
                )
                log_outcome(
                    warehouse,
                    stage,
                    named,
                    time.monotonic() - started,
                    version and version.version_id,
                    sector,
                )

            try:
                outcome = job(warehouse, *args, **kwargs)
            except Exception as error:
                text = f"{type(error).__name__}: {error}"
                log(Outcome(text.splitlines()[0], {"errores": [text]}, "error"))
                raise
            log(outcome)
            return outcome

        return run_and_log

    return decorate
