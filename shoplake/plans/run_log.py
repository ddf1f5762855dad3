"""Log warehouse job runs in the format that ``operators.monitoring`` reports on."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from shoplake.functions.dates import EPOCH, utc_now
from shoplake.plans.warehouse import Warehouse
from shoplake.schemas import RUN
from shoplake.session import create_literal_df


@dataclass
class Run:
    """Metadata for a single job run. The job may set ``records_processed``."""

    job_name: str
    start_time: datetime
    status: str = "FAILED"
    records_processed: int | None = None
    error_message: str | None = None


@contextmanager
def logged_run(warehouse: Warehouse, job_name: str) -> Iterator[Run]:
    """Append a row to ``run_log`` when the ``with`` block exits, whether it succeeds or raises."""
    run = Run(job_name, utc_now())
    try:
        yield run
        run.status = "SUCCESS"
    except Exception as error:
        run.error_message = f"{type(error).__name__}: {error}"
        raise
    finally:
        entry = {
            **asdict(run),
            "run_id": (run.start_time - EPOCH) // timedelta(microseconds=1),
            "end_time": utc_now(),
        }
        warehouse.table("run_log").append(
            create_literal_df(
                warehouse.spark, [[entry.get(name) for name in RUN.names]], RUN
            )
        )
