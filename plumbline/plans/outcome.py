"""Job status reporting. Invalid data marks a run as failed but does not abort the job."""

import json
import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from plumbline.sources.folders import Folder
from plumbline.sources.warehouse import RUN_LOG, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """A job's result DataFrame and any problems that failed the run."""

    result: DataFrame
    problems: tuple[str, ...] = ()

    @property
    def failed(self) -> bool:
        return bool(self.problems)


def finish_job(
    warehouse: Warehouse, job: str, result: DataFrame, problems: Iterable[str] = ()
) -> Outcome:
    """Log a job's problems and append its status to the warehouse run log, a folder of JSON files."""
    outcome = Outcome(result, tuple(problems))
    for problem in outcome.problems:
        logger.error("%s: %s", job, problem)
    now = datetime.now(timezone.utc)
    entry = {
        "job": job,
        "finished_at": now.isoformat(),
        "status": "failed" if outcome.failed else "succeeded",
        "problems": outcome.problems,
    }
    file_name = f"{now:%Y%m%dT%H%M%S}-{job}-{uuid.uuid4().hex[:8]}.json"
    Folder(warehouse.spark, warehouse.path(RUN_LOG)).write_note(
        file_name, json.dumps(entry)
    )
    return outcome
