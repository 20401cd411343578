"""Report job outcomes and data quality issues to operators."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from masthead.errors import LoadRefused
from masthead.store import Transaction

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutcome:
    """A job's name and, if it rejected its feed, the reason."""

    job: str
    refusal: str | None = None


def report_outcome(job: str, rejection: LoadRefused | str | None = None) -> JobOutcome:
    """Log and return a job's outcome."""
    if rejection:
        log.warning("%s refused its feed: %s", job, rejection)
        return JobOutcome(job, str(rejection))
    log.info("%s finished", job)
    return JobOutcome(job)


def report_issues(txn: Transaction, table: str, issues: DataFrame) -> None:
    """Write the rows a job could not process to ``table``, and log a warning if there are any."""
    issue_count = txn.replace(table, issues).count()
    if issue_count:
        log.warning("%d issues found; they are listed in %s", issue_count, table)
