"""Job result type and reporting helpers."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("lapsewatch.jobs")


@dataclass(frozen=True)
class JobResult:
    """A job's output: the main `table`, a small `report` of plain values, and any named
    `side_tables`, such as quarantined rows."""

    table: DataFrame
    report: Mapping[str, Any]
    side_tables: Mapping[str, DataFrame] = field(default_factory=dict)


def finished(
    job_name: str, table: DataFrame, report: Mapping[str, Any], **side_tables: DataFrame
) -> JobResult:
    """Log the report as one line of JSON and return the result."""
    log.info("%s: %s", job_name, json.dumps(report, default=str, ensure_ascii=False))
    return JobResult(table, report, side_tables)


def collect_records(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows to the driver as dicts for a report.

    Use only for summaries whose size does not grow with the input data.
    """
    return [row.asDict() for row in summary_df.collect()]
