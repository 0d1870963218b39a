"""Track which batches are published and which need reprocessing."""

from collections.abc import Collection
from datetime import date

from lapsewatch.sources.progress import ProgressTracker
from lapsewatch.sources.zones import Zones

Counts = dict[str, int]


def _revision_key(dt: date, revision: int) -> str:
    return f"{dt}.{revision}" if revision else str(dt)


class DeliveryLedger:
    """Append-only log of published batches. A reprocessing request assigns its dates a new
    revision, and a batch is complete only once its latest revision is recorded."""

    def __init__(self, zones: Zones):
        self._published = ProgressTracker(
            zones.spark, zones.path("progress", "transactions")
        )
        self._requests = ProgressTracker(
            zones.spark, zones.path("progress", "redo_requests")
        )
        self._revisions = {
            date.fromisoformat(dt): int(request_id)
            for request_id in self._requests.finished()
            for dt in self._requests.facts(request_id)["dates"]
        }
        self._records: dict[date, dict[int, Counts]] = {}
        for key in self._published.finished():
            dt, _, revision = key.partition(".")
            history = self._records.setdefault(date.fromisoformat(dt), {})
            history[int(revision or 0)] = self._published.facts(key)

    def _revision(self, dt: date) -> int:
        return self._revisions.get(dt, 0)

    def finished(self) -> dict[date, Counts]:
        """Return the counts for each completed batch, oldest first."""
        latest = {
            dt: history.get(self._revision(dt)) for dt, history in self._records.items()
        }
        return {dt: counts for dt, counts in sorted(latest.items()) if counts}

    def superseded(self) -> dict[date, Counts]:
        """Return the last recorded counts for each batch awaiting reprocessing."""
        completed = self.finished()
        return {
            dt: history[max(history)]
            for dt, history in self._records.items()
            if dt not in completed
        }

    def state(self) -> list[str]:
        """Return revision keys that change when a batch is added, invalidated or reprocessed."""
        return [_revision_key(dt, self._revision(dt)) for dt in self.finished()]

    def ask_for_redo(self, batch_dates: Collection[date]) -> None:
        """Mark completed batches for reprocessing. The request persists across runs."""
        if completed_dates := sorted(self.finished().keys() & set(batch_dates)):
            revision = max(self._revisions.values(), default=0) + 1
            self._requests.finish(f"{revision:06d}", {"dates": completed_dates})
            self._revisions |= dict.fromkeys(completed_dates, revision)

    def finish(self, dt: date, counts: Counts) -> None:
        self._published.finish(_revision_key(dt, self._revision(dt)), counts)
        self._records.setdefault(dt, {})[self._revision(dt)] = counts
