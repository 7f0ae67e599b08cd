"""Running independent writes as concurrent Spark jobs.

Spark runs jobs submitted from several threads of one application at the
same time.  A loop that writes a side output of each step (a snapshot, a
report) can hand the write to a background thread and go on with the next
step; the write reads only stored, immutable tables.  ``wait`` re-raises the
first failure, so an error is never lost.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor


class BackgroundWrites:
    def __init__(self, max_workers: int = 2):
        self._pool = ThreadPoolExecutor(max_workers=max_workers, thread_name_prefix="skylark-write")
        self._pending: list[Future] = []

    def submit(self, write: Callable[[], None]) -> None:
        self._pending.append(self._pool.submit(write))

    def wait(self) -> None:
        """Block until every submitted write is done; raise the first error."""
        try:
            for future in self._pending:
                future.result()
        finally:
            self._pending.clear()
            self._pool.shutdown(wait=True)

    def __enter__(self) -> "BackgroundWrites":
        return self

    def __exit__(self, *exc) -> None:
        self.wait()
