"""File-based leases that prevent concurrent rebuilds of the same dataset."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tripyard.errors import RunInProgressError
from tripyard.storage import Storage

LEASE_SECONDS = 120.0


@contextmanager
def acquire_lease(
    spark: SparkSession, folder: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold an exclusive lease on ``folder`` for the ``with`` block, or raise :class:`RunInProgressError`.

    Each run writes its own lease file before checking for others, so if two runs start together,
    at least one detects the conflict. A heartbeat thread renews the lease while the run is active;
    the lease of a killed run expires after ``lease_seconds``.
    """
    storage = Storage(spark)
    with storage.temporary_path(f"{folder}/_leases") as lease_path:
        storage.touch(lease_path)
        renewal_times = {
            entry.path: entry.modified for entry in storage.find(folder, "_leases/*")
        }
        now = renewal_times.pop(lease_path)
        if any(
            now - renewed_at < lease_seconds for renewed_at in renewal_times.values()
        ):
            raise RunInProgressError(f"another run is rebuilding {folder}")
        stop_event = threading.Event()

        def renew_lease() -> None:
            while not stop_event.wait(lease_seconds / 4):
                storage.touch(lease_path)

        heartbeat = threading.Thread(target=renew_lease, daemon=True)
        heartbeat.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat.join()
