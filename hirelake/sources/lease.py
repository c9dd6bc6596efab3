"""File-based leases that provide mutual exclusion between runs writing to the same tables."""

import logging
import random
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from hirelake.sources.files import Folder, Marker

logger = logging.getLogger(__name__)

# A run is considered dead this long after its last heartbeat.
LEASE_SECONDS = 60

# For each lease held by this process: the path prefixes it protects and the deadline for writing to them safely.
_active_leases: dict[Marker, tuple[tuple[str, ...], float]] = {}


class AlreadyRunningError(RuntimeError):
    """Timed out waiting for another run to release the lease."""


class LeaseLostError(RuntimeError):
    """A run could not renew its lease in time, so another run may have acquired it."""


@contextmanager
def exclusive_run(
    spark: SparkSession,
    *paths: str,
    lease_seconds: float = LEASE_SECONDS,
    wait_seconds: float = float("inf"),
    on_wait: Callable[[], object] = lambda: logger.info(
        "Waiting for another run to end"
    ),
) -> Iterator[bool]:
    """Hold an exclusive lease on ``paths``, stored under the first path, and yield whether this run had to wait.

    A run creates its marker before listing the others, so if two start together, at least one detects the conflict.
    That run removes its marker and retries after a random backoff. A killed run stops renewing its marker, which then
    expires. Markers are compared by file system modification time, so clock skew between machines is irrelevant.
    """
    folder = Folder(spark, f"{paths[0]}/runs")
    requested_at = time.monotonic()
    waited = False
    while True:
        attempted_at, marker = time.monotonic(), folder.create_marker()
        mtimes = folder.find("*")
        own_mtime = mtimes.pop(marker.name)
        if all(
            own_mtime - other_mtime >= lease_seconds for other_mtime in mtimes.values()
        ):
            break
        marker.remove()
        if attempted_at - requested_at >= wait_seconds:
            raise AlreadyRunningError(
                f"Another run is active. It renews its lease in {folder.path}"
            )
        if not waited:
            on_wait()
        waited = True
        time.sleep(random.uniform(0.1, 0.6))

    prefixes = tuple(f"{path.rstrip('/')}/" for path in paths)
    stop_event = threading.Event()
    _active_leases[marker] = prefixes, attempted_at + lease_seconds * 0.75

    def keep_alive() -> None:
        while (
            not stop_event.wait(lease_seconds / 8)
            and (started_at := time.monotonic()) < _active_leases[marker][1]
        ):
            try:
                marker.renew()
            except (OSError, Py4JError) as error:
                logger.warning(
                    "Could not renew the lease in %s: %s", folder.path, error
                )
                continue
            if time.monotonic() < _active_leases[marker][1]:
                _active_leases[marker] = prefixes, started_at + lease_seconds * 0.75

    heartbeat = threading.Thread(target=keep_alive, daemon=True)
    heartbeat.start()
    try:
        yield waited
    finally:
        stop_event.set()
        heartbeat.join()
        del _active_leases[marker]
        marker.remove()


def check_lease(path: str) -> None:
    """Raise if this process's lease on ``path`` is past its safe write deadline. Expired leases are never renewed."""
    if any(
        path.startswith(roots) and time.monotonic() >= expiry
        for roots, expiry in list(_active_leases.values())
    ):
        raise LeaseLostError(
            f"The lease was not renewed in time, so nothing more is written to {path}"
        )
