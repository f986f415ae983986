"""A lease-based lock that prevents concurrent runs on the same output folder."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from optionledger.sources.filesystem import HadoopPath

_LOCK_PREFIX = "_claim-"


class FolderBusyError(RuntimeError):
    """Raised when another run holds the lock on the output folder."""


@contextmanager
def claimed(folder: HadoopPath, lease_seconds: float = 120) -> Iterator[None]:
    """Lock the folder for the duration of the block, or raise `FolderBusyError`.

    Each run writes its own lock file before checking for others, so if two runs start concurrently
    at least one detects the other. A heartbeat thread renews the lease. A lock left by a killed
    run expires after `lease_seconds`, as measured by the file system's clock.
    """
    with folder.temporary_child(_LOCK_PREFIX) as lock_file:
        lock_file.touch()
        lock_mtimes = folder.children(f"{_LOCK_PREFIX}*").values()
        if sum(max(lock_mtimes) - mtime < lease_seconds for mtime in lock_mtimes) > 1:
            raise FolderBusyError(
                f"Another run is writing to {folder}, or was killed within {lease_seconds} seconds"
            )

        released = threading.Event()

        def renew_lease() -> None:
            while not released.wait(lease_seconds / 4):
                lock_file.touch()

        heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            released.set()
            heartbeat_thread.join()
