"""A cross-process writer lock that needs no manual cleanup after a crash."""

import logging
import random
import threading
import time
from typing import Self

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from touchline.filesystem import FileSystem
from touchline.session import get_int_conf

log = logging.getLogger(__name__)

LEASE_SECONDS = 120
LOCK_TIMEOUT_SECONDS = 3600


class TableLockedError(RuntimeError):
    """Raised when another writer holds the table lock, or this writer's lease has expired."""


class WriterLock:
    """A reentrant lock backed by lease files in a shared directory.

    A writer creates its own lease file, then checks for others. If it finds an active lease, it
    deletes its own and retries after a delay. When two writers race, at least the later one sees the
    other. The holder renews its lease periodically, so the lease of a killed process simply expires.
    """

    def __init__(self, spark: SparkSession, lock_dir: str):
        self._files = FileSystem(spark, lock_dir)
        self._folder = lock_dir
        self._lease = self._files.reserve(f"{lock_dir}/")
        self._lease_seconds = get_int_conf(spark, "lock.leaseSeconds", LEASE_SECONDS)
        self._wait_seconds = get_int_conf(
            spark, "lock.waitSeconds", LOCK_TIMEOUT_SECONDS
        )
        self._threads = threading.RLock()
        self._depth = 0
        self._released = threading.Event()
        self._renewer: threading.Thread | None = None
        self._renewed_at = 0.0

    def __enter__(self) -> Self:
        self._threads.acquire()
        try:
            if not self._depth:
                self._take_lease()
        except BaseException:
            self._threads.release()
            raise
        self._depth += 1
        return self

    def __exit__(self, *exc_info) -> None:
        self._depth -= 1
        try:
            if not self._depth:
                self._released.set()
                self._renewer.join()
                self._files.remove(self._lease)
        finally:
            self._threads.release()

    def confirm(self) -> None:
        """Raise if the lock is held but its lease has expired, since another writer may have acquired it."""
        if self._depth and self._lapsed():
            raise TableLockedError(
                f"the lease in {self._folder} was not renewed in time"
            )

    def _take_lease(self) -> None:
        deadline = time.monotonic() + self._wait_seconds
        while not self._try_lease():
            if time.monotonic() >= deadline:
                raise TableLockedError(
                    f"another writer holds a lease in {self._folder}"
                )
            time.sleep(random.uniform(0.2, 1.0))
        self._released.clear()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)
        self._renewer.start()

    def _try_lease(self) -> bool:
        self._renew()
        leases = self._files.children(self._folder)
        now = leases.pop(self._lease.rpartition("/")[2])
        if all(
            now - renewed_at > self._lease_seconds for renewed_at in leases.values()
        ):
            return True
        self._files.remove(self._lease)
        return False

    def _keep_renewing(self) -> None:
        while not self._released.wait(self._lease_seconds / 4) and not self._lapsed():
            try:
                self._renew()
            except (OSError, Py4JError):
                log.warning(
                    "could not renew the lease in %s, and will try again", self._folder
                )

    def _renew(self) -> None:
        started_at = time.monotonic()
        self._files.touch(self._lease)
        self._renewed_at = started_at

    def _lapsed(self) -> bool:
        return time.monotonic() - self._renewed_at > self._lease_seconds
