"""Helpers for producing incremental stream input and injecting failures into streaming jobs."""

import os
import time
from contextlib import contextmanager
from unittest import mock

import pytest

from rillforge.sources import storage
from tests.support.odd_tables import PARTITIONED_TOPIC_DDL, START, write_rows


class GrowingTopic:
    """An append-only, file-backed test topic whose file mtimes differ by ``seconds_apart``."""

    def __init__(self, folder, seconds_apart=1):
        self._seconds_apart = seconds_apart
        self._time = int(time.time())
        self._folder = folder
        self._next_offset = 0
        self.path = str(folder)

    def deliver(self, messages):
        """Append (partition_id, msg_offset, sent_at, payload) tuples as one file."""
        write_rows(self._folder, PARTITIONED_TOPIC_DDL, messages)
        self._time += self._seconds_apart
        os.utime(max(self._folder.glob("part-*")), (self._time, self._time))

    def send(self, payloads):
        """Append payloads to partition 0 at the next offsets, as one file."""
        offset_payloads = list(enumerate(payloads, start=self._next_offset))
        self._next_offset += len(offset_payloads)
        self.deliver(
            [(0, offset, START, payload) for offset, payload in offset_payloads]
        )


@contextmanager
def crash_at(folder_ending):
    """Inject and expect a crash after a folder with this suffix is staged but before its commit."""
    write_atomically = storage.write_atomically

    def failing_write(spark, folder, write):
        def write_then_fail(staging_dir):
            write(staging_dir)
            if folder.endswith(folder_ending):
                raise OSError("simulated crash")

        write_atomically(spark, folder, write_then_fail)

    with mock.patch.object(storage, "write_atomically", failing_write):
        with pytest.raises(Exception, match="simulated crash"):
            yield
