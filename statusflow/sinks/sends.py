"""A log of the sends to a message stream.

Every send first claims the next entry of the log, which gives it a time of its own and a
range of sequence numbers.  An entry is a file that can be created once, so of two
publishers that reach for the same entry, one gets it and the other takes the next.  Times
rise from entry to entry and none lies in the future, however the publishers' clocks differ.

The log lies beside the stream's folder, where no reader of the stream looks.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from statusflow.sinks.journal import add_record, newest_record
from statusflow.sinks.store import read_if_exists

#: Seconds that a publisher waits for another one's clock, or for its entry to be finished.
PATIENCE = 60


class Send(NamedTuple):
    """The times (microseconds since 1970) and sequence numbers of one send, both without
    their end."""

    first_time: int
    end_time: int
    first_seq: int
    end_seq: int


def log_location(events_dir: str) -> str:
    return f"{events_dir.rstrip('/')}_sends"


def _first_free_number(spark: SparkSession, events_dir: str) -> int:
    """Where numbers begin in a stream that has no log yet."""
    sent = read_if_exists(spark, events_dir)
    top = sent.agg(F.max("seq")).first()[0] if sent is not None else None
    return 0 if top is None else int(top) + 1


def claim_send(spark: SparkSession, events_dir: str, times: int, numbers: int) -> Send:
    """Claim ``times`` moments and ``numbers`` sequence numbers for one send to the stream at
    ``events_dir``.  All are later and greater than those of earlier sends; the moments have
    passed when this returns."""
    folder = log_location(events_dir)
    give_up = time.monotonic() + PATIENCE
    while True:
        newest, content = newest_record(spark, folder)
        last = Send(**content) if content else None
        now = time.time_ns() // 1000
        if newest and (last is None or last.end_time > now):
            if time.monotonic() > give_up:
                reason = "is unfinished" if last is None else "lies in the future"
                raise TimeoutError(f"the newest send of {folder}, {newest}, {reason}")
            time.sleep(0.05)
            continue
        first_seq = last.end_seq if last else _first_free_number(spark, events_dir)
        send = Send(now, now + max(1, times), first_seq, first_seq + max(1, numbers))
        if not add_record(spark, folder, newest + 1, send._asdict()):
            continue  # another publisher was faster
        time.sleep(max(0, send.end_time - time.time_ns() // 1000) / 1e6)
        return send
