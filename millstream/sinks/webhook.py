"""Posting alert messages to a chat webhook from the executors.

Each task posts its own rows, so delivery scales with the cluster, while the
overall rate stays under the limit: the allowed posts per second are divided
among the partitions being sent. A failed post is logged and recorded, never
retried, and the job goes on. Every row's outcome is returned, so callers can
store a delivery table.

The transport is a parameter: any picklable callable `post(url, payload,
timeout) -> int` (an HTTP status). The default one uses the standard library.
"""

from __future__ import annotations

import json
import logging
import time
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

DELIVERY_SCHEMA = "kafka_partition int, kafka_offset bigint, status int, error string, sent_at timestamp"


class UrllibPost:
    """POST a JSON payload with urllib; returns the HTTP status."""

    def __call__(self, url: str, payload: dict, timeout: float) -> int:
        data = json.dumps(payload).encode("utf-8")
        req = urllib.request.Request(url, data=data, headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status


def _sender(url: str, post: Callable, min_interval_s: float, timeout: float):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Another batch may have posted just before.
        last = time.monotonic()
        for pdf in batches:
            statuses, errors, stamps = [], [], []
            for text in pdf["text"]:
                wait = last + min_interval_s - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                try:
                    statuses.append(int(post(url, {"text": text}, timeout)))
                    errors.append(None)
                except Exception as err:  # a failed post is recorded and skipped
                    log.warning("webhook post failed: %s", err)
                    statuses.append(None)
                    errors.append(str(err))
                stamps.append(pd.Timestamp.now(tz="UTC"))
            yield pd.DataFrame({
                "kafka_partition": pdf["kafka_partition"].astype("int32"),
                "kafka_offset": pdf["kafka_offset"].astype("int64"),
                "status": pd.array(statuses, dtype="Int32"),
                "error": errors,
                "sent_at": stamps,
            })
    return send


def deliver(
    messages: DataFrame,
    url: str,
    post: Callable | None = None,
    max_per_second: float = 2.0,
    partitions: int = 1,
    timeout: float = 5.0,
) -> DataFrame:
    """Post each row's `text` as {"text": ...}; returns one delivery row per message.

    With `partitions` senders in parallel, each waits partitions / max_per_second
    seconds between its posts, so the total stays within max_per_second.
    """
    transport = post or UrllibPost()
    interval = partitions / max_per_second if max_per_second > 0 else 0.0
    spread = messages.select("kafka_partition", "kafka_offset", "text").repartition(partitions)
    return spread.mapInPandas(_sender(url, transport, interval, timeout), DELIVERY_SCHEMA)
