"""Device polling as a Spark data source.

One batch read is one polling round: every device id is asked once for its
current reading at `{base_url}/{id}/`, with a 5-second timeout and up to three
attempts without pause. Only an HTTP 200 whose body is a JSON object counts;
a device whose attempts all fail gives no reading, and the failure is logged.

The device ids are spread over input partitions, so a fleet of any size is
polled by many tasks in parallel. The HTTP transport is a parameter (any
picklable `get(url, timeout) -> (status, body)`), which is how the source is
tested without a network.

Register once per session with `spark.dataSource.register(DevicePollSource)`
(or `with_transport(...)` for a custom client), then
`spark.read.format("device_poll").option("base_url", ...).load()` for one
round, or `spark.readStream.format("device_poll")...` for a round per
micro-batch.
"""

from __future__ import annotations

import json
import logging
import urllib.error
import urllib.request
from datetime import datetime, timezone

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

log = logging.getLogger(__name__)

POLL_SCHEMA = (
    "round_id bigint, round_ts timestamp, device_id bigint, attempt int, "
    "requested_at timestamp, status_code int, body string"
)


class UrllibGet:
    """GET with urllib; returns (status, body text), raising on a timeout or lost connection."""

    def __call__(self, url: str, timeout: float):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def is_json_object(body) -> bool:
    if body is None:
        return False
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False


def poll_device(get, base_url: str, device_id: int, attempts: int = 3, timeout: float = 5.0,
                round_id: int = 0, round_ts: datetime | None = None):
    """Rows for one device: each attempt up to and including the first good one."""
    rows = []
    for attempt in range(1, attempts + 1):
        requested_at = datetime.now(timezone.utc)
        try:
            status, body = get(f"{base_url.rstrip('/')}/{device_id}/", timeout)
        except Exception as err:  # a timeout or lost connection is a failed attempt
            status, body = None, None
            log.warning("device %s attempt %s failed: %s", device_id, attempt, err)
        rows.append((round_id, round_ts or requested_at, device_id, attempt, requested_at, status, body))
        if status == 200 and is_json_object(body):
            return rows
    log.warning("device %s gave no reading after %s attempts", device_id, attempts)
    return rows


class _DeviceRange(InputPartition):
    def __init__(self, ids, round_id: int = 0, round_ts: datetime | None = None):
        super().__init__(None)
        self.ids = ids
        self.round_id = round_id
        self.round_ts = round_ts


class _PollSettings:
    def __init__(self, options, transport):
        self.base_url = options["base_url"]
        ids = options.get("device_ids", "1-100")
        low, high = (int(x) for x in ids.split("-"))
        self.ids = list(range(low, high + 1))
        self.n_partitions = int(options.get("partitions", "8"))
        self.attempts = int(options.get("attempts", "3"))
        self.timeout = float(options.get("timeout", "5"))
        self.interval = float(options.get("round_seconds", "10"))
        self.transport = transport

    def ranges(self, round_id: int, round_ts: datetime):
        n = max(1, min(self.n_partitions, len(self.ids)))
        return [_DeviceRange(self.ids[i::n], round_id, round_ts) for i in range(n)]

    def poll(self, partition):
        get = self.transport or UrllibGet()
        for device_id in partition.ids:
            yield from poll_device(
                get, self.base_url, device_id, self.attempts, self.timeout, partition.round_id, partition.round_ts
            )


class _PollReader(DataSourceReader):
    def __init__(self, options, transport):
        self.settings = _PollSettings(options, transport)

    def partitions(self):
        now = datetime.now(timezone.utc)
        return self.settings.ranges(int(now.timestamp() // self.settings.interval), now)

    def read(self, partition):
        yield from self.settings.poll(partition)


class _PollStreamReader(DataSourceStreamReader):
    """One micro-batch is one polling round; the offset is the round number on the wall clock.

    Rounds are numbered by `round_seconds` slots, so offsets survive restarts.
    A trigger that runs late polls the newest round only: the past cannot be
    polled again.
    """

    def __init__(self, options, transport):
        self.settings = _PollSettings(options, transport)

    def _round(self) -> int:
        return int(datetime.now(timezone.utc).timestamp() // self.settings.interval)

    def initialOffset(self):
        return {"round": self._round() - 1}

    def latestOffset(self):
        return {"round": self._round()}

    def partitions(self, start, end):
        if end["round"] <= start["round"]:
            return []
        ts = datetime.fromtimestamp(end["round"] * self.settings.interval, timezone.utc)
        return self.settings.ranges(end["round"], ts)

    def read(self, partition):
        yield from self.settings.poll(partition)

    def commit(self, end):
        pass


class DevicePollSource(DataSource):
    """`device_poll`: one polling round over devices `device_ids` ("low-high") at `base_url`."""

    transport = None

    @classmethod
    def name(cls):
        return "device_poll"

    def schema(self):
        return POLL_SCHEMA

    def reader(self, schema):
        return _PollReader(self.options, type(self).transport)

    def streamReader(self, schema):
        return _PollStreamReader(self.options, type(self).transport)


def with_transport(transport) -> type:
    """A DevicePollSource subclass that polls through `transport` (for fakes or custom clients)."""
    return type("DevicePollSourceWith", (DevicePollSource,), {"transport": transport})
