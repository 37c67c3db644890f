"""Chat messages for ALERT readings taken from the alert topic.

The message lists the device, the three sensors, the three motors, the
failure flag and the event time, printing each JSON value as the Python
notifier printed it: absent measures read 'N/A', an absent device Unknown, an
absent flag False and an absent time unknown. The wording lives in a template
so teams can translate it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.functions import json as J
from millstream.operators.messages import decode_messages
from millstream.schemas import MOTORS, SENSORS


@dataclass(frozen=True)
class AlertTemplate:
    """Six lines: a title, then one line each for device, sensors, motors, failure flag and time."""

    title: str = "A machine needs attention"
    device: str = "Machine no. {}"
    sensors: str = "Temperature, humidity, pressure: {}"
    motors: str = "Motor speeds (RPM): {}"
    is_fail: str = "Reports a failure: {}"
    at: str = "Measured {}"


ALERT_MESSAGE_FIELDS = ["DeviceId"] + SENSORS + MOTORS + ["isFail", "time"]


def _staged(decoded: DataFrame) -> DataFrame:
    """Each field's presence, variant and JSON type in columns of their own (keeps code generation small)."""
    obj = F.col("_obj")
    staged = decoded.withColumns({f"_k_{f}": obj[f].isNotNull() for f in ALERT_MESSAGE_FIELDS})
    staged = staged.withColumns({f"_v_{f}": obj[f] for f in ALERT_MESSAGE_FIELDS})
    return staged.withColumns({f"_t_{f}": J.json_type(F.col(f"_v_{f}")) for f in ALERT_MESSAGE_FIELDS})


def _plain(name: str, absent: str) -> Column:
    """Like _printed, but strings print bare, as in an f-string."""
    v, t = F.col(f"_v_{name}"), F.col(f"_t_{name}")
    shown = F.when(t == "STRING", F.try_variant_get(v, "$", "string")).otherwise(J.python_text(v, t))
    return F.when(F.col(f"_k_{name}"), shown).otherwise(F.lit(absent))


def _listing(names: list[str]) -> Column:
    """'[a, b, c]' of the named fields; one lambda renders every item, absent ones as 'N/A'."""
    items = F.array(*[
        F.struct(F.col(f"_k_{n}").alias("k"), F.col(f"_v_{n}").alias("v"), F.col(f"_t_{n}").alias("t"))
        for n in names
    ])
    rendered = F.transform(items, lambda x: F.when(x["k"], J.python_text(x["v"], x["t"])).otherwise(F.lit("'N/A'")))
    return F.concat(F.lit("["), F.array_join(rendered, ", "), F.lit("]"))


def _fill(template: str, value: Column) -> Column:
    before, after = template.split("{}", 1)
    return F.concat(F.lit(before), value, F.lit(after))


def alert_messages(messages: DataFrame, template: AlertTemplate = AlertTemplate(), keep: Sequence[str] = ()) -> DataFrame:
    """One chat message per alert topic message whose value is a JSON object, with the columns in `keep`."""
    decoded = _staged(decode_messages(messages, ALERT_MESSAGE_FIELDS).where(F.col("_obj").isNotNull()))
    parts = decoded.select(
        "kafka_partition", "kafka_offset", *[F.col(c).alias(f"_kept_{c}") for c in keep],
        _plain("DeviceId", "Unknown").alias("device"),
        _listing(SENSORS).alias("sensors"),
        _listing(MOTORS).alias("motors"),
        _plain("isFail", "False").alias("is_fail"),
        _plain("time", "unknown").alias("at"),
    )
    text = F.concat_ws(
        "\n",
        F.lit(template.title),
        _fill(template.device, F.col("device")),
        _fill(template.sensors, F.col("sensors")),
        _fill(template.motors, F.col("motors")),
        _fill(template.is_fail, F.col("is_fail")),
        _fill(template.at, F.col("at")),
    )
    return parts.select(*[c for c in parts.columns if not c.startswith("_kept_")], *[F.col(f"_kept_{c}").alias(c) for c in keep], text.alias("text"))


# --- reference SQL (DuckDB, over a view `alert_messages`) ------------------------------
# DuckDB prints a double as Python's repr() does (95.0, 1e-05, 1e+16), so each value can be
# rendered the way the notifier printed it.


def _repr_sql(f: str, absent: str, bare_strings: bool) -> str:
    t, s = f"json_type(v, '$.{f}')", f"json_extract_string(v, '$.{f}')"
    d = f"TRY_CAST({s} AS DOUBLE)"
    quoted = s if bare_strings else f"'''' || replace(replace({s}, '\\\\', '\\\\\\\\'), '''', '\\\\''') || ''''"
    return f"""CASE WHEN NOT json_exists(v, '$.{f}') THEN '{absent.replace("'", "''")}'
    WHEN {t} IN ('BIGINT', 'UBIGINT') THEN {s}
    WHEN {t} = 'DOUBLE' THEN CASE WHEN isnan({d}) THEN 'nan' WHEN {d} = 'Infinity'::DOUBLE THEN 'inf'
                                  WHEN {d} = '-Infinity'::DOUBLE THEN '-inf' ELSE CAST({d} AS VARCHAR) END
    WHEN {t} = 'VARCHAR' THEN {quoted}
    WHEN {t} = 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 'True' ELSE 'False' END
    WHEN {t} = 'NULL' THEN 'None'
    ELSE CAST(json_extract(v, '$.{f}') AS VARCHAR) END"""


def _listing_sql(names: list[str]) -> str:
    return "'[' || " + " || ', ' || ".join(f"({_repr_sql(n, chr(39) + 'N/A' + chr(39), False)})" for n in names) + " || ']'"


def _line(template: str, column: str) -> str:
    before, after = template.split("{}", 1)
    return "'" + before.replace("'", "''") + "' || " + column + " || '" + after.replace("'", "''") + "'"


_T = AlertTemplate()

NOTIFY_ALERTS_SQL = f"""SELECT kafka_partition, kafka_offset, device, sensors, motors, is_fail, "at",
  '{_T.title}' || chr(10) || {_line(_T.device, 'device')} || chr(10) || {_line(_T.sensors, 'sensors')} || chr(10)
    || {_line(_T.motors, 'motors')} || chr(10) || {_line(_T.is_fail, 'is_fail')} || chr(10) || {_line(_T.at, '"at"')} AS text
FROM (
  SELECT kafka_partition, kafka_offset,
    {_repr_sql('DeviceId', 'Unknown', True)} AS device,
    {_listing_sql(SENSORS)} AS sensors,
    {_listing_sql(MOTORS)} AS motors,
    {_repr_sql('isFail', 'False', True)} AS is_fail,
    {_repr_sql('time', 'unknown', True)} AS "at"
  FROM (SELECT kafka_partition, kafka_offset,
          CASE WHEN COALESCE(json_valid(try(decode(value))), false) AND json_type(try(decode(value))) = 'OBJECT'
               THEN try(decode(value)) END AS v
        FROM alert_messages) AS d
  WHERE v IS NOT NULL) AS p"""
