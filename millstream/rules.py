"""Quality rules as data.

The classifier and the ingest gate take a frozen rule set instead of literals,
so a team can tighten a range or switch the NULL policy without touching the
transforms.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Inclusive valid ranges of the measures: temperature, humidity and pressure
# sensors, then the three motor speeds in RPM.
SENSOR_RANGES = (("sensor1", 0.0, 100.0), ("sensor2", 0.0, 100.0), ("sensor3", 0.0, 150.0))
MOTOR_RANGES = (("motor1", 0, 2000), ("motor2", 0, 1500), ("motor3", 0, 1800))

# Event time grammar of the classifier: whole seconds and a zone of Z, +HH or +HHMM.
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$"

STATUS_NORMAL = "NORMAL"
STATUS_ALERT = "ALERT"
STATUS_CHECK = "CHECK"
STATUSES = (STATUS_NORMAL, STATUS_ALERT, STATUS_CHECK)


@dataclass(frozen=True)
class QualityRules:
    """Everything the classifier needs to label a reading.

    null_policy="lenient" keeps three-valued logic as the stream processor
    applies it: a NULL device id or sensor yields a NULL flag, and a NULL flag
    never forces CHECK or ALERT. null_policy="strict" follows the written
    quality specification, where a missing device id or sensor needs a check.
    """

    device_range: tuple[int, int] = (1, 100)
    sensor_ranges: tuple = SENSOR_RANGES
    motor_ranges: tuple = MOTOR_RANGES
    motor_default: int = 0
    fail_default: bool = False
    time_pattern: str = EVENT_TIME_PATTERN
    time_shape: str = EVENT_TIME_SHAPE
    zone: str = "UTC"
    null_policy: str = "lenient"

    def __post_init__(self):
        if self.null_policy not in ("lenient", "strict"):
            raise ValueError(f"null_policy must be 'lenient' or 'strict', not {self.null_policy!r}")

    @property
    def defaults(self) -> dict:
        """fillna mapping: NULL motors become the motor default, NULL isFail the fail default."""
        out = {name: self.motor_default for name, _, _ in self.motor_ranges}
        out["isFail"] = self.fail_default
        return out

    def strict(self) -> "QualityRules":
        return replace(self, null_policy="strict")


DEFAULT_RULES = QualityRules()
STRICT_RULES = QualityRules(null_policy="strict")
