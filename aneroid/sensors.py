"""Sensor definitions and the retry policy for reading them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column

from aneroid.functions import payloads

# Maximum difference, in degrees, at which thermometers are considered to agree.
MAX_DEVIATION = 5


@dataclass(frozen=True)
class Sensor:
    """A sensor's name and payload decoder, such as one from :mod:`aneroid.functions.payloads`.

    Its ``sensor_ord`` is its 1-based position in a list of sensors. ``stores`` maps each quantity
    to its output column; by default, temperature maps to ``<name>_temp``.
    """

    name: str
    decode: Callable[[Column], Column]
    stores: Mapping[str, str] | None = None

    @property
    def columns(self) -> Mapping[str, str]:
        """The output column for each quantity the sensor measures."""
        return self.stores or {"temperature": f"{self.name.lower()}_temp"}


DS1820 = Sensor("DS1820", payloads.ds1820)
AM2302 = Sensor(
    "AM2302",
    payloads.am2302,
    {"temperature": "am2302_temp", "humidity": "am2302_humidity"},
)
BMP180 = Sensor(
    "BMP180",
    payloads.bmp180,
    {"temperature": "bmp180_temp", "pressure": "bmp180_pressure"},
)

STANDARD_SENSORS = (DS1820, AM2302, BMP180)

# The same sensors, with decoders that support negative temperatures.
SIGNED_SENSORS = (
    replace(DS1820, decode=payloads.ds1820_signed),
    replace(AM2302, decode=payloads.am2302_signed),
    BMP180,
)


def result_columns(sensors: Sequence[Sensor]) -> list[str]:
    """Return the measurement columns the sensors populate, in order."""
    return [column for sensor in sensors for column in sensor.columns.values()]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limits for obtaining three temperatures that agree.

    A *selection* reads one sensor up to ``tries`` times, until a read is valid. A *pass* runs a
    selection for every sensor, then reselects the first sensor that is more than ``threshold``
    degrees from the median, up to ``deviation_tries`` times. If the sensors still disagree, up to
    ``reread_tries`` further passes follow.
    """

    tries: int = 3
    threshold: float = MAX_DEVIATION
    deviation_tries: int = 2
    reread_tries: int = 1

    def __post_init__(self):
        if (
            self.tries < 1
            or min(self.threshold, self.deviation_tries, self.reread_tries) < 0
        ):
            raise ValueError(
                f"tries must be positive and the rest not negative: {self}"
            )

    @property
    def checks_per_pass(self) -> int:
        """The maximum number of checks against the median per pass."""
        return self.deviation_tries + 1

    @property
    def max_checks(self) -> int:
        """The maximum number of checks against the median per cycle."""
        return self.checks_per_pass * (self.reread_tries + 1)

    @property
    def max_attempts(self) -> int:
        """The highest usable attempt number, allowing one full selection before each check."""
        return self.max_checks * self.tries


DEFAULT_POLICY = RetryPolicy()
