"""Input table schemas and column groups shared across the library."""

from pyspark.sql.types import DecimalType

CYCLE_KEY = ["station_id", "cycle_id"]
SENSOR_KEY = [*CYCLE_KEY, "sensor_ord"]
ATTEMPT_KEY = [*SENSOR_KEY, "attempt_no"]

# Sort order for assigning ids to the readings in a batch.
ID_SORT_COLUMNS = ["created_at", *CYCLE_KEY]

# Quantities a sensor read can return, in degrees Celsius, percent and hectopascals.
QUANTITIES = ["temperature", "humidity", "pressure"]

# The five stored measurements and their storage types.
MEASUREMENT_TYPES = {
    "ds1820_temp": DecimalType(6, 3),
    "am2302_temp": DecimalType(4, 1),
    "am2302_humidity": DecimalType(3, 1),
    "bmp180_temp": DecimalType(4, 1),
    "bmp180_pressure": DecimalType(6, 2),
}

# Wide enough to hold any of the five measurements without loss of precision.
COMMON_MEASUREMENT_TYPE = DecimalType(7, 3)

# Source column for each summary metric.
METRICS = {
    "temp": "ds1820_temp",
    "humidity": "am2302_humidity",
    "pressure": "bmp180_pressure",
}

# A station's thermometers in the order they are read. The first is the primary.
THERMOMETERS = {
    "DS1820": "ds1820_temp",
    "AM2302": "am2302_temp",
    "BMP180": "bmp180_temp",
}

MEASUREMENT_FIELDS = ", ".join(
    f"{name} {dtype.simpleString()}" for name, dtype in MEASUREMENT_TYPES.items()
)
UNROUNDED_FIELDS = ", ".join(f"{name} double" for name in MEASUREMENT_TYPES)

ATTEMPTS_SCHEMA = (
    "station_id bigint, cycle_id bigint, sensor_ord int, attempt_no int, "
    "observed_at timestamp, payload string, received_at timestamp"
)
READINGS_SCHEMA = (
    f"id bigint, {MEASUREMENT_FIELDS}, created_at timestamp, station_id bigint"
)
UPLOADS_SCHEMA = "upload_id bigint, station_id bigint, cycle_id bigint, received_at timestamp, body string"
RESPONSES_SCHEMA = (
    "station_id bigint, cycle_id bigint, body string, replied_at timestamp"
)
SPOOL_LINES_SCHEMA = "line_id bigint, file_id bigint, line_no int, line_text string"
BAROMETER_FEED_SCHEMA = (
    "station_id bigint, sampled_at timestamp, temp_c double, pressure_pa bigint"
)
STATIONS_SCHEMA = (
    "station_id bigint, station_name string, time_zone string, "
    "latitude double, longitude double, elevation_m double"
)

INPUT_SCHEMAS = {
    "attempts": ATTEMPTS_SCHEMA,
    "readings": READINGS_SCHEMA,
    "uploads": UPLOADS_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "spool_lines": SPOOL_LINES_SCHEMA,
    "barometer_feed": BAROMETER_FEED_SCHEMA,
    "stations": STATIONS_SCHEMA,
}

# Columns that must be non-null for an input row to be valid.
REQUIRED_COLUMNS = {
    "attempts": [*ATTEMPT_KEY, "observed_at", "received_at"],
    "readings": ["id", "station_id", "created_at"],
    "uploads": ["upload_id", *CYCLE_KEY],
    "responses": [*CYCLE_KEY, "replied_at"],
    "spool_lines": ["line_id", "file_id", "line_no"],
    "barometer_feed": ["station_id", "sampled_at"],
    "stations": ["station_id"],
}
