"""Column names and types of the flight star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns a delivered flight file must carry, in delivery order.
DELIVERED_COLUMNS = [
    "YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER",
    "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE", "DEPARTURE_TIME",
    "DEPARTURE_DELAY", "DISTANCE", "ARRIVAL_DELAY", "DIVERTED", "CANCELLED",
    "CANCELLATION_REASON", "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY",
    "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
]

# Delivered columns that hold text; every other delivered column is a 32-bit integer.
TEXT_COLUMNS = {"AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "CANCELLATION_REASON"}

# The stored flights table adds where and when each record landed.
FLIGHT_COLUMNS = DELIVERED_COLUMNS + ["SOURCE_FILE", "LOADED_AT"]

# A flight's identity; not enforced by the data.
FLIGHT_IDENTITY = [
    "YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "SCHEDULED_DEPARTURE",
]

# The five delay-cause columns, in minutes.
CAUSE_COLUMNS = [
    "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
]

# Default label for a code that the dimension table does not list.
INVALID_CODE_LABEL = "Invalid IATA Code"

# Filter value meaning "no filter".
ALL = "ALL"


def delivered_type(name: str) -> T.DataType:
    return T.StringType() if name in TEXT_COLUMNS else T.IntegerType()


DELIVERED_SCHEMA = T.StructType(
    [T.StructField(c, delivered_type(c), True) for c in DELIVERED_COLUMNS]
)

FLIGHTS_SCHEMA = T.StructType(
    list(DELIVERED_SCHEMA.fields)
    + [T.StructField("SOURCE_FILE", T.StringType(), True),
       T.StructField("LOADED_AT", T.TimestampType(), True)]
)

FLIGHT_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])
