"""Declared schemas of the inputs and of the four published tables.

Reading with a declared schema avoids an inference pass over every source
and pins the types that the operators rely on.  The table schemas list the
columns in load order, because staged CSV is loaded by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

FLIGHT_RECORDS = T.StructType(
    [
        T.StructField("fl_date", T.DateType()),
        T.StructField("op_carrier", T.StringType()),
        T.StructField("op_carrier_fl_num", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("crs_dep_time", T.IntegerType()),
        T.StructField("dep_time", T.IntegerType()),
        T.StructField("dep_delay", T.DoubleType()),
        T.StructField("taxi_out", T.DoubleType()),
        T.StructField("taxi_in", T.DoubleType()),
        T.StructField("crs_arr_time", T.IntegerType()),
        T.StructField("arr_time", T.IntegerType()),
        T.StructField("arr_delay", T.DoubleType()),
        T.StructField("cancelled", T.DoubleType()),
        T.StructField("cancellation_code", T.StringType()),
        T.StructField("diverted", T.DoubleType()),
        T.StructField("crs_elapsed_time", T.DoubleType()),
        T.StructField("actual_elapsed_time", T.DoubleType()),
        T.StructField("air_time", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("carrier_delay", T.DoubleType()),
        T.StructField("weather_delay", T.DoubleType()),
        T.StructField("nas_delay", T.DoubleType()),
        T.StructField("security_delay", T.DoubleType()),
        T.StructField("late_aircraft_delay", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

FLIGHT_COLUMNS = [f.name for f in FLIGHT_RECORDS.fields]

WEATHER_STATIONS = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("ll", T.ArrayType(T.DoubleType())),
        T.StructField("elev", T.DoubleType()),
        T.StructField("sids", T.ArrayType(T.StringType())),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)

WEATHER_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_sids", T.StringType()),
        T.StructField("sdate", T.DateType()),
        T.StructField("edate", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# One station entry of a multi-station precipitation response.
STATION_META = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("ll", T.ArrayType(T.DoubleType())),
        T.StructField("elev", T.DoubleType()),
        T.StructField("sids", T.ArrayType(T.StringType())),
    ]
)

STATION_ENTRY = T.StructType(
    [
        T.StructField("meta", STATION_META),
        # [day][element]; element 0 is precipitation, as text
        T.StructField("data", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

# The body of a good response: a data array of stations.
RESPONSE_DATA = T.StructType([T.StructField("data", T.ArrayType(STATION_ENTRY))])

# A whole response body: a data array of stations, or an error message.
RESPONSE_BODY = T.StructType([*RESPONSE_DATA, T.StructField("error", T.StringType())])

OBSERVATIONS = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("faa", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("elev", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_of_year", T.IntegerType()),
        T.StructField("pcpn_raw", T.StringType()),
        T.StructField("pcpn", T.DoubleType()),
        T.StructField("response_id", T.LongType()),
    ]
)

OBSERVATION_COLUMNS = [f.name for f in OBSERVATIONS.fields]

ROUTE_DAY_MEASURES = [
    "sum_delays_arrival",
    "sum_delays_weather",
    "qty_flights",
    "scheduled_el_time",
    "actual_el_time",
    "actual_vs_sch_time",
    "sum_cancelled",
    "sum_diverted",
    "delays_above_30",
    "delays_above_15perc",
    "count_weather_canc",
]

# The four star-schema tables as built in DataFrames (wide types) ...
FLIGHTS_TABLE = T.StructType(
    [
        T.StructField("carrier", T.StringType()),
        T.StructField("fl_num", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("crs_dep_time", T.IntegerType()),
        T.StructField("crs_arr_time", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("first_flight_in_ds", T.DateType()),
        T.StructField("last_flight_in_ds", T.DateType()),
    ]
)

DATES_TABLE = T.StructType(
    [
        T.StructField("fl_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
    ]
)

AIRPORTS_TABLE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("faa", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("elev", T.DoubleType()),
    ]
)

FACT_TABLE = T.StructType(
    [
        T.StructField("fl_date", T.DateType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("sum_delays_arrival", T.DoubleType()),
        T.StructField("sum_delays_weather", T.DoubleType()),
        T.StructField("qty_flights", T.LongType()),
        T.StructField("scheduled_el_time", T.DoubleType()),
        T.StructField("actual_el_time", T.DoubleType()),
        T.StructField("actual_vs_sch_time", T.DoubleType()),
        T.StructField("sum_cancelled", T.DoubleType()),
        T.StructField("sum_diverted", T.DoubleType()),
        T.StructField("delays_above_30", T.LongType()),
        T.StructField("delays_above_15perc", T.LongType()),
        T.StructField("count_weather_canc", T.LongType()),
        T.StructField("pcpn_dep", T.DoubleType()),
        T.StructField("pcpn_arr", T.DoubleType()),
    ]
)

STAR_TABLES = {
    "flights": FLIGHTS_TABLE,
    "dates": DATES_TABLE,
    "airports": AIRPORTS_TABLE,
    "final_dataset": FACT_TABLE,
}

# Load order of the warehouse tables.
LOAD_ORDER = ["flights", "dates", "airports", "final_dataset"]

# ... and as declared in the warehouse: codes are bounded text, and measures
# are narrowed to 4-byte floats except the flight count.
WAREHOUSE_DDL = {
    "flights": (
        "carrier VARCHAR(2), fl_num INT, origin VARCHAR(3), dest VARCHAR(3), "
        "crs_dep_time INT, crs_arr_time INT, weekday INT, "
        "first_flight_in_ds DATE, last_flight_in_ds DATE"
    ),
    "dates": (
        "fl_date DATE, year INT, month INT, day INT, week_of_year INT, day_of_week INT"
    ),
    "airports": (
        "name STRING, faa VARCHAR(3), state VARCHAR(2), long FLOAT, lat FLOAT, elev FLOAT"
    ),
    "final_dataset": (
        "fl_date DATE, origin VARCHAR(3), dest VARCHAR(3), sum_delays_arrival FLOAT, "
        "sum_delays_weather FLOAT, qty_flights INT, scheduled_el_time FLOAT, "
        "actual_el_time FLOAT, actual_vs_sch_time FLOAT, sum_cancelled FLOAT, "
        "sum_diverted FLOAT, delays_above_30 FLOAT, delays_above_15perc FLOAT, "
        "count_weather_canc FLOAT, pcpn_dep FLOAT, pcpn_arr FLOAT"
    ),
}

# Declared maximum length of each bounded code column, per table.
CODE_LENGTHS = {
    "flights": {"carrier": 2, "origin": 3, "dest": 3},
    "dates": {},
    "airports": {"faa": 3, "state": 2},
    "final_dataset": {"origin": 3, "dest": 3},
}

# Natural keys of the tables; the airports table has none.
TABLE_KEYS = {
    "flights": [
        "carrier", "fl_num", "origin", "dest", "crs_dep_time", "crs_arr_time", "weekday",
    ],
    "dates": ["fl_date"],
    "airports": None,
    "final_dataset": ["fl_date", "origin", "dest"],
}
