"""Schemas of the inputs and of the tables the loads produce.

Declaring schemas keeps scans from inferring types (a job per read at scale) and pins the types
that joins and hashes depend on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Activity event fields in log order (the 18 keys of a log line).
EVENT_FIELDS = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.IntegerType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.DoubleType()),
    ("sessionId", T.IntegerType()),
    ("song", T.StringType()),
    ("status", T.IntegerType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.StringType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])

# play_log: the typed log, one row per line of a JSON-lines file, with the file it came from.
PLAY_LOG_COLUMNS = ["src_file"] + EVENT_COLUMNS
PLAY_LOG_SCHEMA = T.StructType([T.StructField("src_file", T.StringType())] + list(EVENT_SCHEMA.fields))

# Song catalogue record fields (one JSON object per file).
SONG_FIELDS = [
    ("num_songs", T.IntegerType()),
    ("artist_id", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
    ("artist_location", T.StringType()),
    ("artist_name", T.StringType()),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("duration", T.DoubleType()),
    ("year", T.IntegerType()),
]
SONG_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SONG_FIELDS])
SONG_RECORD_SCHEMA = T.StructType(list(SONG_SCHEMA.fields) + [T.StructField("src_file", T.StringType())])

# The 17 fields of a raw event CSV file, in file order, all read as text.
CSV_EVENT_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
]
CSV_EVENT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in CSV_EVENT_FIELDS])

# The eleven fields the keyed query tables need, in compact-file order.
COMPACT_FIELDS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "sessionId", "song", "userId",
]

# Numeric CSV fields and their target types.
CSV_INT_FIELDS = ["itemInSession", "sessionId", "status", "userId"]
CSV_LONG_FIELDS = ["ts"]
CSV_DOUBLE_FIELDS = ["length", "registration"]

KNOWN_USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("level", T.StringType()),
])

# Star schema columns shared by every fact variant.
FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
SONG_DIM_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_DIM_COLUMNS = ["artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]
USER_DIM_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
TIME_DIM_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]

# Staging text width (bytes) of the warehouse's bare varchar columns.
STAGING_TEXT_BYTES = 256

PLAY_PAGE = "NextSong"
