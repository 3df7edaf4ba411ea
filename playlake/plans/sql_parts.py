"""Shared fragments of the SQL statements that state, for DuckDB, what several jobs return.

They are composed into the per-job SQL constants beside each job and used by the tests to check
the Spark results row for row.
"""

# userId as an integer when it is one or more ASCII digits, else NULL.
USER_ID = "CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END"

# Epoch ms as a timestamp with milliseconds; cut down to the whole second.
TS_MS = "epoch_ms(ts)"
TS_SECOND = "epoch_ms(ts - ts % 1000)"

# First catalogue record per song id and per artist id, lowest src_file first; records of one file
# that still tie are ordered by their values, NULL first.
FIRST_SONGS = """first_songs AS (
    SELECT song_id, title, artist_id, year, duration FROM (
        SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY src_file, title NULLS FIRST,
            artist_id NULLS FIRST, year NULLS FIRST, duration NULLS FIRST) AS rn FROM song_records
    ) WHERE rn = 1)"""
FIRST_ARTISTS = """first_artists AS (
    SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY src_file, artist_name NULLS FIRST,
            artist_location NULLS FIRST, artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
        FROM song_records
    ) WHERE rn = 1)"""

# The first-match fact: distinct plays left-joined to the lowest matching song id.
FIRST_MATCH_FACT = f"""{FIRST_SONGS},
{FIRST_ARTISTS},
lookup AS (
    SELECT s.title, a.artist_name, s.duration, min(s.song_id) AS song_id, arg_min(s.artist_id, s.song_id) AS artist_id
    FROM first_songs s JOIN first_artists a ON s.artist_id = a.artist_id
    GROUP BY s.title, a.artist_name, s.duration),
plays AS (SELECT DISTINCT * FROM play_log WHERE page = 'NextSong'),
fact AS (
    SELECT {TS_MS} AS start_time, {USER_ID} AS user_id, p.level, l.song_id, l.artist_id,
           p.sessionId AS session_id, p.location, p.userAgent AS user_agent
    FROM plays p LEFT JOIN lookup l
      ON p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration)"""


def distinct_events(*columns: str) -> str:
    """``events``: one row per (sessionId, itemInSession), the copy of the lowest file (then values) winning."""
    return f"""events AS (
    SELECT sessionId, itemInSession, {", ".join(columns)} FROM (
        SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY src_file,
            {", ".join(c + " NULLS FIRST" for c in columns)}) AS rn FROM play_log
    ) WHERE rn = 1)"""


# Date in a log file name (YYYY-MM-DD).
FILE_DATE = "TRY_CAST(regexp_extract(src_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)"
