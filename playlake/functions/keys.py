"""Row keys derived from event columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions.timeparts import utc_text


def play_id_md5(session_id, start_second) -> Column:
    """Lower-case md5 hex of the session id text followed by ``yyyy-MM-dd HH:mm:ss``; NULL if either is NULL."""
    s = F.col(session_id) if isinstance(session_id, str) else session_id
    t = F.col(start_second) if isinstance(start_second, str) else start_second
    return F.md5(F.concat(s.cast("string"), utc_text(t, "yyyy-MM-dd HH:mm:ss")))


def hash_bucket(cols: list, buckets: int) -> Column:
    """A stable bucket number in ``[0, buckets)`` from the key columns (xxhash64 depends on the types)."""
    return F.pmod(F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols]), F.lit(buckets)).cast("int")
