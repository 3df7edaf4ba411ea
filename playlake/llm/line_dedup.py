"""Drop long lines that many documents share, keeping them in one document.

Lines are normalised and hashed to 128 bits, documents are counted per hash, and only the positions of
lines to drop travel back to their documents, so texts are shuffled once and the copies of a very common line are
dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.texts import ASCII_SPACE, ascii_lower, documents, with_text
from playlake.operators.spread import spread_join

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Positions of the lines to drop: one row (doc_id, dropped array<int>) per document that loses any.

    A line's key is the line without outer ASCII white space, A-Z lower-cased. Keys of at least
    ``min_chars`` code points in at least ``min_documents`` documents lose all lines except those of the
    largest doc_id that holds the key.
    """
    def key(line: Column) -> Column:
        return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))

    def hashed(frame: DataFrame) -> DataFrame:
        long_keys = frame.where(F.length("key") >= min_chars)
        return long_keys.withColumns({"h1": F.xxhash64("key"), "h2": F.xxhash64(F.lit(1), "key")}).drop("key")

    per_document = F.array_distinct(F.transform(
        F.filter(_lines(F.col("text")), lambda line: F.length(line) >= min_chars), key))
    holders = (hashed(docs.select("doc_id", F.explode(per_document).alias("key")))
               .groupBy("h1", "h2").agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper"))
               .where(F.col("holders") >= min_documents).select("h1", "h2", "keeper"))
    lines = hashed(docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("position", "line"))
                   .where(F.length("line") >= min_chars).select("doc_id", "position", key(F.col("line")).alias("key")))
    return (spread_join(lines, holders, ["h1", "h2"], copies=8).where(F.col("doc_id") < F.col("keeper"))
            .groupBy("doc_id").agg(F.collect_set("position").alias("dropped")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS, counts: tuple[str, str] | None = ("n_lines", "n_dropped")) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus two columns that ``counts`` names, replacing any of
    these names: lines before, and dropped lines. With None only the text changes.

    A null or empty text is one empty line and stays as it is. ``doc_id`` is expected to be unique: each
    row counts as a document, and exact repeats of a row get the same result. Rows without a doc_id are
    left alone and support no count. Other columns pass through.
    """
    dropped = repeated_lines(docs.where(F.col("doc_id").isNotNull()), min_chars, min_documents)
    lines = _lines(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped"))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    joined = docs.join(dropped.withColumnRenamed("dropped", "_dropped"), "doc_id", "left")
    if counts:
        joined = joined.withColumns({counts[0]: F.size(lines).cast("long"),
                                     counts[1]: F.coalesce(F.size("_dropped"), F.lit(0)).cast("long")})
    return with_text(joined, text).drop("_dropped")


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, dropped lines, and the digest of the text that stays."""
    out = drop_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped",
                      F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
