"""Find personal data in texts, and the nearby words that would give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. Removing only those may not
be enough: a word that appears hardly anywhere but in texts with one address tells who is meant. So all words
of a text with a protected value are judged by information content: with document counts over the whole corpus, the
pointwise mutual information of word and value, as a share of the value's own information, says how much
of the value the word discloses. Words above one threshold are generalised, above a higher one removed.

Only DataFrame functions are used. Spans count code points, the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.texts import documents
from playlake.session import checkpointed

# Possessive quantifiers and the look-behind keep the search linear on very long runs of characters; they
# find what the plain patterns find. \G admits a match that starts right where the last one ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_VALUE = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
KINDS = ("email", "ip", "card", "phone")

WORD = r"[\p{L}\p{N}]+"
PART = r"(?s).{1,2000}[\p{L}\p{N}]*+"  # cuts a text between words, so that long ones are searched in linear time
MIN_WORD_CHARS = 3
SHORT_NAMES = r"^(?:\p{IsHan}|\p{IsHangul}|\p{IsHiragana}|\p{IsKatakana}){2}$"  # scripts in which two characters make a name
PRIOR_TEXTS = 6
GENERALISE = 0.6
REMOVE = 0.85

SPAN = "struct<kind:string,start:int,end:int,value:string>"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of ``pattern`` from left to right as an array of spans."""
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def place(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.when(piece["value"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(pieces, nothing, place, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_spans(text: Column) -> Column:
    """Spans of all pattern matches that pass their checks, by kind, then start."""

    def checked(needs: Column, pattern: str, kind: str, test) -> Column:
        found = F.filter(matches(text, pattern, kind), lambda span: test(span["value"]))
        return F.when(needs, found).otherwise(F.array().cast(f"array<{SPAN}>"))

    digit = text.rlike("[0-9]")
    return F.concat(
        checked(F.contains(text, F.lit("@")), EMAIL, "email", lambda v: F.lit(True)),
        checked(digit & F.contains(text, F.lit(".")), IP, "ip", lambda v: v.rlike(IP_VALUE)),
        checked(digit, CARD, "card", lambda v: F.length(_digits(v)).between(16, 19) & F.call_function("luhn_check", _digits(v))),
        checked(F.contains(text, F.lit("+")), PHONE, "phone", lambda v: F.length(_digits(v)).between(8, 15)))


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")]


def _holders(found: DataFrame) -> DataFrame:
    """The texts of each protected value: text key, copies, value (v1, v2), number of documents with the value.

    Values that stand in exactly the same texts have equal counts with every word. They are judged as one, named by
    those texts, so a long list of addresses costs no more than a single one.
    """
    value = F.col("span.value")
    entity = F.when(F.col("span.kind") == "email", F.lower(value)).otherwise(_digits(value))
    held = found.select("h1", "h2", "copies", F.explode("spans").alias("span")).select(
        "h1", "h2", "copies", F.xxhash64("span.kind", entity).alias("entity")).distinct()
    values = held.groupBy("entity").agg(F.bit_xor("h1").alias("v1"), F.bit_xor("h2").alias("v2"), F.sum("copies").alias("n_value"))
    return held.join(values, "entity").select("h1", "h2", "copies", "v1", "v2", "n_value").distinct()


def _terms(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))


def disclosing_words(texts: DataFrame, found: DataFrame) -> DataFrame:
    """(h1, h2, term, disclosure): how much of a protected value's information each word of its texts reveals, for
    words that reveal at least ``GENERALISE``; the highest share where a text has several values.

    Counts are of documents in the whole corpus. Every pair is judged. So that a chance meeting in one text weighs
    less than a steady one, how often the value stands with the word is estimated as if ``PRIOR_TEXTS`` more
    texts had the word, and the value as often as all texts do. Copies of a text are no further evidence.
    """
    total = F.lit(float(texts.count()))
    holders = checkpointed(_holders(found))
    usual = F.col("n_value") / total
    # The estimate lies between n_value / n_term and the usual share, so a word in more documents than this
    # can't reach the threshold. Leaving it out early changes no result.
    reach = F.col("n_value") * F.pow(usual, F.lit(GENERALISE - 1)) * 1.000001
    most = holders.agg(F.max(reach)).first()[0] or 0.0
    long_enough = (F.length("term") >= MIN_WORD_CHARS) | ((F.length("term") == 2) & F.col("term").rlike(SHORT_NAMES))
    terms = (texts.select(F.explode(_terms(F.col("text"))).alias("term")).where(long_enough)
             .groupBy("term").agg(F.count("*").alias("n_term")).where(F.col("n_term") <= most))
    words = found.select("h1", "h2", F.explode(_terms(F.col("text"))).alias("term")).where(long_enough)
    met = checkpointed(words.join(terms, "term").join(holders, ["h1", "h2"]).where(F.col("n_term") <= reach))
    prior = PRIOR_TEXTS * F.col("both") / F.col("texts")
    shared = F.log2((F.col("both") + prior * usual) / (F.col("n_term") + prior) / usual)
    verdicts = (met.groupBy("v1", "v2", "term", "n_term", "n_value").agg(F.sum("copies").alias("both"), F.count("*").alias("texts"))
                .where(usual < 1).select("v1", "v2", "term", (shared / -F.log2(usual)).alias("disclosure"))
                .where(F.col("disclosure") >= GENERALISE))
    return met.join(verdicts, ["v1", "v2", "term"]).groupBy("h1", "h2", "term").agg(F.max("disclosure").alias("disclosure"))


def _places(found: DataFrame) -> DataFrame:
    """Where each word of the texts stands: text key, term, start, end."""
    parts = found.select("h1", "h2", F.explode(matches(F.col("text"), PART, "part")).alias("part"))
    return parts.select("h1", "h2", "part.start", F.explode(matches(F.col("part.value"), WORD, "term")).alias("word")).select(
        "h1", "h2", F.lower("word.value").alias("term"), (F.col("start") + F.col("word.start")).alias("start"),
        (F.col("start") + F.col("word.end")).alias("end"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``spans`` (kind, start, end, value) and ``clean_text`` with the spans blanked.

    ``spans`` lists the pattern matches by kind and start, then words that disclose them: ``general``
    ones give way to a placeholder, ``removed`` ones vanish. A null text has no spans and stays null. Equal texts
    have equal spans, so ids may be null or repeated.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    found = checkpointed(
        texts.where(text.rlike("[@0-9]")).select("text", base_spans(text).alias("spans")).where(F.size("spans") > 0)
        .select(*_text_key(text), "text", "spans")
        .groupBy("h1", "h2").agg(F.count("*").alias("copies"), F.first("text").alias("text"), F.first("spans").alias("spans")))
    kind = F.when(F.col("disclosure") >= REMOVE, "removed").otherwise("general")
    told = (_places(found).join(disclosing_words(texts, found), ["h1", "h2", "term"])
            .groupBy("h1", "h2").agg(F.sort_array(F.collect_list(
                F.struct(kind.alias("kind"), "start", "end", F.col("term").alias("value")))).alias("words")))
    apart = F.filter("words", lambda w: ~F.exists("spans", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    marks = found.join(told, ["h1", "h2"], "left").select(
        F.col("h1").alias("_h1"), F.col("h2").alias("_h2"),
        F.concat("spans", F.coalesce(apart, F.array().cast(f"array<{SPAN}>"))).alias("_spans"))
    keys = _text_key(F.coalesce("text", F.lit("")))
    out = docs.join(marks, (keys[0] == F.col("_h1")) & (keys[1] == F.col("_h2")), "left")
    out = out.withColumn("spans", F.coalesce("_spans", F.array().cast(f"array<{SPAN}>"))).drop("_h1", "_h2", "_spans")
    return out.withColumn("clean_text", _blanked(F.col("text"), F.col("spans")))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with every span replaced; spans that overlap become one gap under the first one's name."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(done: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "removed", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        fresh = F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), label)
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], fresh).otherwise(done["text"]).alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = F.aggregate(ordered, begin, cut,
                       lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(rest)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind, where it stands, and the words that disclose it."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = sanitise(documents(spark, tables_dir).select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
