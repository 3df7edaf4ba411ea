"""Audit how the sources of a corpus differ in their words, language by language.

Texts are cut at white space into chunks ("(the", "the,"), of which a corpus has far fewer than words in running
text. Documents are packed into blocks, and each block counts its chunks per document. Only the blocks' lists of chunks
are shuffled: every chunk that occurs anywhere is cut into its terms once, and the terms go back to the
blocks that have the chunk. There a document that has a term in several chunks still counts once, so
that numbers of documents are exact, and a very common word costs one row a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.operators.spread import spread_join
from playlake.llm.texts import documents, slices, stored

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"  # letters A-Z and a-z, and everything beyond ASCII
MARKS = "".join(chr(c) for c in range(128) if not chr(c).isalpha())
MIN_DOCUMENTS = 30
SMOOTHING = 5
SHARE = 1_000_000_000
TOP_TERMS = 50
BLOCK_BYTES = 32_000_000
BLOCK_DOCS = 2**15  # a document's number in its block fits two bytes
CELLS = 1 << 20

_BLOCK = ("block long, langs array<string>, sources array<string>, groups array<int>, chunks array<string>, "
          "holders array<int>, docs array<short>, counts array<int>")


def _one(values: np.ndarray | pa.Array) -> pa.Array:
    """A column of one row that holds all values as a list."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a block of documents: its chunks, for each how many documents hold it, then those documents and counts."""
    short = (batch.slice(low, BLOCK_DOCS) for batch in batches for low in range(0, batch.num_rows, BLOCK_DOCS))
    for number, batch in enumerate(slices(short, most=BLOCK_BYTES)):
        lang, source, text = batch.columns
        groups = pa.StructArray.from_arrays([lang.dictionary_encode().indices, source.dictionary_encode().indices], ["l", "s"])
        pair = groups.field(0).to_numpy().astype(np.int64) * batch.num_rows + groups.field(1).to_numpy()
        _, first, group = np.unique(pair, return_index=True, return_inverse=True)
        words = pc.ascii_split_whitespace(text)
        written = pc.list_flatten(words).dictionary_encode()
        # Chunks that differ only in case and outer marks have the same terms.
        coded = pc.utf8_trim(pc.ascii_lower(written.dictionary), MARKS).dictionary_encode()
        held = coded.indices.to_numpy().astype(np.int64)[written.indices.to_numpy()] * batch.num_rows + pc.list_parent_indices(words).to_numpy()
        held, counts = np.unique(held, return_counts=True)
        chunk, doc = np.divmod(held, batch.num_rows)
        yield pa.RecordBatch.from_arrays([
            pa.array([TaskContext.get().partitionId() << 32 | number]), _one(lang.take(first)), _one(source.take(first)), _one(group.astype(np.int32)),
            _one(coded.dictionary), _one(np.bincount(chunk, minlength=len(coded.dictionary)).astype(np.int32)),
            _one(doc.astype(np.int16)), _one(counts.astype(np.int32))],
            names=["block", "langs", "sources", "groups", "chunks", "holders", "docs", "counts"])


def _count(blocks: pa.Table, terms: pa.Table) -> pa.Table:
    """Documents and occurrences of each term in each group of one block, from the terms of its chunks."""
    block = {c: blocks.column(c).combine_chunks().flatten() for c in blocks.column_names if c != "block"}
    group, holders, docs, counts = (block[c].to_numpy() for c in ("groups", "holders", "docs", "counts"))
    coded = terms.column("term").combine_chunks().dictionary_encode()
    place = terms.column("place").to_numpy()
    size = holders[place].astype(np.int64)
    begin = (np.cumsum(holders, dtype=np.int64) - holders)[place]
    at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
    held = np.repeat(coded.indices.to_numpy().astype(np.int64), size) * len(group) + docs[at]
    held, where = np.unique(held, return_inverse=True)
    times = np.bincount(where, weights=counts[at], minlength=len(held))
    term, doc = np.divmod(held, len(group))
    found, where = np.unique(term * len(group) + group[doc], return_inverse=True)
    term, part = np.divmod(found, len(group))
    return pa.table({
        "lang": block["langs"].take(part), "source": block["sources"].take(part), "term": coded.dictionary.take(term),
        "documents": np.bincount(where, minlength=len(found)).astype(np.int64),
        "occurrences": np.bincount(where, weights=times, minlength=len(found)).astype(np.int64)})


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, term, documents, occurrences, lang_occurrences) for terms in ``min_documents`` documents of the language.

    Terms are runs of letters, where all characters beyond ASCII count as letters; only A-Z is lower-cased. Every row
    is a document. A null text, lang or source counts as empty, and other columns play no part.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    blocks = stored(texts.mapInArrow(_pack, _BLOCK), "chunks", rows_at_once=1)
    held = blocks.select(F.col("block").alias("of"), F.posexplode(F.arrays_zip("chunks", "holders")).alias("place", "held")).select(
        "of", "place", F.col("held.chunks").alias("chunk"), F.col("held.holders").alias("holders"))
    chunks = held.groupBy("chunk").agg(F.sum("holders").alias("holders"))
    cut = stored(chunks.select("chunk", "holders", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term")), "cut")
    # A term is in no more documents than its chunks are, which rules out most rare terms early.
    common = cut.groupBy("term").agg(F.sum("holders").alias("most")).where(F.col("most") >= min_documents).select("term")
    terms = held.join(spread_join(cut.select("chunk", "term"), common, ["term"], copies=8), "chunk").select("of", "place", "term")
    counted = blocks.groupBy("block").cogroup(terms.groupBy("of")).applyInArrow(
        _count, "lang string, source string, term string, documents long, occurrences long")
    # Dealt by language and term, the rows needn't move again for the sums over a language.
    totals = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
    everywhere = Window.partitionBy("lang", "term")
    return totals.withColumns({"_all": F.sum("documents").over(everywhere), "lang_occurrences": F.sum("occurrences").over(everywhere)}).where(
        F.col("_all") >= min_documents).drop("_all")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, one at least; in decimals, as the product may not fit a long."""
    above = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SHARE)
    return F.call_function("div", above, (total + terms * SMOOTHING).cast("decimal(20,0)")) + 1


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the terms of each batch, the sum of absolute differences between the shares of each two sources of a language."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        of = langs.indices.to_numpy()
        for code, lang in enumerate(langs.dictionary):
            rows = batch.take(pa.array(np.flatnonzero(of == code)))
            absent = np.array(rows.column("absent")[0].as_py())
            sums = np.zeros((len(absent), len(absent)), dtype=np.int64)
            step = max(1, CELLS // len(absent))
            for low in range(0, rows.num_rows, step):
                some = rows.slice(low, step)
                places, shares = some.column("places"), some.column("shares")
                table = np.tile(absent, (some.num_rows, 1))
                table[pc.list_parent_indices(places).to_numpy(), places.flatten().to_numpy()] = shares.flatten().to_numpy()
                for i in range(len(absent)):
                    sums[i] += np.abs(table - table[:, i:i + 1]).sum(0)
            a, b = np.indices(sums.shape)
            yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * sums.size), pa.array(a.ravel(), pa.int32()),
                                              pa.array(b.ravel(), pa.int32()), pa.array(sums.ravel())], names=["lang", "a", "b", "value"])


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how a source's words differ from other sources and from its language.

    Part ``pair`` ranks the other sources of the language by the summed differences between the shares of
    all terms; so it has a row for each two sources, also for a language without any term. Part ``term`` ranks the ``top`` terms that the
    source uses more than its language does. The largest value comes first, ties in the order of the item's bytes.
    """
    counts = stored(term_counts(docs, min_documents), "terms")
    named = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    sizes = counts.groupBy("lang", "source").agg(F.sum("occurrences").alias("size"))
    langs = counts.select("lang", "term", "lang_occurrences").distinct().groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("lang_occurrences").alias("lang_size"))
    groups = stored(
        named.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["size", "terms", "lang_size"])
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "sources")

    scored = spread_join(counts, groups, ["lang", "source"]).withColumn(
        "p", _share(F.col("occurrences"), F.col("size"), F.col("terms")))
    above = F.col("p") - _share(F.col("lang_occurrences"), F.col("lang_size"), F.col("terms"))
    special = scored.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")

    absent = groups.where("terms > 0").groupBy("lang").agg(F.sort_array(F.collect_list(F.struct(
        "place", _share(F.lit(0), F.col("size"), F.col("terms")).alias("p")))).alias("absent")).select("lang", "absent.p")
    words = scored.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("held")).select(
        "lang", F.col("held.place").alias("places"), F.col("held.p").alias("shares"))
    apart = spread_join(words, absent.withColumnRenamed("p", "absent"), ["lang"]).mapInArrow(
        _distances, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    sources = groups.select("lang", "source", F.col("place").alias("a"))
    pairs = sources.join(sources.select("lang", F.col("source").alias("item"), F.col("a").alias("b")), "lang").where("a <> b").join(
        apart, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(special.withColumn("rank", rank).where(F.col("rank") <= top))


def divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ from each other and from their language."""
    return divergence(documents(spark, tables_dir).select("lang", "source", "text"))
