"""Artist ranking by a random walk over which artist listeners move to next within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.parsing import is_play
from playlake.functions.timeparts import event_date
from playlake.operators.ids import dense_ids
from playlake.operators.sequence import position_block, with_next
from playlake.plans import reports
from playlake.session import checkpointed
from playlake.sources import tables

DAMPING = 0.85
TOLERANCE = 1e-12
MAX_ITERATIONS = 1000
CHECKPOINT_EVERY = 3  # a step reads the last one twice, so plans double with each


def moves(plays: DataFrame, graph: list[str]) -> tuple[DataFrame, DataFrame]:
    """Nodes (every artist played) and weighted edges (moves from one play's artist to the next one's) of the
    graph that each value of the ``graph`` columns has."""
    nxt = with_next(plays, [*graph, "sessionId"], ["itemInSession"], position_block("itemInSession"), ["artist"])
    edges = nxt.where(F.col("next_artist").isNotNull()).groupBy(
        *graph, F.col("artist").alias("src"), F.col("next_artist").alias("dst")).agg(F.count(F.lit(1)).alias("w"))
    return plays.select(*graph, "artist").distinct(), edges


def artist_transitions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Nodes and edges of the whole log."""
    plays = reports.events(spark, tables_dir, ["artist", "page"])
    plays = plays.where(is_play("page") & F.col("artist").isNotNull())
    return moves(plays.select("sessionId", "itemInSession", "artist"), [])


def rank_nodes(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tol: float = TOLERANCE,
               max_iter: int = MAX_ITERATIONS) -> DataFrame:
    """Stationary scores of the damped walk over one graph, see :func:`rank_each_graph`."""
    whole = F.lit(0).alias("_graph")
    return rank_each_graph(nodes.select("*", whole), edges.select("*", whole), "_graph", damping, tol, max_iter).select("artist", "score")


def rank_each_graph(nodes: DataFrame, edges: DataFrame, graph: str, damping: float = DAMPING,
                    tol: float = TOLERANCE, max_iter: int = MAX_ITERATIONS) -> DataFrame:
    """Stationary scores of the damped walk; dangling nodes spread their score evenly. Scores sum to 1.

    Each value of the ``graph`` column has a graph of its own, and all advance together until the last has settled.
    Edges and scores are numbered and stay where they are, dealt by node. A step moves only what changed: the last
    change of each score, passed along the edges and summed per target. Changes too small to matter, together
    under a thousandth of ``tol``, are not passed on, so settled parts of a graph cost nothing more. Two numbers per graph and
    step (total change, dangling mass) go to the driver. Lineage is cut with a reliable checkpoint every few steps.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = checkpointed(dense_ids(nodes, [graph, "artist"], "node"))
    ends = [numbered.select(graph, F.col("artist").alias(end), F.col("node").alias(f"{end}_node")) for end in ("src", "dst")]
    out_w = edges.groupBy(graph, "src").agg(F.sum("w").alias("out_weight"))
    probs = checkpointed(edges.join(out_w, [graph, "src"]).join(ends[0], [graph, "src"]).join(ends[1], [graph, "dst"]).select(
        F.col("src_node").alias("node"), "dst_node", (F.col("w") / F.col("out_weight")).alias("p"))).repartition(parts, "node").persist()
    leaving = probs.select("node", F.lit(False).alias("dangling")).distinct()
    sizes = numbered.groupBy(graph).agg(F.count(F.lit(1)).alias("n"))
    start = checkpointed(numbered.join(leaving, "node", "left").join(sizes, graph).select(
        "node", graph, "n", F.coalesce("dangling", F.lit(True)).alias("dangling"), (1 / F.col("n")).alias("score")))
    scores = start.withColumn("change", F.col("score")).repartition(parts, "node").persist()
    lost = F.coalesce(F.sum(F.when(F.col("dangling"), F.col("change"))), F.lit(0.0)).alias("lost")
    stats = scores.groupBy(graph).agg(lost).collect()
    for i in range(max_iter if stats else 0):
        spread = F.create_map(*(F.lit(x) for r in stats for x in (r[graph], r["lost"])))[F.col(graph)]
        moved = scores.where(F.abs("change") * F.col("n") > tol / 1000).select("node", "change")
        flow = probs.join(moved, "node").groupBy(F.col("dst_node").alias("node")).agg(F.sum(F.col("change") * F.col("p")).alias("inflow"))
        change = damping * (F.coalesce("inflow", F.lit(0.0)) + spread / F.col("n"))
        if i == 0:
            change = (1 - damping) / F.col("n") + change - F.col("score")
        new = scores.drop("change").join(flow, "node", "left").withColumn("change", change).select(
            "node", graph, "n", "dangling", (F.col("score") + F.col("change")).alias("score"), "change")
        new = (checkpointed(new).repartition(parts, "node") if (i + 1) % CHECKPOINT_EVERY == 0 else new).persist()
        stats = new.groupBy(graph).agg(F.sum(F.abs("change")).alias("delta"), lost).collect()
        scores.unpersist()
        scores = new
        delta = max(r["delta"] for r in stats)
        if delta < tol:
            break
    else:
        if stats:
            raise RuntimeError(f"scores still change by {delta} after {max_iter} steps")
    probs.unpersist()
    return numbered.join(scores.select("node", "score"), "node").select(graph, "artist", "score")


def artist_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists ranked by the stationary random walk over within-session artist moves."""
    nodes, edges = artist_transitions(spark, tables_dir)
    return rank_nodes(nodes, edges)


def artist_transition_rank_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same ranking for each calendar week (from Monday, UTC) on its own.

    Copies of a play count once, by the lowest time, then the lowest artist, a missing one last.
    """
    copy = F.struct("ts", F.col("artist").isNull().alias("unknown"), "artist")
    plays = (tables.play_log(spark, tables_dir).where(is_play("page"))
             .groupBy("sessionId", "itemInSession").agg(F.min(copy).alias("_first"))
             .select(F.trunc(event_date("_first.ts"), "week").alias("week_start"), "sessionId", "itemInSession",
                     "_first.artist").where(F.col("artist").isNotNull()))
    nodes, edges = moves(plays, ["week_start"])
    return rank_each_graph(nodes, edges, "week_start")
