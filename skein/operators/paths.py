"""Cheapest routes on a weighted directed graph by frontier Bellman-Ford.

State is one route per (source, node): ``dist, hops, path``.  Routes are
compared lexicographically on ``(dist, hops, path)`` - least total weight,
then fewest edges, then the smallest node sequence compared element-wise -
and this order is kept by extension (appending the same edge to two routes
keeps their order), so the best route's prefix is itself a best route and
the relaxation converges to exactly the chosen routes.

Each round:

1. extends the routes that improved in the previous round (the frontier) by
   every outgoing edge - the frontier is broadcast when its counted size is
   small, otherwise joined against edges pre-partitioned by their join key;
2. keeps the best candidate per (source, node) with ``min(struct(...))``,
   which Spark pre-aggregates per map task, so a hub receiving millions of
   candidates is reduced before the shuffle;
3. compares each candidate with the node's current route and writes the
   improvements as the round's entry in a ``RoundLog``.

The current route of a node is the least of its logged versions (each
improvement is strictly smaller than the last), so state is never rewritten
whole: a round writes only what changed.  Finished rounds survive a stopped
job, and ``shortest_routes`` resumes from the last one.

Negative cycles: an accepted route that returns to a node it already visited
can only be shorter than that node's earlier route if the loop between the
visits has negative weight.  Such a candidate either fails the job or, in
``flag`` mode, freezes the node, which is then reported together with
everything reachable from it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.frontier import RoundLog
from skein.operators.graph import reachable, reverse_edges
from skein.session import materialize, partitioned_copy

KEYS = ["source", "node"]

# Routes carry their node sequence, so a frontier is broadcast only while its
# routes have at most this many nodes in all (8 bytes each).
FRONTIER_BROADCAST_NODES = 4_000_000

ROUTE_SCHEMA = "source bigint, node bigint, dist double, hops int, path array<bigint>, cyc boolean"


class NegativeCycleError(RuntimeError):
    """A negative-weight cycle is reachable, so some distance has no minimum."""


class NoConvergenceError(RuntimeError):
    """The relaxation did not settle within the round limit."""


def seed_routes(spark: SparkSession, sources: Iterable[int] | DataFrame) -> DataFrame:
    """One zero-length route per source: ``source, node, dist, hops, path``."""
    if isinstance(sources, DataFrame):
        ids = sources.select(F.col(sources.columns[0]).cast("bigint").alias("source"))
    else:
        ids = spark.createDataFrame([(int(s),) for s in sources], "source bigint")
    return ids.distinct().select(
        "source", F.col("source").alias("node"), F.lit(0.0).alias("dist"),
        F.lit(0).alias("hops"), F.array(F.col("source")).alias("path"))


def _route(prefix: str = "") -> "F.Column":
    return F.struct(F.col(f"{prefix}dist").alias("dist"), F.col(f"{prefix}hops").alias("hops"),
                    F.col(f"{prefix}path").alias("path"))


def extend_routes(graph: DataFrame, frontier: DataFrame, join_key: str = "src",
                  next_key: str = "dst", reverse: bool = False, limits: DataFrame | None = None) -> DataFrame:
    """Every route of ``frontier`` extended by one edge: candidate routes with ``cyc``
    marking those that return to a node already on the route.  ``limits`` are those of
    ``shortest_routes``."""
    nxt = F.col(f"g.{next_key}")
    extended = (F.array_prepend(F.col("f.path"), nxt) if reverse
                else F.array_append(F.col("f.path"), nxt))
    routes = graph.alias("g").join(frontier.alias("f"), F.col(f"g.{join_key}") == F.col("f.node"))
    if limits is not None:
        routes = routes.join(F.broadcast(limits).alias("l"), F.col("f.source") == F.col("l.source")).where(
            (F.col("f.dist") + F.col("g.weight") + F.col("g.rest") <= F.col("l.limit")) | (F.col("g.open") & F.col("l.open")))
    return routes.select(
        F.col("f.source").alias("source"), nxt.alias("node"),
        (F.col("f.dist") + F.col("g.weight")).alias("dist"),
        (F.col("f.hops") + 1).alias("hops"), extended.alias("path"),
        F.array_contains(F.col("f.path"), nxt).alias("cyc"))


def best_candidates(candidates: DataFrame) -> DataFrame:
    """The least candidate of each (source, node), reduced in map tasks first: ``source, node, best``."""
    return candidates.groupBy(*KEYS).agg(F.min(F.struct("dist", "hops", "path", "cyc")).alias("best"))


def improved_routes(best: DataFrame, history: DataFrame, check_cycles: bool = True) -> DataFrame:
    """Those ``best_candidates`` that beat the current route of their (source, node).

    ``history`` holds every logged version of a route; the least is current.
    It is narrowed to the candidates' keys by a semi-join, broadcast at run
    time when the keys are few.  ``best`` is read twice, so callers keep it.
    A candidate wins when the key is new or it is strictly smaller in
    ``(dist, hops, path)``.
    """
    current = (history.where(~F.col("cyc")).join(best.select(*KEYS), KEYS, "left_semi")
               .groupBy(*KEYS).agg(F.min(_route()).alias("current")))
    better = F.struct("best.dist", "best.hops", "best.path") < F.col("current")
    return best.join(current, KEYS, "left").where(F.col("current").isNull() | better).select(
        *KEYS, "best.dist", "best.hops", "best.path", (F.col("best.cyc") & F.lit(check_cycles)).alias("cyc"))


def shortest_routes(edges: DataFrame, sources: Iterable[int] | DataFrame, log_dir: str, *,
                    reverse: bool = False, max_hops: int | None = None,
                    max_rounds: int | None = None, on_negative_cycle: str = "raise",
                    resume: bool = True, base: DataFrame | None = None,
                    limits: DataFrame | None = None) -> DataFrame:
    """Best route from every source to every node it reaches.

    ``edges`` has ``src, dst, weight``.  With ``reverse`` the search runs
    against the edges and finds the best route from every node *to* each
    source; ``path`` is then written from the node to the source.  With
    ``max_hops`` only walks of at most that many edges count (and repeated
    nodes are allowed).  ``on_negative_cycle`` is ``"raise"`` or ``"flag"``; in
    flag mode the caller reads frozen nodes with ``frozen_nodes(log_dir)``.

    ``sources`` is a list of ids, a one-column DataFrame of ids, or a
    DataFrame of starting routes (with ``path``) to expand first.  ``base``
    holds routes settled earlier (for incremental updates): candidates must
    beat them, and they are part of the result.

    ``limits`` (``source, limit, open``, one row per source) leaves out routes that
    cannot matter: an edge is followed only if the route's weight with it and the
    edge's ``rest`` stays within ``limit``, or if edge and source are both ``open``.

    Returns ``source, node, dist, hops, path`` (``path`` an array of node ids).
    """
    if on_negative_cycle not in ("raise", "flag"):
        raise ValueError("on_negative_cycle must be 'raise' or 'flag'")
    spark = edges.sparkSession
    log = RoundLog(spark, f"{log_dir}/routes", ROUTE_SCHEMA)
    check_cycles = max_hops is None
    join_key, next_key = ("dst", "src") if reverse else ("src", "dst")
    graph = partitioned_copy(edges.select("src", "dst", "weight", *(["rest", "open"] if limits is not None else [])), join_key, "graph")

    last = log.last_finished() if resume else None
    if base is not None:
        base = base.select(*KEYS, "dist", "hops", "path").withColumn("cyc", F.lit(False))
    if last is None:
        if isinstance(sources, DataFrame) and "path" in sources.columns:
            seeds = sources.select(*KEYS, "dist", "hops", "path")
        else:
            seeds = seed_routes(spark, sources)
        frontier = log.write(0, seeds.withColumn("cyc", F.lit(False)))
        r = 0
    else:
        r = last
        frontier = log.read(r)
        if check_cycles and on_negative_cycle == "raise" and not frontier.where("cyc").isEmpty():
            raise NegativeCycleError("a negative-weight cycle is reachable from the sources")
    frontier = frontier.where(~F.col("cyc"))
    size, nodes = frontier.agg(F.count("*"), F.sum(F.size("path"))).first()

    try:
        while size > 0:
            if max_hops is not None and r >= max_hops:
                break
            if max_rounds is not None and r >= max_rounds:
                raise NoConvergenceError(f"routes still improving after {max_rounds} rounds")
            r += 1
            side = F.broadcast(frontier) if nodes <= FRONTIER_BROADCAST_NODES else frontier
            history = log.read_all(upto=r - 1)
            if base is not None:
                history = history.unionByName(base)
            frozen = (history.where("cyc").select(*KEYS)
                      if check_cycles and on_negative_cycle == "flag" else None)
            cand = extend_routes(graph, side, join_key, next_key, reverse, limits)
            if frozen is not None:
                cand = cand.join(frozen, KEYS, "left_anti")
            best = best_candidates(cand).persist()
            improved = improved_routes(best, history, check_cycles)
            delta, counts = log.write(r, improved, live=F.count(F.when(~F.col("cyc"), 1)),
                                      nodes=F.sum(F.size("path")),
                                      looped=F.count(F.when(F.col("cyc"), 1)))
            best.unpersist()
            if counts["looped"] and on_negative_cycle == "raise":
                raise NegativeCycleError("a negative-weight cycle is reachable from the sources")
            frontier = delta.where(~F.col("cyc"))
            size, nodes = counts["live"], counts["nodes"]

    finally:
        graph.unpersist()
    return final_routes(spark, log_dir, base)


def routes_between(edges: DataFrame, hubs: Iterable[int], log_dir: str) -> DataFrame:
    """Best routes between all ordered pairs of ``hubs``, and from each hub to itself.

    Columns are those of ``shortest_routes``.  Searching the whole graph from
    every hub would keep a route per hub and node.  Two searches with one route
    per node come first: from the nearest hub to each node, which also finds
    negative cycles, and from each node to the nearest hub.  Joined at every
    edge, they give walks between hubs, whose weights limit how far each hub's
    own search has to go.
    """
    spark = edges.sparkSession
    hubs = sorted({int(h) for h in hubs})
    edges = materialize(edges.select("src", "dst", "weight"), "edges")
    ids = spark.createDataFrame([(h,) for h in hubs], "node bigint")
    starts = ids.select(F.lit(0).cast("bigint").alias("source"), "node", F.lit(0.0).alias("dist"), F.lit(0).alias("hops"),
                        F.array("node").alias("path"))
    ahead = shortest_routes(edges, starts, f"{log_dir}/from-hubs").select(
        F.col("node").alias("src"), F.col("dist").alias("gone"), F.col("path")[0].alias("first"), F.col("hops").alias("hops_gone"))
    reached = edges.join(ahead.select("src"), "src", "left_semi")
    back = shortest_routes(reached, starts, f"{log_dir}/to-hubs", reverse=True).select(
        F.col("node").alias("dst"), F.col("dist").alias("rest"), F.element_at("path", -1).alias("last"), "hops")
    useful = materialize(edges.join(ahead, "src").join(back, "dst"), "useful-edges")
    walks = useful.where("first != last").groupBy(F.col("first").alias("src"), F.col("last").alias("dst")).agg(
        F.min(F.col("gone") + F.col("weight") + F.col("rest")).alias("weight"))
    known = materialize(shortest_routes(walks, hubs, f"{log_dir}/known", max_hops=len(hubs))
                        .join(useful.select(F.col("src").alias("source")).distinct(), "source", "left_semi")
                        .select("source", "node", "dist"), "known")
    sources = known.select("source").distinct().count()

    # Sums in another order differ by rounding, for which the limits leave room.
    room = useful.agg(F.max(F.abs("weight")) * (F.max("hops") + F.max("hops_gone") + 1) * 1e-9).first()[0] or 0.0
    limits = known.groupBy("source").agg((F.max("dist") + F.lit(room)).alias("limit"), (F.count("*") < len(hubs)).alias("open"))
    # Hubs that some hub has no known walk to: nodes that lead there stay open for it.
    missed = ids.join(known.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") == sources), "node", "left_anti")
    if missed.isEmpty():
        useful = useful.withColumn("open", F.lit(False))
    else:
        leading = reachable(reverse_edges(useful.select("src", "dst")), missed, f"{log_dir}/leading")
        useful = useful.join(leading.select(F.col("node").alias("dst"), F.lit(True).alias("open")), "dst", "left").withColumn(
            "open", F.coalesce("open", F.lit(False)))
    return shortest_routes(useful, hubs, f"{log_dir}/between", limits=materialize(limits, "limits")).join(
        F.broadcast(ids), "node", "left_semi")


def final_routes(spark: SparkSession, log_dir: str, base: DataFrame | None = None) -> DataFrame:
    """The settled routes of a finished run: least logged version per key."""
    log = RoundLog(spark, f"{log_dir}/routes", ROUTE_SCHEMA)
    live = log.read_all().where(~F.col("cyc"))
    if base is not None:
        live = live.unionByName(base.select(*KEYS, "dist", "hops", "path", "cyc"))
    return live.groupBy(*KEYS).agg(F.min(_route()).alias("r")).select(
        *KEYS, "r.dist", F.col("r.hops").cast("int").alias("hops"), "r.path")


def frozen_nodes(spark: SparkSession, log_dir: str) -> DataFrame:
    """``source, node`` of nodes frozen on a negative cycle in a ``flag`` run."""
    log = RoundLog(spark, f"{log_dir}/routes", ROUTE_SCHEMA)
    return log.read_all().where("cyc").select(*KEYS).distinct()


def route_text(path_col: str = "path") -> "F.Column":
    """A route as ids joined by ``->``."""
    return F.array_join(F.col(path_col).cast("array<string>"), "->")


def route_report(routes: DataFrame) -> DataFrame:
    """Reached nodes with their route as text: ``node, dist, hops, route``."""
    return routes.select("node", "dist", "hops", route_text().alias("route"))
