"""Graph jobs over the link feed, the weighted edge feed and the order graph.

Link and edge lines are parsed as in ``skein.plans.ingest``: each ``line_id``
once, malformed lines ignored (and quarantined where the job writes files).
Shortest-route jobs keep their round state in a folder below the shared
checkpoint root unless the caller passes ``state_dir``; a rerun with the same
``state_dir`` resumes from the last finished round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import graph as gr
from skein.operators import paths as sp
from skein.operators.components import connected_components
from skein.operators.pagerank import pagerank
from skein.operators.ranking import top_k
from skein.session import fresh_folder, is_folder, materialize, read_table, shared_root, written
from skein.sources.feeds import parse_edges, parse_links
from skein.sources.shared import order_graph_edges
from skein.sources.textfiles import write_report


def links_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_links(read_table(spark, tables_dir, "link_lines")).good


def edges_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_edges(read_table(spark, tables_dir, "edge_lines")).good


def reversed_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every good link flipped: ``line_id, src, dst`` with ``src`` the line's dst."""
    return gr.reverse_edges(links_of(spark, tables_dir).select("line_id", "src", "dst"))


def out_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, targets`` for every node with outgoing links."""
    return gr.out_neighbors(links_of(spark, tables_dir))


def in_neighbor_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``node, sources`` for every node with incoming links, sources ascending.

    Bad lines go to ``out_dir/quarantine``, the report ``node TAB s1,s2,...``
    ordered by node to ``out_dir/report`` and its rows to ``out_dir/rows``.
    """
    out_dir = out_dir or fresh_folder(spark, "in-neighbor-report")
    parsed = parse_links(read_table(spark, tables_dir, "link_lines"))
    written(parsed.bad, f"{out_dir}/quarantine")
    result = written(gr.in_neighbors(parsed.good), f"{out_dir}/rows")
    write_report(result, f"{out_dir}/report", "in_neighbors")
    return result


def weighted_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, neighbors`` with one ``(dst, weight)`` per outgoing edge."""
    return gr.weighted_adjacency(edges_of(spark, tables_dir))


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, in_degree, out_degree`` of every node of the link graph."""
    return gr.degrees(links_of(spark, tables_dir))


def top_in_degree_nodes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most linked-to nodes: ``rank, node, in_degree`` (ties by node)."""
    ranked = top_k(gr.in_degrees(links_of(spark, tables_dir)),
                   [F.col("in_degree").desc(), F.col("node")], k)
    return ranked.select(F.col("rank").cast("int"), "node", "in_degree")


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct nodes linked both ways, with the link count each way."""
    return gr.reciprocal_pairs(links_of(spark, tables_dir))


def link_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``nodes, links, distinct_links, self_loops, max_in_degree``."""
    return gr.graph_summary(links_of(spark, tables_dir))


def in_neighbors_order_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-neighbor lists of the part -> customer graph built from order lines."""
    edges = order_graph_edges(read_table(spark, tables_dir, "lineitem"),
                              read_table(spark, tables_dir, "orders"), weighted=False)
    return gr.in_neighbors(edges)


def bfs_hop_distances(spark: SparkSession, tables_dir: str, source: int = 1,
                      state_dir: str | None = None) -> DataFrame:
    """Fewest links from ``source`` to every reachable node: ``node, hops``."""
    seeds = spark.createDataFrame([(source,)], "node bigint")
    links = links_of(spark, tables_dir)
    return gr.reachable(links, seeds, _state_folder(links, state_dir, "bfs", source))


# ----------------------------------------------------------------- routes


def _state_folder(edges: DataFrame, state_dir: str | None, name: str, *settings) -> str:
    """Where a search keeps its rounds: a folder of its own for each input and setting.

    A rerun below the same ``state_dir`` resumes the same search only, and other
    edges or sources start afresh.
    """
    if state_dir is None:
        return fresh_folder(edges.sparkSession, name)
    hashed = F.xxhash64(*sorted(edges.columns)).cast("decimal(38,0)")
    content = edges.agg(F.count("*"), F.sum(hashed)).first()
    told = repr((sorted(edges.columns), *map(str, content), settings))
    return f"{state_dir}/{name}-{hashlib.sha256(told.encode()).hexdigest()[:16]}"


@contextmanager
def resumable(edges: DataFrame, state_dir: str | None, name: str, *settings) -> Iterator[str]:
    """A folder for the rounds of a search that the next equal search resumes if this one is stopped.

    Below a given ``state_dir`` a finished search is reused as well.  Without
    one, folders lie below the shared root, and a finished search is marked so
    that the next one starts afresh.  Don't run two equal searches at a time.
    """
    spark = edges.sparkSession
    folder = _state_folder(edges, state_dir or f"{shared_root(spark)}/searches", name, *settings)
    if state_dir is not None:
        yield folder
        return
    turn = 0
    while is_folder(spark, f"{folder}/{turn}/finished"):
        turn += 1
    yield f"{folder}/{turn}/rounds"
    spark.range(0).write.parquet(f"{folder}/{turn}/finished")


def _routes(edges: DataFrame, sources, state_dir: str | None, reverse: bool = False,
            max_hops: int | None = None, **kw) -> DataFrame:
    edges = edges.select("src", "dst", "weight")
    starts = sources
    if isinstance(sources, DataFrame) and state_dir is not None:
        starts = [str(x) for x in sources.agg(
            F.count("*"), F.sum(F.xxhash64(*sources.columns).cast("decimal(38,0)"))).first()]
    log_dir = _state_folder(edges, state_dir, "routes", starts, reverse, max_hops)
    return sp.shortest_routes(edges, sources, log_dir, reverse=reverse, max_hops=max_hops, **kw)


def _route_rows(routes: DataFrame) -> DataFrame:
    return sp.route_report(routes)


def routes_from(edges: DataFrame, source: int) -> DataFrame:
    """Cheapest route from ``source`` to every node that ``edges`` reach: ``node, dist, hops, route``."""
    return _route_rows(_routes(edges, [source], None))


def shortest_route_report(spark: SparkSession, tables_dir: str, source: int = 1,
                          out_dir: str | None = None, state_dir: str | None = None,
                          max_rounds: int = 10_000) -> DataFrame:
    """Cheapest route from ``source`` to every reachable node: ``node, dist, hops, route``.

    Fails on a reachable negative cycle or when the routes do not settle within
    ``max_rounds``.  Bad lines go to ``out_dir/quarantine``, the single-file
    report ``node TAB dist TAB route`` ordered by node to ``out_dir/report`` and
    its rows to ``out_dir/rows``.

    Rounds are kept below ``state_dir``, or ``out_dir/state``.  Without either
    they are kept below the shared root, where the next run over the same edges
    goes on if this one is stopped.
    """
    parsed = parse_edges(read_table(spark, tables_dir, "edge_lines"))
    if state_dir is None and out_dir is not None:
        state_dir = f"{out_dir}/state"
    out_dir = out_dir or fresh_folder(spark, "route-report")
    written(parsed.bad, f"{out_dir}/quarantine")
    edges = parsed.good.select("src", "dst", "weight")
    with resumable(edges, state_dir, "routes", source) as rounds:
        routes = sp.shortest_routes(edges, [source], rounds, max_rounds=max_rounds)
        result = written(_route_rows(routes), f"{out_dir}/rows")
    write_report(result, f"{out_dir}/report", "routes", num_files=1)
    return result


def shortest_paths_order_graph(spark: SparkSession, tables_dir: str, source: int = 0,
                               state_dir: str | None = None) -> DataFrame:
    """Cheapest routes from ``source`` over the order graph weighted by quantity."""
    edges = order_graph_edges(read_table(spark, tables_dir, "lineitem"),
                              read_table(spark, tables_dir, "orders"))
    return _route_rows(_routes(edges, [source], state_dir))


def hop_limited_shortest_paths(spark: SparkSession, tables_dir: str, source: int = 1, h: int = 3,
                               state_dir: str | None = None) -> DataFrame:
    """Cheapest routes from ``source`` using at most ``h`` edges."""
    return _route_rows(_routes(edges_of(spark, tables_dir), [source], state_dir, max_hops=h))


def distances_to_target(spark: SparkSession, tables_dir: str, target: int = 1,
                        state_dir: str | None = None) -> DataFrame:
    """Cheapest route from every node to ``target`` (route written node -> ... -> target)."""
    return _route_rows(_routes(edges_of(spark, tables_dir), [target], state_dir, reverse=True))


def multi_source_shortest_paths(spark: SparkSession, tables_dir: str,
                                sources: tuple[int, ...] = (1, 2, 3, 4),
                                state_dir: str | None = None) -> DataFrame:
    """Cheapest routes from each of ``sources``: ``source, node, dist, hops, route``."""
    routes = _routes(edges_of(spark, tables_dir), sources, state_dir)
    return routes.select("source", "node", "dist", "hops", sp.route_text().alias("route"))


HUBS = tuple(range(1, 65))


def hub_distance_matrix(spark: SparkSession, tables_dir: str, hubs: tuple[int, ...] = HUBS,
                        state_dir: str | None = None) -> DataFrame:
    """Cheapest distance and hop count between every ordered pair of hubs.

    One multi-source search runs from all hubs at once, no farther than routes
    between hubs can lead.  Columns ``source, target, dist, hops``.
    """
    edges = edges_of(spark, tables_dir).select("src", "dst", "weight")
    routes = sp.routes_between(edges, hubs, _state_folder(edges, state_dir, "hub-routes", hubs))
    return routes.where(F.col("source") != F.col("node")).select("source", F.col("node").alias("target"), "dist", "hops")


def nodes_within_distance(spark: SparkSession, tables_dir: str, source: int = 1,
                          budget: float = 100.0, state_dir: str | None = None) -> DataFrame:
    """Nodes whose cheapest distance from ``source`` is at most ``budget``: ``node, dist``."""
    routes = _routes(edges_of(spark, tables_dir), [source], state_dir)
    return routes.where(F.col("dist") <= F.lit(float(budget))).select("node", "dist")


# Roads loaded from this instant on are new in the route change report.
NEW_ROADS = "2026-03-16 00:00:00"
LEAST_GAIN = 1e-6


def route_change_report(spark: SparkSession, tables_dir: str, source: int = 1, since: str = NEW_ROADS) -> DataFrame:
    """Nodes that edges loaded ``since`` (UTC) bring into reach or closer: ``node, old_dist, new_dist``.

    ``old_dist`` is null for nodes out of reach before.  The second search
    starts from the old routes that end where a new edge begins, so only what
    the new edges improve is searched again.  Fails on a reachable negative cycle.
    """
    lines = read_table(spark, tables_dir, "edge_lines")
    is_new = F.col("loaded_at") >= F.to_timestamp(F.lit(since + "+00:00"))
    old = materialize(_routes(parse_edges(lines.where(~is_new)).good, [source], None), "old-routes")
    starts = parse_edges(lines.where(is_new)).good.select(F.col("src").alias("node")).distinct()
    now = sp.shortest_routes(parse_edges(lines).good, old.join(starts, "node", "left_semi"),
                             fresh_folder(spark, "routes"), base=old)
    before = old.select("node", F.col("dist").alias("old_dist"))
    return (now.select("node", F.col("dist").alias("new_dist")).join(before, "node", "left")
            .where(F.col("old_dist").isNull() | (F.col("new_dist") < F.col("old_dist") - LEAST_GAIN))
            .select("node", "old_dist", "new_dist"))


def shortest_path_tree(spark: SparkSession, tables_dir: str, source: int = 1,
                       state_dir: str | None = None) -> DataFrame:
    """Parent of every reached node on its chosen route: ``node, parent, dist, hops``."""
    routes = _routes(edges_of(spark, tables_dir), [source], state_dir)
    return routes.where(F.col("hops") > 0).select(
        "node", F.element_at("path", -2).alias("parent"), "dist", "hops")


def unreachable_nodes(spark: SparkSession, tables_dir: str, source: int = 1,
                      state_dir: str | None = None) -> DataFrame:
    """Nodes of good edges that no walk from ``source`` reaches: ``node``."""
    edges = edges_of(spark, tables_dir)
    seeds = spark.createDataFrame([(source,)], "node bigint")
    reached = gr.reachable(edges, seeds, _state_folder(edges, state_dir, "reach", source))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return nodes.join(reached, "node", "left_anti")


def negative_cycle_nodes(spark: SparkSession, tables_dir: str, source: int = 1,
                         state_dir: str | None = None) -> DataFrame:
    """Nodes reachable from ``source`` through a negative cycle (no least distance).

    The relaxation runs in flag mode: a node whose improving route returns to
    itself is frozen.  Every node reachable from a frozen node is unbounded.
    """
    edges = edges_of(spark, tables_dir).select("src", "dst", "weight")
    log_dir = _state_folder(edges, state_dir, "negcycle", source)
    sp.shortest_routes(edges, [source], log_dir, on_negative_cycle="flag")
    frozen = sp.frozen_nodes(spark, log_dir).select("node").distinct()
    spread = gr.reachable(edges, frozen, f"{log_dir}/spread")
    return spread.select("node")


# DuckDB statements of the same results, over the parsed feeds of
# ``skein.plans.ingest``.
def _with_links(body: str) -> str:
    from skein.plans.ingest import LINK_ROWS_SQL
    return "WITH " + LINK_ROWS_SQL + body


def _with_edges(body: str, recursive: bool = False) -> str:
    from skein.plans.ingest import EDGE_ROWS_SQL
    return ("WITH RECURSIVE " if recursive else "WITH ") + EDGE_ROWS_SQL + body


REVERSED_EDGES_SQL = _with_links(" SELECT line_id, dst AS src, src AS dst FROM links")
OUT_NEIGHBORS_SQL = _with_links(" SELECT src AS node, list_sort(list(dst)) AS targets FROM links GROUP BY src")
IN_NEIGHBOR_REPORT_SQL = _with_links(
    " SELECT dst AS node, list_sort(list(src)) AS sources FROM links GROUP BY dst")
NODE_DEGREES_SQL = _with_links("""
, ends AS (SELECT src AS node, 0 AS i, 1 AS o FROM links UNION ALL SELECT dst, 1, 0 FROM links)
SELECT node, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree
FROM ends GROUP BY node""")
TOP_IN_DEGREE_NODES_SQL = _with_links("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, dst) AS INTEGER) AS rank, dst AS node,
       count(*) AS in_degree
FROM links GROUP BY dst ORDER BY in_degree DESC, node LIMIT 10""")
RECIPROCAL_LINKS_SQL = _with_links("""
, c AS (SELECT src, dst, count(*) AS n FROM links WHERE src <> dst GROUP BY 1, 2)
SELECT a.src AS node_a, a.dst AS node_b, a.n AS links_ab, b.n AS links_ba
FROM c a JOIN c b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst""")
LINK_GRAPH_SUMMARY_SQL = _with_links("""
SELECT (SELECT count(*) FROM (SELECT src FROM links UNION SELECT dst FROM links)) AS nodes,
       (SELECT count(*) FROM links) AS links,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM links)) AS distinct_links,
       (SELECT count(*) FROM links WHERE src = dst) AS self_loops,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM links GROUP BY dst)) AS max_in_degree""")
WEIGHTED_ADJACENCY_SQL = _with_edges("""
SELECT src, list_sort(list({'dst': dst, 'weight': weight})) AS neighbors FROM edges GROUP BY src""")

ORDER_EDGES_SQL = """
order_edges AS (
  SELECT CAST(l_partkey AS BIGINT) AS src, CAST(o_custkey AS BIGINT) AS dst,
         CAST(l_quantity AS DOUBLE) AS weight
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey
  WHERE l_linenumber = 1 AND l_partkey IS NOT NULL AND o_custkey IS NOT NULL)"""

IN_NEIGHBORS_ORDER_GRAPH_SQL = "WITH " + ORDER_EDGES_SQL + """
SELECT dst AS node, list_sort(list(src)) AS sources FROM order_edges GROUP BY dst"""


WEIGHTED_ORDER_EDGES_SQL = ORDER_EDGES_SQL.replace(
    "o_custkey IS NOT NULL)", "o_custkey IS NOT NULL AND isfinite(CAST(l_quantity AS DOUBLE)))")


def routes_sql(edges_cte: str, edges: str, sources, reverse: bool = False,
               max_hops: int | None = None) -> str:
    """Keyed recursion: each (source, node) keeps its least (dist, hops, path) route.

    With ``reverse`` the walk follows edges backwards and paths are written
    from the node to the source; ``max_hops`` limits the number of edges.
    Leaves the CTE ``sp(source, node, dist, hops, path)`` open for a final
    SELECT.
    """
    nxt, at = ("src", "dst") if reverse else ("dst", "src")
    ext = f"list_prepend(e.{nxt}, f.path)" if reverse else f"list_append(f.path, e.{nxt})"
    better = (f"(f.dist + e.weight < cur.dist OR (f.dist + e.weight = cur.dist AND "
              f"(f.hops + 1 < cur.hops OR (f.hops + 1 = cur.hops AND {ext} < cur.path))))")
    limit = f"f.hops < {max_hops} AND " if max_hops is not None else ""
    seeds = ", ".join(f"({int(s)})" for s in sources)
    return f"""WITH RECURSIVE {edges_cte},
sp(source, node, dist, hops, path) USING KEY (source, node) AS (
  SELECT s::BIGINT, s::BIGINT, 0::DOUBLE, 0, [s::BIGINT] FROM (VALUES {seeds}) v(s)
  UNION
  SELECT f.source, e.{nxt}, f.dist + e.weight, f.hops + 1, {ext}
  FROM sp f JOIN {edges} e ON e.{at} = f.node
  LEFT JOIN recurring.sp cur ON cur.source = f.source AND cur.node = e.{nxt}
  WHERE {limit}(cur.node IS NULL OR {better})
  QUALIFY row_number() OVER (PARTITION BY f.source, e.{nxt}
                             ORDER BY f.dist + e.weight, f.hops + 1, {ext}) = 1)"""


ROUTE_ROWS_SELECT = """
SELECT node, dist, CAST(hops AS INTEGER) AS hops, array_to_string(path, '->') AS route FROM sp"""


def _edge_rows_cte() -> str:
    from skein.plans.ingest import EDGE_ROWS_SQL
    return EDGE_ROWS_SQL


SHORTEST_ROUTE_REPORT_SQL = routes_sql(_edge_rows_cte(), "edges", [1]) + ROUTE_ROWS_SELECT
SHORTEST_PATHS_ORDER_GRAPH_SQL = (routes_sql(WEIGHTED_ORDER_EDGES_SQL, "order_edges", [0])
                                  + ROUTE_ROWS_SELECT)
HOP_LIMITED_SHORTEST_PATHS_SQL = routes_sql(_edge_rows_cte(), "edges", [1], max_hops=3) + ROUTE_ROWS_SELECT
DISTANCES_TO_TARGET_SQL = routes_sql(_edge_rows_cte(), "edges", [1], reverse=True) + ROUTE_ROWS_SELECT
MULTI_SOURCE_SHORTEST_PATHS_SQL = routes_sql(_edge_rows_cte(), "edges", [1, 2, 3, 4]) + """
SELECT source, node, dist, CAST(hops AS INTEGER) AS hops, array_to_string(path, '->') AS route FROM sp"""
HUB_DISTANCE_MATRIX_SQL = routes_sql(_edge_rows_cte(), "edges", range(1, 65)) + """
SELECT source, node AS target, dist, CAST(hops AS INTEGER) AS hops FROM sp
WHERE node BETWEEN 1 AND 64 AND node <> source"""
NODES_WITHIN_DISTANCE_SQL = routes_sql(_edge_rows_cte(), "edges", [1]) + """
SELECT node, dist FROM sp WHERE dist <= 100.0"""
SHORTEST_PATH_TREE_SQL = routes_sql(_edge_rows_cte(), "edges", [1]) + """
SELECT node, path[len(path) - 1] AS parent, dist, CAST(hops AS INTEGER) AS hops FROM sp WHERE hops > 0"""
UNREACHABLE_NODES_SQL = routes_sql(_edge_rows_cte(), "edges", [1]) + """,
all_nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
SELECT node FROM all_nodes WHERE node NOT IN (SELECT node FROM sp)"""

BFS_HOP_DISTANCES_SQL = """WITH RECURSIVE """ + __import__("skein.plans.ingest", fromlist=["x"]).LINK_ROWS_SQL + """,
bfs(node, hops) USING KEY (node) AS (
  SELECT 1::BIGINT, 0
  UNION
  SELECT l.dst, f.hops + 1 FROM bfs f JOIN links l ON l.src = f.node
  LEFT JOIN recurring.bfs cur ON cur.node = l.dst
  WHERE cur.node IS NULL
  QUALIFY row_number() OVER (PARTITION BY l.dst) = 1)
SELECT node, CAST(hops AS INTEGER) AS hops FROM bfs"""


def link_components(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Weakly connected parts of the links between and within sites: ``node, component``.

    A component is named by its smallest node.  If a run is stopped, the next one
    over the same links resumes from its last finished round.  Rounds are kept
    below ``state_dir``, by default the shared root.
    """
    sites = parse_links(read_table(spark, tables_dir, "site_link_lines")).good
    links = links_of(spark, tables_dir).select("src", "dst").union(sites.select("src", "dst"))
    with resumable(links, state_dir, "components") as rounds:
        return connected_components(links, "src", "dst", rounds)


def link_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How important each node of the link graph is: ``node, pagerank``, which sums to 1."""
    return pagerank(links_of(spark, tables_dir))
