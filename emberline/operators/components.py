"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.kernels.graphs import label_edges
from emberline.operators.grouping import map_groups
from emberline.session import materialize_lookup, materialize_with_count

# Maximum number of edges per scope to label in a single task.
TASK_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_task_edges: int = TASK_EDGES
) -> DataFrame:
    """Map each node to ``root``, the smallest node of its component; roots themselves get no row.

    ``edges`` has the bigint columns ``scope``, ``a`` and ``b``, and the result ``scope``, ``node``
    and ``root``. Scopes, such as days or scenes, are separate graphs and are labelled in parallel.

    While a scope is too large for a task, the graph is contracted: each node merges into the
    neighbour with the minimum hash. That removes a constant fraction of the nodes per pass for any
    topology (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges, edge_count = materialize_with_count(
        edges.select("scope", "a", "b").filter("a <> b")
    )
    contractions = []
    while edge_count > max_task_edges and _max_edges_per_scope(edges) > max_task_edges:
        contraction = materialize_lookup(_pick_leaders(edges, seed=len(contractions)))
        contractions.append(contraction)
        merged = replace_by_root(
            replace_by_root(edges, "a", contraction), "b", contraction
        )
        canonical = merged.selectExpr(
            "scope", "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, edge_count = materialize_with_count(
            canonical.filter("a <> b").distinct()
        )
    roots = map_groups(
        edges, ["scope"], label_edges, "scope bigint, node bigint, root bigint"
    )
    if not contractions:
        return roots
    for contraction in reversed(contractions):
        roots = replace_by_root(contraction, "root", materialize_lookup(roots))
    roots = materialize_lookup(roots)
    min_nodes = (
        roots.groupBy("scope", "root").agg(F.min("node")).toDF("scope", "node", "root")
    )
    return replace_by_root(roots, "root", materialize_lookup(min_nodes)).filter(
        "node <> root"
    )


def _max_edges_per_scope(edges: DataFrame) -> int:
    return edges.groupBy("scope").count().agg(F.max("count")).first()[0]


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the ``root`` with the minimum hash among itself and its neighbours."""
    return (
        edges.selectExpr(
            "scope",
            "explode(array(a, b)) AS node",
            f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS root",
        )
        .groupBy("scope", "node")
        .agg(F.expr(f"min_by(root, xxhash64({seed}, root)) AS root"))
    )


def replace_by_root(
    df: DataFrame, column: str, roots: DataFrame, scope: str = "scope"
) -> DataFrame:
    """Replace each node in ``column`` with its entry in ``roots``, if it has one."""
    root_lookup = roots.selectExpr(
        f"scope AS {scope}", f"node AS {column}", "root AS _root"
    )
    return (
        df.join(root_lookup, [scope, column], "left")
        .withColumn(column, F.coalesce("_root", column))
        .drop("_root")
    )
