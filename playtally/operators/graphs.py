"""Iterative algorithms on player graphs. Each step is a join and an aggregation, robust to skew from hub nodes."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.lookup import LookupJoin, stack_columns
from playtally.sources.folders import IterationState, materialize

_CHECKPOINT_INTERVAL = 5
_POOL_NODE_ID = (
    -1
)  # id of the virtual pool node in PageRank; real ids are never negative


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each (low, high) edge into two (node, neighbour) rows, one per direction."""
    return edges.selectExpr("stack(2, low, high, high, low) AS (node, neighbour)")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a `component`: the node with the minimum hash among itself and its neighbours."""
    candidates = (
        F.struct(F.xxhash64(F.lit(seed), col), F.col(col).alias("id"))
        for col in ("node", "neighbour")
    )
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(F.least(*candidates))["id"].alias("component"))
    )


def _contract_edges(
    edges: DataFrame, targets: DataFrame, strategy: LookupJoin
) -> DataFrame:
    """Replace each endpoint with its merge target, dropping self-loops and duplicate edges."""
    for endpoint in ("low", "high"):
        joined = strategy.join(
            edges.withColumnRenamed(endpoint, "node"), targets, "node"
        )
        edges = joined.drop("node").withColumnRenamed("component", endpoint)
    return (
        edges.filter("low <> high")
        .selectExpr("least(low, high) AS low", "greatest(low, high) AS high")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` of the undirected (low, high) edges.

    Each iteration merges every node into the member of its neighbourhood with the minimum hash. Reseeding the
    hash each time shrinks any graph by a constant factor on average, so even a long chain takes a logarithmic
    number of iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions: list[tuple[DataFrame, LookupJoin]] = []
    remaining = IterationState(edges)
    strategy = LookupJoin(broadcast=False)
    for seed in count():
        targets = materialize(_find_merge_targets(remaining.rows, seed))
        # The graph only shrinks, so once the nodes fit in a broadcast there is no need to measure them again.
        if not strategy.broadcast:
            strategy = LookupJoin.choose(
                stack_columns(remaining.rows, ["low", "high"]), targets
            )
        contractions.append((targets, strategy))
        remaining.advance(_contract_edges(remaining.rows, targets, strategy))
        if remaining.rows.isEmpty():
            break

    # Propagate the final labels back through the contractions in reverse order.
    labels, strategy = contractions.pop()
    for targets, earlier_strategy in reversed(contractions):
        if not strategy.broadcast:
            strategy = LookupJoin.salted_for(targets.select("component"))
        joined = strategy.join(targets, labels.toDF("component", "final"), "component")
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
        strategy = earlier_strategy
    return materialize(labels)


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the transition matrix, including the pool: the `share` of each `id`'s score sent to each `target`."""
    # `pooled` is the fraction of a node's score distributed uniformly over all nodes instead of along its edges.
    pooled = (
        F.when(F.col("out_weight") == 0, 1.0).otherwise(1 - damping).alias("pooled")
    )
    sources = nodes.select(F.col("node").alias("source"), "id", "out_weight")
    targets = nodes.select(
        F.col("node").alias("target"), F.col("id").alias("target_id"), pooled
    )
    strategy = LookupJoin.choose(stack_columns(edges, ["source", "target"]), sources)
    indexed_edges = strategy.join(
        strategy.join(edges, sources, "source"), targets, "target"
    )
    share = damping * F.col("weight") / F.col("out_weight")
    edge_transitions = indexed_edges.select(
        "id", F.col("target_id").alias("target"), share.alias("share"), "pooled"
    )
    transitions = edge_transitions.union(
        nodes.select(F.lit(_POOL_NODE_ID), "id", F.lit(1 / num_nodes), pooled)
    )
    # The pool's next value is a weighted sum of the next scores, so it can also be derived from the current ones.
    pool_transitions = transitions.groupBy("id").agg(
        F.lit(_POOL_NODE_ID), F.sum(F.col("share") * F.col("pooled"))
    )
    # Partition by target so that map-side aggregation does most of each iteration's summing before the shuffle.
    return materialize(
        transitions.drop("pooled").union(pool_transitions).hint("rebalance", "target")
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return `nodes` with their PageRank `score` after exactly `iterations` steps from a uniform distribution.

    `nodes` has node and out_weight; `edges` has source, target and weight. The uniformly distributed mass
    (teleportation plus the scores of dangling nodes) is held by one virtual node, the pool. This makes each
    iteration a single join and sum, with no total to collect to the driver in between.
    """
    nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()))
    n_nodes, n_sinks = nodes.agg(
        F.count("*"), F.count_if(F.col("out_weight") == 0)
    ).first()
    if not n_nodes:
        return nodes.drop("id").withColumn("score", F.lit(0.0))
    transitions = _build_transitions(nodes, edges, n_nodes, damping)

    pool = nodes.sparkSession.range(1).select(
        F.lit(_POOL_NODE_ID), F.lit(1 - damping + damping * n_sinks / n_nodes)
    )
    scores = nodes.select("id", F.lit(1 / n_nodes).alias("score")).union(pool)
    strategy = LookupJoin.choose(transitions.select("id"), scores)
    checkpoint = IterationState(scores)
    for step in range(1, iterations + 1):
        contributions = strategy.join(transitions, scores, "id").groupBy(
            F.col("target").alias("id")
        )
        scores = contributions.agg(
            F.sum(F.col("share") * F.col("score")).alias("score")
        )
        if step % _CHECKPOINT_INTERVAL == 0 and step < iterations:
            checkpoint.advance(scores)
            scores = checkpoint.rows
    return nodes.join(scores, "id").drop("id")
