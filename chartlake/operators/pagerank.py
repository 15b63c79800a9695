"""Weighted PageRank by power iteration, with one join and one aggregation per step."""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnull, lit, when

from chartlake.operators.convergence import bounded_iterations
from chartlake.operators.joins import join_skewed_totals
from chartlake.scratch import materialize_as_table

_STEPS_PER_TABLE = 8


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each `node`'s `score` from edges with a `source`, `target` and positive `weight`.

    Scores sum to 1, and dangling nodes distribute their score evenly across all nodes. This is the
    solution of x = 1 + damping * (weighted sum of incoming scores), normalized to sum to 1.

    Every few steps, the scores are materialized to shared storage. Iteration stops if the L1 change
    in the last step is within `tolerance` of the total score, in relative terms. Otherwise it
    restarts from the combination of those iterates that minimizes the residual, which takes far
    fewer steps than plain power iteration.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = damping * col("weight") / col("outgoing")
    transitions = join_skewed_totals(edges, out_weights, "source").select(
        "source", "target", share
    )
    # Self-loops with a null share keep every node in the result and preserve its previous scores.
    self_loops = nodes.select("node", "node", lit(None))
    links = materialize_as_table(
        transitions.union(self_loops).toDF("node", "target", "share")
    )

    scores = nodes.select("node", lit(1.0).alias("x0"))
    for _ in bounded_iterations("PageRank", limit=200):
        for _ in range(_STEPS_PER_TABLE):
            scores = _step(scores, links)
        scores = materialize_as_table(scores)
        iterates = [col(name) for name in scores.columns[1:]]
        deltas = [curr - prev for prev, curr in pairwise(iterates)]
        dots = array(*[F.sum(left * right) for left in deltas for right in deltas])
        total, error, gram = scores.agg(
            F.sum(iterates[-1]), F.sum(F.abs(deltas[-1])), dots
        ).first()
        if total is None or error <= tolerance * total:
            return scores.select("node", (iterates[-1] / lit(total)).alias("score"))
        scores = scores.select(
            "node", _extrapolation_weights(iterates[1:], gram).alias("x0")
        )


def _step(scores: DataFrame, links: DataFrame) -> DataFrame:
    """Run one power iteration and append the resulting scores as a new column."""
    score_cols = scores.columns[1:]
    previous = [
        F.max(when(isnull("share"), col(name))).alias(name) for name in score_cols
    ]
    incoming_score = coalesce(F.sum(col("share") * col(score_cols[-1])), lit(0.0))
    contributions = links.join(scores.hint("shuffle_hash"), "node").drop("node")
    by_target = contributions.withColumnRenamed("target", "node").groupBy("node")
    return by_target.agg(*previous, (1 + incoming_score).alias(f"x{len(score_cols)}"))


def _extrapolation_weights(iterates: list[Column], gram: list[float]) -> Column:
    """Combine `iterates` by reduced-rank extrapolation.

    The weights sum to 1 and minimize the norm of the combined residual.
    """
    gram_matrix = np.reshape(gram, (len(iterates), -1))
    norms = np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(iterates))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    # Weight the differences from the last iterate so large weights do not amplify rounding errors.
    corrections = [
        (x - iterates[-1]) * float(w) for x, w in zip(iterates, weights / weights.sum())
    ]
    return sum(corrections[:-1], iterates[-1])
