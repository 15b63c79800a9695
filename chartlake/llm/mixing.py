"""Sample corpus sources to target mixture weights using hierarchical token budgets.

Each level of the hierarchy is a column, such as domain, language or source. A node allocates its
token budget to its children by weight. A child's shortfall is redistributed to its siblings first,
and propagates up the tree only when all of them are at capacity. Each leaf then samples its
documents in epochs, with a new seeded random order per epoch, until its budget is reached.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    map_from_arrays,
    sequence,
    sqrt,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from chartlake.llm.batches import make_unique_column_name
from chartlake.llm.words import word_count
from chartlake.scratch import materialize_as_table


@dataclass(frozen=True)
class Level:
    """A hierarchy level: a column and the weights of its values relative to their siblings.

    Nulls and values missing from `weights` use the default weight, `unlisted`.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    unlisted: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in [*self.weights.values(), self.unlisted]
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative."
            )

    def weight(self, value: Column) -> Column:
        """Look up the weight of `value`, defaulting to `unlisted`."""
        keys = lit(list(self.weights))
        weights = lit(list(map(float, self.weights.values())))
        weight_map = map_from_arrays(
            keys.cast("array<string>"), weights.cast("array<double>")
        )
        return coalesce(weight_map[value], lit(float(self.unlisted)))


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    The target size is `total_tokens` if set, otherwise `corpus_share` times the corpus token count.
    Each leaf is capped at `max_epochs` times its own token count.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def sample_mixture(
    docs_df: DataFrame, recipe: Recipe, token_count: Column | None = None
) -> DataFrame:
    """Sample `docs_df` by `recipe`, returning each row once per 0-based `epoch` it is sampled in.

    `token_count` is the size of a row and defaults to the word count of its full `text`. Rows with
    a null or non-positive size, such as empty texts, are excluded. A leaf's last epoch stops at the
    document boundary nearest to its budget, rounding up on a tie. Duplicates on `doc_id` and `text`
    each count toward the budget and are included or excluded together. Nulls in a level's column
    form a separate node. An existing `epoch` column is replaced; all other columns are preserved.
    """
    token_count = (word_count("text") if token_count is None else token_count).cast(
        "bigint"
    )
    path = array(*[col(level.column).cast("string") for level in recipe.levels])
    row_hash = xxhash64("doc_id", "text")
    sizes_df = materialize_as_table(
        docs_df.select(path, row_hash, token_count).toDF("path", "row", "tokens")
    )
    sizes_df = sizes_df.filter(col("tokens") > 0)
    leaves_df = sizes_df.groupBy("path").agg(
        F.sum("tokens").alias("tokens"), count("*").alias("rows")
    )
    plans_df = _build_sampling_plans(
        sizes_df,
        allocate_leaf_budgets(materialize_as_table(leaves_df), recipe),
        recipe.seed,
    )

    join_key = make_unique_column_name(docs_df, "path")
    plan_col = make_unique_column_name(docs_df, "plan")
    plans_df = plans_df.select("path", struct("full_epochs", "last_draw")).toDF(
        join_key, plan_col
    )
    full_epochs = col(plan_col)["full_epochs"]
    cutoff_hash = col(plan_col)["last_draw"]
    in_last_epoch = (
        _sampling_hash(row_hash, full_epochs, recipe.seed) <= cutoff_hash
    ).eqNullSafe(True)
    num_epochs = full_epochs + in_last_epoch.cast("int")
    epochs = when(
        (num_epochs > 0) & (token_count > 0), sequence(lit(0), num_epochs - 1)
    )
    joined_df = docs_df.withColumn(join_key, path).join(
        materialize_as_table(plans_df), join_key
    )
    return joined_df.withColumn("epoch", explode(epochs)).drop(join_key, plan_col)


def allocate_leaf_budgets(leaves_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a `budget` column to `leaves_df`, which has `path` (one value per level) and `tokens`.

    The budgets sum exactly to the recipe's target, or to the total leaf capacity if that is lower.
    """
    total_tokens = recipe.total_tokens
    if total_tokens is None:
        total_tokens = round(
            recipe.corpus_share * (leaves_df.agg(F.sum("tokens")).first()[0] or 0)
        )
    weights = [
        level.weight(col("path")[depth]) for depth, level in enumerate(recipe.levels)
    ]
    has_positive_weights = array_min(array(*weights)) > 0
    capacity = floor(col("tokens") * recipe.max_epochs)
    eligible_df = leaves_df.filter(has_positive_weights).withColumn(
        "capacity", capacity
    )

    budgets_df = None
    for depth, weight in enumerate(weights):
        nodes_df = eligible_df.groupBy(F.slice("path", 1, depth + 1).alias("path"))
        nodes_df = nodes_df.agg(F.sum("capacity").alias("capacity"))
        nodes_df = nodes_df.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        if budgets_df is None:
            nodes_df = nodes_df.withColumn("shared", lit(total_tokens))
        else:
            nodes_df = nodes_df.join(budgets_df.toDF("parent", "shared"), "parent")
        budgets_df = _allocate_sibling_budgets(nodes_df)
    return leaves_df.join(budgets_df, "path", "left").fillna({"budget": 0})


def _allocate_sibling_budgets(nodes_df: DataFrame) -> DataFrame:
    """Split the parent's budget (`shared`) among siblings by weight, capped at their capacities.

    Siblings saturate in order of capacity per unit weight. Each node yields a candidate rate
    (tokens per unit weight) by assuming that all preceding siblings are saturated. The actual rate
    is the maximum of these candidates.
    """
    sibling_window = Window.partitionBy("parent")
    sort_keys = [col("capacity") / col("weight"), col("path")]
    asc_window = sibling_window.orderBy(*sort_keys)
    desc_window = sibling_window.orderBy(*[key.desc() for key in sort_keys])
    remaining_budget = (
        col("shared") - _running_sum("capacity", asc_window) + col("capacity")
    )
    nodes_df = nodes_df.withColumn(
        "rate", remaining_budget / _running_sum("weight", desc_window)
    )
    share = least("capacity", F.max("rate").over(sibling_window) * col("weight"))
    nodes_df = nodes_df.withColumn("share", share)
    # Round the running total rather than each share so that no tokens are lost to rounding.
    nodes_df = nodes_df.withColumn(
        "reached", F.round(_running_sum("share", asc_window)).cast("bigint")
    )
    budget = col("reached") - lag("reached", default=0).over(asc_window)
    return nodes_df.select("path", budget.alias("budget"))


def _build_sampling_plans(
    sizes_df: DataFrame, budgets_df: DataFrame, seed: int
) -> DataFrame:
    """Compute each leaf's `full_epochs` and the cutoff hash (`last_draw`) for its partial epoch.

    To avoid sorting a whole leaf, token counts are aggregated into about sqrt(rows) hash ranges.
    Only the range containing the budget cutoff is examined row by row.
    """
    plans_df = budgets_df.select(
        "path",
        expr("budget div tokens").cast("int").alias("full_epochs"),
        (col("budget") % col("tokens")).alias("wanted"),
        ceil(sqrt("rows")).alias("ranges"),
    )
    plans_df = materialize_as_table(plans_df)
    hashed_df = sizes_df.join(plans_df.filter(col("wanted") > 0), "path")
    hashed_df = hashed_df.withColumn(
        "draw", _sampling_hash(col("row"), col("full_epochs"), seed)
    )
    hashed_df = hashed_df.withColumn(
        "range", floor(col("draw") / 2.0**64 * col("ranges"))
    )

    cutoff_range_df = materialize_as_table(
        _find_budget_cutoff(hashed_df, "range").drop("tokens")
    )
    cutoff_df = _find_budget_cutoff(
        hashed_df.drop("wanted").join(cutoff_range_df, ["path", "range"]), "draw"
    )
    is_excluded = 2 * col("wanted") < col("tokens")
    cutoff_hash = try_subtract("draw", is_excluded.cast("int")).alias("last_draw")
    return plans_df.join(cutoff_df.select("path", cutoff_hash), "path", "left")


def _find_budget_cutoff(hashed_df: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value at which each leaf's cumulative token count reaches `wanted`.

    In the result, `wanted` is the number of tokens still needed from rows with that value.
    """
    totals_df = hashed_df.groupBy("path", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = _running_sum(
        "tokens", Window.partitionBy("path").orderBy(order_col)
    ) - col("tokens")
    totals_df = totals_df.withColumn("wanted", col("wanted") - preceding_tokens)
    return totals_df.filter(col("wanted").between(1, col("tokens")))


def _sampling_hash(row_hash: Column, epoch: Column, seed: int) -> Column:
    return xxhash64(lit(seed), epoch, row_hash)


def _running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
