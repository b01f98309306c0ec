"""Corpus mixing by weighted sampling over a hierarchy, such as domain, language and source.

The token budget is allocated top-down. Siblings split their parent's budget by weight, each capped
at its subtree's capacity, and any excess is redistributed among the other siblings. A shortfall
therefore spills over to an ancestor's siblings only when that ancestor's subtree is exhausted.

Each leaf is sampled epoch by epoch, in a different seeded order each time, until it reaches its
quota. Only the cutoff for the last epoch has to be computed, so the texts are never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    coalesce,
    col,
    create_map,
    desc,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    when,
    xxhash64,
)

from rowtide.frames import lookup_join, named
from rowtide.llm.columns import nest_columns, unnest_columns
from rowtide.operators.ordered import SlicedWindow
from rowtide.storage.scratch import Workspace


@dataclass(frozen=True)
class Level:
    """A hierarchy level: the column that identifies its nodes, and their weights among siblings.

    Weights are looked up by node path (``web/en``), then by node name (``en``), falling back to
    ``default``. Null is treated as a separate node with the default weight.
    """

    column: str | Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(weight >= 0 for weight in (self.default, *self.weights.values())):
            raise ValueError("weights must not be negative")


@dataclass(frozen=True)
class Recipe:
    """Mixing settings: levels (root first) and a budget in ``tokens`` or as a corpus ``share``.

    No document is sampled more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    levels: Sequence[Level]
    tokens: int | None = None
    share: float | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (self.tokens is None) == (self.share is None):
            raise ValueError("give the budget either in tokens or as a share")
        if (
            not self.levels
            or self.max_epochs < 1
            or (self.tokens or self.share or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, an epoch and a budget of at least 0"
            )


def mix_corpus(
    docs: DataFrame, n_tokens: Column, recipe: Recipe, id_column: str = "doc_id"
) -> DataFrame:
    """Return the sampled rows with all columns, once per zero-based ``epoch`` that selects them.

    A leaf's last epoch stops at the document boundary nearest to its quota. Null and negative token
    counts are treated as 0. Leaves with no tokens, or with a zero weight on their path, are
    excluded. Rows with duplicate or null ids are counted separately but share a sampling key, so
    they are selected together. Any existing ``epoch`` column is replaced. Empty input returns an
    empty DataFrame.
    """
    level_columns = (
        named(c) if isinstance(c := level.column, str) else c for level in recipe.levels
    )
    leaf = array(*(column.cast("string") for column in level_columns))
    id_hash = xxhash64(lit(recipe.seed), named(id_column))
    tokens = greatest(n_tokens.cast("long"), lit(0))
    with Workspace(docs.sparkSession, "mixing") as workspace:
        doc_sizes = workspace.store(
            docs.select(leaf, id_hash, tokens).toDF("leaf", "lot", "tokens")
        )
        leaf_totals = workspace.store(
            doc_sizes.groupBy("leaf").agg(F.sum("tokens").alias("supply"))
        )
        quotas = workspace.store(
            allocate_leaf_quotas(leaf_totals, recipe).selectExpr(
                "leaf", "quota DIV supply AS whole_epochs", "quota % supply AS rest"
            )
        )
        sampling_plan = workspace.result(
            quotas.join(_sampling_cutoffs(doc_sizes, quotas), "leaf", "left")
        )
    in_last_epoch = coalesce(_sampling_key() <= col("last_draw"), lit(False))
    sampled = (
        lookup_join(
            nest_columns(docs, leaf=leaf, lot=id_hash), sampling_plan, ["leaf"], "inner"
        )
        .withColumn("uses", col("whole_epochs") + in_last_epoch.cast("long"))
        .filter("uses > 0")
        .withColumn("epoch", expr("explode(sequence(0L, uses - 1))"))
    )
    return unnest_columns(sampled, {"epoch": col("epoch")})


def allocate_leaf_quotas(leaf_totals: DataFrame, recipe: Recipe) -> DataFrame:
    """Allocate a token ``quota`` to each ``leaf`` (an array of node names).

    Leaves with no available tokens (``supply``) or a zero weight on their path are dropped.
    """
    weights = array(
        *(_weight(level, depth) for depth, level in enumerate(recipe.levels, 1))
    )
    is_eligible = (col("supply") > 0) & (array_min("weights") > 0)
    capacity = when(is_eligible, col("supply") * recipe.max_epochs)
    leaves = leaf_totals.withColumn("weights", weights).withColumn("capacity", capacity)
    total_budget = (
        lit(recipe.tokens) if recipe.share is None else F.sum("supply") * recipe.share
    )
    budgets = leaves.groupBy(_path(0)).agg(total_budget.cast("double").alias("budget"))
    leaves = leaves.filter("capacity IS NOT NULL")
    for depth in range(len(recipe.levels)):
        children = leaves.groupBy(_path(depth), _path(depth + 1).alias("child")).agg(
            F.sum("capacity").alias("capacity"),
            F.max(col("weights")[depth]).alias("weight"),
        )
        budgets = _allocate_budget(children.join(budgets, "path"))
    quotas = budgets.selectExpr("path AS leaf", "CAST(round(budget) AS LONG) AS quota")
    return leaves.select("leaf", "supply").join(quotas, "leaf")


def _path(depth: int) -> Column:
    return F.slice("leaf", 1, depth).alias("path")


def _weight(level: Level, depth: int) -> Column:
    entries = (
        lit(part) for name, value in level.weights.items() for part in (name, value)
    )
    weight_map = create_map(*entries).cast("map<string, double>")
    path = array_join(F.slice("leaf", 1, depth), "/", "")
    name = col("leaf")[depth - 1]
    return coalesce(weight_map[path], weight_map[name], lit(float(level.default)))


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by water-filling.

    Each child gets ``min(capacity, level * weight)``, at the level that uses the full budget. With
    children in saturation order, each gives a candidate level by assuming that all preceding
    children are at capacity. The final level is the maximum candidate.
    """
    sibling_window = Window.partitionBy("path")
    saturation_window = sibling_window.orderBy(col("capacity") / col("weight"), "child")
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc("child")
    )
    allocated = coalesce(F.sum("capacity").over(preceding_window), lit(0))
    candidate_level = (col("budget") - allocated) / F.sum("weight").over(reverse_window)
    child_budget = least(
        col("capacity"), F.max("supposed").over(sibling_window) * col("weight")
    )
    return children.withColumn("supposed", candidate_level).select(
        col("child").alias("path"), child_budget.alias("budget")
    )


def _sampling_key() -> Column:
    """Return the pseudorandom sort key of a document in its leaf's last epoch."""
    return xxhash64("lot", "whole_epochs")


def _sampling_cutoffs(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    candidates = lookup_join(
        doc_sizes, quotas.filter("rest > 0"), ["leaf"], "inner"
    ).withColumn("draw", _sampling_key())
    # Use about sqrt(n) slices of sqrt(n) rows, even if a single leaf holds the whole corpus.
    slice_bits = 64 - max(doc_sizes.count().bit_length() // 2, 1)
    window = SlicedWindow(
        ["leaf"], ["draw", "tokens"], [shiftright("draw", slice_bits)]
    )
    running_totals = window.with_sum_before(candidates, "before", col("tokens"))
    within_quota = running_totals.filter("2 * before + tokens <= 2 * rest")
    return within_quota.groupBy("leaf").agg(F.max("draw").alias("last_draw"))
