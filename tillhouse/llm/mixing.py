"""Temperature-based source mixing that samples shuffled blocks of documents up to a token budget."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.tasks import store
from tillhouse.llm.texts import WORD
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import number_rows_per_key

_ADDED_COLUMNS = ("n_tokens", "source_weight", "epoch", "progress")
_BISECTION_STEPS = 60


class TemperatureWeighting:
    """Weights sources by token count raised to an exponent: 1 is proportional, 0 is uniform.

    Equal-sized sources have equal weights, so the input is a histogram of distinct `sizes` and their
    `source_counts`. A corpus of T tokens has fewer than sqrt(2T) distinct sizes for any number of sources.
    """

    def __init__(self, sizes: np.ndarray, source_counts: np.ndarray):
        self.sizes = sizes.astype(float)
        self.sources = source_counts

    def normaliser(self, exponent: float) -> float:
        """Return the sum of `size ** exponent` over all sources."""
        return float(self.sources @ self.sizes**exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights, normalised by that of a uniform distribution."""
        weights = self.sizes**exponent / self.normaliser(exponent)
        max_entropy = np.log(self.sources.sum())
        return (
            float(-self.sources @ (weights * np.log(weights)) / max_entropy)
            if max_entropy
            else 1.0
        )

    def most_epochs(self, exponent: float, budget: int) -> float:
        """Return the number of epochs for the most repeated (smallest) source under a token budget."""
        return budget * self.sizes.min() ** (exponent - 1) / self.normaliser(exponent)

    def exponent(self, target_entropy: float, epoch_limit: float, budget: int) -> float:
        """Find the largest exponent that meets `target_entropy`, increased if needed to satisfy `epoch_limit`."""
        if self.most_epochs(1, budget) > epoch_limit:
            raise ValueError(
                f"{budget} tokens take more than {epoch_limit} epochs of the whole corpus"
            )
        entropy_exponent = _bisect_boundary(
            lambda value: self.entropy(value) >= target_entropy, 0.0, 1.0
        )
        return _bisect_boundary(
            lambda value: self.most_epochs(value, budget) <= epoch_limit,
            1.0,
            entropy_exponent,
        )


def mix_sources(
    docs: DataFrame,
    token_budget: int | None = None,
    target_entropy: float = 0.95,
    epoch_limit: float = 4.0,
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """Sample `token_budget` tokens (by default, the corpus size), rebalancing the sources.

    Tokens are the words of `text`. A source's share of the budget is set by `TemperatureWeighting`. Its
    documents are hashed into blocks of about `block_tokens` tokens, and the block order is reshuffled
    each epoch. The last epoch stops at the document boundary closest to the source's quota.

    Returns one row per sampled copy of a document, adding `n_tokens`, `source_weight`, `epoch` (0-based)
    and `progress` (0 to 1). When sorted by `progress`, any contiguous range reflects the overall mixture.
    Null is treated as its own source, duplicate rows are separate documents, and texts without words
    are never sampled. The sample depends only on the input rows and `seed`.
    """
    doc_hash = F.xxhash64("doc_id", "text", F.lit(seed)).alias("ticket")
    n_tokens = F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n_tokens")
    hashed_docs = docs.filter(F.col("text").rlike(WORD)).select(
        "source", doc_hash, n_tokens, F.struct("*").alias("doc")
    )
    token_counts = store(hashed_docs.drop("doc"))
    sources = token_counts.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens")
    )
    sources = store(
        _with_quotas(store(sources), token_budget, target_entropy, epoch_limit)
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        block_number = F.pmod(
            "ticket", F.ceil(F.col("source_tokens") / block_tokens)
        ).alias("number")
        return lookup_join(df, sources, "source").withColumn(
            "block", F.struct("source", block_number)
        )

    schedule = _schedule_block_reads(assign_blocks(token_counts), seed)
    block_window = Window.partitionBy("block").orderBy(
        "ticket", F.to_json(F.col("doc").dropFields("text"))
    )
    cumulative_tokens = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.col("start") + F.col("so_far") - F.col("n_tokens") / 2
    doc_columns = (
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMNS
    )
    return (
        assign_blocks(hashed_docs)
        .join(schedule, "block")
        .withColumn("so_far", cumulative_tokens)
        .select("*", F.inline("readings"))
        .filter(midpoint < F.col("quota"))
        .select(
            *doc_columns,
            "n_tokens",
            "source_weight",
            "epoch",
            (midpoint / F.col("quota")).alias("progress"),
        )
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, end: float
) -> float:
    """Bisect for the value closest to `end` that satisfies `predicate`, which must be true at `start`."""
    if predicate(end):
        return end
    for _ in range(_BISECTION_STEPS):
        midpoint = (start + end) / 2
        start, end = (midpoint, end) if predicate(midpoint) else (start, midpoint)
    return start


def _with_quotas(
    sources: DataFrame, budget: int | None, target_entropy: float, epoch_limit: float
) -> DataFrame:
    sizes, counts = (
        column.to_numpy()
        for column in sources.groupBy("source_tokens").count().toArrow().columns
    )
    weight: Column = F.lit(0.0)
    if budget is None:
        budget = int(sizes @ counts)
    if len(sizes):
        sort_order = np.argsort(sizes)
        weighting = TemperatureWeighting(sizes[sort_order], counts[sort_order])
        exponent = weighting.exponent(target_entropy, epoch_limit, budget)
        weight = F.pow("source_tokens", F.lit(exponent)) / weighting.normaliser(
            exponent
        )
    return sources.withColumns(
        {"source_weight": weight, "quota": F.round(weight * budget).cast("bigint")}
    )


def _schedule_block_reads(df: DataFrame, seed: int) -> DataFrame:
    """Build each block's `readings`: the `epoch` and `start` (per-source token offset) of every read."""
    blocks = df.groupBy("block", "source", "source_tokens", "quota").agg(
        F.sum("n_tokens").alias("size")
    )
    epochs = F.sequence(F.lit(0), F.floor(F.col("quota") / F.col("source_tokens")))
    reads = blocks.withColumn("epoch", F.explode(epochs))
    reads = store(reads.withColumn("draw", F.xxhash64("block", "epoch", F.lit(seed))))
    prefix_sums = {"start": (F.sum, F.col("size"))}
    with_offsets = number_rows_per_key(
        reads, ["source"], ["epoch", "draw", "block"], "position", prefix_sums
    )
    within_quota = with_offsets.fillna({"start": 0}).filter(
        F.col("start") < F.col("quota")
    )
    return within_quota.groupBy("block").agg(
        F.collect_list(F.struct("epoch", "start")).alias("readings")
    )
