"""Temperature sampling: rebalance the sources of a corpus and sample from them to fill a token budget.

A source with a fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An exponent of 1 keeps
the natural distribution, and 0 weights all sources equally. A source's quota is its weight times the budget.

To fill a quota, the source's documents are hashed into blocks, and each epoch visits the blocks in a new seeded
order. The last epoch is cut off once the quota is met. The block count is roughly equal to the block size, so
finding the cutoff for a source of ``n`` documents sorts only about ``sqrt(n)`` rows in a single task. Applying the
cutoff needs one row per source and does not shuffle the texts.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.columns import WORD_PATTERN, row_hash, quoted_col, sanitize_text
from panelspark.operators.joins import Summary
from panelspark.workspace import materialize

# Sets the default target entropy by interpolating between the natural distribution (0) and uniform weights (1).
DEFAULT_FLATTENING = 0.75
BISECTION_STEPS = 60


def choose_exponent(
    sizes: np.ndarray,
    n_sources: np.ndarray,
    budget: float,
    target_entropy: float | None,
    max_epochs: float,
) -> float:
    """Return the largest exponent up to 1 that reaches the target entropy, raised if needed to respect ``max_epochs``.

    ``n_sources[i]`` sources have ``sizes[i]`` tokens each. Entropy (in bits) and the maximum epoch count both
    decrease as the exponent increases, so both bounds are found by bisection.
    """

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (n_sources @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -n_sources @ (weights(exponent) * np.log2(weights(exponent)))

    def is_within_epoch_limit(exponent: float) -> bool:
        return (weights(exponent) * budget / sizes).max() <= max_epochs * (1 + 1e-12)

    if not is_within_epoch_limit(1.0):
        raise ValueError(
            f"A budget of {budget:.0f} tokens needs more than {max_epochs:g} epochs of the whole corpus."
        )
    if target_entropy is None:
        target_entropy = entropy(1.0) + DEFAULT_FLATTENING * (
            entropy(0.0) - entropy(1.0)
        )
    entropy_bound = _bisect_boundary(
        lambda exponent: entropy(exponent) >= target_entropy, start=0.0, towards=1.0
    )
    return max(
        entropy_bound, _bisect_boundary(is_within_epoch_limit, start=1.0, towards=0.0)
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, towards: float
) -> float:
    """Return the farthest point from ``start`` where a monotonic predicate holds, or ``start`` if it never does."""
    if predicate(towards):
        return towards
    for _ in range(BISECTION_STEPS):
        midpoint = (start + towards) / 2
        start, towards = (
            (midpoint, towards) if predicate(midpoint) else (start, midpoint)
        )
    return start


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    source_column: str = "source",
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled copy of a document, with the input row in the ``document`` struct.

    Each row also has a zero-based ``epoch``, a ``block`` and a ``position`` between 0 and 1; ordering by position
    interleaves the sources block by block. ``weight`` and ``exponent`` record how the source's quota was derived.

    ``budget`` is in tokens and defaults to the corpus size. ``tokens`` is the token count per row and defaults to
    the word count of ``text``. The weights get as close to ``target_entropy`` bits as possible without sampling
    any source more than ``max_epochs`` times; ``math.inf`` selects the most uniform such mix. Raises ``ValueError``
    if no mix can fill the budget within that limit. Each quota is met to within half a document.

    Rows with a null source are treated as a separate source. Rows without tokens, such as null or blank texts, are
    never sampled, and long texts are never truncated. Ids may be null or duplicated. Exact duplicate rows are
    sampled together, as if they were one long document. Other columns are preserved regardless of their names.
    The result is independent of partitioning, and empty input produces an empty result.
    """
    if tokens is None:
        tokens = F.regexp_count(sanitize_text("text"), F.lit(WORD_PATTERN))
    rows = docs.select(
        F.struct("*").alias("document"),
        quoted_col(source_column).alias("source"),
        F.xxhash64(F.lit(seed), row_hash(docs)).alias("key"),
        F.inline(F.array(F.struct(tokens.cast("long").alias("tokens")))),
    ).where("tokens > 0")
    token_counts = materialize(rows.drop("document"))
    plan = _add_quota_cutoffs(
        token_counts, _compute_quotas(token_counts, budget, target_entropy, max_epochs)
    )

    with_plan = plan.attach_to(rows, ["source"], "inner").withColumn(
        "block", _block_id()
    )
    is_in_last_epoch = F.coalesce(_last_epoch_sort_key() <= F.col("stop"), F.lit(False))
    with_plan = with_plan.withColumn(
        "copies", F.col("full_epochs") + is_in_last_epoch.cast("long")
    ).where("copies > 0")
    sampled = with_plan.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))
    )
    return sampled.select(
        "document",
        "epoch",
        "block",
        _quota_progress().alias("position"),
        "weight",
        "exponent",
    )


def _compute_quotas(
    token_counts: DataFrame,
    budget: int | None,
    target_entropy: float | None,
    max_epochs: float,
) -> Summary:
    """Compute each source's weight, number of ``blocks``, ``full_epochs`` and tokens ``left`` for the last epoch.

    The exponent depends only on the histogram of source sizes. A corpus of ``n`` tokens has fewer than
    ``sqrt(2n)`` distinct sizes, regardless of the number of sources.
    """
    sources = Summary(
        token_counts.groupBy("source").agg(
            F.sum("tokens").alias("size"), F.count("*").alias("rows")
        )
    ).table
    histogram = sources.groupBy("size").count().toArrow().sort_by("size")
    sizes, n_sources = (
        histogram[name].to_numpy().astype(float) for name in ("size", "count")
    )
    budget = float(sizes @ n_sources if budget is None else budget)
    exponent = (
        choose_exponent(sizes, n_sources, budget, target_entropy, max_epochs)
        if len(sizes)
        else 1.0
    )

    weighted = sources.withColumn(
        "weight", F.pow("size", exponent) / float(n_sources @ sizes**exponent)
    )
    max_quota = (
        F.floor(F.col("size") * max_epochs)
        if math.isfinite(max_epochs)
        else F.lit(None)
    )
    quotas = weighted.withColumn(
        "quota", F.least(F.round(F.col("weight") * budget).cast("long"), max_quota)
    )
    epoch_exprs = [
        "ceil(sqrt(rows)) AS blocks",
        "quota DIV size AS full_epochs",
        "quota % size AS left",
    ]
    return Summary(
        quotas.selectExpr("source", "size", "weight", *epoch_exprs).withColumn(
            "exponent", F.lit(exponent)
        )
    )


def _add_quota_cutoffs(token_counts: DataFrame, quotas: Summary) -> Summary:
    """Add a ``stop`` cutoff to each quota: the sort key of the last document included in its last epoch."""
    keyed = quotas.attach_to(token_counts, ["source"], "inner").withColumn(
        "block", _block_id()
    )
    keyed = keyed.select(
        "source", "left", "tokens", _last_epoch_sort_key().alias("place")
    ).select("*", "place.turn")

    blocks = keyed.groupBy("source", "left", "turn").agg(
        F.sum("tokens").alias("tokens")
    )
    blocks = blocks.withColumn(
        "wanted", F.col("left") - _cumulative_tokens_before("turn")
    )
    cutoff_blocks = Summary(
        blocks.where("wanted > 0 AND wanted <= tokens").select(
            "source", "turn", "wanted"
        )
    )

    candidates = cutoff_blocks.attach_to(keyed, ["source", "turn"], "inner")
    candidates = candidates.groupBy("source", "wanted", "place").agg(
        F.sum("tokens").alias("tokens")
    )
    candidates = candidates.withColumn(
        "is_taken",
        2 * _cumulative_tokens_before("place") + F.col("tokens") <= 2 * F.col("wanted"),
    )
    block_start_key = F.struct(
        F.col("place.turn").alias("turn"), F.lit(None).cast("long").alias("key")
    )
    cutoffs = candidates.groupBy("source").agg(
        F.max(
            F.when(F.col("is_taken"), F.col("place")).otherwise(block_start_key)
        ).alias("stop")
    )
    return Summary(Summary(cutoffs).attach_to(quotas.table, ["source"]))


def _block_id() -> Column:
    return F.pmod("key", "blocks")


def _block_shuffle_key(epoch: Column) -> Column:
    """Return a pseudorandom value in [0, 1) that orders a source's blocks within an epoch."""
    return F.shiftrightunsigned(F.xxhash64("source", "block", epoch), 11) / float(
        1 << 53
    )


def _last_epoch_sort_key() -> Column:
    return F.struct(_block_shuffle_key(F.col("full_epochs")).alias("turn"), "key")


def _cumulative_tokens_before(order_column: str) -> Column:
    window = (
        Window.partitionBy("source")
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("tokens").over(window) - F.col("tokens")


def _quota_progress() -> Column:
    """Return the fraction of the source's quota sampled before a block, assuming equal-sized blocks."""
    last_epoch_fraction = F.col("left") / F.col("size")
    shuffle_key = _block_shuffle_key(F.col("epoch"))
    epoch_progress = F.when(
        F.col("epoch") < F.col("full_epochs"), shuffle_key
    ).otherwise(last_epoch_fraction * F.try_divide(shuffle_key, "stop.turn"))
    return (F.col("epoch") + F.coalesce(epoch_progress, F.lit(0.0))) / (
        F.col("full_epochs") + last_epoch_fraction
    )
