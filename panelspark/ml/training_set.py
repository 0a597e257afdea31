"""Training data, cached in the representations that the estimators require."""

import math
import threading
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.ml.binning import compute_bin_edges, to_binned_blocks
from panelspark.ml.linear import Scatter
from panelspark.workspace import checkpoint

# Task startup overhead, as an equivalent number of scanned cells, and the cell limit that fits in a task's memory.
TASK_COST_IN_CELLS = 40_000
MAX_CELLS_PER_TASK = 16_000_000

_NO_ROWS_MESSAGE = "There are no complete rows to train on"


class Extent(NamedTuple):
    """Row count, non-constant predictors and label statistics. The variance is 0 for a constant label."""

    n: int
    varying: list[str]
    label_variance: float
    label_mean: float
    label_range: tuple[float, float]

    @property
    def label_centre(self) -> float:
        """The label mean rounded to float32 precision, since its low-order bits depend on row order."""
        mantissa, exponent = math.frexp(self.label_mean)
        return math.ldexp(np.float32(mantissa), exponent)

    @property
    def label_mass(self) -> float:
        """An upper bound on the sum of the labels' absolute deviations from ``label_centre``."""
        return self.n * (
            math.sqrt(self.label_variance) + abs(self.label_mean - self.label_centre)
        )


class TrainingSet:
    """Training rows with no missing values. Each representation is computed lazily and shared across estimators.

    Linear estimators need only ``scatter``. The others use ``vectors``, which excludes constant predictors:
    they carry no information and would make a GLM's equations singular.
    """

    def __init__(self, df: DataFrame, predictors: Sequence[str], label: str, key: str):
        self.predictors = list(predictors)
        self.rows = df.select(
            *predictors, F.col(key).alias("_key"), F.col(label).alias("label")
        )
        self._lock, self._forms = threading.RLock(), {}

    @property
    def scatter(self) -> Scatter:
        return self._once(self._measure_scatter)

    @property
    def extent(self) -> Extent:
        return self._once(self._measure_extent)

    @property
    def assembler(self) -> VectorAssembler:
        return VectorAssembler(
            inputCols=self.extent.varying or self.predictors, outputCol="features"
        )

    def vectors(self) -> DataFrame:
        """Return ``features`` and ``label``, checkpointed with deterministic partitioning and row order.

        MLlib seeds its sampling per partition, so this makes a given seed produce the same model on any cluster.
        """
        return self._once(self._checkpoint_vectors)

    def binned(self, bins: int, seed: int) -> tuple[list[list[float]], DataFrame]:
        """Return each predictor's bin edges, and ``vectors`` as checkpointed blocks of bin indices."""
        return self._once(self._checkpoint_blocks, bins, seed)

    def _once(self, compute: Callable, *args):
        with self._lock:
            if (cache_key := (compute.__name__, *args)) not in self._forms:
                self._forms[cache_key] = compute(*args)
            return self._forms[cache_key]

    def _measure_scatter(self) -> Scatter:
        scatters = Scatter.per_group(
            self.rows.withColumn("_all", F.lit(0)), [*self.predictors, "label"], "_all"
        )
        if not scatters:
            raise ValueError(_NO_ROWS_MESSAGE)
        return scatters[0]

    def _measure_extent(self) -> Extent:
        varying_aggs = [F.max(name) > F.min(name) for name in self.predictors]
        label_aggs = [
            agg_func(F.col("label").cast("double"))
            for agg_func in (F.var_pop, F.avg, F.min, F.max)
        ]
        n, variance, mean, low, high, *varying_flags = self.rows.agg(
            F.count("*"), *label_aggs, *varying_aggs
        ).first()
        if not n:
            raise ValueError(_NO_ROWS_MESSAGE)
        varying = [
            name
            for name, is_varying in zip(self.predictors, varying_flags)
            if is_varying
        ]
        return Extent(n, varying, variance * (high > low), mean, (low, high))

    def _checkpoint_vectors(self) -> DataFrame:
        """Size partitions to balance task overhead and compute time; iterative estimators run thousands of stages."""
        n_cells = self.extent.n * len(self.predictors)
        n_partitions = max(
            math.sqrt(n_cells / TASK_COST_IN_CELLS), n_cells / MAX_CELLS_PER_TASK
        )
        sorted_df = self.rows.repartition(
            math.ceil(n_partitions), "_key"
        ).sortWithinPartitions("_key")
        return checkpoint(
            self.assembler.transform(sorted_df).select("features", "label")
        )

    def _checkpoint_blocks(
        self, bins: int, seed: int
    ) -> tuple[list[list[float]], DataFrame]:
        edges = compute_bin_edges(
            self.vectors(),
            self.extent.n,
            len(self.assembler.getInputCols()),
            bins,
            seed,
        )
        return edges, checkpoint(
            to_binned_blocks(
                self.vectors().withColumn("id", F.monotonically_increasing_id()), edges
            )
        )
