"""Random forest price model."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, length, struct

from lotmill.config import DEFAULTS, Settings
from lotmill.errors import InputError, NoTrainingDataError
from lotmill.models import splits
from lotmill.models.growing import TREE_SCHEMA, grow_trees, partition_into_blocks
from lotmill.models.thresholds import Thresholds, learn_thresholds
from lotmill.schemas import MODEL_FEATURES, TARGET
from lotmill.session import executor_size, heap_mb, release_unused_resources
from lotmill.sources.files import Location, overwrite_writer
from lotmill.sources.scratch import materialize

# Maximum rows of one node that a single task processes. Larger nodes are split in a distributed pass.
_ROWS_PER_TASK = 500_000

# Training blocks are this many times smaller than _ROWS_PER_TASK, so a block stays in the CPU cache across trees.
_BLOCKS_PER_NODE = 5

# Upper bound on the shuffle bytes per row and tree. A task sorts its shuffled cells in a fraction of its heap.
_BYTES_PER_ROW = 20
_CELLS_HEAP_SHARE = 1 / 4
_TASKS_PER_CORE = 4

# Fraction of the driver heap that one batch of trees may use while it is being broadcast.
_TREE_BATCH_HEAP_SHARE = 1 / 64

_MAX_DEPTH = 30


@dataclass(frozen=True)
class Grove:
    """A batch of trees, one per DataFrame row, that is broadcast to the executors as a unit."""

    trees: DataFrame
    getNumTrees: int

    @cached_property
    def broadcast(self) -> Broadcast:
        release_unused_resources(self.trees.sparkSession)
        serialized_trees = sorted(
            map(
                tuple, self.trees.select("tree", "features", "cuts", "prices").collect()
            )
        )
        return self.trees.sparkSession.sparkContext.broadcast(serialized_trees)


@dataclass(frozen=True)
class ForestModel:
    """A random forest of equally weighted trees that split features at `thresholds` and use six bytes per node.

    MLlib's forest stores every node as objects in the driver JVM, and every task sends statistics for
    every node. With millions of nodes, that exhausts the heap and takes longer than scanning the data.
    """

    name: ClassVar[str] = "Random Forest"

    features: tuple[str, ...]
    groves: tuple[Grove, ...]
    price_range: tuple[float, float]
    thresholds: Thresholds = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str] = MODEL_FEATURES,
        settings: Settings = DEFAULTS,
    ) -> "ForestModel":
        """Train the forest. The result depends on the data and the seed, not on row order or cluster size."""
        forest_settings = settings.forest
        if (
            forest_settings.trees < 1
            or forest_settings.min_rows_per_leaf < 1
            or not 0 <= forest_settings.max_depth <= _MAX_DEPTH
        ):
            raise InputError(
                f"a forest needs a tree, a row per leaf, and a depth from 0 to {_MAX_DEPTH}"
            )
        row_count, min_price, max_price = train_df.agg(
            count("*"), F.min(TARGET), F.max(TARGET)
        ).first()
        if not row_count:
            raise NoTrainingDataError(
                "there are no listings to fit the random forest on"
            )
        if not (math.isfinite(min_price) and math.isfinite(max_price)):
            raise InputError("the random forest needs finite prices")
        thresholds = learn_thresholds(train_df, features)
        blocks_df = partition_into_blocks(
            train_df,
            features,
            thresholds,
            row_count,
            math.ceil(row_count * _BLOCKS_PER_NODE / _ROWS_PER_TASK),
        )
        num_tasks = _choose_task_count(
            train_df.sparkSession, row_count, forest_settings.trees
        )
        # Coalesce, since a single block is too small to justify the task startup overhead in every pass.
        blocks_df = blocks_df.coalesce(
            train_df.sparkSession.sparkContext.defaultParallelism * _TASKS_PER_CORE
        )
        trees_df = grow_trees(
            blocks_df, thresholds, row_count, settings, _ROWS_PER_TASK, num_tasks
        )
        return cls(
            tuple(features),
            _store_tree_batches(trees_df),
            (min_price, max_price),
            thresholds,
        )

    def predict(self, df: DataFrame, output_col: str = "predicted_price") -> DataFrame:
        """Add the mean prediction of all trees, clipped to the training price range to guard against rounding error.

        The prediction is null if any feature is missing.
        """
        broadcasts = [tree_batch.broadcast for tree_batch in self.groves]
        num_trees = sum(tree_batch.getNumTrees for tree_batch in self.groves)
        thresholds = self.thresholds
        price_range = self.price_range

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for values in splits.iter_feature_chunks(
                batch.flatten() for batch in batches
            ):
                trees = (
                    tree[1:] for broadcast in broadcasts for tree in broadcast.value
                )
                prediction_sums = splits.sum_tree_predictions(
                    splits.to_bins(values, thresholds), trees
                )
                yield pa.array(
                    np.clip(prediction_sums / num_trees, *price_range),
                    mask=np.isnan(values).any(axis=0),
                )

        feature_struct = struct(
            *(col(name).cast("double").alias(name) for name in self.features)
        )
        return df.withColumn(
            output_col, arrow_udf(predict_batches, "double")(feature_struct)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of a tree's variance reduction, averaged over trees with at least one split."""
        gains = [
            np.array(row.gains)
            for row in sorted(self._trees().select("tree", "gains").collect())
        ]
        normalized_gains = [gain / gain.sum() for gain in gains if gain.any()] or [
            np.zeros(len(self.features))
        ]
        return dict(zip(self.features, np.mean(normalized_gains, axis=0).tolist()))

    def save(self, model_dir: Location, slot: str) -> dict[str, Any]:
        """Overwrite the forest in the given slot of `model_dir` and return the manifest parameters."""
        path = f"{slot}/trees"
        overwrite_writer(self._trees()).parquet((model_dir / path).path)
        return {
            "trees": path,
            "price_range": self.price_range,
            "thresholds": self.thresholds,
        }

    @classmethod
    def load(
        cls, model_dir: Location, features: Sequence[str], parameters: dict[str, Any]
    ) -> "ForestModel":
        if "trees" not in parameters:
            raise InputError(
                f"the forest at {model_dir} was saved in MLlib's format; train it again"
            )
        trees_location = (model_dir / parameters["trees"]).require("saved model")
        tree_batches = _store_tree_batches(
            model_dir.spark.read.schema(TREE_SCHEMA).parquet(trees_location.path)
        )
        return cls(
            tuple(features),
            tree_batches,
            tuple(parameters["price_range"]),
            parameters["thresholds"],
        )

    def _trees(self) -> DataFrame:
        return reduce(DataFrame.union, (tree_batch.trees for tree_batch in self.groves))


def _choose_task_count(spark: SparkSession, row_count: int, num_trees: int) -> int:
    """Return a task count that keeps all cores busy and lets each task sort in memory. It does not affect the model."""
    executor_mb, cores = executor_size(spark)
    tasks_for_memory = math.ceil(
        row_count
        * num_trees
        * _BYTES_PER_ROW
        / ((executor_mb << 20) * _CELLS_HEAP_SHARE / cores)
    )
    tasks_for_cores = spark.sparkContext.defaultParallelism * _TASKS_PER_CORE
    return min(
        max(tasks_for_memory, tasks_for_cores),
        num_trees * math.ceil(row_count / _ROWS_PER_TASK),
    )


def _store_tree_batches(trees_df: DataFrame) -> tuple[Grove, ...]:
    """Materialize the trees in a scratch table, so later training runs cannot overwrite them, and batch them by size."""
    materialized_df = materialize(trees_df)
    num_trees, max_tree_bytes = materialized_df.agg(
        count("*"), F.max(sum(map(length, ["features", "cuts", "prices"])))
    ).first()
    batch_size = math.ceil(
        (heap_mb(trees_df.sparkSession) << 20) * _TREE_BATCH_HEAP_SHARE / max_tree_bytes
    )
    return tuple(
        Grove(
            materialized_df.filter(col("tree").between(start, start + batch_size - 1)),
            min(batch_size, num_trees - start),
        )
        for start in range(0, num_trees, batch_size)
    )
