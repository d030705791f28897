"""Test the random forest against a brute-force reference, and its training, storage and prediction costs."""

import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when, xxhash64

from lotmill import ForestSettings, Settings
from lotmill.models import growing, splits
from lotmill.models.forest import ForestModel
from lotmill.models.store import load_model, save_model
from tests.support import column

FEATURES = ["year", "km_driven", "model_average_price"]


def made_up_examples(spark, num_rows):
    """Generate synthetic listings whose prices are a function of their features plus noise."""

    def hash_bucket(salt, num_buckets):
        return pmod(xxhash64("id", lit(salt)), lit(num_buckets))

    year = 2000 + hash_bucket(1, 24)
    km_driven = hash_bucket(2, 200_000)
    avg_price = 3000 + 50 * hash_bucket(3, 300)
    price = avg_price * (year - 1990) / 20 - km_driven / 100 + hash_bucket(4, 3000)
    examples = spark.range(num_rows).select("id", year, km_driven, avg_price, price)
    return examples.toDF("listing_id", *FEATURES, "selling_price")


def fit(examples, **forest_params):
    return ForestModel.fit(
        examples, FEATURES, Settings(forest=ForestSettings(**forest_params))
    )


def fit_reference_tree(
    tree_id, bins, prices, sample_idx, predict_idx, depth, predictions, gains
):
    """Fit a tree on the sampled rows by exhaustive split search, accumulating predictions and gains in place."""

    def sse(indices):
        return ((prices[indices] - prices[indices].mean()) ** 2).sum()

    best_gain, best_split = 1e-6, None
    for feature in (tree_id + np.arange(len(bins) if depth else 0)) % len(bins):
        for split_bin in np.unique(bins[feature, sample_idx]):
            is_left = bins[feature] <= split_bin
            left = sample_idx[is_left[sample_idx]]
            right = sample_idx[~is_left[sample_idx]]
            if (
                min(len(left), len(right)) >= 2
                and (gain := sse(sample_idx) - sse(left) - sse(right))
                > best_gain + 1e-4
            ):
                best_gain, best_split = gain, (feature, is_left)
    if best_split is None:
        predictions[predict_idx] += prices[sample_idx].mean()
        return
    gains[best_split[0]] += best_gain
    for mask in (best_split[1], ~best_split[1]):
        fit_reference_tree(
            tree_id,
            bins,
            prices,
            sample_idx[mask[sample_idx]],
            predict_idx[mask[predict_idx]],
            depth - 1,
            predictions,
            gains,
        )


def fit_reference_forest(examples, thresholds, trees, depth, blocks):
    """Return predictions ordered by listing ID and per-tree gains, using the same bootstrap samples as ForestModel."""
    pdf = examples.toPandas()
    bins = np.array(
        [
            (pdf[[name]].to_numpy() > edges).sum(axis=1)
            for name, edges in zip(FEATURES, thresholds)
        ]
    )
    order = np.lexsort([pdf["selling_price"], *bins[::-1]])
    pdf, bins, all_idx = pdf.iloc[order], bins[:, order], np.arange(len(pdf))
    prices = pdf["selling_price"].to_numpy()
    predictions = np.zeros(len(pdf))
    gains = np.zeros((trees, len(FEATURES)))
    for tree_id in range(trees):
        block_sizes = enumerate(np.bincount(all_idx * blocks // len(pdf)))
        sample_idx = all_idx.repeat(
            np.concatenate(
                [
                    splits.bootstrap_weights(size, [42, tree_id, block])
                    for block, size in block_sizes
                ]
            )
        )
        fit_reference_tree(
            tree_id,
            bins,
            prices,
            sample_idx,
            all_idx,
            depth,
            predictions,
            gains[tree_id],
        )
    return predictions[pdf["listing_id"].to_numpy().argsort()] / trees, gains


def test_predictions_match_reference_forest(spark):
    examples = made_up_examples(spark, 500)
    model = fit(examples, trees=3)
    expected, _ = fit_reference_forest(
        examples, model.thresholds, trees=3, depth=15, blocks=1
    )
    assert column(
        model.predict(examples), "predicted_price", by="listing_id"
    ) == pytest.approx(expected)


def test_bootstrap_samples_with_replacement():
    weights = splits.bootstrap_weights(200_000, [42, 0, 0])
    assert (weights.mean(), weights.var(), (weights == 0).mean()) == pytest.approx(
        (1, 1, 1 / np.e), abs=0.01
    )
    assert (
        abs(np.corrcoef(weights, splits.bootstrap_weights(200_000, [42, 1, 0]))[0, 1])
        < 0.01
    )
    assert all(
        splits.bootstrap_weights(1, [-1, tree_id, 0]).any() for tree_id in range(20)
    )


def test_default_forest_trains_and_predicts_with_small_heap(tmp_path):
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "512m",
        "spark.checkpoint.dir": str(tmp_path),
    }
    script = (
        "from lotmill import build_session\n"
        "from tests.test_forest import fit, made_up_examples\n"
        f"examples = made_up_examples(build_session({spark_conf}), 60_000)\n"
        "print(fit(examples).predict(examples).corr('predicted_price', 'selling_price'))"
    )
    root = Path(__file__).parents[1]
    result = subprocess.run(
        [sys.executable, "-c", script], cwd=root, capture_output=True, timeout=300
    )
    assert result.returncode == 0, result.stderr.decode()[-2000:]
    assert float(result.stdout) > 0.99


def test_trees_are_broadcast_in_chunks_bounded_by_heap_size(spark, monkeypatch):
    monkeypatch.setattr("lotmill.models.forest.heap_mb", lambda _: 1)
    chunks = [
        tree_group.broadcast.value
        for tree_group in fit(made_up_examples(spark, 1000), trees=12).groves
    ]
    assert [tree[0] for chunk in chunks for tree in chunk] == list(range(12))
    assert all(
        sum(len(buffer) for tree in chunk for buffer in tree[1:]) < 2**20 / 32
        for chunk in chunks
    )


def test_saved_forest_is_compact_and_loaded_model_survives_overwrite(spark, warehouse):
    examples = made_up_examples(spark, 5000)
    model_dir = warehouse.model("any")
    model = fit(examples, trees=10)
    stump = fit(examples, trees=1, max_depth=1)
    save_model(model, model_dir)
    assert model_dir.size_bytes() < 10 * 5000 * 6
    loaded = load_model(model_dir)
    for _ in range(2):
        save_model(stump, model_dir)
    actual, expected = (
        column(forest.predict(examples), "predicted_price", by="listing_id")
        for forest in (loaded, model)
    )
    assert actual == expected


def test_deeper_trees_need_no_extra_spark_jobs(spark):
    def count_jobs(depth):
        sc, tag = spark.sparkContext, f"depth-{depth}"
        sc.addJobTag(tag)
        try:
            fit(made_up_examples(spark, 3000), trees=2, max_depth=depth)
        finally:
            sc.removeJobTag(tag)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))

    assert 0 < count_jobs(15) <= count_jobs(2)


@pytest.mark.parametrize("depth", [2, 15])
def test_splits_of_nodes_exceeding_task_size_match_reference(spark, monkeypatch, depth):
    monkeypatch.setattr("lotmill.models.forest._ROWS_PER_TASK", 150)
    monkeypatch.setattr("lotmill.models.forest._BLOCKS_PER_NODE", 1)
    is_skewed = col("listing_id") % 3 == 0
    skewed_cols = {
        name: when(is_skewed, value).otherwise(col(name))
        for name, value in zip(FEATURES, [2030, 0, 9e4])
    }
    examples = made_up_examples(spark, 600).withColumns(skewed_cols)
    model = fit(examples, trees=2, max_depth=depth)
    expected, _ = fit_reference_forest(
        examples, model.thresholds, trees=2, depth=depth, blocks=4
    )
    assert column(
        model.predict(examples), "predicted_price", by="listing_id"
    ) == pytest.approx(expected)


def test_importances_match_reference_without_broadcasting_trees(spark, monkeypatch):
    monkeypatch.delattr("lotmill.models.forest.Grove.broadcast")
    examples = made_up_examples(spark, 400)
    model = fit(examples, trees=3, max_depth=6)
    _, gains = fit_reference_forest(
        examples, model.thresholds, trees=3, depth=6, blocks=1
    )
    expected = (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0)
    assert model.importances() == pytest.approx(dict(zip(FEATURES, expected)))


def test_collinear_features_have_equal_importance(spark):
    examples = made_up_examples(spark, 400).withColumn("car_age", 2024 - col("year"))
    model = ForestModel.fit(
        examples, ["year", "car_age"], Settings(forest=ForestSettings(trees=4))
    )
    assert model.importances() == pytest.approx({"year": 0.5, "car_age": 0.5})


def test_deep_nodes_allocate_no_memory_for_empty_bins():
    rng = np.random.default_rng(0)
    bins = rng.integers(255, size=(3, 20_000), dtype=np.uint8)
    tracemalloc.start()
    try:
        nodes = splits.grow_subtree(
            1, bins, 1 + 1j * bins.sum(axis=0), [255] * 3, max_depth=15, min_rows=2
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    max_level_width = np.bincount(np.log2(nodes["id"]).astype(int)).max()
    assert peak_bytes < max_level_width * 255 * np.dtype(complex).itemsize


def test_price_outlier_does_not_affect_splits_of_other_nodes():
    rng = np.random.default_rng(0)
    bins = rng.integers(1, 30, size=(2, 300), dtype=np.uint8)
    totals = 2 + 1j * rng.uniform(500, 9000, 300)
    baseline = splits.grow_subtree(3, bins, totals, [30, 30], max_depth=8, min_rows=2)
    with_outlier = splits.grow_subtree(
        1, np.insert(bins, 0, 0, axis=1), np.append(2 + 1e30j, totals), [30, 30], 8, 2
    )
    fields = ["id", "feature", "cut"]
    assert sorted(with_outlier[fields].tolist())[2:] == sorted(
        baseline[fields].tolist()
    )


def test_thresholds_match_full_sort_reference(spark):
    rng = np.random.default_rng(0)
    columns = {
        "few": rng.choice(
            [-np.inf, -3.5, -0.0, 0.0, 1.0, 1 + 2**-52, 1e300, np.inf], 4000
        ),
        "as_many_as_bins": 2000 + np.arange(4000) % 255 / 1e6,
        "one_too_many": 2000 + np.arange(4000) % 256 / 1e6,
        "km_driven": np.where(rng.random(4000) < 0.4, 50_000, rng.normal(0, 1e5, 4000)),
        "model_average_price": 1 + rng.integers(3000, size=4000) * 2.0**-52,
    }
    examples = spark.createDataFrame(
        pa.table({"listing_id": range(4000), "selling_price": np.ones(4000), **columns})
    )
    model = ForestModel.fit(
        examples.repartition(3), list(columns), Settings(forest=ForestSettings(1, 1))
    )
    for (name, column_values), actual in zip(
        columns.items(), model.thresholds, strict=True
    ):
        values, counts = np.unique(column_values, return_counts=True)
        quantiles = np.floor(
            (counts.cumsum() - counts / 2)
            * (255 if name == "model_average_price" else 32)
            / 4000
        )
        bin_ends = np.flatnonzero(np.diff(values if len(values) <= 255 else quantiles))
        midpoints = values[bin_ends] / 2 + values[bin_ends + 1] / 2
        assert (
            actual
            == np.where(
                midpoints < values[bin_ends + 1], midpoints, values[bin_ends]
            ).tolist()
        )


def test_binned_rows_are_deduplicated_across_batches_before_tree_traversal(monkeypatch):
    row_counts, find_leaves = [], splits.find_leaves

    def find_leaves_spy(bins, *tree):
        row_counts.append(bins.shape[1])
        return find_leaves(bins, *tree)

    monkeypatch.setattr(splits, "find_leaves", find_leaves_spy)
    (years,) = splits.iter_feature_chunks([[pa.array([2020.0, 2001.0, 2022.0])]] * 50)
    stump = (
        bytes(3),
        bytes([0, splits.LEAF, splits.LEAF]),
        np.array([1000, 9000], "<f8").tobytes(),
    )
    assert (
        splits.sum_tree_predictions(
            splits.to_bins(years, [[2010]]), [stump] * 2
        ).tolist()
        == [18_000, 2000, 18_000] * 50
    )
    assert row_counts == [2, 2]


def test_predictions_stay_aligned_with_rows_across_batches_and_chunks(
    spark, configure, monkeypatch
):
    examples = made_up_examples(spark, 300)
    model = fit(examples, trees=2, max_depth=4)
    expected, _ = fit_reference_forest(
        examples, model.thresholds, trees=2, depth=4, blocks=1
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(splits, "_ROWS_PER_PORTION", 20)
    input_df = examples.withColumn("year", when(col("listing_id") > 0, col("year")))
    predictions_df = model.predict(model.predict(input_df, "first"), "second")
    first, second = zip(
        *predictions_df.orderBy("listing_id").select("first", "second").collect()
    )
    assert first == second == pytest.approx((None, *expected[1:]))


def test_partitions_are_balanced_and_colocate_rows_of_each_node(spark):
    node_sizes = {
        (tree, node): count
        for tree in range(12)
        for node, count in [(2, 700), (6, 200), (7, 100)]
    }
    partial_counts = [(*key, count // 2) for key, count in node_sizes.items()] * 2
    counts_df = spark.createDataFrame(
        partial_counts, "tree bigint, node bigint, rows bigint"
    )
    balanced_pdf = (
        growing.balance_across_tasks(counts_df, node_sizes, tasks=6)
        .withColumn("part", spark_partition_id())
        .toPandas()
    )
    assert balanced_pdf.groupby("part")["rows"].sum().tolist() == [2000] * 6
    assert set(balanced_pdf.groupby(["tree", "node"])["part"].nunique()) == {1}
