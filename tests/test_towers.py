"""Tests for the tower models against NumPy references, and for offline pipeline stage invalidation."""

import shutil

import numpy as np
import pytest

from staylens.operators.catalog.features import FEATURE_COLUMNS, item_features
from staylens.operators.ranking.neural import grade_gradients
from staylens.operators.towers import joint, queries
from staylens.operators.towers.item_tower import ItemTower
from staylens.operators.towers.offline_run import OfflineRun
from staylens.plans.descent import SHARD_ROWS, train_network, forward, init_layers
from tests.support import listing, run_sql, to_sorted_tuples, l2_normalize, write_rows


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_item_tower_matches_numpy_svd(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    items = run_sql(data_dir, "SELECT * FROM item_features_standardize").sort_by(
        "line_no"
    )
    matrix = np.array(items["standardized"].to_pylist())
    _, singular_values, components = np.linalg.svd(matrix, full_matrices=False)

    tower_pdf = queries.item_tower_fit(spark, data_dir, str(tmp_path)).toPandas()
    loadings = np.stack(tower_pdf.loadings)
    assert np.allclose(tower_pdf.singular_value, singular_values[:24])
    assert np.allclose(
        tower_pdf.cumulative_ratio,
        (singular_values**2).cumsum()[:24] / (singular_values**2).sum(),
    )
    assert np.allclose(np.abs(loadings @ components[:24].T), np.eye(24), atol=1e-6)
    assert (loadings.max(axis=1) >= -loadings.min(axis=1)).all()

    embeddings_pdf = (
        queries.item_embeddings_build(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("row_idx")
    )
    assert embeddings_pdf.row_idx.tolist() == list(range(len(items)))
    assert embeddings_pdf.line_no.tolist() == items["line_no"].to_pylist()
    assert np.allclose(
        np.stack(embeddings_pdf.embedding), matrix @ loadings.T, atol=1e-5
    )
    assert np.allclose(embeddings_pdf.norm, np.linalg.norm(matrix @ loadings.T, axis=1))


def test_singular_values_beyond_matrix_rank_are_zero(table):
    rows = [
        listing(n, map_coords="52.1|4.3", hotel_facilities="pool" * (n % 2))
        for n in range(6)
    ]
    features_df = item_features(table("hotel_catalog", rows))
    tower = ItemTower.fit(features_df)
    assert tower.singular_values.tolist() == [pytest.approx(6**0.5)] + [0] * 23
    assert np.allclose(tower.loadings @ tower.loadings.T, np.eye(24))
    assert ItemTower.fit(features_df.where("line_no = 0")).explained_variance == 0
    assert len(ItemTower.fit(features_df.where("line_no < 0")).loadings) == 0


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    (inputs, paired_inputs), labels = rng.normal(size=(2, 8, 3)), rng.integers(
        2, size=8
    )

    def logistic_loss(logits):
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    def grade_loss(layers):
        return logistic_loss(forward(layers, inputs)[-1][:, 0])

    def pair_loss(layers):
        embeddings = l2_normalize(forward(layers[:2], inputs)[-1]), l2_normalize(
            forward(layers[2:], paired_inputs)[-1]
        )
        return logistic_loss(
            joint.LOGIT_SCALE * (embeddings[0] * embeddings[1]).sum(axis=1)
        )

    tower_layers = init_layers([3, 5, 4], 1) + init_layers([3, 5, 4], 2)
    ranker_layers = init_layers([3, 5, 1], 3)
    cases = (
        (
            tower_layers,
            pair_loss,
            joint.pair_gradients(tower_layers, inputs, paired_inputs, labels),
        ),
        (ranker_layers, grade_loss, grade_gradients(ranker_layers, inputs, 3 * labels)),
    )
    for layers, loss_fn, gradients in cases:
        perturbations = [1e-7 * rng.normal(size=layer.shape) for layer in layers]
        loss_delta = loss_fn(
            [layer + delta for layer, delta in zip(layers, perturbations)]
        ) - loss_fn(layers)
        assert loss_delta == pytest.approx(
            sum(map(np.vdot, gradients, perturbations)), rel=1e-3
        )


def test_catalog_change_invalidates_completed_stage(spark, awkward_dir, tmp_path):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    OfflineRun(spark, str(data_dir), str(tmp_path)).run_stage("item_features_build")
    assert OfflineRun(spark, str(data_dir), str(tmp_path)).receipt(
        "item_features_build"
    )
    write_rows(data_dir / "hotel_catalog.parquet", "hotel_catalog", [listing(1)])
    assert (
        OfflineRun(spark, str(data_dir), str(tmp_path)).receipt("item_features_build")
        is None
    )


@pytest.mark.parametrize(
    "latitudes", [("1e200", "52", "53"), ("1.7e308", "-1.7e308", "-1.7e308")]
)
def test_extreme_coordinates_are_standardized_without_overflow(
    spark, tmp_path, latitudes
):
    rows = [
        listing(n, map_coords=f"{latitude}|4") for n, latitude in enumerate(latitudes)
    ]
    write_rows(tmp_path / "hotel_catalog.parquet", "hotel_catalog", rows)
    standardized = [
        row[2]
        for row in to_sorted_tuples(
            queries.item_features_standardize(spark, str(tmp_path))
        )
    ]
    assert [row[FEATURE_COLUMNS.index("lat")] for row in standardized] == pytest.approx(
        [2**0.5, -(0.5**0.5), -(0.5**0.5)]
    )
    assert queries.item_tower_fit(
        spark, str(tmp_path)
    ).first().singular_value == pytest.approx(3**0.5)


def test_training_is_deterministic_across_partitioning_and_file_layouts(
    spark, tmp_path
):
    examples_df = spark.range(2 * SHARD_ROWS + 500).selectExpr(
        "id", "sin(id) AS x", "int(sin(id) > 0) * 3 AS grade"
    )
    examples_df.coalesce(1).write.parquet(str(tmp_path / "one"))
    examples_df.repartition(7).write.parquet(str(tmp_path / "many"))
    constrained_spark = spark.newSession()
    constrained_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    constrained_spark.conf.set("spark.sql.files.maxPartitionNum", 1)

    def unpack_batch(batch):
        return [batch["x"].to_numpy()[:, None], batch["grade"].to_numpy()]

    input_dfs = (
        spark.read.parquet(str(tmp_path / "one")),
        constrained_spark.read.parquet(str(tmp_path / "many")),
        examples_df,
    )
    baseline_weights, *other_weights = (
        train_network(
            df, ["id"], init_layers([1, 8, 1], 0), unpack_batch, grade_gradients, 0
        )
        for df in input_dfs
    )
    assert all(
        np.array_equal(a, b)
        for weights in other_weights
        for a, b in zip(baseline_weights, weights, strict=True)
    )
    assert np.sign(
        forward(baseline_weights, np.array([[-0.5], [0.5]]))[-1]
    ).ravel().tolist() == [-1, 1]
