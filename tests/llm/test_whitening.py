"""Tests for MINRES, the eigensolver and whitening, checked against dense linear algebra."""

from dataclasses import asdict

import numpy as np
import pytest

from fleetframe.llm.jacobi_davidson import leading_eigenpairs, minres
from fleetframe.llm.queries import whitened_embeddings
from fleetframe.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    whiten,
    build_whitening_report,
)
from tests.comparison import get_physical_plan, rows
from tests.llm.samples import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "falling": 1 / np.arange(1, 301),
    "clustered": 60 + np.linspace(1, 0, 100),
    "repeated beyond a block": np.r_[np.full(20, 2.0), np.linspace(1, 0.1, 60)],
    "of low rank": np.r_[5.0, 4.0, 4.0, 1.0, np.zeros(60)],
    "steep": 10.0 ** -np.arange(0, 10, 0.25),
    "tiny": np.array([3.0, 1.0]),
    "zero": np.zeros(20),
}


def make_matrix_with_spectrum(spectrum):
    basis, _ = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    )
    return basis * spectrum @ basis.T


def solve_and_track_products(matrix, **options):
    block_widths = []

    def matmul(columns):
        block_widths.append(columns.shape[1])
        return matrix @ columns

    return *leading_eigenpairs(matmul, len(matrix), **options), block_widths


def test_minres_minimises_residual_of_indefinite_system():
    matrix = make_matrix_with_spectrum(np.linspace(-2, 3, 12))
    rhs = np.c_[np.arange(12.0), np.zeros(12)]
    for steps in (1, 4, 7):
        krylov_vectors = [
            np.linalg.matrix_power(matrix, n) @ rhs[:, 0] for n in range(steps)
        ]
        krylov_basis, _ = np.linalg.qr(np.column_stack(krylov_vectors))
        expected = krylov_basis @ np.linalg.lstsq(matrix @ krylov_basis, rhs)[0]
        np.testing.assert_allclose(minres(matrix.dot, rhs, steps), expected, atol=1e-9)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    spectrum = SPECTRA[name]
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    values, vectors, block_widths = solve_and_track_products(matrix, wanted=24, block=8)
    tolerance = 1e-13 * spectrum[0]
    np.testing.assert_allclose(
        values, spectrum[spectrum > 0][:24], rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        matrix @ vectors, vectors * values, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert max(block_widths) <= 8


def test_eigensolver_converges_despite_rounding_errors():
    matrix = make_matrix_with_spectrum(SPECTRA["falling"])
    rng = np.random.default_rng(4)

    def noisy_matmul(columns):
        return matrix @ columns * (1 + 1e-12 * rng.standard_normal(columns.shape))

    values, _ = leading_eigenpairs(noisy_matmul, len(matrix), wanted=8)
    assert values == pytest.approx(SPECTRA["falling"][:8], rel=1e-11)


def test_eigensolver_does_not_materialise_large_covariance_matrix():
    values, _, block_widths = solve_and_track_products(
        make_matrix_with_spectrum(1 / np.arange(1, 1001)), wanted=4, block=4
    )
    assert values == pytest.approx([1, 1 / 2, 1 / 3, 1 / 4], rel=1e-13)
    assert sum(block_widths) < 250


def test_report_matches_dense_reference_with_large_offset(table):
    rng = np.random.default_rng(2)
    unshifted = np.floor(
        rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) * 20
    )
    unshifted[::3] = unshifted[0]
    vectors = unshifted.astype(int) + 10**12
    input_df = table("vec_id long, embedding array<long>", *enumerate(vectors.tolist()))

    report = (
        build_whitening_report(input_df, components=5)
        .orderBy("vec_id", "component")
        .toPandas()
    )
    variances, axes = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(unshifted.T, bias=True))
    )
    expected = (
        (unshifted - unshifted.mean(axis=0)) @ axes[:, :5] / np.sqrt(variances[:5])
    )
    whitened = report.whitened.to_numpy().reshape(300, 5)
    np.testing.assert_allclose(
        whitened * np.sign(whitened[1] * expected[1]), expected, atol=1e-11
    )
    np.testing.assert_allclose(
        report.explained[:5], variances[:5] / variances.sum(), rtol=1e-12
    )
    assert list(report.deviation[::5]) == list(
        np.square(300 * vectors - vectors.sum(0)).sum(1)
    )
    assert set(report.n) == {300}
    assert report.identity_error.nunique() == 1 and report.identity_error[0] < 1e-12


def test_tree_aggregates_partial_products(table, monkeypatch):
    monkeypatch.setattr("fleetframe.llm.whitening.TASK_ENTRIES", 40)
    monkeypatch.setattr("fleetframe.llm.whitening.FAN_IN", 2)
    vectors = np.random.default_rng(3).standard_normal((60, 3)) * [3, 2, 1]
    input_df = table(EMBEDDINGS_SCHEMA, *enumerate(vectors.tolist()))
    model = fit_whitening(input_df.repartition(5))
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    )
    assert "Exchange" not in get_physical_plan(whiten(input_df, model))


@pytest.mark.parametrize("n", [0, 1, 50])
def test_reloaded_model_matches_original_on_new_vectors(spark, table, tmp_path, n):
    vectors = np.random.default_rng(5).standard_normal((60, 3)) + 10**6
    model = fit_whitening(
        table(EMBEDDINGS_SCHEMA, *enumerate(vectors[:n].tolist())), components=2
    )
    model.save(spark, f"{tmp_path}/model.json")
    loaded = WhiteningModel.load(spark, f"{tmp_path}/model.json")
    np.testing.assert_equal(asdict(loaded), asdict(model))

    held_out_df = table(EMBEDDINGS_SCHEMA, *enumerate(vectors[50:].tolist()))
    actual, expected = (
        rows(whiten(held_out_df, m), "whitened") for m in (loaded, model)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-14)


def test_drops_invalid_vectors_and_keeps_null_and_duplicate_ids(table):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, -np.inf],
        [1.0] * 9000,
    ]
    collinear_rows = [
        (None, [1.0, 5.0]),
        (1, [3.0, 5.0]),
        (1, [3.0, 5.0]),
        (2, [1.0, 5.0]),
    ]
    input_df = with_conflicting_columns(
        table(EMBEDDINGS_SCHEMA, *enumerate(invalid_vectors, 10), *collinear_rows)
    )
    actual = rows(
        build_whitening_report(input_df),
        "vec_id",
        "component",
        "n",
        "deviation",
        "whitened",
    )
    assert [row[:-1] for row in actual] == [
        (vec_id, 1, 4, 16) for vec_id in (None, 1, 1, 2)
    ]
    assert [row[-1] for row in actual] == pytest.approx([-1, 1, 1, -1])


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[0.1, 0.7]] * 3])
def test_zero_variance_yields_no_components(table, vectors):
    assert build_whitening_report(
        table(EMBEDDINGS_SCHEMA, *enumerate(vectors))
    ).isEmpty()


def test_whitened_sample_embeddings_have_identity_covariance(spark, sample_dir):
    report = (
        whitened_embeddings(spark, sample_dir).orderBy("vec_id", "component").toPandas()
    )
    whitened = report.whitened.to_numpy().reshape(-1, 32)
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(32), atol=1e-12)
