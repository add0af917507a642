"""Tests for computing the error at every boosting iteration in a single pass."""

import numpy as np
import pytest

from tests.test_packing_examples import capture_column_counts
from tillcast.models.diagnostics import compute_staged_errors
from tillcast.models.examples import LABEL_COL, WEIGHT_COL
from tillcast.models.fitting import fit_boosted_trees, truncate_model
from tillcast.models.settings import BoostingSettings


def test_staged_errors_pack_weighted_examples_into_one_column(spark, monkeypatch):
    df = spark.range(90).selectExpr(
        "id % 7 AS x", f"sin(id) + id % 7 AS {LABEL_COL}", f"1 + id % 3 AS {WEIGHT_COL}"
    )
    model = fit_boosted_trees(df, BoostingSettings(n_estimators=2, max_depth=1))
    scored_pdfs = (
        truncate_model(model, n_trees).score(df).toPandas() for n_trees in range(3)
    )
    expected = [
        np.average((pdf[LABEL_COL] - pdf.prediction) ** 2, weights=pdf[WEIGHT_COL])
        for pdf in scored_pdfs
    ]
    column_counts = capture_column_counts(df, monkeypatch)
    assert compute_staged_errors(model, df) == pytest.approx(
        expected
    ) and column_counts == [1]
