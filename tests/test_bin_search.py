"""Tests for bin lookup, which runs for every example during fitting and scoring."""

import numpy as np
import pytest

from tillcast.models.ensemble import digitize


@pytest.mark.parametrize("n_edges", [0, 1, 2, 7, 128, 255, 256, 2**16 - 1])
def test_digitize_matches_searchsorted(n_edges):
    edges = np.sort(np.random.default_rng(n_edges).normal(size=n_edges))
    adjacent_floats = np.nextafter(edges, -np.inf), np.nextafter(edges, np.inf)
    values = np.concatenate(
        [edges, *adjacent_floats, [0.0, -0.0, np.nan, np.inf, -np.inf]]
    )
    assert (
        digitize(values, edges.tolist()).tolist()
        == np.searchsorted(edges, values, "right").tolist()
    )
