"""The best scores of each row, without sorting all of them."""

import numpy as np

from orderlens.models.recommendations import highest


def test_highest_equals_a_full_stable_sort():
    rng = np.random.default_rng(3)
    scores = rng.integers(0, 40, (300, 90)).astype(float)
    scores[rng.random(scores.shape) < 0.3] = -np.inf
    scores[:5] = -np.inf
    for n in (1, 10, 90, 200):
        assert (highest(scores, n) == np.argsort(-scores, axis=1, kind="stable")[:, :n]).all()
