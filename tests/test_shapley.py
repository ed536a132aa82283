import numpy as np
import pytest

from airlag.operators.shapley import Leaves


def test_batched_contributions_reuse_leaf_computation_and_match_per_row_results(
    monkeypatch,
):
    rng, shape = np.random.default_rng(1), (4, 30)
    low = rng.uniform(0, 0.4, shape)
    high = rng.uniform(0.6, 1, shape)
    cover = rng.uniform(0.1, 0.9, shape)
    low[2:, :9], high[2:, :9], cover[2:, :9] = -np.inf, np.inf, 1.0
    leaves = Leaves(rng.normal(size=30), rng.integers(6, size=shape), low, high, cover)
    rows = rng.random((200, 6))
    expected = np.concatenate([leaves.contributions(row[None]) for row in rows])

    batch_sizes, original_credit = [], Leaves._credit

    def credit_spy(self, passed, *args):
        batch_sizes.append(len(passed))
        return original_credit(self, passed, *args)

    monkeypatch.setattr(Leaves, "_credit", credit_spy)
    assert leaves.contributions(rows) == pytest.approx(expected, abs=1e-12)
    assert batch_sizes == [2**4]
