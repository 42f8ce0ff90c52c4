import numpy as np
from trialcart.models.mixtures import alike, stack_values


def test_rows_that_reach_the_same_leaves_are_one():
    reached = np.array([[1, 0, 1, 0, 1], [0, 1, 0, 0, 0], [1, 1, 1, 0, 1]], bool)
    kinds, place = alike(reached)
    assert kinds.shape == (3, 3) and (kinds[:, place] == reached).all()
    assert alike(reached[:0])[1].tolist() == [0] * 5
