"""BagMinHash signatures estimate the weighted Jaccard similarity, whatever the weights."""

from __future__ import annotations

import numpy as np
import pytest

from tripmart.llm.bag_minhash import signatures, weighted_jaccard


@pytest.mark.parametrize("top", [1, 5, 3000])
def test_share_of_equal_components_is_the_similarity(top):
    draw, size = np.random.default_rng(top), 4096
    elements = np.sort(draw.integers(0, 2**63, 50).astype(np.uint64))
    a, b = draw.integers(1, top + 1, (2, 50))
    b[:10] = a[:10]
    one, two = (elements[:45], a[:45]), (elements[5:], b[5:])
    drawn = signatures(np.repeat([0, 1], 45), np.concatenate([one[0], two[0]]), np.concatenate([one[1], two[1]]), 2, size)
    assert np.mean(drawn[0] == drawn[1]) == pytest.approx(weighted_jaccard(one, two), abs=4 * 0.5 / size ** 0.5)


def test_a_signature_does_not_depend_on_its_neighbours():
    element, weight = np.arange(1, 8, dtype=np.uint64), np.array([1, 2, 3, 4, 5, 6, 70])
    alone = signatures(np.zeros(7, int), element, weight, 1, 64)
    beside = signatures(np.array([0] + [1] * 7), np.append(np.uint64(9), element), np.append(1, weight), 2, 64)
    assert (alone[0] == beside[1]).all()
