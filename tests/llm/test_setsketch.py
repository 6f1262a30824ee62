"""Tests for SetSketch merging, Jaccard similarity estimation and LSH banding."""

import numpy as np
import pytest

from epimart.llm import setsketch
from epimart.llm.words import Runs, sizes_to_offsets


def build_sketches(*sets: np.ndarray) -> np.ndarray:
    return setsketch.compute_sketches(
        Runs(np.concatenate(sets), sizes_to_offsets(list(map(len, sets))))
    )


def random_elements(*shape: int) -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**64, shape, np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    union = random_elements(900)
    singleton, small, large, full, empty = build_sketches(
        union[:1], union[:5], union[3:], union, union[:0]
    )
    assert (setsketch.merge(small, large) == full).all()
    assert (setsketch.merge(singleton, small) == small).all()
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    ("common", "only_first", "only_second"), [(17, 1, 2), (400, 350, 50)]
)
def test_likelihood_estimator_outperforms_register_match_rate(
    common, only_first, only_second
):
    unions = random_elements(300, only_first + common + only_second)
    first = build_sketches(*unions[:, : only_first + common])
    second = build_sketches(*unions[:, only_first:])
    true_jaccard = common / unions.shape[1]
    cardinality_ratio = (common + only_first) / (common + only_second)
    likelihood = setsketch.JointLikelihood(
        first, second, np.full(300, cardinality_ratio)
    )
    estimates = likelihood.estimate()
    match_rates = (first == second).mean(axis=1)

    assert match_rates.mean() == pytest.approx(true_jaccard, abs=0.006)
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.006)
    assert estimates.std() < match_rates.std()
    assert (likelihood.log_at(estimates) >= likelihood.log_at(estimates - 0.005)).all()
    assert likelihood.may_reach(true_jaccard, 1e-5).all()
    assert likelihood.may_reach(true_jaccard + 0.12, 1e-5).mean() < 0.05


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_band_width_bounds_false_negative_rate(similarity):
    band_width = setsketch.choose_band_width(similarity, 1e-5)
    n_bands = setsketch.band_keys(build_sketches(random_elements(9)), band_width).shape[
        1
    ]
    assert (1 - similarity**band_width) ** n_bands <= 1e-5
