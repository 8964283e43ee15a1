"""Route-time distribution (sum of weighted Gammas)."""

import numpy as np
import pytest

from linktime.functions.mixture import cdf, log_pdf


def test_pinned_log_density():
    got = log_pdf([2.0, 0.5], [8.0, 40.0], [1, 5, 10, 20, 30])
    want = [-6.39277507, -4.39287651, -3.85918207, -3.78611184, -4.07438066]
    assert np.allclose(got, want, atol=1e-6)


def test_cdf_matches_simulation():
    rng = np.random.default_rng(7)
    x = rng.gamma(1.0, 2.0, 400_000) + rng.gamma(3.0, 9.0, 400_000) + rng.gamma(0.7, 30.0, 400_000)
    ys = np.array([10.0, 30.0, 60.0, 120.0])
    emp = np.array([(x <= y).mean() for y in ys])
    assert np.max(np.abs(cdf([1.0, 3.0, 0.7], [2.0, 9.0, 30.0], ys) - emp)) < 0.005


def test_density_integrates_to_one():
    ys = np.linspace(0.01, 400, 40000)
    dens = np.exp(log_pdf([2.0, 0.5, 1.2], [3.0, 40.0, 6.0], ys))
    assert np.trapezoid(dens, ys) == pytest.approx(1.0, abs=2e-3)


@pytest.mark.parametrize("short, long", [(0.001, 600.0), (1e-6, 50.0), (5.0, 6.0)])
def test_two_exponentials_match_their_closed_form(short, long):
    ys = np.array([0.01, 1.0, 40.0, 1000.0, 2500.0, 4000.0])
    density = (np.exp(-ys / long) - np.exp(-ys / short)) / (long - short)
    below = 1 - (long * np.exp(-ys / long) - short * np.exp(-ys / short)) / (long - short)
    assert np.allclose(log_pdf([1.0, 1.0], [short, long], ys), np.log(density), atol=1e-8, rtol=1e-8)
    assert np.allclose(cdf([1.0, 1.0], [short, long], ys), below, atol=1e-9)


def test_rows_have_links_of_their_own():
    rng = np.random.default_rng(3)
    ks, scales, ys = rng.uniform(0.3, 40, (300, 3)), rng.uniform(0.1, 90, (300, 3)), rng.uniform(1, 900, 300)
    ys[5] = 0.0
    for law in (log_pdf, cdf):
        apart = [law(k, s, [y])[0] for k, s, y in zip(ks, scales, ys)]
        assert np.allclose(law(ks, scales, ys), apart, rtol=1e-9, atol=1e-12)
