"""Laws of the per-image kernels, checked on random images of random sizes."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pomona.functions import pixels as X

sizes = st.integers(1, 23)


def _image(seed, h, w):
    return np.random.default_rng(seed).integers(0, 256, size=(h, w, 3), dtype=np.uint8)


@settings(max_examples=60, deadline=None)
@given(seed=st.integers(0, 10_000), h=sizes, w=sizes)
def test_rotation_keeps_the_centre_of_odd_images(seed, h, w):
    img = _image(seed, 2 * (h // 2) + 1, 2 * (w // 2) + 1)
    out = X.rotate(img, 45.0)
    cy, cx = img.shape[0] // 2, img.shape[1] // 2
    assert (out[cy, cx] == img[cy, cx]).all()
    assert out.shape == img.shape


@settings(max_examples=60, deadline=None)
@given(seed=st.integers(0, 10_000), h=sizes, w=sizes)
def test_mirror_and_crop_laws(seed, h, w):
    img = _image(seed, h, w)
    assert (X.mirror(X.mirror(img)) == img).all()
    assert (X.mirror(img[:, :1]) == img[:, :1]).all()
    if w // 4 == 0 and h // 4 == 0:
        assert (X.crop_center(img) == img).all()
    crop = X.crop_top_left(img)
    assert (crop is None) == (w // 2 == 0 or h // 2 == 0)
    if crop is not None:
        assert crop.shape == img.shape


@settings(max_examples=60, deadline=None)
@given(n_in=st.integers(1, 300), n_out=st.integers(1, 300))
def test_resampling_weights_sum_to_one(n_in, n_out):
    w = X.resample_weights(n_in, n_out)
    assert w.shape == (n_out, n_in)
    assert np.allclose(w.sum(axis=1), 1.0)


@settings(max_examples=40, deadline=None)
@given(seed=st.integers(0, 10_000), h=sizes, w=sizes, level=st.integers(0, 255))
def test_flat_images_stay_flat_and_grey_stays_grey(seed, h, w, level):
    flat = np.full((h, w, 3), level, dtype=np.uint8)
    assert (X.resize(flat, 17, 9) == level).all()
    assert (X.gaussian_blur(flat, 5.0) == level).all()
    assert (X.desaturate(flat) == level).all()
    assert (X.darken(flat) == level // 2).all()
