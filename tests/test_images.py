"""Image kernels and image-table jobs on small built images, against direct computation."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from pomona.functions import pixels as X
from pomona.operators import images as I

RED, GREEN, BLUE, WHITE = (255, 0, 0), (0, 255, 0), (0, 0, 255), (255, 255, 255)


def _img(rows) -> np.ndarray:
    return np.array(rows, dtype=np.uint8)


QUAD = _img([[RED, GREEN], [BLUE, WHITE]])


def test_distortion_of_identical_copy():
    mse, psnr, corr, color = X.distortion(QUAD, QUAD.copy())
    assert (mse, psnr, corr, color) == (0.0, math.inf, 1.0, 0.0)


def test_distortion_of_mirror():
    mse, psnr, corr, color = X.distortion(QUAD, X.mirror(QUAD))
    assert round(mse, 5) == 0.66667 and round(psnr, 1) == 1.8
    assert round(corr, 4) == -0.3333 and round(color, 1) == 170.0


def test_distortion_of_half_brightness():
    dark = X.darken(QUAD)
    assert dark.max() == 127
    mse, psnr, corr, color = X.distortion(QUAD, dark)
    assert round(mse, 5) == 0.12598 and round(psnr, 1) == 9.0
    assert corr == pytest.approx(1.0) and round(color, 1) == 64.0


def test_distortion_of_top_left_crop_is_flat():
    crop = X.crop_top_left(QUAD)
    assert (crop == np.array(RED, dtype=np.uint8)).all()
    mse, psnr, corr, color = X.distortion(QUAD, crop)
    assert mse == 0.5 and round(psnr, 1) == 3.0 and corr is None and color == 127.5


def test_crop_of_one_pixel_is_empty():
    assert X.crop_top_left(_img([[WHITE]])) is None


def test_resize_keeps_flat_images_flat_and_same_size_unchanged():
    flat = np.full((7, 13, 3), 77, dtype=np.uint8)
    assert (X.resize(flat, 224, 224) == 77).all()
    assert (X.resize(flat, 5, 3) == 77).all()
    rng = np.random.default_rng(0)
    noisy = rng.integers(0, 256, size=(9, 6, 3), dtype=np.uint8)
    assert (X.resize(noisy, 6, 9) == noisy).all()


def _grey(rows) -> np.ndarray:
    return np.repeat(np.array(rows, dtype=np.uint8)[:, :, None], 3, axis=2)


def test_resize_is_bicubic():
    """Weights worked out by hand from the cubic with a = -1/2: 0.8672 and -0.0703, 0.8672 and 0.2266."""
    assert X.resize(_grey([[100, 200]]), 4, 1)[0, :, 0].tolist() == [91, 121, 179, 209]
    assert X.resize(_grey([[100], [200]]), 1, 4)[:, 0, 0].tolist() == [91, 121, 179, 209]


def test_center_crop_cuts_a_quarter_of_each_side():
    img = _grey(np.full((8, 16), 200))
    img[2:6, 4:12] = 50
    assert (X.crop_center(img) == 50).all()
    img[2, 4] = 90
    assert X.crop_center(img)[0, 0, 0] > 80


def test_rotation_is_counter_clockwise():
    assert X.rotate(_grey([[1, 2], [3, 4]]), 90.0)[:, :, 0].tolist() == [[2, 4], [1, 3]]
    img = _grey(np.zeros((5, 5)))
    img[2, 3] = 255  # right of the centre, so it moves up
    turned = X.rotate(img, 45.0)[:, :, 0]
    assert turned[1, 3] == 255 and turned[3, 3] == 0


def test_blur_has_the_normal_density_of_its_deviation():
    img = _grey(np.zeros((1, 61)))
    img[0, 30] = 255
    for sigma, want in ((1.0, {0: 102, 1: 62, 2: 14, 3: 1, 5: 0}), (5.0, {0: 20, 5: 12, 10: 3, 25: 0})):
        row = X.gaussian_blur(img, sigma)[0, :, 0]
        assert {k: int(row[30 + k]) for k in want} == {k: int(row[30 - k]) for k in want} == want
    assert (X.gaussian_blur(img)[0] == X.gaussian_blur(img, 5.0)[0]).all()


def test_desaturation_weighs_red_green_and_blue():
    """Lumas 76, 150 and 29, each colour then at a fifth of its distance from them."""
    out = X.desaturate(_img([[RED, GREEN, BLUE]]))
    assert out[0].tolist() == [[111, 60, 60], [120, 171, 120], [23, 23, 74]]


def test_rotation_by_zero_and_mirror_twice_are_identities():
    rng = np.random.default_rng(1)
    img = rng.integers(0, 256, size=(5, 8, 3), dtype=np.uint8)
    assert (X.rotate(img, 0.0) == img).all()
    assert (X.mirror(X.mirror(img)) == img).all()
    turned = X.rotate(img, 45.0)
    assert turned.shape == img.shape and (turned[0, 0] == 0).all()


def test_blur_keeps_flat_images_flat():
    flat = np.full((10, 4, 3), 200, dtype=np.uint8)
    assert (X.gaussian_blur(flat, 5.0) == 200).all()


def test_desaturate_keeps_grey_and_pulls_colour_to_luma():
    grey = np.full((2, 2, 3), 90, dtype=np.uint8)
    assert (X.desaturate(grey) == 90).all()
    out = X.desaturate(QUAD).astype(int)
    spread = out.max(axis=2) - out.min(axis=2)
    assert (spread <= 255 // 5 + 1).all()


def test_salt_pepper_is_seeded_and_about_one_pixel_in_ten():
    img = np.full((100, 100, 3), 128, dtype=np.uint8)
    a = X.salt_pepper(img, seed=3, image_id=9)
    assert (a == X.salt_pepper(img, seed=3, image_id=9)).all()
    assert not (a == X.salt_pepper(img, seed=4, image_id=9)).all()
    changed = (a != 128).any(axis=2).mean()
    assert 0.08 < changed < 0.12
    assert set(np.unique(a[(a != 128).any(axis=2)])) <= {0, 255}


def _blob(image_id, img, mode=16, origin="s3a://b/input/images/Training/A/x.png"):
    h, w, c = img.shape
    if mode == 16:
        data = img[:, :, ::-1].tobytes()
        nc = 3
    elif mode == 0:
        data = img[:, :, 0].tobytes()
        nc = 1
    else:
        alpha = np.full((h, w, 1), 255, dtype=np.uint8)
        data = np.concatenate([img[:, :, ::-1], alpha], axis=2).tobytes()
        nc = 4
    return (image_id, (origin, h, w, nc, mode, bytearray(data)))


BLOB_SCHEMA = ("image_id bigint, image struct<origin string, height int, width int, "
               "nChannels int, mode int, data binary>")


def test_rgb_conversion_of_every_mode_and_rejection_of_bad_rows(spark):
    rng = np.random.default_rng(2)
    img = rng.integers(0, 256, size=(3, 4, 3), dtype=np.uint8)
    grey = np.repeat(img[:, :, :1], 3, axis=2)
    rows = [_blob(1, img, 16), _blob(2, grey, 0), _blob(3, img, 24),
            # made-up broken rows: failed decode, short buffer, unknown mode
            (4, ("s3a://b/k", -1, -1, -1, -1, bytearray())),
            (5, ("s3a://b/k", 3, 4, 3, 16, bytearray(5))),
            (6, ("s3a://b/k", 3, 4, 2, 7, bytearray(24)))]
    df = spark.createDataFrame(rows, BLOB_SCHEMA)
    got = {r["image_id"]: r for r in I.to_rgb(df).collect()}
    assert sorted(got) == [1, 2, 3]
    assert bytes(got[1]["rgb"]) == img.tobytes() and bytes(got[3]["rgb"]) == img.tobytes()
    assert bytes(got[2]["rgb"]) == grey.tobytes()
    reasons = {r["image_id"]: r["reason"] for r in I.invalid_images(df).collect()}
    assert reasons == {4: "undecodable", 5: "bad_length", 6: "unsupported_mode"}


def test_background_threshold_is_strict(spark):
    def corners(value):
        img = np.full((4, 4, 3), 0, dtype=np.uint8)
        for y, x in ((0, 0), (0, 3), (3, 0), (3, 3)):
            img[y, x] = value
        return img

    df = spark.createDataFrame([_blob(1, corners(200)), _blob(2, corners(201))], BLOB_SCHEMA)
    got = {r["image_id"]: (r["corner_mean"], r["is_light"]) for r in I.background(df).collect()}
    assert got == {1: (200.0, False), 2: (201.0, True)}


def test_augmentation_gives_nine_variants_from_the_original(spark):
    rng = np.random.default_rng(4)
    img = rng.integers(0, 256, size=(6, 5, 3), dtype=np.uint8)
    df = spark.createDataFrame([_blob(7, img)], BLOB_SCHEMA)
    rows = sorted(I.augmented(df, seed=0).collect(), key=lambda r: r["variant_no"])
    assert [r["variant"] for r in rows] == list(X.VARIANTS)
    for r, want in zip(rows, X.variants(img, 7, 0)):
        assert bytes(r["rgb"]) == want.tobytes()


def test_distortion_metrics_job_matches_kernel(spark):
    df = spark.createDataFrame([_blob(1, QUAD)], BLOB_SCHEMA)
    got = {r["variant"]: r for r in I.rounded_report(
        I.distortion_metrics(df, ("mirror", "darken"))).collect()}
    assert got["mirror"]["mse"] == 0.66667 and got["mirror"]["impact"] == "high"
    assert got["darken"]["psnr_db"] == 9.0 and got["darken"]["impact"] == "low"


def test_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(6)
    white = np.full((3, 3, 3), 255, dtype=np.uint8)
    other = rng.integers(0, 256, size=(3, 3, 3), dtype=np.uint8)
    rows = [_blob(i, white) for i in range(10, 40)]  # a hot group of blank pictures
    rows += [_blob(5, other), _blob(6, other), _blob(7, rng.integers(0, 256, size=(3, 3, 3),
                                                                   dtype=np.uint8))]
    rows += [_blob(8, white, mode=0)]  # same look, other mode: not the same stored pixels
    df = spark.createDataFrame(rows, BLOB_SCHEMA).repartition(4)
    got = {r["image_id"]: (r["copy_of"], r["copies"]) for r in I.duplicates(df).collect()}
    want = {i: (10, 30) for i in range(10, 40)}
    want.update({5: (5, 2), 6: (5, 2)})
    assert got == want


def test_python_gets_few_pictures_at_a_time(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)  # Spark's default
    pictures = session.range(0, 2000, 1, 1).selectExpr("id AS image_id", "1 AS height", "1 AS width", "X'000000' AS rgb")

    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    got = [r["rows"] for r in I.image_columns(pictures).mapInArrow(rows, "rows long").collect()]
    assert sum(got) == 2000 and max(got) <= 512
