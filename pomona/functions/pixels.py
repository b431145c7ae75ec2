"""NumPy kernels for one decoded image, used inside Arrow batches on executors.

Images are ``uint8`` arrays of shape (height, width, 3) in R, G, B order. Each kernel is
pure and deterministic, so a retried task reproduces its output bit for bit.
"""

from __future__ import annotations

import math
import numpy as np

# (mode, nChannels) pairs of decoded images: grey, blue-green-red, blue-green-red-alpha.
GREY, BGR, BGRA = (0, 1), (16, 3), (24, 4)
SUPPORTED_MODES = (GREY, BGR, BGRA)

# Variant names of the augmentation set, in their fixed order.
VARIANTS = ("original", "crop_top_left", "crop_center", "rotate_45", "mirror",
            "gaussian_blur", "darken", "desaturate", "salt_pepper")


def invalid_reason(height, width, n_channels, mode, data) -> str | None:
    """Why a decoded image is unusable, or None when it is valid."""
    if height is None or width is None or height < 1 or width < 1:
        return "undecodable"
    if (mode, n_channels) not in SUPPORTED_MODES:
        return "unsupported_mode"
    if data is None or len(data) != height * width * n_channels:
        return "bad_length"
    return None


def to_rgb(height: int, width: int, n_channels: int, data: bytes) -> np.ndarray:
    """RGB array of a valid decoded image: grey repeated, channels reordered, alpha dropped."""
    a = np.frombuffer(data, dtype=np.uint8).reshape(height, width, n_channels)
    if n_channels == 1:
        return np.repeat(a, 3, axis=2)
    return np.ascontiguousarray(a[:, :, 2::-1])


def _keys_cubic(x: np.ndarray, a: float = -0.5) -> np.ndarray:
    x = np.abs(x)
    return np.where(x < 1, ((a + 2) * x - (a + 3)) * x * x + 1,
                    np.where(x < 2, ((x - 5) * x + 8) * x * a - 4 * a, 0.0))


_WEIGHTS: dict = {}
_WEIGHTS_BYTES = 64 << 20  # kept per worker


def resample_weights(n_in: int, n_out: int) -> np.ndarray:
    """(n_out, n_in) bicubic weights: half-pixel centres, support widened when shrinking,
    weights cut at the edges and renormalised to sum 1. Cached per size pair."""
    key = (n_in, n_out)
    if key in _WEIGHTS:
        return _WEIGHTS[key]
    scale = n_in / n_out
    fscale = max(scale, 1.0)
    support = 2.0 * fscale
    w = np.zeros((n_out, n_in))
    for i in range(n_out):
        centre = (i + 0.5) * scale
        lo = max(int(centre - support + 0.5), 0)
        hi = min(int(centre + support + 0.5), n_in)
        j = np.arange(lo, hi)
        k = _keys_cubic((j - centre + 0.5) / fscale)
        total = k.sum()
        w[i, lo:hi] = k / total if total != 0 else 0.0
    if w.nbytes + sum(kept.nbytes for kept in _WEIGHTS.values()) <= _WEIGHTS_BYTES:
        _WEIGHTS[key] = w
    return w


def _to_u8(x: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(x), 0, 255).astype(np.uint8)


def resize(img: np.ndarray, width: int, height: int) -> np.ndarray:
    """Separable bicubic resampling to (height, width): horizontal pass, then vertical.

    Each pass is one matrix product (weights x samples), so it runs in BLAS."""
    h, w, _ = img.shape
    out = img
    if w != width:
        out = _to_u8(np.matmul(resample_weights(w, width), out.astype(np.float64)))
    if h != height:
        out = _to_u8(np.tensordot(resample_weights(h, height), out.astype(np.float64), axes=(1, 0)))
    return out


def crop_top_left(img: np.ndarray) -> np.ndarray | None:
    """Top-left quarter (w div 2 by h div 2) stretched back; None when the crop is empty."""
    h, w, _ = img.shape
    if w // 2 == 0 or h // 2 == 0:
        return None
    return resize(img[: h // 2, : w // 2], w, h)


def crop_center(img: np.ndarray) -> np.ndarray:
    """Margins of w div 4 and h div 4 removed on each side, stretched back."""
    h, w, _ = img.shape
    mx, my = w // 4, h // 4
    return resize(img[my: h - my, mx: w - mx], w, h)


def rotate(img: np.ndarray, degrees: float = 45.0) -> np.ndarray:
    """Counter-clockwise as displayed, about the canvas centre, nearest source pixel, black fill."""
    h, w, _ = img.shape
    t = math.radians(degrees)
    c, s = math.cos(t), math.sin(t)
    ys, xs = np.mgrid[0:h, 0:w]
    px, py = xs + 0.5 - w / 2.0, ys + 0.5 - h / 2.0
    sx = np.floor(w / 2.0 + px * c - py * s).astype(np.int64)
    sy = np.floor(h / 2.0 + px * s + py * c).astype(np.int64)
    inside = (sx >= 0) & (sx < w) & (sy >= 0) & (sy < h)
    out = np.zeros_like(img)
    out[inside] = img[sy[inside], sx[inside]]
    return out


def mirror(img: np.ndarray) -> np.ndarray:
    """Left-right flip: output pixel (y, x) is input pixel (y, w - 1 - x)."""
    return np.ascontiguousarray(img[:, ::-1])


def _blur_rows(x: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Convolution along the first axis with an odd symmetric kernel, edges extended."""
    radius, n = len(kernel) // 2, len(x)
    padded = np.pad(x, ((radius, radius), (0, 0), (0, 0)), mode="edge")
    out = kernel[radius] * x
    for k in range(1, radius + 1):
        out += kernel[radius + k] * (padded[radius - k:radius - k + n] + padded[radius + k:radius + k + n])
    return out


def gaussian_blur(img: np.ndarray, sigma: float = 5.0) -> np.ndarray:
    """Separable Gaussian of standard deviation ``sigma``, edges extended."""
    radius = int(math.ceil(4 * sigma))
    kernel = np.exp(-np.arange(-radius, radius + 1) ** 2 / (2.0 * sigma * sigma))
    kernel /= kernel.sum()
    across = _blur_rows(img.astype(np.float64).transpose(1, 0, 2), kernel)
    return _to_u8(_blur_rows(across.transpose(1, 0, 2), kernel))


def darken(img: np.ndarray) -> np.ndarray:
    """Half brightness: floor(s / 2)."""
    return img // 2


def desaturate(img: np.ndarray, divisor: int = 5) -> np.ndarray:
    """Saturation to 1/divisor around the integer luma L (exact integer arithmetic)."""
    a = img.astype(np.int64)
    lum = (19595 * a[:, :, 0] + 38470 * a[:, :, 1] + 7471 * a[:, :, 2] + 32768) >> 16
    lum = lum[:, :, None]
    return (lum + np.floor_divide(a - lum, divisor)).astype(np.uint8)


_M64 = np.uint64(0xFFFFFFFFFFFFFFFF)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix64(z: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    z = z ^ (z >> np.uint64(30))
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    z = z ^ (z >> np.uint64(27))
    z = z * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def pixel_uniforms(seed: int, image_id: int, n_pixels: int) -> np.ndarray:
    """One uniform draw in [0, 1) per pixel, fixed by (seed, image_id, pixel index)."""
    with np.errstate(over="ignore"):
        base = _mix64(np.array([seed & 0xFFFFFFFFFFFFFFFF], dtype=np.uint64) * _GOLDEN
                      + _mix64(np.array([image_id & 0xFFFFFFFFFFFFFFFF], dtype=np.uint64)))
        idx = np.arange(1, n_pixels + 1, dtype=np.uint64)
        z = _mix64(base + idx * _GOLDEN)
    return (z >> np.uint64(11)).astype(np.float64) * (1.0 / (1 << 53))


def salt_pepper(img: np.ndarray, seed: int, image_id: int, p: float = 0.05) -> np.ndarray:
    """Pixels with draw below p turn black, above 1 - p turn white, the rest unchanged."""
    h, w, _ = img.shape
    u = pixel_uniforms(seed, image_id, h * w).reshape(h, w)
    out = img.copy()
    out[u < p] = 0
    out[u > 1 - p] = 255
    return out


def variant(img: np.ndarray, name: str, image_id: int, seed: int = 0) -> np.ndarray | None:
    """One augmentation variant of ``img`` by name (``original`` returns it unchanged)."""
    makers = {
        "original": lambda: img,
        "crop_top_left": lambda: crop_top_left(img),
        "crop_center": lambda: crop_center(img),
        "rotate_45": lambda: rotate(img, 45.0),
        "mirror": lambda: mirror(img),
        "gaussian_blur": lambda: gaussian_blur(img, 5.0),
        "darken": lambda: darken(img),
        "desaturate": lambda: desaturate(img),
        "salt_pepper": lambda: salt_pepper(img, seed, image_id),
    }
    return makers[name]()


def variants(img: np.ndarray, image_id: int, seed: int = 0):
    """The nine augmentation variants, each made from the original, in VARIANTS order."""
    return [variant(img, name, image_id, seed) for name in VARIANTS]


def corner_mean(img: np.ndarray) -> float:
    """Mean of the 12 samples of the four corner pixels."""
    h, w, _ = img.shape
    corners = img[[0, 0, h - 1, h - 1], [0, w - 1, 0, w - 1]].astype(np.int64)
    return float(corners.sum()) / 12.0


def tensor(img: np.ndarray, size: int = 224) -> np.ndarray:
    """Model input: resized to size x size, float32 samples / 255, flattened (y, x, c)."""
    return (resize(img, size, size).astype(np.float32) / np.float32(255.0)).ravel()


def tensor_moments(img: np.ndarray, size: int = 224) -> tuple[float, float]:
    """Mean and population standard deviation of the model input tensor."""
    t = tensor(img, size).astype(np.float64)
    return float(t.mean()), float(t.std())


def distortion(orig: np.ndarray, var: np.ndarray) -> tuple[float, float, float | None, float]:
    """Unrounded mse, psnr_db, grey correlation (None when a side is flat) and colour difference.

    Sums run on integers, so the results do not depend on summation order.
    """
    a = orig.astype(np.int64)
    b = var.astype(np.int64)
    n = a.size
    diff = a - b
    mse = float(int((diff * diff).sum())) / (n * 65025.0)
    psnr = math.inf if mse == 0 else 10.0 * math.log10(1.0 / mse)
    color = float(int(np.abs(diff).sum())) / n
    ga = a.sum(axis=2).ravel()
    gb = b.sum(axis=2).ravel()
    m = ga.size
    sa, sb = int(ga.sum()), int(gb.sum())
    vaa = m * int((ga * ga).sum()) - sa * sa
    vbb = m * int((gb * gb).sum()) - sb * sb
    vab = m * int((ga * gb).sum()) - sa * sb
    corr = None if vaa == 0 or vbb == 0 else vab / math.sqrt(vaa * vbb)
    return mse, psnr, corr, color
