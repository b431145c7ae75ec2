"""Jobs without a SQL statement, checked against brute-force Python over the same tables."""

from __future__ import annotations

import math
import urllib.parse
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from pomona.functions import pixels as X
from pomona.plans import identify, images, reduction, service
from pomona.plans.catalog import gallery_sample
from tests.conftest import data_root

MARKER = "/input/images/Training/"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_root(request.param)


def _rows(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("bucket_objects", "image_blobs", "backbone_features", "feature_vectors",
              "probe_vectors", "inference_calls"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _dense(v):
    if v is None:
        return None
    if v["type"] == 1:
        return v["values"]
    out = [0.0] * v["size"]
    for i, x in zip(v["indices"], v["values"]):
        out[i] = x
    return out


def _references(root):
    seen = set()
    for r in _rows(root, "SELECT path, label, pca_features FROM feature_vectors"):
        vec = _dense(r["pca_features"])
        if r["label"] is None or vec is None or len(vec) != 100 or any(x is None for x in vec):
            continue
        if sum(x * x for x in vec) <= 0:
            continue
        seen.add((r["path"], r["label"], tuple(vec)))
    return sorted(seen)


def _label_of(uri: str):
    decoded = urllib.parse.unquote(uri.replace("+", "%2B"))
    pos = decoded.find(MARKER)
    if pos < 0:
        return None
    rest = decoded[pos + len(MARKER):]
    return rest.split("/", 1)[0] if "/" in rest else None


def _vote(neighbours):
    counts = Counter(label for _, label in neighbours)
    best = {}
    for rank, (_, label) in enumerate(neighbours):
        best.setdefault(label, rank)
    return min(counts, key=lambda lab: (-counts[lab], best[lab]))


def test_leave_one_out_accuracy(spark, root):
    refs = _references(root)
    mat = np.array([r[2] for r in refs])
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    dist = 1 - unit @ unit.T
    per_label = defaultdict(lambda: [0, 0])
    for i, (path, label, _) in enumerate(refs):
        order = sorted((round(dist[i, j], 12), refs[j][0].encode(), j)
                       for j in range(len(refs)) if refs[j][0] != path)
        nb = [(refs[j][0], refs[j][1]) for _, _, j in order[:5]]
        per_label[label][0] += 1
        per_label[label][1] += int(bool(nb) and _vote(nb) == label)
    got = {r["label"]: (r["items"], r["correct"]) for r in
           identify.leave_one_out_accuracy(spark, root).collect()}
    assert got == {k: tuple(v) for k, v in per_label.items()}


def test_prediction_exemplars(spark, root):
    listing = _rows(root, """
        SELECT path FROM (SELECT DISTINCT path FROM bucket_objects)
        WHERE starts_with(path, 'input/images/Training/')""")
    by_label = defaultdict(list)
    for r in listing:
        rest = r["path"][len("input/images/Training/"):]
        if "/" in rest:
            by_label[rest.split("/", 1)[0]].append(r["path"])
    predicted = {r["probe_id"]: r["prediction"] for r in identify.knn_classify(spark, root).collect()
                 if r["prediction"] is not None}
    want = set()
    for pid, label in predicted.items():
        first = sorted(by_label[label], key=lambda p: p.encode())[:4]
        for pos, p in enumerate(first, start=1):
            if p.lower().endswith((".jpg", ".png", ".jpeg")):
                want.add((pid, pos, p))
    got = {tuple(r) for r in identify.prediction_exemplars(spark, root).collect()}
    assert got == want


def test_approx_latency_quantiles_within_one_percent(spark, root):
    calls = _rows(root, """SELECT DISTINCT call_id, (timezone('UTC', sent_at))::DATE AS day, latency_ms
                     FROM inference_calls WHERE latency_ms IS NOT NULL""")
    days = defaultdict(list)
    for r in calls:
        days[r["day"]].append(r["latency_ms"])
    got = {r["day"]: r for r in service.approx_latency_quantiles(spark, root).collect()}
    assert set(got) == set(days)
    for day, vals in days.items():
        vals.sort()
        n = len(vals)
        slack = max(1, math.ceil(0.01 * n))
        for name, q in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            target = max(1, math.ceil(q * n))
            value = got[day][name]
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack, (day, name)
        assert got[day]["p50_ms"] <= got[day]["p95_ms"] <= got[day]["p99_ms"]


def _backbone(root):
    rows = _rows(root, "SELECT image_id, path, label, features FROM backbone_features")
    return [r for r in rows if r["features"] is not None and len(r["features"]) == 1280
            and all(x is not None for x in r["features"])]


def _signed_top(cov, k):
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = vectors[:, order].T
    idx = np.argmax(np.abs(comps), axis=1)
    signs = np.where(comps[np.arange(k), idx] < 0, -1.0, 1.0)
    return comps * signs[:, None], values[order] / values.sum()


def test_project_unlabelled_features(spark, root):
    rows = _backbone(root)
    labelled = np.array([r["features"] for r in rows if r["label"] is not None], dtype=np.float64)
    comps, _ = _signed_top(np.cov(labelled, rowvar=False), 100)
    # With n rows the covariance has rank n - 1 at most; axes beyond it span a zero-variance
    # space in which any basis is a valid answer, so only the first n - 2 are compared.
    defined = min(100, labelled.shape[0] - 2)
    want = {r["image_id"]: comps @ np.array(r["features"], dtype=np.float64)
            for r in rows if r["label"] is None}
    got = {r["image_id"]: np.array(r["pca_features"])
           for r in reduction.project_unlabelled_features(spark, root).collect()}
    assert set(got) == set(want)
    for key, vec in want.items():
        assert len(got[key]) == 100
        assert np.allclose(got[key][:defined], vec[:defined],
                           atol=1e-6 * max(1.0, np.abs(vec).max()))


def test_derive_feature_labels(spark, root):
    rows = _rows(root, "SELECT image_id, path, label FROM backbone_features")
    got = {r["image_id"]: (r["label"], r["path_label"], r["agrees"])
           for r in reduction.derive_feature_labels(spark, root).collect()}
    for r in rows:
        path_label = _label_of(r["path"])
        agrees = None if r["label"] is None or path_label is None else r["label"] == path_label
        assert got[r["image_id"]] == (r["label"], path_label, agrees)


def test_merge_new_features_law_and_rerun(spark, root):
    target = {(r["path"], r["label"], tuple(_dense(r["pca_features"]) or ()) or None)
              for r in _rows(root, "SELECT path, label, pca_features FROM feature_vectors")}
    target_paths = {t[0] for t in target}
    source_paths = {r["path"] for r in _backbone(root)}
    merged = reduction.merge_new_features(spark, root).collect()
    assert len(merged) == len(target) + len(source_paths - target_paths)
    assert len(reduction.merge_new_features(spark, root).collect()) == len(merged)


def test_project_2d_and_variance_shares(spark, root):
    rows = [(r["path"], r["label"], _dense(r["pca_features"]))
            for r in _rows(root, "SELECT path, label, pca_features FROM feature_vectors")]
    rows = [r for r in rows if r[2] is not None]
    common = Counter(len(r[2]) for r in rows).most_common(1)[0][0]
    rows = [r for r in rows if len(r[2]) == common]
    x = np.array([r[2] for r in rows], dtype=np.float64)
    comps, shares = _signed_top(np.cov(x, rowvar=False), 2)
    xy = (x - x.mean(axis=0)) @ comps.T
    counts = Counter(r[1] for r in rows if r[1] is not None)
    top = set(sorted(counts, key=lambda lab: (-counts[lab], lab.encode()))[:15])
    want = sorted((r[0], r[1], round(a, 6), round(b, 6))
                  for r, (a, b) in zip(rows, xy) if r[1] in top)
    got = sorted((r["path"], r["label"], round(r["pc1"], 6), round(r["pc2"], 6))
                 for r in reduction.project_2d(spark, root).collect())
    assert got == want
    share = {r["component"]: r["variance_share"]
             for r in reduction.projection_variance_share(spark, root).collect()}
    assert share[1] == pytest.approx(shares[0], rel=1e-9)
    assert share[2] == pytest.approx(shares[1], rel=1e-9)


def _valid_images(root):
    out = {}
    for r in _rows(root, "SELECT image_id, image FROM image_blobs"):
        img = r["image"]
        if X.invalid_reason(img["height"], img["width"], img["nChannels"], img["mode"],
                            img["data"]) is None:
            out[r["image_id"]] = (img["origin"], X.to_rgb(img["height"], img["width"],
                                                          img["nChannels"], img["data"]))
    return out


@pytest.fixture(scope="module")
def decoded(root):
    return _valid_images(root)


def test_tensor_jobs(spark, root, decoded):
    stats = {r["image_id"]: (r["tensor_mean"], r["tensor_std"])
             for r in images.tensor_stats(spark, root).collect()}
    assert set(stats) == set(decoded)
    some = sorted(decoded)[:5]
    tensors = {r["image_id"]: r["tensor"] for r in images.normalize_tensor(spark, root)
               .where(f"image_id IN ({','.join(map(str, some))})").collect()}
    for i in some:
        t = X.tensor(decoded[i][1])
        assert np.array_equal(np.array(tensors[i], dtype=np.float32), t)
        assert 0.0 <= min(tensors[i]) and max(tensors[i]) <= 1.0
        assert stats[i] == (round(float(t.astype(np.float64).mean()), 3),
                            round(float(t.astype(np.float64).std()), 3))


def test_pairs_and_robustness_report(spark, root, decoded):
    pairs = images.pair_with_original(spark, root).collect()
    assert len(pairs) == sum(1 for _, img in decoded.values()
                             for v in X.variants(img, 0)[1:] if v is not None)
    for r in pairs[:40]:
        orig = decoded[r["image_id"]][1]
        assert bytes(r["original_rgb"]) == orig.tobytes()
        assert bytes(r["variant_rgb"]) == X.variant(orig, r["variant"], r["image_id"]).tobytes()
    want = defaultdict(lambda: {"images": 0, "high": 0, "medium": 0, "low": 0, "undefined": 0,
                                "mse": [], "color": []})
    for i, (_, img) in decoded.items():
        for name in X.VARIANTS[1:]:
            v = X.variant(img, name, i)
            w = want[name]
            w["images"] += 1
            if v is None:
                w["undefined"] += 1
                continue
            mse, _, corr, color = X.distortion(img, v)
            w["mse"].append(mse)
            w["color"].append(color)
            if corr is None:
                w["undefined"] += 1
            else:
                w["high" if corr < 0.85 else "medium" if corr < 0.95 else "low"] += 1
    for r in images.robustness_report(spark, root).collect():
        w = want[r["variant"]]
        assert (r["images"], r["high"], r["medium"], r["low"], r["undefined"]) == \
            (w["images"], w["high"], w["medium"], w["low"], w["undefined"])
        assert r["mean_mse"] == pytest.approx(np.mean(w["mse"]), rel=1e-9)
        assert r["mean_color_diff"] == pytest.approx(np.mean(w["color"]), rel=1e-9)


def test_dataset_background_audit(spark, root, decoded):
    want = defaultdict(lambda: [0, 0])
    for origin, img in decoded.values():
        label = _label_of(origin)
        if label is None:
            continue
        want[label][0] += 1
        want[label][1] += int(X.corner_mean(img) > 200)
    got = {r["label"]: (r["images"], r["light_images"])
           for r in images.dataset_background_audit(spark, root).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}


def test_fetch_images_by_key(spark, root):
    keys = {r["path"] for r in gallery_sample(spark, root).collect()}
    blobs = _rows(root, "SELECT image_id, image FROM image_blobs")
    matches = defaultdict(list)
    for r in blobs:
        img = r["image"]
        key = urllib.parse.unquote(img["origin"].replace("+", "%2B")).split("/", 3)[3]
        ok = X.invalid_reason(img["height"], img["width"], img["nChannels"], img["mode"],
                              img["data"]) is None
        matches[key].append((ok, r["image_id"], img["height"], img["width"]))
    got = {r["path"]: (r["image_id"], r["status"], r["height"], r["width"])
           for r in images.fetch_images_by_key(spark, root).collect()}
    assert set(got) == keys
    for key in keys:
        if not matches[key]:
            assert got[key] == (None, "missing", None, None)
            continue
        ok, image_id, h, w = sorted(matches[key], key=lambda m: (not m[0], m[1]))[0]
        assert got[key] == ((image_id, "ok", h, w) if ok else (image_id, "undecodable", None, None))


def _answer(text):
    """Prediction of an answered call, or None (unparsable, error or no prediction)."""
    import json

    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if isinstance(v, dict) and isinstance(v.get("body"), str):
        try:
            v = json.loads(v["body"])
        except ValueError:
            return None
    if not isinstance(v, dict) or "error" in v or "prediction" not in v:
        return None
    return v["prediction"]


def test_served_local_agreement(spark, root):
    refs = _references(root)
    mat = np.array([r[2] for r in refs])
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    keys = [urllib.parse.unquote(r[0].replace("+", "%2B")).split("/", 3)[3] for r in refs]
    local = defaultdict(list)
    for i, (path, _, _) in enumerate(refs):
        d = 1 - unit @ unit[i]
        order = sorted((round(d[j], 12), refs[j][0].encode(), j)
                       for j in range(len(refs)) if refs[j][0] != path)
        local[keys[i]].append(_vote([(refs[j][0], refs[j][1]) for _, _, j in order[:5]]))
    calls = _rows(root, "SELECT DISTINCT call_id, source_key, response FROM inference_calls")
    want = set()
    for c in calls:
        served = _answer(c["response"])
        if served is None or c["source_key"] not in local:
            continue
        for pred in local[c["source_key"]]:
            want.add((c["call_id"], c["source_key"], served, pred, served == pred))
    got = {tuple(r) for r in identify.served_local_agreement(spark, root).collect()}
    assert want and got == want


def test_robustness_by_category(spark, root, decoded):
    want = defaultdict(lambda: [0, 0, 0, 0, 0, []])
    for i, (origin, img) in decoded.items():
        label = _label_of(origin)
        if label is None:
            continue
        for name in X.VARIANTS[1:]:
            w = want[(label, name)]
            w[0] += 1
            v = X.variant(img, name, i)
            if v is None:
                w[4] += 1
                continue
            mse, _, corr, _ = X.distortion(img, v)
            w[5].append(mse)
            w[4 if corr is None else 1 if corr < 0.85 else 2 if corr < 0.95 else 3] += 1
    rows = images.robustness_by_category(spark, root).collect()
    assert {(r["label"], r["variant"]) for r in rows} == set(want)
    for r in rows:
        w = want[(r["label"], r["variant"])]
        assert (r["images"], r["high"], r["medium"], r["low"], r["undefined"]) == tuple(w[:5])
        if w[5]:
            assert r["mean_mse"] == pytest.approx(np.mean(w[5]), rel=1e-9)


def test_approx_knn_neighbours_against_exact(spark, root):
    exact = identify.knn_neighbours(spark, root).collect()
    approx = identify.approx_knn_neighbours(spark, root).collect()
    fifth = defaultdict(float)
    for r in exact:
        fifth[r["probe_id"]] = max(fifth[r["probe_id"]], r["distance"])
    want = {(r["probe_id"], r["path"]) for r in exact}
    hits = sum(1 for r in approx if (r["probe_id"], r["path"]) in want
               or abs(r["distance"] - fifth[r["probe_id"]]) <= 1e-12)
    assert hits / len(want) >= 0.9
    assert {r["probe_id"] for r in approx} == {r["probe_id"] for r in exact}
    refs = defaultdict(list)  # a path can carry more than one distinct stored vector
    for path, _, vec in _references(root):
        refs[path].append(np.array(vec))
    probes = {r["probe_id"]: np.array(r["pca_features"])
              for r in _rows(root, "SELECT probe_id, pca_features FROM probe_vectors")}
    for r in approx:
        a = probes[r["probe_id"]]
        dists = [1 - a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) for b in refs[r["path"]]]
        assert any(abs(r["distance"] - d) <= 1e-9 * max(1.0, abs(d)) for d in dists)
    ranks = defaultdict(list)
    for r in approx:
        ranks[r["probe_id"]].append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 5 for v in ranks.values())
