"""Customer segmentation: robust scaling, PCA, k-means, nearest-centre scoring and segment names.

Two models segment repeat buyers (customers with more than one order):

* loyalty      -- ``n_orders`` and ``avg_days_to_order``, robust-scaled, k = 11;
* order value  -- ``avg_order_items``, ``max_order_items``, ``avg_item_value`` and
  ``max_item_value``, robust-scaled and projected onto principal components
  whose number is chosen by Minka's maximum evidence, k = 4.

Only model parameters reach the driver: per-feature quartiles, a d x d
covariance matrix and k centres.  Fitting runs MLlib's k-means and then exact
Lloyd steps as DataFrame aggregates until the assignment is stable, so every
centre is the mean of its members and every point's nearest centre (ties to
the lowest id) is its own.  Scoring is a projection: no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions import stats
from shopsight.functions.sizing import materialize

LOYALTY_FEATURES = ["n_orders", "avg_days_to_order"]
ORDER_VALUE_FEATURES = ["avg_order_items", "max_order_items", "avg_item_value", "max_item_value"]
FEATURES = {"loyalty": LOYALTY_FEATURES, "order_value": ORDER_VALUE_FEATURES}
DEFAULT_K = {"loyalty": 11, "order_value": 4}
SEED = 42

# Cohort labels for customers the models do not score.
NEVER_ORDERED = "Never Ordered"
ONE_OFF = "One-Off Purchasers"

# Loyalty segment names: the six clusters with the fewest orders, by average gap
# ascending, then the other five by order count ascending.
NEW_REPEAT_LABELS = [
    "New Repeat Customer (Low Days-to-Order)",
    "New Repeat Customer (Low Days-to-Order)",
    "New Repeat Customer (Mid Days-to-Order)",
    "New Repeat Customer (High Days-to-Order)",
    "New Repeat Customer (High Days-to-Order)",
    "New Repeat Customer (High Days-to-Order)",
]
LOYAL_LABELS = [
    "Potential Loyal Customers",
    "Potential Loyal Customers",
    "Loyal Customer",
    "Loyal Customer",
    "High-Frequency Loyal Customer",
]
# Order-value segment names: the cluster with the largest baskets, then the
# other three by average item value ascending.
MULTI_ITEM_LABEL = "Ordering Multiple Mid-Value Items"
ITEM_VALUE_LABELS = ["Ordering Low Value", "Ordering Mid-/High-Value Items", "Ordering High Value Items"]


@dataclass
class SegmentModel:
    """A fitted segmentation pipeline: robust scaler, optional PCA, centres and label map."""

    name: str
    features: list[str]
    medians: list[float]
    iqrs: list[float]
    centres: list[list[float]]
    pca_mean: list[float] | None = None
    components: list[list[float]] | None = None
    labels: dict[int, str] = field(default_factory=dict)
    inertia: float | None = None
    sizes: list[int] | None = None

    @property
    def k(self) -> int:
        return len(self.centres)

    def to_json(self) -> str:
        d = dict(self.__dict__)
        d["labels"] = {str(k): v for k, v in self.labels.items()}
        return json.dumps(d)

    @staticmethod
    def from_json(text: str) -> SegmentModel:
        d = json.loads(text)
        d["labels"] = {int(k): v for k, v in d.get("labels", {}).items()}
        return SegmentModel(**d)


# ---------------------------------------------------------------- scaling and projection


def fit_robust_scaler(train: DataFrame, features: Sequence[str]) -> tuple[list[float], list[float]]:
    """Median and interquartile range of each feature over its non-NULL training values."""
    long = stats.to_long(train, list(features))
    q = stats.exact_quantiles(long, ["column_name"], (0.25, 0.5, 0.75)).collect()
    by = {r.column_name: (r.q0, r.q1, r.q2) for r in q}
    known = [by.get(f) or (None, None, None) for f in features]  # no values: no median
    medians = [float(q[1] or 0) for q in known]
    iqrs = [float((q[2] or 0) - (q[0] or 0)) for q in known]
    return medians, iqrs


def scale_columns(features: Sequence[str], medians: Sequence[float], iqrs: Sequence[float]) -> list[Column]:
    """(x - median) / IQR per feature; a zero IQR divides by 1."""
    return [
        ((F.col(f).cast("double") - F.lit(m)) / F.lit(i if i != 0 else 1.0))
        for f, m, i in zip(features, medians, iqrs)
    ]


def project_columns(scaled: Sequence[Column], mean: Sequence[float], components: Sequence[Sequence[float]]):
    """Centred projections onto each component (rows of ``components``)."""
    centred = [c - F.lit(m) for c, m in zip(scaled, mean)]
    out = []
    for comp in components:
        terms = [c * F.lit(float(w)) for c, w in zip(centred, comp)]
        expr = terms[0]
        for t in terms[1:]:
            expr = expr + t
        out.append(expr)
    return out


def model_space(model: SegmentModel) -> list[Column]:
    scaled = scale_columns(model.features, model.medians, model.iqrs)
    if model.components:
        return project_columns(scaled, model.pca_mean, model.components)
    return scaled


def covariance(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, column means and sample covariance (divisor n - 1), in one aggregate."""
    d = len(cols)
    exprs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(d):
        for j in range(i, d):
            exprs.append(F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}"))
    r = df.agg(*exprs).collect()[0]
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = r[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = float(v) if v is not None else 0.0
    return int(r["n"]), np.array([float(r[f"m{i}"] or 0.0) for i in range(d)]), cov


def log_evidence(spectrum: np.ndarray, rank: int, n: int) -> float:
    """Log of the evidence for a principal-component model of ``rank`` components, up to a constant.

    Laplace's approximation from Minka, "Automatic Choice of Dimensionality for PCA"
    (2000).  ``spectrum`` holds the eigenvalues of the sample covariance of ``n`` rows,
    largest first.  The model keeps the first ``rank`` of them and gives all other
    directions their mean as noise.
    """
    kept, noise = np.split(spectrum, [rank])
    least = np.finfo(float).eps
    if kept[-1] < least:
        return -math.inf
    model = np.concatenate([kept, np.full(noise.size, max(noise.mean(), least))])
    # One curvature per pair of directions of which the first is kept: the free angles of the basis.
    first, second = (side[: rank * spectrum.size - rank * (rank + 1) // 2] for side in np.triu_indices(spectrum.size, 1))
    curvature = (1 / model[second] - 1 / model[first]) * (spectrum[first] - spectrum[second])
    if (curvature <= 0).any():
        return -math.inf
    spheres = (spectrum.size - np.arange(rank)) / 2
    basis_prior = sum(map(math.lgamma, spheres)) - spheres.sum() * math.log(math.pi) - rank * math.log(2)
    volume = (curvature.size + rank) * math.log(2 * math.pi / n) - np.log(curvature).sum()
    return float(basis_prior + (volume - n * np.log(model).sum()) / 2)


def choose_rank(eigenvalues: Sequence[float], n: int) -> int:
    d = len(eigenvalues)
    scores = [log_evidence(np.asarray(eigenvalues, dtype=float), r, n) for r in range(1, d)]
    best = int(np.argmax(scores)) + 1
    return best if scores[best - 1] > -math.inf else 1


def fit_pca(scaled: DataFrame, cols: Sequence[str]):
    """Mean, components (descending eigenvalue, largest loading positive), eigenvalues and rank."""
    n, mean, cov = covariance(scaled, cols)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    comps = []
    for j in range(vectors.shape[1]):
        v = vectors[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append([float(x) for x in v])
    rank = choose_rank(np.clip(values, 0.0, None), n) if n > 1 else 1
    return [float(x) for x in mean], comps, [float(x) for x in values], rank


# ---------------------------------------------------------------- clustering


def nearest_centre(coords: Sequence[Column], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre by Euclidean distance, ties to the lowest index; NULL for a NULL coordinate or without centres."""
    if not centres:
        return F.lit(None).cast("int")
    options = []
    for idx, c in enumerate(centres):
        terms = [(x - F.lit(float(v))) * (x - F.lit(float(v))) for x, v in zip(coords, c)]
        d2 = terms[0]
        for t in terms[1:]:
            d2 = d2 + t
        options.append(F.struct(d2.alias("d"), F.lit(idx).alias("i")))
    best = F.array_min(F.array(*options)).getField("i")
    any_null = F.lit(False)
    for x in coords:
        any_null = any_null | x.isNull()
    return F.when(~any_null, best).cast("int")


def squared_distance(coords: Sequence[Column], centre_of: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Squared distance from the point to the centre whose index is ``centre_of``."""
    table = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    chosen = F.element_at(table, centre_of + 1)
    terms = [(x - F.element_at(chosen, j + 1)) * (x - F.element_at(chosen, j + 1)) for j, x in enumerate(coords)]
    d2 = terms[0]
    for t in terms[1:]:
        d2 = d2 + t
    return d2


def _farthest(points: DataFrame, cols: Sequence[str], centres: Sequence[Sequence[float]], n: int) -> list[list[float]]:
    """Up to ``n`` distinct points away from every centre, the farthest first."""
    coords = [F.col(c) for c in cols]
    away = squared_distance(coords, nearest_centre(coords, centres), centres).alias("_d")
    far = points.select(*coords, away).distinct().where("_d > 0").orderBy(F.desc("_d"), *coords).limit(n).collect()
    return [[float(r[c]) for c in cols] for r in far]


def _lloyd(points: DataFrame, cols: Sequence[str], centres: list[list[float]]) -> list[list[float]]:
    """Exact Lloyd steps until no point changes its cluster.

    An empty cluster restarts at the point farthest from all centres, or goes when every
    point is a centre.  Each step is compared with all earlier ones by cluster sizes and a
    hash of the members, so points equally far from two centres cannot keep it going.
    """
    coords = [F.col(c) for c in cols]
    seen = set()
    while True:
        assigned = points.select(*coords, nearest_centre(coords, centres).alias("_c"))
        rows = assigned.groupBy("_c").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(F.xxhash64(*coords), 32)).alias("members"),
            *[F.avg(c).alias(f"m{j}") for j, c in enumerate(cols)]
        ).collect()
        means = {r["_c"]: [float(r[f"m{j}"]) for j in range(len(cols))] for r in rows}
        full = [means[i] for i in range(len(centres)) if i in means]
        if len(full) < len(centres):
            far = _farthest(points, cols, full, len(centres) - len(full)) if full else []
            centres = full + far
            if far:
                continue
        state = frozenset((r["_c"], r["n"], r["members"]) for r in rows)
        if state in seen:
            return full
        seen.add(state)
        centres = full


def fit_kmeans(points: DataFrame, cols: Sequence[str], k: int, seed: int = SEED, max_iter: int = 300):
    """k-means on the ``cols`` of ``points`` (NULL-free).  Returns centres, sizes and inertia.

    There are ``k`` centres, or as many as there are distinct points when those are fewer; none without points.

    MLlib (k-means|| initialisation, ``max_iter`` Lloyd iterations) finds the
    clustering; exact Lloyd steps then settle it so it is a true fixed point.
    """
    if points.isEmpty():
        return [], [], 0.0
    assembled = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features").fit(assembled)
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    if len(centres) < k:  # the initialisation can draw a repeated point more than once
        centres += _farthest(points, cols, centres, k - len(centres))
    centres = _lloyd(points, cols, centres)
    coords = [F.col(c) for c in cols]
    assigned = points.select(*coords, nearest_centre(coords, centres).alias("_c"))
    summary = assigned.groupBy("_c").agg(
        F.count(F.lit(1)).alias("n"), F.sum(squared_distance(coords, F.col("_c"), centres)).alias("cost")
    ).collect()
    sizes = [0] * len(centres)
    inertia = 0.0
    for r in summary:
        sizes[r["_c"]] = int(r["n"])
        inertia += float(r["cost"])
    return centres, sizes, inertia


def renumber(centres, sizes, key) -> tuple[list[list[float]], list[int]]:
    """Order clusters by ``key(centre)`` (ties by old id) so numbering does not depend on the fit."""
    order = sorted(range(len(centres)), key=lambda i: (key(centres[i]), i))
    return [centres[i] for i in order], [sizes[i] for i in order]


def original_units(model: SegmentModel, centre: Sequence[float]) -> list[float]:
    """A model-space centre in the features' own units: undo PCA, then the scaling."""
    c = np.asarray(centre, dtype=float)
    if model.components:
        comps = np.asarray(model.components, dtype=float)
        scaled = np.asarray(model.pca_mean) + c @ comps
    else:
        scaled = c
    iqr = np.array([i if i != 0 else 1.0 for i in model.iqrs])
    return [float(x) for x in scaled * iqr + np.asarray(model.medians)]


def loyalty_labels(centres_original: Sequence[Sequence[float]]) -> dict[int, str]:
    """Names for the 11 loyalty clusters from their centres (n_orders, avg_days_to_order)."""
    k = len(centres_original)
    if k != len(NEW_REPEAT_LABELS) + len(LOYAL_LABELS):
        return {}
    by_orders = sorted(range(k), key=lambda i: (centres_original[i][0], i))
    newest = sorted(by_orders[:6], key=lambda i: (centres_original[i][1], i))
    labels = {i: name for i, name in zip(newest, NEW_REPEAT_LABELS)}
    labels.update({i: name for i, name in zip(by_orders[6:], LOYAL_LABELS)})
    return labels


def order_value_labels(centres_original: Sequence[Sequence[float]]) -> dict[int, str]:
    """Names for the 4 order-value clusters from centres (avg_order_items, max_order_items, avg/max item value)."""
    k = len(centres_original)
    if k != 1 + len(ITEM_VALUE_LABELS):
        return {}
    multi = max(range(k), key=lambda i: (centres_original[i][0], -i))
    rest = sorted((i for i in range(k) if i != multi), key=lambda i: (centres_original[i][2], i))
    labels = {multi: MULTI_ITEM_LABEL}
    labels.update({i: name for i, name in zip(rest, ITEM_VALUE_LABELS)})
    return labels


# ---------------------------------------------------------------- training rows


def repeat_buyers(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("n_orders") > 1)


def scaled_training(mart: DataFrame, features: Sequence[str]):
    """Repeat buyers with all features present, their scaled coordinates, and the scaler."""
    buyers = repeat_buyers(mart).select("id", *features)
    buyers = materialize(buyers)
    medians, iqrs = fit_robust_scaler(buyers, features)
    present = F.lit(True)
    for f in features:
        present = present & F.col(f).isNotNull()
    complete = buyers.where(present)
    scaled = complete.select("id", *[c.alias(f"s{j}") for j, c in enumerate(scale_columns(features, medians, iqrs))])
    return materialize(scaled), medians, iqrs


def loyalty_training(mart: DataFrame):
    scaled, medians, iqrs = scaled_training(mart, LOYALTY_FEATURES)
    cols = [f"s{j}" for j in range(len(LOYALTY_FEATURES))]
    return scaled, cols, SegmentModel("loyalty", LOYALTY_FEATURES, medians, iqrs, centres=[])


def order_value_training(mart: DataFrame):
    """Scaled order-value features projected onto the chosen number of principal components."""
    scaled, medians, iqrs = scaled_training(mart, ORDER_VALUE_FEATURES)
    scols = [f"s{j}" for j in range(len(ORDER_VALUE_FEATURES))]
    mean, comps, _values, rank = fit_pca(scaled, scols)
    proj = project_columns([F.col(c) for c in scols], mean, comps[:rank])
    projected = materialize(scaled.select("id", *[p.alias(f"p{j}") for j, p in enumerate(proj)]))
    model = SegmentModel("order_value", ORDER_VALUE_FEATURES, medians, iqrs, centres=[], pca_mean=mean,
                         components=comps[:rank])
    return projected, [f"p{j}" for j in range(rank)], model, comps, rank


def fit_loyalty_model(mart: DataFrame, k: int = DEFAULT_K["loyalty"], seed: int = SEED) -> SegmentModel:
    train, cols, model = loyalty_training(mart)
    centres, sizes, inertia = fit_kmeans(train, cols, k, seed)
    centres, sizes = renumber(centres, sizes, key=lambda c: tuple(c))
    model.centres, model.sizes, model.inertia = centres, sizes, inertia
    model.labels = loyalty_labels([original_units(model, c) for c in centres])
    return model


def fit_order_value_model(mart: DataFrame, k: int = DEFAULT_K["order_value"], seed: int = SEED) -> SegmentModel:
    train, cols, model, _comps, _rank = order_value_training(mart)
    centres, sizes, inertia = fit_kmeans(train, cols, k, seed)
    model.centres = centres
    originals = [original_units(model, c) for c in centres]
    order = sorted(range(len(centres)), key=lambda i: (originals[i][2], originals[i][0], i))
    model.centres = [centres[i] for i in order]
    model.sizes = [sizes[i] for i in order]
    model.inertia = inertia
    model.labels = order_value_labels([original_units(model, c) for c in model.centres])
    return model


def model_table(model: SegmentModel, spark) -> DataFrame:
    """One row per cluster: centre in original units, size, inertia and label."""
    names = [f"centre_{f}" for f in model.features]
    rows = []
    for i, c in enumerate(model.centres):
        orig = original_units(model, c)
        rows.append((i, *orig, int(model.sizes[i]) if model.sizes else None, model.inertia, model.labels.get(i)))
    schema = ", ".join(["cluster int", *[f"{n} double" for n in names], "size bigint", "inertia double",
                        "label string"])
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- scoring


def assign_clusters(df: DataFrame, model: SegmentModel, out: str = "cluster") -> DataFrame:
    """Add the nearest-centre cluster id of each row (NULL when a feature is NULL)."""
    return df.withColumn(out, nearest_centre(model_space(model), model.centres))


def label_of(cluster: Column, labels: dict[int, str]) -> Column:
    """Map a cluster id to its name; an unmapped id gives NULL."""
    if not labels:
        return F.lit(None).cast("string")
    pairs = [x for k, v in sorted(labels.items()) for x in (F.lit(int(k)), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), cluster)


def segment_customers(customers: DataFrame, loyalty: SegmentModel, order_value: SegmentModel) -> DataFrame:
    """Write ``loyalty_segment`` and ``order_value_segment`` for every customer in one projection.

    No orders: 'Never Ordered'; one order: 'One-Off Purchasers'; both keep the
    incoming order-value segment (NULL when absent).  Repeat buyers get each
    model's nearest cluster, mapped to its name.
    """
    n = F.col("n_orders")
    loyal = label_of(nearest_centre(model_space(loyalty), loyalty.centres), loyalty.labels)
    value = label_of(nearest_centre(model_space(order_value), order_value.centres), order_value.labels)
    incoming = F.col("order_value_segment") if "order_value_segment" in customers.columns else F.lit(None)
    cols = [c for c in customers.columns if c not in ("loyalty_segment", "order_value_segment")]
    out = customers.select(
        *cols,
        F.when(n == 0, F.lit(NEVER_ORDERED)).when(n == 1, F.lit(ONE_OFF)).when(n > 1, loyal)
        .alias("loyalty_segment"),
        F.when(n > 1, value).otherwise(incoming.cast("string")).alias("order_value_segment"),
    )
    order = list(customers.columns) + [c for c in ("loyalty_segment", "order_value_segment")
                                       if c not in customers.columns]
    return out.select(*order)


# ---------------------------------------------------------------- model selection


def sorted_centres(centres: Sequence[Sequence[float]]) -> list[list[float]]:
    return sorted([list(map(float, c)) for c in centres])


def kmeans_sweep(
    train: DataFrame,
    cols: Sequence[str],
    ks: Sequence[int] = tuple(range(2, 21)),
    seed: int = SEED,
    silhouette: bool = True,
    parallel_fits: int = 8,
) -> DataFrame:
    """Fit k-means for each k and report centres (sorted), inertia and silhouette of the assignment.

    Each fit runs on the cluster; only k centres and two numbers per k reach the
    driver.  Up to ``parallel_fits`` fits are submitted at once from driver
    threads, so small fits share the executors instead of waiting in line.  The
    silhouettes of all k are computed together in one pass over the distance blocks.
    """
    from concurrent.futures import ThreadPoolExecutor

    from shopsight.operators import silhouette as sil

    spark = train.sparkSession
    coords = [F.col(c) for c in cols]

    def one(k: int):
        centres, _sizes, inertia = fit_kmeans(train, cols, k, seed)
        return int(k), sorted_centres(centres), float(inertia)

    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        fits = list(pool.map(one, ks))
    scores = [None] * len(fits)
    if silhouette:
        labelled = train.select(*coords, *[nearest_centre(coords, c).alias(f"_k{k}") for k, c, _ in fits])
        results = sil.exact_silhouettes(labelled, list(cols), [f"_k{k}" for k, _, _ in fits])
        scores = [r[2] for r in results]
    rows = [(k, c, i, s) for (k, c, i), s in zip(fits, scores)]
    return spark.createDataFrame(rows, "k int, centres array<array<double>>, inertia double, silhouette double")
