"""Fit any kind of clusterer over a list of settings, score each fit and keep it.

A kind is a function that fits one setting and returns a Spark ML ``PipelineModel``, which adds a
``cluster`` to rows with the coordinate columns, and the fit's error if the kind has one.
``kmeans`` and ``gaussian_mixture`` are such functions, and ``estimator`` makes one of any other
clusterer of ``pyspark.ml``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.sizing import materialize
from shopsight.operators.segmentation import SEED, fit_kmeans
from shopsight.operators.silhouette import exact_silhouettes

Fit = Callable[..., tuple[PipelineModel, float | None]]

#: What every mixture component's spread gets added, as a distance, so that equal points cannot collapse one.
LEAST_SPREAD = 1e-3
#: Rows that a mixture is fitted to at least, and rows a task takes in each of its many short steps.
LEAST_ROWS, TASK_ROWS = 1000, 100_000


def kmeans(points: DataFrame, cols: Sequence[str], seed: int, n_clusters: int) -> tuple[PipelineModel, float]:
    """Settled k-means; the error sums the squared distances to the clusters' means."""
    centres, _sizes, error = fit_kmeans(points, cols, n_clusters, seed)
    distances = (" + ".join(f"(`{c}` - {v!r}D) * (`{c}` - {v!r}D)" for c, v in zip(cols, centre)) for centre in centres)
    options = ", ".join(f"named_struct('d', {d}, 'i', {i})" for i, d in enumerate(distances))
    return PipelineModel([SQLTransformer(statement=f"SELECT *, array_min(array({options})).i AS cluster FROM __THIS__")]), error


def gaussian_mixture(points: DataFrame, cols: Sequence[str], seed: int, n_clusters: int, starts: int = 1) -> tuple[PipelineModel, None]:
    """A mixture of normal distributions; a row's cluster is its most probable component.

    The likeliest of ``starts`` fits from different random starts is taken.
    It is fitted to distinct points, weighted by their rows.  Each is spread evenly over near ones,
    which adds the same small variance to every component in every direction.
    """
    weighted = materialize(points.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")))
    distinct = weighted.count()
    copies = 2 * max(1, math.ceil(LEAST_ROWS / (2 * len(cols) * distinct)))
    steps = [2 * (i + 0.5) / copies - 1 for i in range(copies)]
    reach = LEAST_SPREAD * math.sqrt(len(cols) * copies / sum(s * s for s in steps))
    moves = F.explode(F.array(*(
        F.struct(*(F.lit(reach * s if i == j else 0.0).alias(c) for j, c in enumerate(cols))) for i in range(len(cols)) for s in steps)))
    spread = weighted.withColumn("move", moves).select(
        *((F.col(c) + F.col(f"move.{c}")).alias(c) for c in cols), (F.col("rows") / (copies * len(cols))).alias("weight"))
    spread = materialize(spread.coalesce(1 + distinct * copies * len(cols) // TASK_ROWS))
    fits = [_fitted(GaussianMixture(k=n_clusters, seed=seed + i, weightCol="weight", tol=1e-4), spread, cols) for i in range(starts)]
    return max(fits, key=lambda m: m.stages[1].summary.logLikelihood), None


def estimator(kind: type, **fixed) -> Fit:
    """A kind for any ``pyspark.ml`` clusterer class; settings other than ``n_clusters`` keep the class's own names."""

    def fit(points: DataFrame, cols: Sequence[str], seed: int, n_clusters: int, **settings) -> tuple[PipelineModel, None]:
        return _fitted(kind(k=n_clusters, seed=seed, **fixed, **settings), points, cols), None

    return fit


def _fitted(clusterer, points: DataFrame, cols: Sequence[str]) -> PipelineModel:
    """``clusterer`` fitted to the coordinates; what it adds besides the cluster is dropped again."""
    clusterer.setFeaturesCol("_features").setPredictionCol("cluster")
    extra = ["_features"]
    if clusterer.hasParam("probabilityCol"):
        clusterer.setProbabilityCol("_probability")
        extra.append("_probability")
    kept = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(extra)}) FROM __THIS__")
    return Pipeline(stages=[VectorAssembler(inputCols=list(cols), outputCol="_features"), clusterer, kept]).fit(points)


def model_path(root: str, clusterer: str, settings: dict) -> str:
    """Where a sweep keeps the model of a setting."""
    return "/".join([root.rstrip("/"), clusterer, *(f"{k}={v}" for k, v in sorted(settings.items()))])


def load_clusterer(root: str, clusterer: str, **settings) -> PipelineModel:
    """The model of a sweep with these settings; it adds ``cluster`` to rows with the sweep's coordinate columns."""
    return PipelineModel.load(model_path(root, clusterer, settings))


def clusterer_sweep(
    train: DataFrame, features: Sequence[str], cols: Sequence[str], clusterer: str, fit: Fit, settings: Sequence[dict], root: str,
    seed: int = SEED, parallel_fits: int = 8,
) -> DataFrame:
    """One row per setting: ``clusterer``, a column per setting, ``labels``, ``silhouette_score`` and ``error``.

    ``train`` holds ``features`` and the coordinates ``cols`` that are clustered, without NULLs.  ``labels``
    lists the distinct feature values with their cluster.  The Euclidean silhouette counts every row, and is
    NULL if fewer than two clusters occur.  Without training rows there are no labels and both numbers are
    NULL.  Each model is stored under ``root``; see ``load_clusterer``.
    """
    spark, features, cols = train.sparkSession, list(features), list(cols)
    train = materialize(train.select(*features, *cols))
    names = list(settings[0])
    numbers = [F.lit(clusterer).alias("clusterer"), *(F.element_at(F.array(*(F.lit(s[n]) for s in settings)), F.col("setting") + 1).alias(n) for n in names)]
    rows = spark.range(len(settings)).select(F.col("id").cast("int").alias("setting"))
    if train.isEmpty():
        kind = ", ".join(f"{train.schema[f].name}: {train.schema[f].dataType.simpleString()}" for f in features)
        none = F.array().cast(f"array<struct<{kind}, cluster: int>>")
        return rows.select(*numbers, none.alias("labels"), F.lit(None).cast("double").alias("silhouette_score"), F.lit(None).cast("double").alias("error"))

    def one(setting: dict) -> tuple[PipelineModel, float | None]:
        model, error = fit(train, cols, seed, **setting)
        model.write().save(model_path(root, clusterer, setting))
        return model, error

    with ThreadPoolExecutor(parallel_fits) as pool:
        fits = list(pool.map(one, settings))
    labelled, marks = train, [f"_s{i}" for i in range(len(fits))]
    for mark, (model, _) in zip(marks, fits):
        labelled = model.transform(labelled).withColumnRenamed("cluster", mark)
    labelled = materialize(labelled.select(*features, *cols, *(F.col(m).cast("int").alias(m) for m in marks)))
    scores = [(i, s[2], None if f[1] is None else float(f[1])) for i, (s, f) in enumerate(zip(exact_silhouettes(labelled, cols, marks), fits))]
    each = labelled.select(*features, F.posexplode(F.array(*marks)).alias("setting", "cluster")).distinct()
    labels = each.groupBy("setting").agg(F.array_sort(F.collect_list(F.struct(*features, "cluster"))).alias("labels"))
    scored = spark.createDataFrame(scores, "setting int, silhouette_score double, error double")
    return labels.join(F.broadcast(scored), "setting").select(*numbers, "labels", "silhouette_score", "error")
