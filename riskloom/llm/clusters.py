"""Centroid clustering of vectors in whole numbers, so that every run gives the same clusters.

The nearest centroid is found by an equal-average equal-variance search.  Centroids are sorted by the
mean of their components, and the search goes outward from the vector's own mean.  For vectors x and c of n components
with sums S and deviations V = sqrt(n * sum(x^2) - S^2), the squared distance d obeys

    n * d >= (S_x - S_c)^2 + (V_x - V_c)^2,

which rules out most centroids.  The others are measured exactly, in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import materialize
from riskloom.sources.tables import read_table

#: Scaled components are held within this distance of 0, so that squared distances fit 64 bits.
LARGEST = 1 << 24


@dataclass(frozen=True)
class Settings:
    """Each component x counts as floor(``scale`` * x); ``seed`` chooses the first centroids."""

    clusters: int = 8
    rounds: int = 10
    components: int = 64
    scale: int = 1024
    seed: int = 3


def scaled(vector: Column, settings: Settings) -> Column:
    """The whole-number components, or NULL if ``vector`` has another length or a component that is no number."""
    x = F.transform(vector, lambda v: v.cast("double"))
    sound = (F.size(vector) == settings.components) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    edge = F.lit(float(LARGEST))
    return F.when(sound, F.transform(x, lambda v: F.floor(F.greatest(-edge, F.least(edge, v * settings.scale))).cast("int")))


def _deviations(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.shape[1] * (vectors ** 2).sum(1) - sums ** 2).astype(float))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector; the smaller number wins a tie."""
    size, order = vectors.shape[1], np.argsort(centroids.sum(1), kind="stable")
    centres = centroids[order]
    sums, centre_sums = vectors.sum(1), centres.sum(1)
    deviations, centre_deviations = _deviations(vectors, sums), _deviations(centres, centre_sums)
    walls = np.concatenate([[-np.inf], centre_sums, [np.inf]])
    right = np.searchsorted(centre_sums, sums) + 1
    left = right - 1
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.full(len(vectors), len(centroids))
    open_rows = np.arange(len(vectors))
    while len(open_rows):
        below, above = sums[open_rows] - walls[left[open_rows]], walls[right[open_rows]] - sums[open_rows]
        down = below <= above
        gap = np.minimum(below, above)
        # All centroids further out have larger gaps, so the search of such a vector is over.  Bounds are
        # lowered by more than their rounding error.
        most = size * best[open_rows].astype(float)
        going = gap ** 2 * (1 - 1e-6) - 1 <= most
        going &= np.isfinite(gap)
        open_rows, down, gap, most = open_rows[going], down[going], gap[going], most[going]
        at = np.where(down, left[open_rows], right[open_rows]) - 1
        left[open_rows[down]] -= 1
        right[open_rows[~down]] += 1
        bound = gap ** 2 + (deviations[open_rows] - centre_deviations[at]) ** 2
        near = bound * (1 - 1e-6) - 1 <= most
        rows, at = open_rows[near], at[near]
        distance = ((vectors[rows] - centres[at]) ** 2).sum(1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < number[rows]))
        best[rows[better]], number[rows[better]] = distance[better], order[at[better]]
    return number, best


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _cluster_sums(centroids: np.ndarray):
    """For each cluster and component, the sum over a task's vectors, and their number."""

    def run(batches):
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch["scaled"])
                number, _ = nearest(vectors, centroids)
                for cluster in np.unique(number):
                    totals[cluster] += vectors[number == cluster].sum(0)
                counts += np.bincount(number, minlength=len(centroids))
        cluster, place = np.indices(totals.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "place": place, "total": totals.ravel(),
                                          "members": counts[cluster]})

    return run


def _assigned(centroids: np.ndarray):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                number, distance = nearest(_matrix(batch["scaled"]), centroids)
                yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "cluster": pa.array(number, pa.int32()),
                                                  "distance": distance})

    return run


def clustered(vectors: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) and return a row for each usable one.

    The result has vec_id, cluster, distance (squared, to the final centroid), cluster_inertia, inertia
    (distances summed over the cluster and over all) and centroid_sha256.  Vectors of another length, or with a
    component that is null, NaN or infinite, are left out.  A null id is treated as an empty text when the
    first centroids are drawn; repeated ids are drawn by their components.  With fewer vectors than clusters
    there are as many clusters as vectors.
    """
    spark = vectors.sparkSession
    kept = materialize(vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                                      scaled(F.col("embedding"), settings).alias("scaled")).filter("scaled is not null"),
                       "scaled-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(drawn, "scaled").limit(settings.clusters).collect()
    centroids = np.array([r["scaled"] for r in first], np.int64).reshape(len(first), settings.components)
    for _ in range(settings.rounds if len(first) else 0):
        sums = kept.select("scaled").mapInArrow(
            _cluster_sums(centroids), "cluster long, place long, total long, members long")
        sums = sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
        for r in sums.filter("members > 0").collect():
            centroids[r["cluster"], r["place"]] = r["total"] // r["members"]
    found = materialize(kept.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
             for c in sorted(inertia)]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all stored embeddings."""
    return clustered(read_table(spark, folder, "embeddings"))
