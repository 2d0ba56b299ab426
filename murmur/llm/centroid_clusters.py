"""Cluster vectors around centroids, exactly and on whole numbers.

The nearest centroid is found without computing all distances. The squared distance of two
vectors of ``d`` components is at least ``d`` times the square of the difference of their means,
plus the square of the difference of their deviations (lengths after the mean is taken off). With the
centroids in order of their means, a search starts at the vector's own mean and goes outward:
it ends when the means alone are too far apart, and passes over centroids that both
differences rule out. What is left is decided by whole-number distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from murmur.llm.saved import saved
from murmur.llm.text import read_table, without

#: Whole components lie below this, so that no squared distance of up to 1,000 components leaves 64 bits.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vectors`` (``vec_id, embedding``) with ``v``: each component times ``scale``, rounded down.

    Only vectors of ``size`` components stay, none of them null, infinite or not a number.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = (F.size("embedding") == size) & F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.where(usable).withColumn("v", F.transform(scaled, lambda x: F.floor(x).cast("long")))


def mean_and_deviation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    means = vectors.mean(axis=1)
    return means, np.sqrt(((vectors - means[:, None]) ** 2).sum(axis=1))


class NearestCentroid:
    """Finds the nearest of ``centroids`` (whole numbers), of equally near ones the first."""

    def __init__(self, centroids: np.ndarray) -> None:
        means, deviations = mean_and_deviation(centroids)
        self.order = np.argsort(means, kind="stable")
        self.centroids = centroids[self.order]
        # A centroid infinitely far away at each end stops the search there.
        self.means = np.concatenate([[-np.inf], means[self.order], [np.inf]])
        self.deviations = deviations[self.order]

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's centroid and its squared distance."""
        means, deviations = mean_and_deviation(vectors)
        size = vectors.shape[1]
        # The bounds are floating-point numbers; this is more than they can be off by.
        slack = 1e-9 * (size * means**2 + deviations**2 + 1) + 1e-9 * (self.deviations**2).max()
        above = np.searchsorted(self.means, means)
        below = above - 1
        nearest = np.full(len(vectors), len(self.order))
        least = np.full(len(vectors), np.iinfo(np.int64).max)
        rows = np.arange(len(vectors))
        while len(rows):
            down, up = means[rows] - self.means[below[rows]], self.means[above[rows]] - means[rows]
            lower = down <= up
            apart = size * np.minimum(down, up) ** 2 - slack[rows]
            going = apart <= least[rows]
            rows, lower, apart = rows[going], lower[going], apart[going]
            at = np.where(lower, below[rows], above[rows]) - 1
            below[rows[lower]] -= 1
            above[rows[~lower]] += 1
            close = apart + (deviations[rows] - self.deviations[at]) ** 2 <= least[rows]
            near, at = rows[close], at[close]
            distance = ((vectors[near] - self.centroids[at]) ** 2).sum(axis=1)
            number = self.order[at]
            better = (distance < least[near]) | ((distance == least[near]) & (number < nearest[near]))
            nearest[near[better]], least[near[better]] = number[better], distance[better]
        return nearest, least


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the mean, rounded down, of the vectors nearest to it.

    Every task adds up its own vectors; one small row of sums for each task and centroid is shuffled.
    """
    finder = NearestCentroid(centroids)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            found = np.stack(batch["v"])
            nearest, _ = finder.search(found)
            np.add.at(sums, nearest, found)
            counts += np.bincount(nearest, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"cluster": used, "n": counts[used], "sums": list(sums[used])})

    parts = vectors.select("v").mapInPandas(add_up, "cluster int, n long, sums array<long>")
    totals = (
        parts.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
        .groupBy("cluster", "place")
        .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    )
    result = centroids.copy()
    for row in totals.collect():
        result[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return result


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1
) -> DataFrame:
    """Assign every vector (``vec_id, embedding``) to the nearest of ``k`` centroids.

    Components are compared as whole numbers, ``floor(scale * x)``. The first centroids are the ``k``
    vectors whose ids, hashed with ``seed``, come first; ``rounds`` times all vectors are assigned and
    each centroid moves to the mean of its own. A centroid without vectors stays. Only the
    centroids, ``k`` times ``size`` numbers, pass through the driver.

    Returns ``vectors`` with ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all) and ``centroid_sha256``, which replace columns of these
    names. Left out are vectors that are null, have not ``size`` components, or have one that
    is null, not finite or 2**26 or more when scaled. Repeated rows count each time; a null id hashes like an
    empty one. Fewer than ``k`` vectors give fewer centroids, an empty table no rows.
    """
    added = ("v", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    whole = saved(whole_vectors(without(vectors, *added), size, scale))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.select("v").orderBy(key, "v").limit(k).collect()
    centroids = np.array([row["v"] for row in first], np.int64).reshape(-1, size)
    for _ in range(rounds if len(first) else 0):
        centroids = moved(whole, centroids)
    finder = NearestCentroid(centroids) if len(first) else None

    @pandas_udf("cluster int, distance long")
    def assign(found: pd.Series) -> pd.DataFrame:
        nearest, distance = finder.search(np.stack(found))
        return pd.DataFrame({"cluster": nearest, "distance": distance})

    names = [c for c in whole.columns if c != "v"]
    assigned = saved(whole.select(*names, assign("v").alias("v")).select(*names, "v.*"))
    digests = [(c, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for c, x in enumerate(centroids.tolist())]
    named = vectors.sparkSession.createDataFrame(digests, "of int, centroid_sha256 string")
    sums = assigned.groupBy(F.col("cluster").alias("of")).agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    clusters = sums.join(named, "of").withColumn("inertia", F.lit(total).cast("long"))
    joined = assigned.join(F.broadcast(clusters), F.col("cluster") == F.col("of"))
    return joined.select(*assigned.columns, "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with the inertia and a digest of the centroid."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")).drop("embedding")
