"""Generative gap filling from a Gaussian mixture of complete rows.

The mixture is fitted with MLlib's distributed `GaussianMixture` on complete rows, each scaled to [0, 1] by its
own station's minimum and maximum over its complete rows, over all stations together. Filling draws one sample
per incomplete row: the component (with the station's average posterior weights) and the normal noise come from
hashes of (seed, station, date), so the draw is repeatable under any partitioning and needs no per-row Python.
The sample is mean + L z with L the Cholesky factor of the component covariance, evaluated as column
expressions, clipped to [0, 1], mapped back to the station's units and written into null cells only. A row's
observed values do not influence its draw.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio import config
from pluvio.functions.weather import any_null
from pluvio.operators import scaling
from pluvio.operators.impute import row_hash

RIDGE = 1e-6
_TWO52 = float(2 ** 52)


def _keys(keys: list[str] | None) -> list[str]:
    return list(config.KEYS if keys is None else keys)


def fit_row_model(df: DataFrame, cols: list[str], keys: list[str] | None = None, k: int = 4, seed: int = 0,
                  max_iter: int = 50) -> tuple[GaussianMixtureModel | None, DataFrame]:
    """Fit one mixture over all stations' complete rows, each min-max scaled by its station's range over its
    complete rows (the rows the model learns from, so a rare wild value in an incomplete row cannot stretch the
    scale). Returns (model, scaling stats); the model is None when no row is complete."""
    keys = _keys(keys)
    complete = df.filter(~any_null(cols))
    stats = scaling.fit_minmax(complete, cols, keys)
    scaled = scaling.apply_minmax(complete, stats, cols, keys)
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(scaled).select("features")
    if vec.isEmpty():
        return None, stats
    gm = GaussianMixture(k=k, seed=seed, maxIter=max_iter, featuresCol="features")
    return gm.fit(vec), stats


def station_component_weights(model: GaussianMixtureModel, df: DataFrame, stats: DataFrame, cols: list[str],
                              keys: list[str] | None = None) -> DataFrame:
    """Per station: the average posterior probability of each component over its complete rows (`w0`..).

    Drawing the component with its station's weights keeps fills close to the station's own distribution; the
    draw still ignores the row's observed values."""
    keys = _keys(keys)
    complete = df.filter(~any_null(cols))
    scaled = scaling.apply_minmax(complete, stats, cols, keys)
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(scaled)
    post = model.transform(vec).select(*keys, vector_to_array("probability").alias("_p"))
    k = len(model.weights)
    return post.groupBy(*keys).agg(*[F.avg(F.col("_p").getItem(i)).alias(f"w{i}") for i in range(k)])


def model_parameters(model: GaussianMixtureModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(weights [k], means [k, d], Cholesky factors [k, d, d]); the model is small and lives on the driver."""
    weights = np.asarray(model.weights, dtype=float)
    gaussians = model.gaussiansDF.collect()
    means = np.array([g["mean"].toArray() for g in gaussians])
    chols = []
    for g in gaussians:
        cov = g["cov"].toArray()
        cov = (cov + cov.T) / 2 + RIDGE * np.eye(cov.shape[0])
        try:
            chols.append(np.linalg.cholesky(cov))
        except np.linalg.LinAlgError:
            vals, vecs = np.linalg.eigh(cov)
            chols.append(vecs @ np.diag(np.sqrt(np.clip(vals, 0.0, None))))
    return weights, means, np.array(chols)


def _uniform(seed: int, keys: list[str], salt: int) -> Column:
    """A uniform value in (0, 1) from the row hash."""
    return (F.pmod(row_hash(seed, keys, salt), F.lit(2 ** 52)).cast("double") + F.lit(0.5)) / F.lit(_TWO52)


def _normal(seed: int, keys: list[str], j: int) -> Column:
    """A standard normal value by the Box-Muller transform of two hashed uniforms."""
    u1, u2 = _uniform(seed, keys, 2 * j + 1), _uniform(seed, keys, 2 * j + 2)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def draw_columns(weights: np.ndarray, means: np.ndarray, chols: np.ndarray, cols: list[str],
                 keys: list[str], seed: int) -> dict[str, Column]:
    """One scaled draw per row for every column: `_draw_c` expressions (need `_z0.._zd` and `_comp`)."""
    d = len(cols)
    out = {}
    for j, c in enumerate(cols):
        expr = None
        for comp in range(len(weights)):
            val = F.lit(float(means[comp, j]))
            for m in range(j + 1):
                coef = float(chols[comp, j, m])
                if coef != 0.0:
                    val = val + F.lit(coef) * F.col(f"_z{m}")
            cond = F.col("_comp") == comp
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
        out[f"_draw_{c}"] = F.least(F.greatest(expr, F.lit(0.0)), F.lit(1.0))
    assert len(out) == d
    return out


def generative_fill(df: DataFrame, cols: list[str], model: GaussianMixtureModel | None, stats: DataFrame,
                    keys: list[str] | None = None, seed: int = 0) -> DataFrame:
    """Fill the null cells of incomplete rows with one draw of the mixture mapped to station units.

    Without a model, as no row was complete, all gaps stay."""
    keys = _keys(keys)
    if model is None:
        return df
    weights, means, chols = model_parameters(model)
    k = len(weights)
    # Component weights: the station's own (see station_component_weights), else the model's.
    station_w = station_component_weights(model, df, stats, cols, keys)
    glob_w = weights / weights.sum()
    w = [F.coalesce(F.col(f"w{i}"), F.lit(float(glob_w[i]))) for i in range(k)]
    total = sum(w[1:], w[0])
    u = _uniform(seed, keys, 0) * total
    comp, acc = None, None
    for i in range(k - 1):
        acc = w[i] if acc is None else acc + w[i]
        comp = F.when(u < acc, F.lit(i)) if comp is None else comp.when(u < acc, F.lit(i))
    comp = F.lit(k - 1) if comp is None else comp.otherwise(F.lit(k - 1))

    # A draw maps back through the station's complete-row range. A station without complete rows uses the
    # complete-row range of all stations (one row of 2 * d numbers, used as literals) cut to its own observed
    # range, or its observed range when the two do not overlap; a column it never observes uses the all-station
    # range. Every fill therefore stays inside the station's observed range.
    observed = scaling.fit_minmax(df, cols, keys).select(
        *keys, *[F.col(f"lo_{c}").alias(f"olo_{c}") for c in cols], *[F.col(f"hi_{c}").alias(f"ohi_{c}") for c in cols])
    glob = stats.agg(*[F.min(f"lo_{c}").alias(f"glo_{c}") for c in cols],
                     *[F.max(f"hi_{c}").alias(f"ghi_{c}") for c in cols]).first()

    def bounds(c: str) -> tuple[Column, Column]:
        in_lo = F.greatest(F.lit(glob[f"glo_{c}"]).cast("double"), F.col(f"olo_{c}"))
        in_hi = F.least(F.lit(glob[f"ghi_{c}"]).cast("double"), F.col(f"ohi_{c}"))
        overlap = in_lo <= in_hi
        lo = F.coalesce(F.col(f"lo_{c}"), F.when(overlap, in_lo).otherwise(F.col(f"olo_{c}")))
        hi = F.coalesce(F.col(f"hi_{c}"), F.when(overlap, in_hi).otherwise(F.col(f"ohi_{c}")))
        return lo.alias(f"lo_{c}"), hi.alias(f"hi_{c}")

    ranges = observed.join(stats, keys, "left").select(*keys, *[b for c in cols for b in bounds(c)])

    needy = any_null(cols)
    with_z = df.join(station_w, keys, "left").withColumn("_needy", needy).withColumn(
        "_comp", F.when(F.col("_needy"), comp))
    with_z = with_z.withColumns({f"_z{j}": F.when(F.col("_needy"), _normal(seed, keys, j)) for j in range(len(cols))})
    drawn = with_z.withColumns(draw_columns(weights, means, chols, cols, keys, seed))
    joined = drawn.join(ranges, keys, "left")
    filled = joined.withColumns({
        c: F.coalesce(F.col(c), F.col(f"_draw_{c}") * (F.col(f"hi_{c}") - F.col(f"lo_{c}")) + F.col(f"lo_{c}"))
        for c in cols})
    return filled.select(*df.columns)
