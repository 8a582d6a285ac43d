"""Frequencies smoothed over age.

A series of 22 age bands is replaced by the one that stays near it, weighted by exposure, and
changes little from band to band. The weights are the same for every row, so the linear system
of a series is solved once and each row only multiplied by the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestats import schema as S

BANDS = len(S.AGE_BANDS)
#: Places of the cells when sorted by name, as the entries of a map can be: series stay together.
BY_NAME = sorted(range(len(S.CELLS)), key=S.CELLS.__getitem__)


def smoother(exposure: np.ndarray) -> np.ndarray:
    """The matrix that turns a series u into the z with the least
    sum of w (z - u)^2 + mean(w) * sum of (steps of z)^2, w being the ``exposure``; all zero
    without exposure. The weighted sum of every series is kept."""
    if not exposure.any():
        return np.zeros((len(exposure), len(exposure)))
    steps = np.diff(np.eye(len(exposure)), axis=0)
    return np.linalg.solve(np.diag(exposure) + exposure.mean() * steps.T @ steps, np.diag(exposure))


def smoothers(exposure: DataFrame) -> DataFrame:
    """From the one row of 88 exposures the rows of all smoothing matrices, cells by name: one row."""

    def solve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.to_numpy(float):
                matrices = [smoother(series) for series in row.reshape(-1, BANDS)]
                bands = np.array(BY_NAME).reshape(-1, BANDS)
                rows = np.concatenate([matrices[own[0] // BANDS][np.ix_(own % BANDS, own % BANDS)] for own in bands])
                yield pd.DataFrame({"__smoothers": [rows.tolist()]})

    return exposure.mapInPandas(solve, "__smoothers array<array<double>>")


def smooth_over_age(frequencies: DataFrame, exposure: DataFrame) -> DataFrame:
    """``frequencies`` with the values of ``cells`` smoothed within each illness flag and sex.

    The one row of ``exposure`` holds the 88 exposures in the order of ``schema.CELLS``.
    """
    keys = F.array(*[F.lit(S.CELLS[i]) for i in BY_NAME])
    values = F.transform(F.array_sort(F.map_entries("cells")), lambda entry: entry["value"])
    series = F.transform(F.sequence(F.lit(1), F.lit(len(S.CELLS)), F.lit(BANDS)), lambda i: F.slice("__values", i, BANDS))
    product = F.transform(
        "__smoothers",
        lambda row, i: F.round(F.aggregate(F.zip_with(row, F.get("__series", F.floor(i / BANDS).cast("int")), lambda a, b: a * b), F.lit(0.0), lambda t, x: t + x), 6),
    )
    return (
        frequencies.withColumn("__values", values).withColumn("__series", series)
        .crossJoin(F.broadcast(smoothers(exposure)))  # one row
        .withColumn("cells", F.map_from_arrays(keys, product)).select(frequencies.columns)
    )
