"""Design matrices for linear models, as Spark columns and NumPy arrays.

Each factor is sent to Python as one index per row and is only one-hot encoded within a batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, get

from tamis.functions.columns import constant_array, total
from tamis.operators.batches import as_matrix
from tamis.operators.features.encoding import Indicators, fit_one_hot_encodings


@dataclass(frozen=True)
class DesignLayout:
    """The names of a batch's numeric and factor index columns, with each factor's encoded width."""

    numbers: Sequence[str]
    factors: Mapping[str, int]

    @property
    def width(self) -> int:
        """The number of terms, including the intercept."""
        return 1 + len(self.numbers) + sum(self.factors.values())

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Build the design matrix for a batch."""
        blocks = [np.ones((1, batch.num_rows))]
        if self.numbers:
            blocks.append(as_matrix(batch, self.numbers).T)
        for name, width in self.factors.items():
            blocks.append(
                batch.column(name).to_numpy() == np.arange(1, width + 1)[:, None]
            )
        return np.concatenate(blocks).T


@dataclass(frozen=True)
class Design:
    """Model terms in order: the intercept, named non-null numeric features, factor indicators."""

    numbers: Mapping[str, Column]
    factors: Sequence[Indicators] = ()

    @property
    def names(self) -> list[str]:
        """The names of all terms."""
        indicators = (name for factor in self.factors for name in factor.names)
        return ["intercept", *self.numbers, *indicators]

    @property
    def vector(self) -> Column:
        """The feature vector as an array of doubles, excluding the intercept."""
        parts = [
            array(*self.numbers.values()),
            *(factor.vector for factor in self.factors),
        ]
        return concat(*(part.cast("array<double>") for part in parts))

    def pack(self, prefix: str = "_x") -> tuple[list[Column], DesignLayout]:
        """Return the columns to send to Python workers and the layout for building the matrix."""
        numeric_cols = {
            f"{prefix}_n{i}": value for i, value in enumerate(self.numbers.values())
        }
        factors = {f"{prefix}_f{i}": factor for i, factor in enumerate(self.factors)}
        columns = [
            value.cast("double").alias(name) for name, value in numeric_cols.items()
        ]
        columns += [factor.index.alias(name) for name, factor in factors.items()]
        widths = {name: len(factor.levels) for name, factor in factors.items()}
        return columns, DesignLayout(list(numeric_cols), widths)

    def _slots(self, coefficients: Sequence[float]) -> list[float]:
        """Insert a 0 before each factor's coefficients, for rows with no active indicator."""
        remaining = map(float, coefficients)
        padded_coefs = list(islice(remaining, 1 + len(self.numbers)))
        for factor in self.factors:
            padded_coefs += [0.0, *islice(remaining, len(factor.levels))]
        return padded_coefs

    def _weighted_sum(self, padded_coefs: Column) -> Column:
        terms = [
            padded_coefs[0],
            *(
                x * padded_coefs[i]
                for i, x in enumerate(self.numbers.values(), start=1)
            ),
        ]
        offset = len(terms)
        for factor in self.factors:
            terms.append(padded_coefs[offset + factor.index])
            offset += 1 + len(factor.levels)
        return total(terms)

    def predict(self, coefficients: Sequence[float]) -> Column:
        """Return the linear predictor for the given coefficients."""
        return self._weighted_sum(constant_array(self._slots(coefficients), "double"))

    def predict_by(
        self, group: Column, coefficients: Mapping[int, Sequence[float]]
    ) -> Column:
        """Predict using the coefficients for each row's ``group``, or null if it has none."""
        padded_coefs = {
            group_id: self._slots(coefs) for group_id, coefs in coefficients.items()
        }
        coef_table = map(padded_coefs.get, range(max(padded_coefs, default=0) + 1))
        return self._weighted_sum(
            get(constant_array(coef_table, "array<double>"), group)
        )


def fit_design(
    df: DataFrame, numeric_cols: Mapping[str, Column], factors: Sequence[str]
) -> Design:
    """Fit a design with each factor's first level as the reference. Null counts as a level."""
    return Design(numeric_cols, fit_one_hot_encodings(df, factors))
