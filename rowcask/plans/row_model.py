"""Row count prediction from table sizes and column types.

The model is a ridge regression of ln(1 + rows). Spark aggregates the normal equations, and only
that small matrix is collected. The sums use fixed-point integers, so they are independent of row
order and predictions are exactly reproducible.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame

from rowcask.functions.constants import constant_array
from rowcask.operators.frames import aggregate, with_column_evaluated_once

# Initial estimate of the bytes per value for each type. The model learns a correction.
_TYPE_BYTES = {
    "tinyint": 1,
    "smallint": 2,
    "mediumint": 3,
    "int": 4,
    "bigint": 8,
    "decimal": 4,
    "double": 8,
    "date": 3,
    "datetime": 5,
    "timestamp": 4,
    "enum": 1,
    "char": 32,
    "varchar": 48,
    "text": 400,
    "json": 200,
    "blob": 1000,
}
_OTHER_TYPE_BYTES = 16
_ROW_OVERHEAD_BYTES = 20
_PAGE_BYTES = 16384

_FIXED_POINT = 1000
_RIDGE = 0.1
_MAX_LOG_ROWS = 43

_TARGET = "log1p(table_rows)"


class ModelReport(NamedTuple):
    """Mean absolute errors of ln(1 + rows) on held-out tables; None if there are no such tables."""

    n_tables: int
    model_error: float | None
    median_error: float | None


@dataclass(frozen=True)
class RowCountModel:
    """Predicts ``table_rows`` from ``data_length``, ``index_length``, ``engine`` and columns."""

    weights: Sequence[float]

    @classmethod
    def fit(cls, tables: DataFrame) -> Self:
        """Fit on the catalog rows that have a row count. If there are none, all predictions are 0.

        Some statistics are very stale, so a second fit downweights tables with large residuals.
        """
        labelled = _with_features(tables.where("table_rows >= 0"))
        initial_model = cls(_fit_weighted_least_squares(labelled, trust="1"))
        return cls(
            _fit_weighted_least_squares(
                labelled,
                f"1 / greatest(1, abs({initial_model._log_rows()} - {_TARGET}))",
            )
        )

    def predict(self, tables: DataFrame) -> DataFrame:
        """Add ``predicted_rows``, which is never null or negative, to catalog rows."""
        prediction = f"bigint(rint(expm1(least(greatest({self._log_rows()}, 0), {_MAX_LOG_ROWS}))))"
        return _with_features(tables).selectExpr(
            *tables.columns, f"{prediction} AS predicted_rows"
        )

    def evaluate(self, train_df: DataFrame, test_df: DataFrame) -> ModelReport:
        """Compare the model against a baseline that always predicts the training median."""
        labelled = train_df.where("table_rows >= 0")
        median = labelled.selectExpr(f"approx_percentile({_TARGET}, 0.5)").scalar()
        predictions = self.predict(test_df.where("table_rows >= 0 AND data_length > 0"))
        errors = predictions.withColumn("median", median).selectExpr(
            "count(*)",
            f"avg(abs(log1p(predicted_rows) - {_TARGET}))",
            f"avg(abs(median - {_TARGET}))",
        )
        return ModelReport(*errors.first())

    def _log_rows(self) -> str:
        terms = f"zip_with(features, {constant_array(self.weights, 'double')}, (x, w) -> x * w)"
        return f"aggregate({terms}, 0D, (total, term) -> total + term)"


def _fit_weighted_least_squares(tables: DataFrame, trust: str) -> list[float]:
    """Solve for the ridge coefficients, scaling each table's residual by ``trust``."""
    n_features = len(_feature_exprs())
    vector_expr = (
        f"transform(array_append(features, {_TARGET}), x -> bigint(x * scale))"
    )
    scaled = with_column_evaluated_once(tables, "scale", f"{_FIXED_POINT} * {trust}")
    products = ", ".join(
        f"sum(x * point[{column_index}])" for column_index in range(n_features + 1)
    )
    gram_rows = aggregate(
        with_column_evaluated_once(scaled, "point", vector_expr).selectExpr(
            "point", "posexplode(point) AS (line, x)"
        ),
        ["line"],
        f"array({products})",
    )
    gram = np.zeros((n_features + 1, n_features + 1))
    for row_index, values in gram_rows.collect():
        gram[row_index] = values
    gram /= _FIXED_POINT**2
    return np.linalg.solve(
        gram[:n_features, :n_features] + _RIDGE * np.eye(n_features),
        gram[:n_features, n_features],
    ).tolist()


def _feature_exprs() -> list[str]:
    log_data = "log1p(greatest(data_length, 0))"
    log_index = "log1p(greatest(index_length, 0))"
    type_fractions = [
        f"coalesce(array_size(filter(types, t -> t = '{name}')), 0) * {n_bytes} / row_bytes"
        for name, n_bytes in _TYPE_BYTES.items()
    ]
    features_with_size = [
        "1",
        log_data,
        "ln(row_bytes)",
        # Storage is allocated in whole pages, so a small table is emptier than its size suggests.
        f"least({_PAGE_BYTES} / data_length, 1)",
        "int(column_list IS NULL)",
        "int(engine <=> 'InnoDB')",
        *type_fractions,
    ]
    features_without_size = [
        "1",
        "int(data_length IS NULL)",
        f"int({log_index} > 0)",
        log_index,
    ]
    return [
        *(
            f"IF(data_length > 0, double({feature}), 0D)"
            for feature in features_with_size
        ),
        *(
            f"IF(data_length > 0, 0D, double({feature}))"
            for feature in features_without_size
        ),
    ]


def _with_features(tables: DataFrame) -> DataFrame:
    widths = ", ".join(f"'{name}', {n_bytes}" for name, n_bytes in _TYPE_BYTES.items())
    add_width = f"(total, c) -> total + coalesce(map({widths})[c.data_type], {_OTHER_TYPE_BYTES})"
    row_bytes = (
        f"aggregate(coalesce(column_list, array()), {_ROW_OVERHEAD_BYTES}, {add_width})"
    )
    with_row_bytes = tables.selectExpr(
        "*", "column_list.data_type AS types", f"{row_bytes} AS row_bytes"
    )
    return with_row_bytes.selectExpr(
        "*", f"array({', '.join(_feature_exprs())}) AS features"
    )
