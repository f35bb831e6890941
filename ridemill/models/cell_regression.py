"""Generalised linear models fitted with a single scan of the training data.

Rows are pre-aggregated into cells by category, and MLlib iterates over the cell means, weighted by row
count. With only categorical features this equals the row-level fit; with numeric features it is the
consistent grouped estimator. The number of cells does not grow with the number of trips.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.schema import quoted
from ridemill.scratch import materialize

# Enough L2 regularisation to make the one-hot columns identifiable and give unseen categories the average effect.
_RIDGE = 1e-4


@dataclass(frozen=True)
class Features:
    """SQL expressions for a model's categorical and numeric features.

    `numbers` must be finite. `bins` are extra grouping expressions, not model inputs; they limit
    how much the numeric features vary within a cell.
    """

    categories: Mapping[str, str]
    numbers: Mapping[str, str] = field(default_factory=dict)
    bins: tuple[str, ...] = ()

    def added_to(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            *(
                f"coalesce(string({expr}), '(none)') AS {name}"
                for name, expr in self.categories.items()
            ),
            *(f"double({expr}) AS {name}" for name, expr in self.numbers.items()),
        )


@dataclass(frozen=True)
class CellModel:
    """A fitted model whose predictions are clipped to the range of the training cells' mean labels."""

    features: Features
    pipeline: PipelineModel | None
    lowest: float | None
    highest: float | None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`; it is null if the training set was empty."""
        if self.pipeline is None:
            return df.withColumn(output_col, F.lit(self.lowest).cast("double"))
        clipped_prediction = F.least(
            F.greatest("_prediction", F.lit(self.lowest)), F.lit(self.highest)
        )
        scored_df = self.pipeline.transform(self.features.added_to(df))
        return scored_df.withColumn(output_col, clipped_prediction).selectExpr(
            *map(quoted, df.columns), output_col
        )


def fit_on_cells(
    train_df: DataFrame, features: Features, label: Column, family: str = "gaussian"
) -> CellModel:
    """Fit a GLM to `label`: linear regression for `gaussian`, logistic regression for `binomial`."""
    cat_cols = list(features.categories)
    num_cols = list(features.numbers)
    cells_df = materialize(
        features.added_to(train_df)
        .groupBy(*cat_cols, *map(F.expr, features.bins))
        .agg(
            F.avg(label).alias("_label"),
            F.count("*").alias("_rows"),
            *(F.avg(name).alias(name) for name in num_cols),
        )
        .select(*cat_cols, *num_cols, "_label", "_rows")
    )
    min_label, max_label = cells_df.agg(F.min("_label"), F.max("_label")).first()
    if min_label == max_label:
        return CellModel(features, None, min_label, max_label)

    index_cols = [f"_{name}_index" for name in cat_cols]
    vector_cols = [f"_{name}_vector" for name in cat_cols]
    stages = [
        StringIndexer(
            inputCols=cat_cols,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=[*vector_cols, *num_cols], outputCol="_features"),
        GeneralizedLinearRegression(
            family=family,
            featuresCol="_features",
            labelCol="_label",
            weightCol="_rows",
            predictionCol="_prediction",
            regParam=_RIDGE,
            tol=1e-3,
        ),
    ]
    return CellModel(
        features, Pipeline(stages=stages).fit(cells_df), min_label, max_label
    )
