"""The L2-regularized (ridge) logistic regression pipeline shared by all scoring jobs."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# String features are hashed into this many buckets, so new values and free text cannot increase the model size.
CATEGORY_HASH_BUCKETS = 256

# Precision of the Gaussian prior that shrinks coefficients toward 0. It only matters for rare categories.
PRIOR_PRECISION = 20.0

# Standardized features are clipped to this magnitude, so that a single mistyped amount cannot dominate a score.
MAX_Z_SCORE = 4

# Each optimizer iteration is a full pass over the training data, and a tighter tolerance does not change the scores.
TOLERANCE = 1e-4


def _build_standardizer(
    numeric_cols: Sequence[str], means: Sequence[float], stddevs: Sequence[float]
) -> SQLTransformer:
    """Scale numbers by the training period's statistics, which are saved with the model. Null becomes the mean."""
    select_exprs = ["*"]
    for name, mean, stddev in zip(numeric_cols, means, stddevs, strict=True):
        z_score = (
            f"coalesce(({name} - ({mean!r}D)) / {stddev!r}D, 0D)" if stddev else "0D"
        )
        select_exprs.append(
            f"greatest(-{MAX_Z_SCORE}, least({MAX_Z_SCORE}, {z_score})) AS scaled_{name}"
        )
    return SQLTransformer(statement=f"SELECT {', '.join(select_exprs)} FROM __THIS__")


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a model that predicts `label` from all other columns, treating strings as categorical and others as numeric.

    If either class is missing from the training data, the model predicts the smoothed base rate for every row.
    """
    categorical_cols = [
        name for name, data_type in train_df.dtypes if data_type == "string"
    ]
    numeric_cols = [
        name for name in train_df.columns if name not in (*categorical_cols, "label")
    ]
    num_rows, num_positives, means, stddevs = train_df.agg(
        F.count("*"),
        F.count_if(F.col("label") == 1),
        F.array(*map(F.avg, numeric_cols)),
        F.array(*map(F.stddev_pop, numeric_cols)),
    ).first()
    if num_positives in (0, num_rows):
        base_rate = (num_positives + 1) / (num_rows + 2)
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {base_rate!r}D AS base_rate FROM __THIS__"
                )
            ]
        )
    stages = [
        _build_standardizer(numeric_cols, means, stddevs),
        FeatureHasher(
            inputCols=categorical_cols,
            outputCol="categories",
            numFeatures=CATEGORY_HASH_BUCKETS,
        ),
        VectorAssembler(
            inputCols=[*(f"scaled_{name}" for name in numeric_cols), "categories"],
            outputCol="features",
        ),
        LogisticRegression(
            regParam=PRIOR_PRECISION / num_rows, standardization=False, tol=TOLERANCE
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def score(model_path: str, df: DataFrame) -> DataFrame:
    """Load a saved model and add a `score` column with the predicted probability of label 1."""
    scored = PipelineModel.load(model_path).transform(df)
    probability = (
        F.col("base_rate")
        if "base_rate" in scored.columns
        else vector_to_array(F.col("probability"))[1]
    )
    # Round because the last digits depend on the order in which task results were summed during training.
    return scored.select(*df.columns, F.round(probability, 8).alias("score"))
