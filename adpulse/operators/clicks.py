"""Click probability of impressions, learned from counts per combination of features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.funnel import conditions

FEATURES = ["appid", "adspacetype", "client", "networkmannername"]

# Weight of the summed squared effects beside the mean log-loss.
PENALTY = 0.0005


def impressions_and_clicks(log: DataFrame) -> DataFrame:
    """Impressions, and clicks among them, per combination of the features."""
    stages, _ = conditions()
    return log.where(stages["impressions"]).groupBy(*FEATURES).agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(stages["clicks"]).alias("clicks"))


def fit_click_model(counts: DataFrame, path: str, penalty: float = PENALTY) -> PipelineModel:
    """Fit a logistic model with one effect for every category of every feature, save it
    under ``path`` (which must not exist) and return it as read back.

    It is fitted to weighted counts, so its work grows with the combinations, not the
    log.  NULL is a category of its own; a category not seen here has no effect on a
    score.  The model takes the log's own columns, so it can be applied to later rows.
    ``counts`` must not be empty.
    """
    outcomes = counts.select(*FEATURES, F.inline(F.array(
        F.struct(F.lit(1.0).alias("clicked"), F.col("clicks").cast("double").alias("rows")),
        F.struct(F.lit(0.0).alias("clicked"), (F.col("impressions") - F.col("clicks")).cast("double").alias("rows")),
    ))).where("rows > 0")
    names = lambda suffix: [f"{c}_{suffix}" for c in FEATURES]
    categories = ", ".join(f"coalesce(concat('=', {c}), 'null') AS {c}_category" for c in FEATURES)
    fitted = Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {categories} FROM __THIS__"),
        StringIndexer(inputCols=names("category"), outputCols=names("index"), handleInvalid="keep"),
        # The last index stands for unseen categories: dropping it leaves every seen one its effect.
        OneHotEncoder(inputCols=names("index"), outputCols=names("effects"), dropLast=True),
        VectorAssembler(inputCols=names("effects"), outputCol="features"),
        LogisticRegression(labelCol="clicked", weightCol="rows", family="binomial", regParam=2 * penalty,
                           standardization=False, tol=1e-14, maxIter=1000),
    ]).fit(outcomes)
    # A model just fitted drags its training summary into every task; the saved one has none.
    fitted.save(path)
    return PipelineModel.load(path)


def click_probability(impressions: DataFrame, model: PipelineModel) -> DataFrame:
    """``impressions`` with ``click_probability`` by a fitted model."""
    return model.transform(impressions).select(
        *impressions.columns, vector_to_array("probability")[1].alias("click_probability"))
