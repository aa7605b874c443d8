"""Regression model that estimates property sale amounts.

Price is a product of factors (area, price per area, type, location), so the model is fitted on a log scale. When
price per square foot is missing, type and location act as proxies; when floor area is missing, land area and storeys
do. Each input therefore has interaction terms that apply only when one of those two predictors is missing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log, nullif, when

from parcelwise.plans.features.properties import usable_properties
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.workspace import materialise

AMOUNT_COLUMN = "sale_amount__c"
MAIN_PREDICTORS = ("price_per_sq_ft", "size_sf")
OTHER_PREDICTORS = ("size_acres", "num_floors", "num_buildings")
CATEGORIES = ("property_type_1", "class", "building_status", "region__c")

# Hold out every fifth id as a test set to measure out-of-sample error.
TEST_SPLIT_MODULUS = 5

HASHED_FEATURES = 1024
REGULARISATION = 1e-3

# Clip log predictions so that estimates for extreme outliers stay finite and positive.
MAX_LOG_AMOUNT = 700.0


def learned_sale_amount(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the sale amount of every usable property from its other attributes, and save the model.

    `role` is the row's split, `train` or `test`, or `missing` if it has no positive sale amount.
    """
    actual = when(col(AMOUNT_COLUMN) > 0, col(AMOUNT_COLUMN))
    role = (
        when(actual.isNull(), "missing")
        .when(col("id_props") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    inputs = _model_inputs()
    df = usable_properties(Tables(spark, data_dir).read("properties")).select(
        "id_props",
        role.alias("role"),
        actual.alias("actual"),
        *(value.alias(name) for name, value in inputs.items()),
    )
    df = materialise(df)
    train_df = df.filter(col("role") == "train").withColumn("label", log("actual"))
    if train_df.isEmpty():
        return df.select("id_props", "role", "actual", lit(1.0).alias("estimate"))
    hasher = FeatureHasher(
        inputCols=list(inputs), outputCol="features", numFeatures=HASHED_FEATURES
    )
    model = Pipeline(
        stages=[hasher, LinearRegression(regParam=REGULARISATION, solver="normal")]
    ).fit(train_df)
    Outputs(spark, output_dir).write_model("sale_amount_model", model)
    clipped = greatest(least("prediction", lit(MAX_LOG_AMOUNT)), lit(-MAX_LOG_AMOUNT))
    return model.transform(df).select(
        "id_props", "role", "actual", exp(clipped).alias("estimate")
    )


def _model_inputs() -> dict[str, Column]:
    """Build the numeric and categorical input columns for FeatureHasher, which skips nulls.

    A value of -1 means unknown; other negative values are treated as sign errors.
    """
    logs = {
        name: log(F.abs(nullif(col(name), lit(-1.0))))
        for name in MAIN_PREDICTORS + OTHER_PREDICTORS
    }
    base_features = {
        **{f"log_{name}": value for name, value in logs.items()},
        **{f"no_{name}": value.isNull().cast("double") for name, value in logs.items()},
        **{f"is_{name}": col(name) for name in CATEGORIES},
    }
    interactions = {
        f"{name}_without_{predictor}": when(logs[predictor].isNull(), value)
        for predictor in MAIN_PREDICTORS
        for name, value in base_features.items()
    }
    return {**base_features, **interactions}
