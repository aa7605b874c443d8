"""Jobs that run on raw exports, with one path per table, arbitrary string ids, and extra columns used as features."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelwise.plans.features.accounts import publish_account_features
from parcelwise.plans.features.deals import publish_deal_features, read_links
from parcelwise.plans.features.opportunities import (
    publish_opportunity_features,
    with_normalised_close_dates,
)
from parcelwise.plans.features.properties import publish_property_features
from parcelwise.plans.recommend.jobs import SUGGESTION_KEY, recommend
from parcelwise.plans.recommend.settings import Settings
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise

DISTANCE_EXPANSION_SETTINGS = Settings(similar_per_suggestion=2, similar_by="distance")


def prepare_features(
    spark: SparkSession, paths: str | Mapping[str, str], output_dir: str | None = None
) -> DataFrame:
    """Publish the four feature tables, and return their union as `job`, `id`, `feature` and `value`.

    `paths` locates `accounts`, `properties`, `opportunities` and `deal_properties`. Close dates may be entered manually.
    Nulls in any undeclared column count towards the missing-value limit for dropping a property. Undeclared boolean or
    numeric columns of an account, property or deal become features under their own names, without scaling or imputation.
    """
    exports = Tables(spark, paths, text_ids=True, undeclared=True)
    outputs = Outputs(spark, output_dir)
    readers = {
        name: partial(exports.read, name)
        for name in ("accounts", "properties", "opportunities")
    }
    readers["deal_properties"] = partial(read_links, exports)
    # Materialise all exports up front, so each is parsed only once and before anything is published.
    materialised = run_concurrently(
        spark, *(lambda read=read: materialise(read()) for read in readers.values())
    )
    tables = exports.replacing(**dict(zip(readers, materialised)))
    accounts, properties, opportunities, _ = materialised
    jobs = {
        "account_features": lambda: publish_account_features(accounts, outputs),
        "property_features": lambda: publish_property_features(properties, outputs),
        "opportunity_features": lambda: publish_opportunity_features(
            with_normalised_close_dates(opportunities), outputs
        ),
        "deal_features": lambda: publish_deal_features(tables, outputs),
    }
    labelled_features = (
        df.select(lit(job), "*")
        for job, df in zip(jobs, run_concurrently(spark, *jobs.values()))
    )
    return reduce(DataFrame.union, labelled_features).toDF(
        "job", "id", "feature", "value"
    )


def serve_exports(
    spark: SparkSession,
    paths: str | Mapping[str, str],
    output_dir: str | None = None,
    settings: Settings = DISTANCE_EXPANSION_SETTINGS,
) -> DataFrame:
    """Run the recommendation pipeline on the features of `prepare_features`, and publish `suggestions` as a CSV folder.

    `paths` locates the six inputs. Ids are sorted as strings, by code point. Returns `id_accs`, `id_prop` and `source`.
    """
    suggestions = recommend(
        Tables(spark, paths, undeclared=True), output_dir, settings, id_order="text"
    )
    return suggestions.select(*SUGGESTION_KEY, "source")
