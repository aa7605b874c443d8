"""Means, scaling bounds and vocabulary fitted on one properties table, persisted to encode new data consistently."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull, when

from parcelwise.operators import cleaning, encoding, scaling
from parcelwise.operators.imputation import fill_from_means, group_means
from parcelwise.operators.joins import MAX_BROADCAST_ROWS
from parcelwise.plans.features.properties import (
    CATEGORIES,
    COARSE_GROUP,
    DONATED_MEASURES,
    DONOR_TYPE,
    FINE_GROUP,
    TRANSFORMS,
    usable_properties,
)
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.schemas import PROPERTY_MEASURES
from parcelwise.sources.tables import Tables
from parcelwise.workspace import materialise

FIT = "property_fit"


class PropertyFit(NamedTuple):
    fine_means: DataFrame
    coarse_means: DataFrame
    donor_means: DataFrame
    bounds: DataFrame
    vocabulary: DataFrame

    @classmethod
    def of(cls, properties: DataFrame) -> PropertyFit:
        """Fit on `properties`. The means at each level include the values imputed at earlier levels."""
        imputed = usable = materialise(usable_properties(properties))
        means = []
        for group_keys in (FINE_GROUP, COARSE_GROUP):
            means.append(
                materialise(group_means(imputed, group_keys, PROPERTY_MEASURES))
            )
            imputed = fill_from_means(imputed, means[-1], group_keys, PROPERTY_MEASURES)
        donors = imputed.filter(col("property_type_1") == DONOR_TYPE)
        means.append(
            materialise(group_means(donors, ["property_type_1"], DONATED_MEASURES))
        )
        bounds = scaling.bounds_table(
            _impute_and_transform(imputed, means[-1]), PROPERTY_MEASURES
        )
        return cls(*means, bounds, encoding.fit_vocabulary(usable, CATEGORIES))

    @classmethod
    def stored(cls, tables: Tables, outputs: Outputs) -> PropertyFit:
        """Load the fit from the output directory. Read the properties and persist a new fit only if none exists."""
        if outputs.current(FIT) is None:
            outputs.write_together(FIT, **cls.of(tables.read("properties"))._asdict())
        return cls(*outputs.read_together(FIT, cls._fields))

    def encode(self, properties: DataFrame) -> DataFrame:
        """Apply the `scaled_properties` steps row-wise using this fit, without clipping. Unseen categories become null."""
        imputed = fill_from_means(
            usable_properties(properties),
            self.fine_means,
            FINE_GROUP,
            PROPERTY_MEASURES,
        )
        imputed = fill_from_means(
            imputed, self.coarse_means, COARSE_GROUP, PROPERTY_MEASURES
        )
        encoded = scaling.apply_bounds(
            _impute_and_transform(imputed, self.donor_means),
            scaling.collect_bounds(self.bounds),
        )
        can_broadcast = self.vocabulary.count() <= MAX_BROADCAST_ROWS
        for name in CATEGORIES:
            known_values = self.vocabulary.filter(col("source_column") == name).select(
                col("value").alias("_known")
            )
            known_values = broadcast(known_values) if can_broadcast else known_values
            encoded = encoded.join(
                known_values, expr(f"string({name}) = _known"), "left"
            )
            encoded = encoded.withColumn(
                name, when(isnotnull("_known"), col(name))
            ).drop("_known")
        return encoded


def _impute_and_transform(df: DataFrame, donor_means: DataFrame) -> DataFrame:
    means = zip(DONATED_MEASURES, donor_means.select(*DONATED_MEASURES).first() or ())
    imputed = cleaning.fill_constants(
        df, {name: mean for name, mean in means if mean is not None}
    )
    return cleaning.transform_columns(encoding.encode_booleans(imputed), TRANSFORMS)
