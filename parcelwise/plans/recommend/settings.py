"""Configuration for a recommendation run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from parcelwise.plans.catalogue import FALLBACK_LENGTH
from parcelwise.plans.matching.accounts import NEIGHBOURS, THRESHOLD

VETO_MODES = ("global", "per_target", "none")
SORT_ORDERS = ("catalogue", "score")
SIMILARITY_METRICS = ("correlation", "distance")


@dataclass(frozen=True)
class Settings:
    """Settings for a recommendation run.

    - `neighbours`: number of nearest neighbours used per target.
    - `threshold`: accounts whose similarity is strictly below this value are considered dissimilar.
    - `list_length`, `fallback_length`: number of suggestions for targets with and without candidates, respectively.
    - `base_weight`, `weight_per_holding`: a holding's weight is `base_weight` plus `weight_per_holding` per purchase.
    - `veto`: `global` excludes, for all targets, properties held by an account dissimilar to any target, and suits a
      list of similar accounts; `per_target` excludes only those held by an account dissimilar to that target; `none`
      disables the veto.
    - `order`: `catalogue` suggests the candidates with the lowest ids, `score` those with the highest scores.
    - `inherit`: whether a target also inherits the candidates of neighbours that are targets with a lower id.
    - `similar_per_suggestion`: number of similar properties to add for each non-fallback suggestion.
    - `similar_by`: whether similar properties are selected by highest `correlation` or smallest Euclidean `distance`.
    """

    neighbours: int = NEIGHBOURS
    threshold: float = THRESHOLD
    list_length: int = 6
    fallback_length: int = FALLBACK_LENGTH
    base_weight: int = 1
    weight_per_holding: int = 10
    veto: str = "global"
    order: str = "catalogue"
    inherit: bool = True
    similar_per_suggestion: int = 0
    similar_by: str = "correlation"

    def __post_init__(self) -> None:
        for name, choices in (
            ("veto", VETO_MODES),
            ("order", SORT_ORDERS),
            ("similar_by", SIMILARITY_METRICS),
        ):
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {', '.join(choices)}, not {getattr(self, name)!r}"
                )
        minimums = {
            "neighbours": 1,
            "list_length": 1,
            "fallback_length": 0,
            "similar_per_suggestion": 0,
        }
        for name, minimum in minimums.items():
            if getattr(self, name) < minimum:
                raise ValueError(
                    f"{name} must be at least {minimum}, not {getattr(self, name)}"
                )
        if not -1 <= self.threshold <= 1:
            raise ValueError(
                f"threshold is a correlation, between -1 and 1, not {self.threshold}"
            )

    def weight(self) -> Column:
        """Return the `weight` column, computed from the purchase count in `holdings`."""
        return (self.base_weight + self.weight_per_holding * col("holdings")).alias(
            "weight"
        )
