"""Job configuration: time windows and serving parameters."""

from dataclasses import asdict, dataclass
from datetime import date
from typing import NamedTuple

# Scores equal to this many decimals are ties. Every list breaks ties by ascending product id, so
# that floating-point error from summation order never affects a ranking.
TIE_DECIMALS = 9


class Period(NamedTuple):
    """A half-open date range [`start`, `end`), with both bounds at local midnight."""

    start: date
    end: date


@dataclass(frozen=True)
class Settings:
    """Configuration for building a recommender release.

    There are three consecutive windows. Features are computed only from the first, rankers are
    trained on purchases in the second, and the third is held out for evaluation.

    Attributes:
        blend_weight: weight of co-purchase in the personalised score; content gets the remainder.
        list_length: number of candidates per customer passed from retrieval to the ranker.
        exact_search: whether to search the full catalog for personalised candidates. If false, an
            approximate search scores a bounded number of products, which suits very large catalogs.
        regional_depth: bestsellers kept per region; exploration samples the lower-ranked ones.
        threshold: minimum score at which the audits count a candidate as selected.
        seed: random seed for all sampling, splitting and bootstrapping.
    """

    feature_start: date = date(2017, 1, 1)
    label_start: date = date(2018, 3, 1)
    holdout_start: date = date(2018, 6, 1)
    holdout_end: date = date(2018, 9, 1)
    blend_weight: float = 0.25
    list_length: int = 50
    exact_search: bool = True
    regional_depth: int = 500
    threshold: float = 0.272046
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not self.feature_start
            < self.label_start
            < self.holdout_start
            < self.holdout_end
        ):
            raise ValueError(
                "the feature, label and holdout windows must follow each other"
            )
        if not 0 <= self.blend_weight < 1:
            raise ValueError(
                f"blend_weight must be from 0 to below 1, not {self.blend_weight}"
            )
        if not 1 <= self.list_length <= self.regional_depth <= 1000:
            raise ValueError("expected 1 <= list_length <= regional_depth <= 1000")

    @property
    def feature_window(self) -> Period:
        return Period(self.feature_start, self.label_start)

    @property
    def label_window(self) -> Period:
        return Period(self.label_start, self.holdout_start)

    @property
    def holdout_window(self) -> Period:
        return Period(self.holdout_start, self.holdout_end)

    @property
    def all_windows(self) -> Period:
        return Period(self.feature_start, self.holdout_end)

    @property
    def cutoff(self) -> date:
        """The feature cutoff. Features must not use data from on or after this date."""
        return self.label_start

    def to_document(self) -> dict:
        return {
            name: value.isoformat() if isinstance(value, date) else value
            for name, value in asdict(self).items()
        }

    @classmethod
    def from_document(cls, document: dict) -> "Settings":
        """Deserialise the output of `to_document`, using defaults for missing keys."""
        return cls(
            **{
                name: date.fromisoformat(value) if isinstance(value, str) else value
                for name, value in document.items()
            }
        )


DEFAULT_SETTINGS = Settings()
