"""Table schemas and the feature sets available to models."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from podium.errors import ModelError

# The 52 positional fields of the raw result feed, in feed order.
FEED_FIELDS = (
    "year_2digit",
    "month",
    "day",
    "meeting_round",
    "racecourse",
    "meeting_day",
    "race_number",
    "race_class_name",
    "race_condition_code",
    "surface",
    "course_code",
    "distance_m",
    "track_condition",
    "horse_name",
    "sex",
    "age",
    "jockey_name",
    "carried_weight",
    "field_size",
    "horse_number",
    "finish_position",
    "finish_position_dup",
    "race_status_code",
    "time_diff",
    "popularity_rank",
    "running_time_sec",
    "running_time_code",
    "unknown_constant_27",
    "corner_1_position",
    "corner_2_position",
    "corner_3_position",
    "corner_4_position",
    "last_3f",
    "horse_weight",
    "trainer_name",
    "trainer_region",
    "prize_money_10k_yen",
    "horse_id",
    "jockey_id",
    "trainer_id",
    "runner_record_id",
    "owner_name",
    "breeder_name",
    "sire",
    "dam",
    "broodmare_sire",
    "coat_color",
    "birth_date_yymmdd",
    "reserved_48",
    "reserved_49",
    "reserved_50",
    "pci_like_index",
)

# Feed fields that are known only once the race has been run.
POST_RACE_FIELDS = (
    "finish_position",
    "finish_position_dup",
    "race_status_code",
    "time_diff",
    "popularity_rank",
    "running_time_sec",
    "running_time_code",
    "unknown_constant_27",
    "corner_1_position",
    "corner_2_position",
    "corner_3_position",
    "corner_4_position",
    "last_3f",
    "prize_money_10k_yen",
    "pci_like_index",
)

# Strings treated as null in model-ready files.
NULL_TOKENS = ("", "NA", "NaN")

RUNNER_KEY = ["race_id", "horse_id"]
IDENTITY_COLUMNS = ["race_id", "race_date", "horse_id", "horse_name", "jockey_id"]

# Chronological sort key for races. Races in the same slot at different courses are excluded from
# each other's history.
SLOT = ["race_date", "race_number"]

FORM_FEATURES = (
    "weight_change",
    "days_since_last",
    "starts_last_180d",
    "avg_finish_last3",
    "top3_rate_last5",
)
CONDITION_RATES = ("distance_top3_rate", "surface_top3_rate")
HISTORY_COUNTS = (
    "horse_history_count",
    "distance_history_count",
    "surface_history_count",
    "jockey_history_count",
)
HISTORY_FLAGS = ("has_previous_race", "has_distance_history", "has_surface_history")
RACE_CONDITIONS = (
    "racecourse",
    "field_size",
    "race_class_name",
    "relative_horse_number",
)

NON_FEATURE_COLUMNS = frozenset({*IDENTITY_COLUMNS, *POST_RACE_FIELDS, "target"})


@dataclass(frozen=True)
class FeatureSet:
    """The ordered input features of a model.

    Every model takes its columns from a feature set. To prevent target leakage, the constructor
    rejects IDs, names, dates, the label and post-race fields.
    """

    names: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    def __post_init__(self):
        lowercase_names = [name.lower() for name in self.names]
        if leakage_columns := sorted(NON_FEATURE_COLUMNS.intersection(lowercase_names)):
            raise ModelError(
                f"these columns must not be features: {', '.join(leakage_columns)}"
            )
        if not lowercase_names or len(set(lowercase_names)) < len(lowercase_names):
            raise ModelError(
                "a feature set needs at least one feature, each named once"
            )
        if not set(self.categorical) <= set(self.names):
            raise ModelError(
                "every categorical feature must be among the feature names"
            )

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.categorical)

    @property
    def table_columns(self) -> list[str]:
        """The columns of the feature table, in storage order."""
        return [*IDENTITY_COLUMNS, *self.names, "finish_position"]

    @property
    def table_schema(self) -> str:
        types = {"race_date": "date", "finish_position": "int"}
        types.update(dict.fromkeys(self.numeric, "double"))
        return ", ".join(
            f"{name} {types.get(name, 'string')}" for name in self.table_columns
        )

    def extended(
        self, names: Sequence[str], categorical: Sequence[str] = ()
    ) -> "FeatureSet":
        return FeatureSet((*self.names, *names), (*self.categorical, *categorical))

    @staticmethod
    def union(feature_sets: Collection["FeatureSet"]) -> "FeatureSet":
        names = dict.fromkeys(
            name for features in feature_sets for name in features.names
        )
        categorical = dict.fromkeys(
            name for features in feature_sets for name in features.categorical
        )
        return FeatureSet(tuple(names), tuple(categorical))


BASE_FEATURES = FeatureSet(
    names=(
        "age",
        "distance_m",
        "gate_number",
        "carried_weight",
        "horse_weight",
        *FORM_FEATURES,
        *CONDITION_RATES,
        "jockey_top3_rate",
        "sex",
        "surface",
        "track_condition",
    ),
    categorical=("sex", "surface", "track_condition"),
)
HISTORY_COUNT_FEATURES = BASE_FEATURES.extended(HISTORY_COUNTS + HISTORY_FLAGS)
DISTANCE_BAND_FEATURES = BASE_FEATURES.extended(["distance_band_top3_rate"])
FINAL_FEATURES = BASE_FEATURES.extended(
    RACE_CONDITIONS, ["racecourse", "race_class_name"]
)

# Each experiment is named after what it adds to the base features.
FEATURE_SETS = {
    "base": BASE_FEATURES,
    "history_counts": HISTORY_COUNT_FEATURES,
    "distance_band": DISTANCE_BAND_FEATURES,
    "race_conditions": FINAL_FEATURES,
}

MODEL_READY_COLUMNS = BASE_FEATURES.table_columns
CARD_COLUMNS = [
    *RUNNER_KEY,
    "racecourse",
    "race_class_name",
    "field_size",
    "horse_number",
]

FEED_SCHEMA = "source_row bigint, received_at timestamp_ntz, " + ", ".join(
    f"{name} string" for name in FEED_FIELDS
)
PREDICTION_SCHEMA = (
    f"{FINAL_FEATURES.table_schema}, top3_probability double, scored_at timestamp_ntz"
)
DELIVERED_FILE_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, content binary"
)
DRAFT_SCHEMA = (
    "draft_id bigint, race_id string, requested_at timestamp_ntz, "
    "model_name string, response_text string"
)


def get_feature_set(name: str) -> FeatureSet:
    if name not in FEATURE_SETS:
        raise ModelError(
            f"unknown feature set {name!r}; choose from {list(FEATURE_SETS)}"
        )
    return FEATURE_SETS[name]
