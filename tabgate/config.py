"""Names, thresholds and parameters of the census income preset.

Everything that the jobs need to know about a particular labelled table
lives here, so the operators themselves stay generic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Table names inside a data folder (one Parquet file or folder each).
FEATURES_TABLE = "census_features"
TARGETS_TABLE = "census_targets"
REQUESTS_TABLE = "score_requests"
PREDICTION_LOG_TABLE = "prediction_log"
MODEL_RUNS_TABLE = "model_runs"
SCORES_TABLE = "evaluation_scores"

# Record key shared by the feature and label tables.
KEY = "rec_id"
# Raw label column of the label table, and the cleaned label's name.
RAW_LABEL = "income"
LABEL = "label"

# The two income classes; the positive class is the high-income one.
NEGATIVE_CLASS = "<=50K"
POSITIVE_CLASS = ">50K"
EXPECTED_CLASSES = (NEGATIVE_CLASS, POSITIVE_CLASS)

# The 14 census features in training order, with their kinds.
NUMERIC_FEATURES = (
    "age",
    "fnlwgt",
    "education_num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
)
FEATURES = (
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education_num",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "native_country",
)
CATEGORICAL_FEATURES = tuple(c for c in FEATURES if c not in NUMERIC_FEATURES)

# Missing-value tokens: a raw string field equal to one of these is null.
# These are the default NA strings of the pandas CSV reader, which the
# original feature files were written for.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the data-quality gate."""

    null_warning_pct: float = 5.0
    null_error_pct: float = 20.0
    rare_share: float = 0.01
    minority_warning_share: float = 0.15
    warning_penalty: int = 5
    error_penalty: int = 20
    expected_classes: tuple[str, ...] = EXPECTED_CLASSES


@dataclass(frozen=True)
class InputContract:
    """What a scoring request must hold.

    All fields are required and non-null. Integer fields accept JSON
    integers, floats with a zero fraction and strings holding such a number;
    string fields accept JSON strings only. ``ranges`` are inclusive.
    """

    integer_fields: tuple[str, ...] = NUMERIC_FEATURES
    string_fields: tuple[str, ...] = CATEGORICAL_FEATURES
    field_order: tuple[str, ...] = FEATURES
    ranges: dict[str, tuple[int, int]] = field(
        default_factory=lambda: {"age": (17, 90), "education_num": (1, 16)}
    )


@dataclass(frozen=True)
class SplitParams:
    test_size: float = 0.2
    seed: int = 42


@dataclass(frozen=True)
class DriftParams:
    """Two-sample KS drift test settings."""

    alpha: float = 0.05
    # Above this effective sample size, the limiting Kolmogorov series is used.
    exact_tail_max_n: int = 1000


DEFAULT_RULES = QualityRules()
DEFAULT_CONTRACT = InputContract()
DEFAULT_SPLIT = SplitParams()
DEFAULT_DRIFT = DriftParams()

# Service-side names of the logged input fields (hyphens for underscores).
LOG_FIELD_NAMES = {c: c.replace("_", "-") for c in FEATURES}
