"""The lender's business categories: numeric bands, categorical encodings and the credit decision."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, lower, when

UNKNOWN = "unknown"
SUBTOTAL = "ALL"


@dataclass(frozen=True)
class Band:
    """Labelled, right-closed bins for a numeric column. The first bin includes its lower edge."""

    source: str
    edges: tuple[int, ...]
    labels: tuple[str, ...]

    def label(self) -> Column:
        """Return the bin label, or null for out-of-range values."""
        when_clauses = " ".join(
            f"WHEN {self.source} <= {edge} THEN '{label}'"
            for edge, label in zip(self.edges[1:], self.labels, strict=True)
        )
        return expr(
            f"CASE WHEN {self.source} < {self.edges[0]} THEN NULL {when_clauses} END"
        )

    def segment(self) -> Column:
        """Return the reporting segment: the bin label, or 'unknown' for null and out-of-range values."""
        return coalesce(self.label(), lit(UNKNOWN))


@dataclass(frozen=True)
class CategoryEncoding:
    """Integer encoding of a categorical column. ``fold`` names the SQL function that normalizes case first."""

    source: str
    codes: Mapping[str, int]
    fallback: int = 0
    fold: str = ""

    def code(self) -> Column:
        """Return the category code, or the fallback for nulls and unknown categories."""
        when_clauses = " ".join(
            f"WHEN '{category}' THEN {code}"
            for category, code in self.codes.items()
            if code != self.fallback
        )
        return expr(
            f"CASE {self.fold}({self.source}) {when_clauses} ELSE {self.fallback} END"
        )

    def is_known(self) -> Column:
        """Return whether the value is a known category, or null for null input."""
        return expr(f"{self.fold}({self.source})").isin(*self.codes)


# Band edges and labels defined by the lending policy.
BANDS = {
    "credit_score_band": Band(
        "credit_score",
        (300, 579, 669, 739, 799, 900),
        ("Poor", "Fair", "Good", "Very Good", "Excellent"),
    ),
    "age_group": Band(
        "person_age",
        (18, 25, 35, 50, 65, 110),
        ("18-25", "26-35", "36-50", "51-65", "65+"),
    ),
    "credit_hist_category": Band(
        "cb_person_cred_hist_length", (0, 3, 7, 15, 40), ("0-3", "4-7", "8-15", "15+")
    ),
}

# Categorical encodings defined by the lending policy.
CATEGORY_ENCODINGS = {
    "loan_intent_risk": CategoryEncoding(
        "loan_intent",
        {
            "MEDICAL": 3,
            "PERSONAL": 2,
            "VENTURE": 2,
            "EDUCATION": 1,
            "HOMEIMPROVEMENT": 1,
            "DEBTCONSOLIDATION": 2,
        },
        fallback=1,
    ),
    "has_default_before": CategoryEncoding(
        "previous_loan_defaults_on_file", {"YES": 1, "NO": 0}, fold="upper"
    ),
    "home_risk": CategoryEncoding(
        "person_home_ownership",
        {"OWN": 2, "MORTGAGE": 1, "RENT": 0, "OTHER": 0},
        fold="upper",
    ),
    "edu_level": CategoryEncoding(
        "person_education",
        {"High School": 0, "Associate": 1, "Bachelor": 2, "Master": 3, "Doctorate": 4},
    ),
    "is_female": CategoryEncoding(
        "person_gender", {"female": 1, "male": 0}, fold="lower"
    ),
}


def gender_segment() -> Column:
    """Normalize gender to 'female' or 'male', mapping nulls and all other values to 'other'."""
    return when(
        CATEGORY_ENCODINGS["is_female"].is_known(), lower("person_gender")
    ).otherwise("other")


def purpose_segment() -> Column:
    """Return the loan purpose if the policy defines it, otherwise 'OTHER'."""
    return when(
        CATEGORY_ENCODINGS["loan_intent_risk"].is_known(), col("loan_intent")
    ).otherwise("OTHER")


def decision(default_probability_col: str, threshold: float) -> Column:
    """Return 'approve' below the threshold, 'refuse' at or above it, and null for a null probability."""
    probability = col(default_probability_col)
    return when(probability < threshold, "approve").when(
        probability >= threshold, "refuse"
    )
