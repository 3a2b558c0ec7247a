"""The 21 engineered loan features.

Every feature group is a projection, so all of them run in the stage that reads the loans, in both batch
and streaming jobs. The only aggregates are the mean and standard deviation of the credit score.
"""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendscope import storage
from lendscope.functions.categories import BANDS, CATEGORY_ENCODINGS
from lendscope.functions.numeric import finite_or_null
from lendscope.functions.sql import double
from lendscope.schema import INPUTS, require_columns

log = logging.getLogger(__name__)

FEATURES = (
    "dti",
    "log_income",
    "estimated_monthly_payment",
    "payment_to_income",
    "credit_score_band",
    "norm_credit_score",
    "age_group",
    "exp_to_age",
    "amnt_int_ratio",
    "loan_risk_score",
    "loan_intent_risk",
    "credit_hist_to_age",
    "credit_hist_category",
    "has_default_before",
    "risky_default_score",
    "home_risk",
    "edu_level",
    "is_female",
    "income_interest_interaction",
    "age_credit_interaction",
    "amnt_percent_interaction",
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in BANDS)
NON_NEGATIVE_RATIOS = ("dti", "payment_to_income", "exp_to_age", "credit_hist_to_age")

# The credit score below which a prior default counts against an applicant.
RISKY_SCORE = 650


@dataclass(frozen=True)
class ScoreStatistics:
    """Credit score mean and population standard deviation over ``rows`` loans; None if there are no scores."""

    mean: float | None = None
    deviation: float | None = None
    rows: int = 0

    @classmethod
    def fit(cls, loans: DataFrame) -> "ScoreStatistics":
        """Compute the statistics in one pass over a single column."""
        return cls(
            *loans.selectExpr(
                "avg(credit_score)", "stddev_pop(credit_score)", "count(*)"
            ).first()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScoreStatistics":
        """Load saved statistics so features can be built without the original data."""
        return cls(**storage.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics to a JSON file."""
        storage.write_json(spark, path, asdict(self))


def add_features(
    loans: DataFrame, statistics: ScoreStatistics | None = None
) -> DataFrame:
    """Validate the input columns, add all features and clean the result. Other columns are kept.

    Without ``statistics`` the credit score is standardised over ``loans`` itself. With precomputed statistics,
    a loan's features are independent of other rows, as production batches and streams require.
    """
    require_columns(loans.columns, INPUTS, "the loan table")
    fit_on_input = statistics is None
    statistics = ScoreStatistics.fit(loans) if fit_on_input else statistics
    enriched = (
        loans.transform(add_solvency_features)
        .transform(add_score_features, statistics)
        .transform(add_age_features)
        .transform(add_loan_features)
        .transform(add_history_features)
        .transform(add_default_features)
        .transform(add_encoding_features)
        .transform(add_interaction_features)
        .transform(clean_features)
    )
    if fit_on_input and not statistics.rows:
        log.warning("the loan table is empty, so the features are empty too")
    elif fit_on_input:
        n_rows = statistics.rows
        n_cols_in = len(loans.columns)
        n_cols_out = len(enriched.columns)
        log.info(
            "features: %d rows x %d columns in, %d rows x %d columns out",
            n_rows,
            n_cols_in,
            n_rows,
            n_cols_out,
        )
    return enriched


def add_solvency_features(loans: DataFrame) -> DataFrame:
    """Add log income, monthly interest, and the debt-to-income and payment-to-income ratios."""
    monthly_interest = "loan_amnt * (loan_int_rate / 100 / 12)"
    return loans.withColumns(
        {
            "dti": expr("try_divide(loan_amnt, person_income)"),
            "log_income": expr("log1p(IF(person_income < 0, 0, person_income))"),
            "estimated_monthly_payment": expr(monthly_interest),
            "payment_to_income": expr(
                f"try_divide({monthly_interest}, person_income / 12)"
            ),
        }
    )


def add_score_features(
    loans: DataFrame, statistics: ScoreStatistics | None = None
) -> DataFrame:
    """Add the credit score band and z-score. Scores with zero variance are centred but not scaled."""
    statistics = statistics or ScoreStatistics.fit(loans)
    z_score = f"(credit_score - {double(statistics.mean)}) / {double(statistics.deviation or 1)}"
    return loans.withColumns(
        {
            "credit_score_band": BANDS["credit_score_band"].label(),
            "norm_credit_score": expr(z_score),
        }
    )


def add_age_features(loans: DataFrame) -> DataFrame:
    """Add the age group and the ratio of employment experience to age."""
    return loans.withColumns(
        {
            "age_group": BANDS["age_group"].label(),
            "exp_to_age": expr("try_divide(person_emp_exp, person_age)"),
        }
    )


def add_loan_features(loans: DataFrame) -> DataFrame:
    """Add the amount-to-rate ratio and risk scores for the loan's terms and purpose."""
    return loans.withColumns(
        {
            "amnt_int_ratio": expr("try_divide(loan_amnt, loan_int_rate)"),
            "loan_risk_score": expr("loan_int_rate * loan_percent_income"),
            "loan_intent_risk": CATEGORY_ENCODINGS["loan_intent_risk"].code(),
        }
    )


def add_history_features(loans: DataFrame) -> DataFrame:
    """Add credit history length as a fraction of age and as a band."""
    return loans.withColumns(
        {
            "credit_hist_to_age": expr(
                "try_divide(cb_person_cred_hist_length, person_age)"
            ),
            "credit_hist_category": BANDS["credit_hist_category"].label(),
        }
    )


def add_default_features(loans: DataFrame) -> DataFrame:
    """Add a prior default flag and, for flagged applicants, the credit score shortfall from ``RISKY_SCORE``."""
    has_defaulted = CATEGORY_ENCODINGS["has_default_before"].code()
    shortfall = expr(f"{RISKY_SCORE}L - credit_score")
    return loans.withColumns(
        {
            "has_default_before": has_defaulted,
            "risky_default_score": has_defaulted * shortfall,
        }
    )


def add_encoding_features(loans: DataFrame) -> DataFrame:
    """Add numeric encodings of home ownership, education and gender."""
    return loans.withColumns(
        {
            name: CATEGORY_ENCODINGS[name].code()
            for name in ("home_risk", "edu_level", "is_female")
        }
    )


def add_interaction_features(loans: DataFrame) -> DataFrame:
    """Add interaction terms, which a linear model cannot learn on its own."""
    return loans.withColumns(
        {
            "income_interest_interaction": expr("person_income * loan_int_rate"),
            "age_credit_interaction": expr("person_age * cb_person_cred_hist_length"),
            "amnt_percent_interaction": expr("loan_amnt * loan_percent_income"),
        }
    )


def clean_features(loans: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in all floating-point columns, then clip negative ratios to zero."""
    float_cols = [name for name, dtype in loans.dtypes if dtype in ("float", "double")]
    ratio_cols = [name for name in NON_NEGATIVE_RATIOS if name in loans.columns]
    cleaned = loans.withColumns({name: finite_or_null(name) for name in float_cols})
    return cleaned.withColumns(
        {name: expr(f"IF({name} < 0, 0D, {name})") for name in ratio_cols}
    )
