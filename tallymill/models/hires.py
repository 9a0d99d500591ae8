"""Score applications by their probability of resulting in a hire."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import json_values
from tallymill.functions.expressions import array_of, named_columns
from tallymill.operators.api_records import (
    APPLICATIONS,
    CANDIDATES,
    VACANCIES,
    current_records,
)
from tallymill.operators.skew import join_summary
from tallymill.workspace import materialize

# Decided applications whose id is a multiple of this are held out as the test set.
HOLDOUT_MODULUS = 5

# Sources are free text; feature hashing keeps the model size fixed.
_SOURCE_BUCKETS = 32
_SCORE_DECIMALS = 4

_FEATURES = {
    "n_shared_skills": "coalesce(array_size(array_intersect(offered, wanted)), 0)",
    "skills_known": "int(coalesce(array_size(offered) > 0 AND array_size(wanted) > 0, false))",
    "open_to_work": "int(coalesce(is_open, false))",
    "source_bucket": f"pmod(hash(source), {_SOURCE_BUCKETS})",
}


def build_application_features(responses: DataFrame) -> DataFrame:
    """Return each current application with its `hired` label (null if undecided) and candidate-vacancy features."""
    skills = json_values.extract_keywords("item.skills")
    applications = current_records(
        responses,
        APPLICATIONS,
        candidate_id=json_values.integer("item.candidateId"),
        vacancy_id=json_values.integer("item.vacancyId"),
        hired=f"CASE {json_values.string('item.stage')} WHEN 'hired' THEN true WHEN 'rejected' THEN false END",
    )
    candidates = current_records(
        responses,
        CANDIDATES,
        offered=skills,
        is_open=json_values.is_true("item.openToWork"),
        source=json_values.string("item.source"),
    )
    vacancies = current_records(responses, VACANCIES, wanted=skills)
    for join_key, dimension in {
        "candidate_id": candidates,
        "vacancy_id": vacancies,
    }.items():
        lookup = dimension.drop("endpoint").withColumnRenamed("id", join_key)
        applications = join_summary(applications, lookup, ["account_id", join_key])
    return applications.select("account_id", "id", "hired", *named_columns(**_FEATURES))


def score_applications(features: DataFrame) -> DataFrame:
    """Return a `hire_score` for each undecided ('open') and each held-out ('test') application.

    The logistic regression is trained on distinct feature combinations weighted by count, rather than
    on individual applications.
    """
    features = materialize(features, "application-features")
    is_training_row = f"hired IS NOT NULL AND id % {HOLDOUT_MODULUS} != 0"
    combinations = features.filter(is_training_row).groupBy("hired", *_FEATURES).count()
    # Sort the training data so that the fitted model is deterministic.
    training_data = materialize(
        combinations.orderBy("hired", *_FEATURES), "hire-examples"
    )
    return features.filter(f"NOT ({is_training_row})").select(
        "account_id",
        *named_columns(
            application_id="id", row_role="if(hired IS NULL, 'open', 'test')"
        ),
        "hired",
        *named_columns(hire_score=f"1 / (1 + exp(-({_fit_log_odds(training_data)})))"),
    )


def compute_auc(scores: DataFrame) -> DataFrame:
    """Return one row with `auc`, the fraction of held-out (hired, rejected) pairs in which the hire scores higher.

    It is computed from a histogram of rounded scores, which has at most about 10,000 bins.
    """
    concordant_pairs = """aggregate(
        sort_array(collect_list(struct(score, n_hired, n_rejected))),
        named_struct('won', 0D, 'below', 0D),
        (so_far, bin) -> named_struct(
            'won', so_far.won + bin.n_hired * (so_far.below + bin.n_rejected / 2),
            'below', so_far.below + bin.n_rejected)).won"""
    return (
        scores.filter("row_role = 'test'")
        .groupBy(*named_columns(score=f"round(hire_score, {_SCORE_DECIMALS})"))
        .agg(
            *named_columns(n_hired="count_if(hired)", n_rejected="count_if(NOT hired)")
        )
        .agg(
            *named_columns(
                n_tested="coalesce(sum(n_hired + n_rejected), 0)",
                auc=f"try_divide({concordant_pairs}, double(sum(n_hired)) * sum(n_rejected))",
            )
        )
    )


def _fit_log_odds(training_data: DataFrame) -> str:
    """Fit the model and return the log-odds of a hire as a SQL expression over `_FEATURES`."""
    n_hired, n_decided = training_data.selectExpr(
        "coalesce(sum(if(hired, count, 0)), 0)", "coalesce(sum(count), 0)"
    ).first()
    if n_hired in (0, n_decided):
        # With fewer than two classes in the training data, fall back to the smoothed base rate.
        return f"ln({n_hired + 1} / {n_decided - n_hired + 1})"

    terms = [name for name in _FEATURES if name != "source_bucket"]
    terms += [f"int(source_bucket = {bucket})" for bucket in range(_SOURCE_BUCKETS)]
    features = array_to_vector(F.expr(array_of("double", terms)))
    estimator = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4)
    model = estimator.fit(
        training_data.select(
            "count", *named_columns(label="double(hired)"), features.alias("features")
        )
    )
    weights = [model.intercept, *model.coefficients.toArray().tolist()]
    return " + ".join(
        f"{weight!r}D * {term}"
        for weight, term in zip(weights, ["1", *terms], strict=True)
    )
