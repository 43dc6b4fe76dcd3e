"""Predict an earthquake's retraction risk and final magnitude from its first report.

Agencies differ in retraction rate and in the bias of their initial magnitudes, so both models are
linear in a report's categorical features. They are trained on reports before a cut-off and applied
to the rest. This time-based split measures accuracy on future data, as in production.
"""

from datetime import datetime

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tremorbook.functions.seismic import is_valid_magnitude, valid_magnitude_or_null
from tremorbook.functions.times import timestamp_literal
from tremorbook.operators.capture import entry_key_sql
from tremorbook.sources.workspace import materialise

# Agencies report a default depth of exactly 10 km when they cannot determine it.
_FEATURE_EXPRESSIONS = {
    "agency": "new_row.auth",
    "catalog": "new_row.source_catalog",
    "type": "new_row.evtype",
    "scale": "new_row.magtype",
    "magnitude": f"floor({valid_magnitude_or_null('new_row.mag')} * 2)",
    "depth": "IF(new_row.depth BETWEEN 0 AND 800, floor(log1p(new_row.depth)), NULL)",
    "fixed_depth": "new_row.depth = 10",
}

# Feature hashing bounds the model size without dropping any feature values.
_NUM_FEATURES = 1 << 16

# Larger corrections are data entry errors. Clip them so they do not skew the least-squares fit.
_MAX_CORRECTION = 2.5


def get_first_reports(change_log: DataFrame) -> DataFrame:
    """Return each key's first insert with its features (``traits``), final magnitude and retraction flag."""
    features_sql = ", ".join(
        f"concat('{name}=', coalesce(string({sql}), '?'))"
        for name, sql in _FEATURE_EXPRESSIONS.items()
    )
    report_sql = (
        f"struct(lsn, committed_at, new_row.mag, array({features_sql}) AS traits)"
    )
    history_df = (
        change_log.groupBy(expr(f"{entry_key_sql()} AS unid"))
        .agg(
            expr(f"min(IF(verb = 'insert', {report_sql}, NULL)) AS report"),
            expr(
                "max(IF(verb = 'update', struct(lsn, new_row.mag), NULL)) AS revision"
            ),
            expr("max(IF(verb = 'delete', lsn, NULL)) AS last_delete"),
        )
        .filter("unid IS NOT NULL AND report IS NOT NULL")
    )
    return history_df.selectExpr(
        "unid",
        "report.committed_at",
        "report.traits",
        "report.mag AS first_mag",
        "IF(revision.lsn > report.lsn, revision.mag, NULL) AS final_mag",
        "coalesce(last_delete > report.lsn, false) AS retracted",
    )


def _fit_and_predict(
    reports_df: DataFrame,
    cutoff: datetime,
    estimator: Estimator,
    prediction: Column,
    fallback: float,
) -> DataFrame:
    """Train on the reports before the cut-off and return the rest with an ``estimate`` of ``label``."""
    materialised_df = materialise(reports_df, "first-reports")
    is_before_cutoff = f"committed_at < {timestamp_literal(cutoff)}"
    train_df = materialised_df.filter(is_before_cutoff)
    test_df = materialised_df.filter(f"NOT {is_before_cutoff}")
    if train_df.isEmpty():
        return test_df.withColumn("estimate", lit(fallback))
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES
    )
    model = Pipeline(stages=[hashing_tf, estimator]).fit(train_df)
    return model.transform(test_df).withColumn("estimate", prediction)


def retraction_risk(change_log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the retraction probability and actual outcome of each report at or after the cut-off."""
    reports_df = get_first_reports(change_log).selectExpr(
        "*", "double(retracted) AS label"
    )
    estimator = LogisticRegression(
        regParam=0.003, standardization=False, maxIter=20, family="binomial"
    )
    risk = vector_to_array(col("probability"))[1]
    return _fit_and_predict(
        reports_df, cutoff, estimator, risk, fallback=0.5
    ).selectExpr("unid", "retracted", "estimate AS risk")


def final_magnitude(change_log: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the final magnitude of each revised report first committed at or after the cut-off."""
    correction_sql = (
        f"greatest(least(final_mag - first_mag, {_MAX_CORRECTION}), -{_MAX_CORRECTION})"
    )
    reports_df = (
        get_first_reports(change_log)
        .filter(
            f"{is_valid_magnitude('first_mag')} AND {is_valid_magnitude('final_mag')}"
        )
        .selectExpr("*", f"{correction_sql} AS label")
    )
    estimator = LinearRegression(
        regParam=0.0005, standardization=False, solver="l-bfgs", maxIter=30
    )
    predictions_df = _fit_and_predict(
        reports_df, cutoff, estimator, col("prediction"), fallback=0.0
    )
    return predictions_df.selectExpr(
        "unid", "first_mag", "final_mag", "first_mag + estimate AS predicted_mag"
    )
