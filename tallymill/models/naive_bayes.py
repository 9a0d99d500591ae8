"""Naive Bayes over token sets, implemented with joins and aggregations.

The model is a table with one row per observed (label, token) pair, so neither the
vocabulary nor the label set has to fit on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.expressions import named_columns
from tallymill.operators.skew import join_summary
from tallymill.workspace import materialize

# Jelinek-Mercer smoothing: the weight of a token's overall rate when interpolated with its per-label rate.
# A token then contributes equally to all labels it was never seen with, so scoring can skip those pairs.
SMOOTHING = 0.1


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted classifier. `evidence` holds the token's log `weight` and the label's log `prior` per `token` and `label`."""

    evidence: DataFrame
    commonest_label: str | None

    @classmethod
    def fit(cls, training_data: DataFrame) -> NaiveBayes:
        """Fit the model on rows with a `label` and an array of distinct, non-null `tokens`."""
        # Append a null sentinel token to every example, so the same aggregation counts examples per label.
        tokens = training_data.selectExpr(
            "label", "explode(concat(tokens, array(NULL))) AS token"
        )
        counts = materialize(tokens.groupBy("label", "token").count(), "token-counts")
        label_counts = counts.filter("token IS NULL").selectExpr(
            "label", "count AS n_label"
        )
        n_examples, most_frequent_label = label_counts.selectExpr(
            "sum(n_label)", "min_by(label, struct(-n_label, label))"
        ).first()

        pair_counts = counts.filter("token IS NOT NULL")
        token_counts = pair_counts.groupBy("token").agg(
            *named_columns(n_token="sum(count)")
        )
        lift = f"(count / n_label) / (n_token / {n_examples or 1})"
        # Decimal sums are order-independent, so identical token sets always get identical scores.
        evidence = join_summary(
            pair_counts.join(label_counts, "label"), token_counts, ["token"], "inner"
        ).select(
            "token",
            "label",
            *named_columns(
                weight=f"CAST(log1p({(1 - SMOOTHING) / SMOOTHING}D * {lift}) AS decimal(8,6))",
                prior="CAST(ln(n_label) AS decimal(8,6))",
            ),
        )
        return cls(materialize(evidence, "evidence"), most_frequent_label)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace `tokens` with the most likely `label`, or null if there are no tokens or all are out of vocabulary.

        Each distinct token set is scored once, and rows without tokens bypass the joins.
        """
        with_tokens = df.filter("size(tokens) > 0").withColumn(
            "tokens", F.sort_array("tokens")
        )
        predictions = (
            with_tokens.select("tokens")
            .distinct()
            .selectExpr("tokens", "explode(tokens) AS token")
            .join(self.evidence, "token")
            .groupBy("tokens", "label")
            .agg(*named_columns(score="max(prior) + sum(weight)"))
            .groupBy("tokens")
            .agg(*named_columns(label="min_by(label, struct(-score, label))"))
        )
        labelled = join_summary(with_tokens, predictions, ["tokens"])
        return labelled.unionByName(
            df.filter("size(tokens) = 0"), allowMissingColumns=True
        ).drop("tokens")
