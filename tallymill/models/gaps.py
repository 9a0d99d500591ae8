"""Impute values that are missing from a report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns
from tallymill.functions.percentages import (
    OUTLIER_POINTS,
    to_stored_decimal,
    exact_mean,
)
from tallymill.workspace import materialize

# Rows that have a value and whose id is a multiple of this are held out as the test set.
HOLDOUT_MODULUS = 7

# Pseudo-count of zero-deviation observations, which shrinks each market's offset towards zero.
_PRIOR_OBSERVATIONS = 0.25

_IS_TRAINING_ROW = f"value_pct IS NOT NULL AND id % {HOLDOUT_MODULUS} != 0"
_BENCHMARK = "if(global_avg_pct BETWEEN 0 AND 100, global_avg_pct, NULL)"


def impute_missing_values(observations: DataFrame) -> DataFrame:
    """Return an estimate for each row with a missing value ('gap') and each held-out row ('test').

    A market's offset from the benchmark tends to be stable across editions, so the estimate is the
    row's benchmark plus that offset. Deviations are clipped to the outlier threshold. Without a
    valid benchmark, the estimate falls back to the market's mean, then to the mean across markets.
    """
    market_keys = ["country_code", "indicator_code"]
    clipped_deviation = f"if(deviation IS NULL, NULL, greatest(least(deviation, {OUTLIER_POINTS}), -{OUTLIER_POINTS}))"
    market_stats = materialize(
        observations.filter(f"{_IS_TRAINING_ROW} AND value_pct BETWEEN 0 AND 100")
        .select(
            *market_keys,
            "value_pct",
            *named_columns(deviation=f"value_pct - {_BENCHMARK}"),
        )
        .groupBy(*market_keys)
        .agg(
            *named_columns(
                offset=f"sum({clipped_deviation}) / (count(deviation) + {_PRIOR_OBSERVATIONS}D)",
                market_usual=exact_mean("value_pct"),
            )
        ),
        "market-offsets",
    )
    indicator_stats = market_stats.groupBy("indicator_code").agg(
        *named_columns(overall_usual=exact_mean(to_stored_decimal("market_usual")))
    )

    inference_rows = observations.filter(f"NOT ({_IS_TRAINING_ROW})")
    inference_rows = inference_rows.join(market_stats, market_keys, "left").join(
        indicator_stats, "indicator_code", "left"
    )
    estimate = f"coalesce({_BENCHMARK} + offset, market_usual, {_BENCHMARK}, overall_usual, 50D)"
    return inference_rows.select(
        "id",
        "source_id",
        *market_keys,
        *named_columns(row_role="if(value_pct IS NULL, 'gap', 'test')"),
        "value_pct",
        *named_columns(estimate_pct=f"least(greatest({estimate}, 0D), 100D)"),
        "global_avg_pct",
    )


def compute_holdout_mae(estimates: DataFrame) -> DataFrame:
    """Return one row with the holdout mean absolute error of the model and of the benchmark baseline."""
    return estimates.filter("row_role = 'test' AND global_avg_pct IS NOT NULL").agg(
        *named_columns(
            n_tested="count(*)",
            model_error_pp="avg(abs(estimate_pct - value_pct))",
            benchmark_error_pp="double(avg(abs(global_avg_pct - value_pct)))",
        )
    )
