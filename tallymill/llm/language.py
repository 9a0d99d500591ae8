"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained on a bounded
sample with `ftrl`: in each epoch, every task starts from the broadcast state and trains on its own shard,
and the updates are averaged. A language has weights only for n-grams that occur in its own texts. Temperature
scaling, fitted on a held-out calibration set, then converts the logits to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.expressions import named_columns, string_array
from tallymill.llm.ftrl import (
    SparseWeightIndex,
    FtrlState,
    LearningRateSchedule,
    log_softmax,
)
from tallymill.llm.ngrams import N_FEATURES, count_ngrams
from tallymill.operators.skew import join_summary
from tallymill.workspace import intermediate_scope, materialize

UNDETERMINED = "und"

# One in this many sampled rows is held out for temperature calibration.
_CALIBRATION_FOLDS = 8
_TEMPERATURES = np.geomspace(0.02, 20, 121)
_EXCERPT_CHARS = 40
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class TrainingConfig(LearningRateSchedule):
    """Training hyperparameters. Any number of labels is supported.

    `sample_size` bounds the number of distinct training texts, which are sampled by hash. Half of it
    is split equally among the labels, and half in proportion to their row counts. The model's languages are
    the labels present in the sample. `max_weights` bounds the collected and broadcast state, at 12 bytes
    per weight; above the limit, the (n-gram, language) pairs with the lowest document frequency are pruned.
    """

    sample_size: int = 12_000
    max_weights: int = 1 << 21
    epochs: int = 3
    texts_per_shard: int = 2000


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the `idf` per hashed n-gram and the non-zero `weights`, indexed by (n-gram, language) in `cells`."""

    languages: tuple[str, ...]
    idf: np.ndarray
    cells: SparseWeightIndex
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: Column | str) -> Column:
        """Predict the most probable language of each full `text`, as a struct of `lang` and its probability `score`.

        Returns `und` with score 0 for a text that is null or has no letters, and for every text if the model
        had no training data. Ties resolve to the first language in code point order.
        """

        @F.arrow_udf("lang string, score double")
        def most_probable(texts: pa.Array) -> pa.Array:
            label_indices = np.full(len(texts), len(self.languages))
            scores = np.zeros(len(texts))
            for row, (features, values) in enumerate(
                _vectorize_texts(texts, self.idf) if self.languages else ()
            ):
                # A text with no letters has a single feature, the word boundary.
                if len(features) > 1:
                    log_probs = log_softmax(
                        self.logits(features, values) / self.temperature
                    )
                    label_indices[row], scores[row] = log_probs.argmax(), np.exp(
                        log_probs.max()
                    )
            predicted_langs = pa.array([*self.languages, UNDETERMINED]).take(
                label_indices
            )
            return pa.StructArray.from_arrays(
                [predicted_langs, pa.array(scores)], ["lang", "score"]
            )

        return most_probable(text)

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the uncalibrated score of each language for a single text."""
        weight_indices, values = self.cells.touched_by(features, values)
        return self.cells.by_label(
            weight_indices, values * self.weights[weight_indices]
        )


def fit(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns of `labelled`.

    Rows with a null `lang` or no letters are ignored, as are all other columns. Duplicate texts count as
    one example. If no rows remain, the model has no languages.
    """
    labelled = labelled.select("text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    with intermediate_scope(labelled.sparkSession):
        label_counts = materialize(
            labelled.groupBy("lang").agg(*named_columns(size="count(*)")),
            "language-sizes",
        )
        n_labels, n_documents = label_counts.selectExpr(
            "count(*)", "coalesce(sum(size), 0)"
        ).first()
        idf = _inverse_document_frequencies(labelled, n_documents)
        rate = f"{config.sample_size / 2}D * (1 / ({n_labels} * size) + {1 / max(n_documents, 1)}D)"
        sample = materialize(
            _sample_training_data(
                labelled, label_counts.select("*", *named_columns(rate=rate))
            ),
            "language-sample",
        )

        example_counts = dict(
            sorted(sample.filter("NOT calibrates").groupBy("lang").count().collect())
        )
        label = f"int(array_position({string_array(example_counts)}, lang)) - 1"
        train_df, calibration_df = (
            sample.filter(predicate).select("text", *named_columns(label=label))
            for predicate in ("NOT calibrates", "calibrates")
        )
        state = FtrlState.untaught(
            config,
            _build_weight_index(train_df, len(example_counts), config.max_weights),
        )
        n_shards = -(-sum(example_counts.values()) // config.texts_per_shard)
        for epoch in range(config.epochs if n_shards else 0):
            state = _run_epoch(train_df, n_shards, epoch, idf, state)
        weights = state.weights()
        model = LanguageModel(
            tuple(example_counts),
            idf,
            state.cells.only(weights != 0),
            weights[weights != 0],
        )
        return replace(
            model,
            temperature=_fit_temperature(calibration_df.filter("label >= 0"), model),
        )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows of `docs` whose full `text` is in a known language with probability at least `min_score`.

    Texts that are null or have no letters are dropped. A model with no languages drops nothing else. Duplicate
    rows are kept or dropped together, all columns pass through unchanged, and empty input returns no rows.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER))
    score = model.predict("text")["score"]
    return docs.filter(score >= min_score if min_score > 0 else score > 0)


def _vectorize_texts(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature indices and TF-IDF values of each text."""
    for counts in count_ngrams(texts):
        vectors = counts.tf_idf(idf)
        for start, stop in pairwise(vectors.offsets.tolist()):
            yield vectors.features[start:stop], vectors.values[start:stop]


def _iter_examples(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    for batch in batches:
        for (features, values), label in zip(
            _vectorize_texts(batch["text"], idf), batch["label"].to_pylist()
        ):
            yield features, values, label


def _build_weight_index(
    train_df: DataFrame, n_labels: int, max_weights: int
) -> SparseWeightIndex:
    """Index the observed (n-gram, label) pairs, keeping at most the top `max_weights` by document frequency."""

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for chunk in count_ngrams(batch["text"]):
                chunk_labels, labels = np.split(labels, [len(chunk.offsets) - 1])
                cell_ids = chunk.features * n_labels + np.repeat(
                    chunk_labels, np.diff(chunk.offsets)
                )
                yield pa.record_batch(
                    list(np.unique(cell_ids, return_counts=True)), ["cell", "n"]
                )

    support = train_df.mapInArrow(count_texts, "cell long, n long").groupBy("cell")
    support = materialize(
        support.agg(
            *named_columns(strength=f"sum(n) + {_hash_to_unit_interval('cell')}")
        ),
        "language-cells",
    )
    if (n_cells := support.count()) > max_weights:
        (threshold,) = support.approxQuantile(
            "strength", [1 - max_weights / n_cells], 1e-4
        )
        support = support.filter(F.col("strength") > threshold).limit(max_weights)
    return SparseWeightIndex.numbered(
        support.select("cell").toArrow()["cell"].to_numpy(), N_FEATURES, n_labels
    )


def _run_epoch(
    train_df: DataFrame, n_shards: int, epoch: int, idf: np.ndarray, state: FtrlState
) -> FtrlState:
    # Broadcast plain data: unlike task closures, broadcast variables do not serialize class definitions.
    schedule = state.rates
    broadcast_state = train_df.sparkSession.sparkContext.broadcast(
        (tuple(state.cells), state.gradients, state.squares)
    )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_fields, initial_gradients, initial_squares = broadcast_state.value
        local_state = FtrlState(
            schedule,
            SparseWeightIndex(*index_fields),
            initial_gradients.copy(),
            initial_squares.copy(),
        )
        for example in _iter_examples(batches, idf):
            local_state.learn(*example)
        gradient_deltas = local_state.gradients - initial_gradients
        square_deltas = local_state.squares - initial_squares
        indices = np.flatnonzero(gradient_deltas).astype(np.int32)
        yield pa.record_batch(
            {
                "place": indices,
                "gradient": gradient_deltas[indices],
                "square": square_deltas[indices],
            }
        )

    # Also train on short excerpts: long texts are easy to classify, and alone leave the model underconfident on short ones.
    offset = F.pmod(
        F.hash(F.lit(epoch), "text"),
        F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1)),
    )
    text_and_excerpt = F.explode(
        F.array("text", F.substring("text", offset + 1, _EXCERPT_CHARS))
    )
    shards = train_df.select(text_and_excerpt.alias("text"), "label").repartition(
        n_shards
    )
    updates = (
        shards.sortWithinPartitions(F.xxhash64(F.lit(epoch), "text", "label"))
        .mapInArrow(train_shard, "place int, gradient float, square float")
        .groupBy("place")
        .agg(
            *named_columns(
                **{
                    name: f"float(sum({name}) / {n_shards})"
                    for name in ("gradient", "square")
                }
            )
        )
        .toArrow()
    )
    broadcast_state.unpersist()
    gradients = state.gradients.copy()
    squares = state.squares.copy()
    indices = updates["place"].to_numpy()
    gradients[indices] += updates["gradient"].to_numpy()
    squares[indices] += updates["square"].to_numpy()
    return replace(state, gradients=gradients, squares=squares)


def _inverse_document_frequencies(labelled: DataFrame, n_documents: int) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for chunk in count_ngrams(batch["text"]):
                np.add.at(counts, chunk.features, 1)
        seen_features = np.flatnonzero(counts)
        yield pa.record_batch({"feature": seen_features, "n": counts[seen_features]})

    partial_counts = labelled.select("text").mapInArrow(
        count_documents, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(N_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + n_documents) / (1 + frequencies))).astype(np.float32)


def _sample_training_data(labelled: DataFrame, sampling_rates: DataFrame) -> DataFrame:
    """Sample distinct (`text`, `lang`) rows at each label's `rate`, flagging calibration rows in `calibrates`."""
    # A language with very few rows needs all of them for training.
    is_calibration = f"pmod(xxhash64(text), {_CALIBRATION_FOLDS}) = 0 AND size > {_CALIBRATION_FOLDS}"
    sampled = join_summary(labelled, sampling_rates, ["lang"], "inner").filter(
        f"{_hash_to_unit_interval('text')} < rate"
    )
    return sampled.select(
        "text", "lang", *named_columns(calibrates=is_calibration)
    ).distinct()


def _hash_to_unit_interval(value: str) -> str:
    return f"shiftrightunsigned(xxhash64({value}), 11) / {2.0**53}D"


def _fit_temperature(calibration_df: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes cross-entropy on `calibration_df`, a subset of the bounded sample.

    As in Platt scaling, the targets are smoothed so that perfect accuracy does not drive the temperature to 0.
    """
    n_rows = calibration_df.count()
    if not n_rows:
        return 1.0

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(_TEMPERATURES))
        for features, values, label in _iter_examples(batches, model.idf):
            log_probs = log_softmax(
                model.logits(features, values) / _TEMPERATURES[:, None]
            )
            losses -= n_rows * log_probs[:, label] + log_probs.sum(axis=1)
        yield pa.record_batch({"temperature": _TEMPERATURES, "loss": losses})

    losses = calibration_df.mapInArrow(
        compute_losses, "temperature double, loss double"
    ).groupBy("temperature")
    return (
        losses.agg(*named_columns(loss="sum(loss)"))
        .orderBy("loss", "temperature")
        .first()["temperature"]
    )
