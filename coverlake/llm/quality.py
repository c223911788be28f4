"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristic labellers vote on every document. Expectation-maximisation uses their agreement to estimate each
labeller's accuracy on good and on bad documents (Dawid and Skene, 1979). The resulting posterior labels train a linear
classifier on hashed features, which also scores the documents on which all labellers abstain.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.llm.quality_signals import LABELLERS, Labeller, Signals
from coverlake.llm.tasks import byte_sizes, map_texts, share, slice_by_size

# Twelve labellers produce at most 3 ** 12 vote patterns, which bounds the input to expectation-maximisation.
MAX_LABELLERS = 12

_PRIOR_VOTES = 10
_PRIOR_WORDS = 5
_SHARD_ROWS = 1000
_SHARD_BYTES = 8 << 20
_STEPS = 150
_STEP_SIZE = 1.5
_MOMENTUM = 0.95
_RIDGE = 1e-5


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model of the labellers' votes.

    ``shares`` holds the class priors, with the good class first. ``objects`` holds, per class and labeller, the
    probability of a negative vote given that the labeller does not abstain.

    Each fault type has its own class. With a single bad class, the negative votes on a document with one fault would
    be outweighed by positive votes from the labellers that check for other faults.
    """

    shares: np.ndarray
    objects: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        faults: Sequence[str],
        max_iter: int = 500,
    ) -> LabelModel:
        """Fit the model to distinct vote patterns and their counts. Pseudo-counts prevent label switching."""
        fault_mask = np.unique(faults)[:, None] == np.array(faults)
        prior_rates = np.vstack(
            [np.full(len(faults), 0.05), np.where(fault_mask, 0.8, 0.3)]
        )
        class_priors = np.append(0.5, np.full(len(fault_mask), 0.5 / len(fault_mask)))
        model = cls(class_priors, prior_rates)
        for _ in range(max_iter):
            weights = (model._memberships(votes) * counts[:, None]).T
            neg_rates = (weights @ (votes < 0) + _PRIOR_VOTES * prior_rates) / (
                weights @ (votes != 0) + _PRIOR_VOTES
            )
            prev_model = model
            model = cls(
                (weights.sum(axis=1) + class_priors) / (counts.sum() + 1), neg_rates
            )
            if np.allclose(prev_model.objects, neg_rates, rtol=0, atol=1e-9):
                break
        return model

    @property
    def accuracy_on_good(self) -> np.ndarray:
        return 1 - self.objects[0]

    @property
    def accuracy_on_bad(self) -> np.ndarray:
        return np.average(self.objects[1:], axis=0, weights=self.shares[1:])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good given its votes. Abstentions are ignored."""
        return self._memberships(votes)[:, 0]

    def _memberships(self, votes: np.ndarray) -> np.ndarray:
        joint = self.shares * np.exp(
            (votes < 0) @ np.log(self.objects.T)
            + (votes > 0) @ np.log1p(-self.objects.T)
        )
        return joint / joint.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    """A label model and the linear classifier trained from it: one weight per hashed feature, then the intercept."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score each text. Very short texts give little evidence, so their scores shrink to the good-class prior."""
        signals = Signals(texts)
        doc_idx, feature_idx, values = signals.features(len(self.weights) - 1)
        logits = (
            np.bincount(doc_idx, self.weights[feature_idx] * values, len(texts))
            + self.weights[-1]
        )
        confidence = signals.words.counts / (signals.words.counts + _PRIOR_WORDS)
        return np.where(
            confidence > 0,
            confidence * _sigmoid(logits) + (1 - confidence) * self.labels.shares[0],
            0.0,
        )


def train_quality_model(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    *,
    training_rows: int = 20_000,
    dimension: int = 1 << 16,
    seed: int = 42,
    text_column: str = "text",
) -> QualityModel:
    """Estimate the labellers' accuracies on all rows, and fit the classifier to their posterior labels.

    The classifier is trained on a seeded sample of at most about ``training_rows`` distinct texts. Tasks fit it on
    random shards of bounded size, and their weights are averaged. Texts on which all labellers abstain are ignored.
    If no text gets a vote, every text with words will score 0.5.
    """
    if not 1 <= len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be between 1 and {MAX_LABELLERS} labellers")
    texts = documents.select(F.col(text_column).cast("string").alias("text")).filter(
        "text <> ''"
    )
    votes = map_texts(
        lambda batch: list(_build_label_matrix(labellers, Signals(batch))),
        "text",
        pa.list_(pa.int8()),
    )
    votes_df = texts.select(votes.alias("votes"), F.octet_length("text").alias("bytes"))
    patterns = sorted(
        votes_df.groupBy("votes")
        .agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes"))
        .collect()
    )
    counts = np.array([pattern.rows for pattern in patterns], float)
    label_matrix = np.array([pattern.votes for pattern in patterns]).reshape(
        -1, len(labellers)
    )
    labels = LabelModel.fit(
        label_matrix, counts, [labeller.fault for labeller in labellers]
    )

    total_rows = int(counts.sum())
    total_bytes = sum(pattern.bytes for pattern in patterns)
    fraction = min(training_rows / max(total_rows, 1), 1.0)
    num_shards = max(
        math.ceil(fraction * max(total_rows / _SHARD_ROWS, total_bytes / _SHARD_BYTES)),
        1,
    )
    text_hash = F.xxhash64(F.lit(seed), "text")
    sample_df = texts.filter(
        F.shiftrightunsigned(text_hash, 11) < fraction * 2**53
    ).distinct()
    fit = partial(_fit_shard, labellers, labels, dimension)
    sums = (
        sample_df.withColumn("shard", F.pmod(text_hash, F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: fit(shard), "slot BIGINT, weight DOUBLE, rows BIGINT"
        )
        .groupBy("slot")
        .agg(
            F.sum(F.col("weight") * F.col("rows")).alias("weight"),
            F.sum("rows").alias("rows"),
        )
        .toArrow()
    )
    weights = np.zeros(dimension + 1)
    weights[sums["slot"].to_numpy()] = sums["weight"].to_numpy() / sums[
        "rows"
    ].to_numpy().max(initial=1)
    return QualityModel(labels, weights.round(9))


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``quality_score`` from 0 to 1, and a ``keep`` flag for scores at or above the threshold.

    Texts are scored in full, and length itself is not a feature. Null or empty texts and texts without words score 0.
    Duplicate rows get the same score. Empty input returns no rows. Other columns pass through, unless they have the
    same name as an output column.
    """
    broadcast_model = share(documents.sparkSession, model)
    score = map_texts(
        lambda texts: broadcast_model.value.score(texts), text_column, pa.float64()
    )
    return documents.withColumns({"quality_score": score, "keep": score >= threshold})


def _build_label_matrix(labellers: Sequence[Labeller], signals: Signals) -> np.ndarray:
    metrics = signals.measures()
    return np.column_stack([labeller.vote(metrics) for labeller in labellers])


def _fit_shard(
    labellers: Sequence[Labeller], labels: LabelModel, dimension: int, shard: pa.Table
) -> pa.Table:
    """Fit L2-regularised logistic regression to soft labels, using gradient descent with Nesterov momentum."""
    texts = shard["text"].combine_chunks().sort()
    batches = []
    for row_slice in slice_by_size(byte_sizes(texts)):
        signals = Signals(texts[row_slice])
        doc_idx, feature_idx, values = signals.features(dimension)
        batches.append(
            (
                doc_idx + row_slice.start,
                feature_idx,
                values,
                _build_label_matrix(labellers, signals),
            )
        )
    doc_idx, feature_idx, values, votes = map(np.concatenate, zip(*batches))
    targets = labels.posterior(votes)
    has_vote = votes.any(axis=1)

    weights = np.zeros(dimension + 1)
    velocity = np.zeros(dimension + 1)
    for _ in range(_STEPS):
        lookahead = weights + _MOMENTUM * velocity
        logits = (
            np.bincount(doc_idx, lookahead[feature_idx] * values, len(texts))
            + lookahead[-1]
        )
        errors = (_sigmoid(logits) - targets) * has_vote / max(has_vote.sum(), 1)
        grad = (
            np.append(
                np.bincount(feature_idx, errors[doc_idx] * values, dimension),
                errors.sum(),
            )
            + _RIDGE * lookahead
        )
        velocity = _MOMENTUM * velocity - _STEP_SIZE * grad
        weights += velocity
    nonzero = np.flatnonzero(weights)
    return pa.table(
        {
            "slot": nonzero,
            "weight": weights[nonzero],
            "rows": np.full(len(nonzero), has_vote.sum()),
        }
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
