"""A quality classifier that learns from trusted documents and unlabelled ones, without any example of bad text.

The corpus is taken as a mixture of good and bad documents. The share of good ones, the class prior, is estimated by
best bin estimation (Garg et al., 2021). The classifier then minimises the non-negative unbiased risk of Kiryo et al.
(2017). Its only inputs are statistics of the whole text, which do not depend on the language.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, arrow_udf, col, lit, when

from tillbook.llm import words
from tillbook.llm.frames import WORD_PATTERN, document_key, store
from tillbook.operators.sizes import fits_broadcast
from tillbook.operators.skew import join_lookup
from tillbook.sources.storage import scratch_folder

# Kinds of characters whose share of a text is a feature. Other letters, of any script, make up the rest.
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\n\v\f\r",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_FEATURES = len(_CHARACTER_CLASSES) + 3
_NUM_INPUTS = 2 * _NUM_FEATURES + 1
# Added to every length, so that a few odd characters or words do not make a short text look extreme.
_SLACK_BYTES, _SLACK_WORDS = 20, 4
_LEAST_SPREAD, _USUAL_SPREADS = 0.01, 3
_PRIOR_BINS_PER_LOGIT = 50
_STEPS = 400
_STEP_SIZE = 0.05
_WEIGHT_DECAY = 1e-4

LossGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# How a loss's gradient on an unlabelled text depends on its score, up to a factor that all texts share.
SlopeFn = Callable[[np.ndarray], np.ndarray]
# Given weights and a slope, `_sums` over the whole corpus.
CorpusSumsFn = Callable[[np.ndarray, SlopeFn], np.ndarray]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """A row per text: the shares of the kinds of characters, of stuttered words, of the top word and of repeats."""
    kind_of = np.zeros(256, np.uint8)
    for kind, characters in enumerate(_CHARACTER_CLASSES, start=1):
        kind_of[list(characters)] = kind
    rows = []
    for portion in words.iter_batch_slices(texts):
        data, offsets = words.utf8_bytes(texts[portion])
        kinds = kind_of[data]
        for (start, end), sequence in zip(
            pairwise(offsets.tolist()), words.tokenize(texts[portion]).by_text()
        ):
            characters = np.bincount(
                kinds[start:end], minlength=len(_CHARACTER_CLASSES) + 1
            )[1:]
            repeats = np.array(_count_repeats(sequence)) / (
                len(sequence) + _SLACK_WORDS
            )
            rows.append(
                np.concatenate([characters / (end - start + _SLACK_BYTES), repeats])
            )
    return np.array(rows).reshape(-1, _NUM_FEATURES)


def _count_repeats(sequence: np.ndarray) -> tuple[int, int, int]:
    """How often a word follows itself, the commonest word recurs, and a run of three words recurs."""
    runs = np.sort(words.hash_ngrams(sequence, 3))
    commonest = np.unique(sequence, return_counts=True)[1].max(initial=1)
    return (
        np.count_nonzero(sequence[1:] == sequence[:-1]),
        commonest - 1,
        np.count_nonzero(runs[1:] == runs[:-1]),
    )


def _features_column(text: str) -> Column:
    @arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * _NUM_FEATURES,
            extract_text_features(texts).ravel(),
        )

    return features(text)


@dataclass(frozen=True)
class QualityModel:
    """A logistic model in which a text can only lose points, for straying either way from the trusted texts."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, from 0 to 1, to every row, replacing any such column. A text without words, or null, gets 0."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(_sigmoid(self.logits(extract_text_features(texts))))

        # Marked so that a filter on the score does not compute it a second time.
        score = quality.asNondeterministic()("text")
        return documents.withColumn("score", when(_has_words(), score).otherwise(0.0))

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._inputs(features) @ self.weights

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        """How far each feature lies above and below the usual range, negated, and then a constant."""
        deviation = (features - self.centre) / self.spread
        strays = np.log1p(
            np.maximum(np.hstack([deviation, -deviation]) - _USUAL_SPREADS, 0)
        )
        return np.hstack([-strays, np.ones((len(features), 1))])

    def trained(
        self,
        trusted: np.ndarray,
        unlabelled: CorpusSumsFn,
        loss: LossGradientFn,
        slope: SlopeFn,
    ) -> "QualityModel":
        """Projected gradient descent with Adam, from the present weights."""
        trusted = self._inputs(trusted)
        weights = self.weights.copy()
        momentum = np.zeros_like(weights)
        energy = np.zeros_like(weights)
        for step in range(1, _STEPS + 1):
            logit, pooled = _pool_corpus(unlabelled(weights, slope), slope)
            on_trusted, on_pooled = loss(trusted @ weights, logit)
            gradient = (
                on_trusted @ trusted + on_pooled * pooled + _WEIGHT_DECAY * weights
            )
            momentum = 0.9 * momentum + 0.1 * gradient
            energy = 0.99 * energy + 0.01 * gradient**2
            weights -= (
                _STEP_SIZE
                * momentum
                / (1 - 0.9**step)
                / (np.sqrt(energy / (1 - 0.99**step)) + 1e-9)
            )
            weights[:-1] = np.maximum(weights[:-1], 0)
        return replace(self, weights=weights)


def fit_quality_model(
    documents: DataFrame, trusted_ids: DataFrame, sample_rows: int = 50_000
) -> QualityModel:
    """Learn from the `documents` whose `doc_id` is in `trusted_ids`, against all of them as unlabelled text.

    The weights are fitted on every unlabelled row, and at most `sample_rows` trusted ones, picked by hash. The prior
    is estimated from every row. Without a trusted text nothing is known to be bad, and every text passes.
    """
    with scratch_folder(documents.sparkSession) as folder:
        marks = store(
            trusted_ids.select("doc_id").distinct().withColumn("trusted", lit(True)),
            folder,
        )
        rows = documents.where(_has_words()).select(
            "doc_id", document_key().alias("key"), _features_column("text")
        )
        corpus = store(rows.toDF("doc_id", "key", "features"), folder)
        rows = join_lookup(corpus, marks, ["doc_id"], "left")
        trusted = _sample_features(rows.where("trusted"), sample_rows)
        if not len(trusted):
            passing = np.append(np.zeros(2 * _NUM_FEATURES), np.inf)
            return QualityModel(
                np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES), passing, prior=1.0
            )
        spread = np.maximum(trusted.std(axis=0), _LEAST_SPREAD)
        ranker = QualityModel(
            np.median(trusted, axis=0), spread, np.zeros(_NUM_INPUTS), 1.0
        )
        with _corpus_aggregator(ranker, corpus, folder) as unlabelled:
            ranker = ranker.trained(
                trusted, unlabelled, _logistic_loss_gradient, lambda score: score
            )
            prior = _estimate_best_bin_prior(ranker, rows)
            model = ranker.trained(
                trusted,
                unlabelled,
                non_negative_risk(prior),
                lambda score: score * (1 - score),
            )
    return replace(model, prior=prior)


@contextmanager
def _corpus_aggregator(
    model: QualityModel, corpus: DataFrame, folder: str
) -> Iterator[CorpusSumsFn]:
    """Exact sums over a table of `features`, for the length of a `with` block.

    Texts with equal inputs, like all those within the usual range, become one row with a count. If these rows are
    few enough to broadcast they are fetched once. Otherwise they stay on the executors, and every sum is a job.
    """

    @arrow_udf("array<double>")
    def inputs(features: pa.Array) -> pa.Array:
        values = model._inputs(features.flatten().to_numpy().reshape(-1, _NUM_FEATURES))
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * _NUM_INPUTS, values.ravel()
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"block": [batch["row"].flatten().to_numpy().tobytes()]})
            for batch in batches
        )

    counted = (
        corpus.select(inputs("features").alias("inputs")).groupBy("inputs").count()
    )
    counted = store(
        counted.select(
            array_append("inputs", col("count").cast("double")).alias("row")
        ),
        folder,
    )
    if fits_broadcast(counted):
        rows = (
            counted.toArrow()["row"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _NUM_INPUTS + 1)
        )
        rows = rows[np.lexsort(rows.T)]
        yield lambda weights, slope: _compute_partial_sums(rows, weights, slope)
        return
    packed = counted.coalesce(
        corpus.sparkSession.sparkContext.defaultParallelism
    ).mapInArrow(pack, "block binary")
    blocks = packed.rdd.map(
        lambda row: np.frombuffer(row.block).reshape(-1, _NUM_INPUTS + 1)
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield lambda weights, slope: blocks.map(
            lambda block: _compute_partial_sums(block, weights, slope)
        ).sum()
    finally:
        blocks.unpersist()


def _compute_partial_sums(
    rows: np.ndarray, weights: np.ndarray, slope: SlopeFn
) -> np.ndarray:
    """For `rows` of inputs and a count: the number of texts, the sum of scores, and that of inputs times slope."""
    inputs, counts = rows[:, :-1], rows[:, -1]
    scores = _sigmoid(np.einsum("ij,j", inputs, weights))
    return np.append(
        [counts.sum(), (counts * scores).sum()],
        np.einsum("i,ij", counts * slope(scores), inputs),
    )


def _pool_corpus(sums: np.ndarray, slope: SlopeFn) -> tuple[np.ndarray, np.ndarray]:
    """The logit and inputs of one text that has the corpus's mean score, and gives a loss the corpus's gradient."""
    means = sums[1:] / sums[0]
    score = np.clip(means[:1], 1e-12, 1 - 1e-12)
    logit = np.log(score / (1 - score))
    return logit, means[1:] / slope(_sigmoid(logit))


def _estimate_best_bin_prior(ranker: QualityModel, rows: DataFrame) -> float:
    """Among the best-ranked texts all are good, so their share of all over their share of the trusted is the prior.

    The cut is that with the lowest upper confidence bound. Logits are bounded, and so is the number of bins.
    """

    @arrow_udf("long")
    def rank_bin(features: pa.Array) -> pa.Array:
        logits = ranker.logits(features.flatten().to_numpy().reshape(-1, _NUM_FEATURES))
        return pa.array(
            np.floor(np.clip(logits, -20, 20) * _PRIOR_BINS_PER_LOGIT).astype(np.int64)
        )

    bins = (
        rows.groupBy(rank_bin("features"))
        .agg(F.count("trusted"), F.count("*"))
        .collect()
    )
    trusted, unlabelled = np.cumsum(
        np.array(sorted(bins, reverse=True))[:, 1:], axis=0
    ).T
    doubt = sum(
        np.sqrt(np.log(40) / (2 * counts[-1])) for counts in (trusted, unlabelled)
    )
    trusted, unlabelled = (
        counts[trusted > 0] / counts[-1] for counts in (trusted, unlabelled)
    )
    best = np.argmin((unlabelled + doubt) / trusted)
    return float(min(unlabelled[best] / trusted[best], 1.0))


def non_negative_risk(prior: float) -> LossGradientFn:
    """The gradient, by logit, of prior * R+(trusted) + max(0, R-(unlabelled) - prior * R-(trusted)), for sigmoid loss.

    The second term estimates the risk on bad texts. It can fall below zero only by overfitting, which earns nothing.
    """

    def gradient(
        trusted: np.ndarray, unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        trusted = _sigmoid(trusted)
        unlabelled = _sigmoid(unlabelled)
        on_trusted = prior * trusted * (1 - trusted) / len(trusted)
        on_unlabelled = unlabelled * (1 - unlabelled) / len(unlabelled)
        if unlabelled.mean() < prior * trusted.mean():
            return -on_trusted, np.zeros_like(unlabelled)
        return -2 * on_trusted, on_unlabelled

    return gradient


def _logistic_loss_gradient(
    trusted: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The gradient of the logistic loss for telling the two samples apart, which ranks texts but needs no prior."""
    return (_sigmoid(trusted) - 1) / len(trusted), _sigmoid(unlabelled) / len(
        unlabelled
    )


def _sample_features(rows: DataFrame, count: int) -> np.ndarray:
    picked = rows.orderBy("key").limit(count).select("features").toArrow()["features"]
    return picked.combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FEATURES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _has_words() -> Column:
    return col("text").rlike(WORD_PATTERN)
