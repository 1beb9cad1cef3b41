"""Quality classifier using regularised quadratic discriminant analysis (QDA) on text features."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, arrow_udf, col, posexplode, xxhash64

from moundwork.llm.support.hash_filter import HashFilter
from moundwork.llm.support.tasks import (
    map_batches,
    map_texts,
    ship_package,
    sanitize_text,
)
from moundwork.llm.support.words import (
    CharClass,
    count_char_classes,
    ngram_hashes,
    split_words,
)
from moundwork.storage.workspace import materialize, release

# Feature names and their approximate values in typical prose. Ratios are noisy for short texts,
# so they are smoothed towards these priors with pseudocounts.
SIZE_FEATURES = {"words": 0, "word_length": 5, "words_per_line": 30}
RATIO_FEATURES = {
    "symbols": 0,
    "punctuation": 0.03,
    "digits": 0,
    "capitals": 0.02,
    "short_words": 0.35,
    "repeated_words": 0.1,
    "doubled_words": 0.01,
    "repeated_triples": 0,
    "commonest_word": 0.05,
    "duplicate_lines": 0,
}
DIMENSIONS = len(SIZE_FEATURES) + len(RATIO_FEATURES)

_PRIOR_WORDS = 20
_PRIOR_CHARS = 120
_PRIOR_LINES = 2
_SHORT_WORD = 3
# Noise floor: feature differences of about this size are treated as insignificant.
_NOISE = 0.02


@dataclass(frozen=True)
class ClassDensity:
    """Class prior and Gaussian density, with the covariance's inverse Cholesky factor cached."""

    mean: np.ndarray
    whitening: np.ndarray
    constant: float

    @classmethod
    def of(
        cls, prior: float, mean: np.ndarray, covariance: np.ndarray
    ) -> "ClassDensity":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.constant - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Fitted class densities for labels 0 and 1."""

    poor: ClassDensity
    good: ClassDensity

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: Column) -> Column:
        """Return the probability of label 1 for a ``text_features`` column."""
        ship_package(SparkSession.active())

        def predict_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(batch.flatten().to_numpy().reshape(-1, DIMENSIONS))
            )

        return arrow_udf(predict_batch, "double")(features)


def text_features(text: Column) -> Column:
    """Compute the feature vector of the full text.

    ``SIZE_FEATURES`` use a log transform and ``RATIO_FEATURES`` an arcsine square root transform.
    Both stabilise the variance, making the class distributions closer to Gaussian.
    """
    return map_texts(text, partial(map, _compute_features), "array<double>")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    shrinkage: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train the model on all documents labelled 0 or 1, using text features only.

    Null ids, null or invalid labels, and ids with conflicting labels are excluded. Labels are
    deduplicated, but each duplicate document counts as a separate training example.
    """
    label = col(label_col).cast("int")
    valid_labels = materialize(
        labels.filter(label.isin(0, 1))
        .groupBy(col(id_col).cast("string").alias("id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .withColumn("id_hash", xxhash64("id"))
    )
    # Prefilter map-side with a bounded-size Bloom filter, so features are shuffled but text is not.
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        HashFilter.of(valid_labels, "id_hash")
    )

    def extract_features(batch: pa.RecordBatch) -> list:
        candidates = batch.take(
            bloom_filter.value.candidates(batch["id_hash"].to_numpy())
        )
        return [
            candidates["id"],
            [_compute_features(text.as_py()) for text in candidates["text"]],
        ]

    texts = docs.select(
        col(id_col).cast("string").alias("id"),
        sanitize_text(col(text_col)).alias("text"),
    ).withColumn("id_hash", xxhash64("id"))
    examples = map_batches(
        texts, extract_features, "id string, statistics array<double>"
    )
    model = fit_discriminant(examples.join(valid_labels, "id"), shrinkage)
    release(valid_labels)
    bloom_filter.unpersist()
    return model


def fit_discriminant(examples: DataFrame, shrinkage: float) -> QualityModel:
    """Fit QDA on ``label`` and ``statistics``, collecting only sums of products to the driver.

    Each class covariance is shrunk towards the diagonal of the overall covariance by ``shrinkage``,
    or by more if the class has few examples. If either class is empty, the model always predicts
    the smoothed prior of label 1, which is 0.5 when there are no examples at all.
    """
    terms = examples.select("label", array_prepend("statistics", 1.0).alias("terms"))
    product_sums = (
        terms.select("*", posexplode("terms").alias("row", "first"))
        .select("*", posexplode("terms").alias("column", "second"))
        .groupBy("label", "row", "column")
        .agg(F.sum(col("first") * col("second")))
    )
    moments = np.zeros((2, DIMENSIONS + 1, DIMENSIONS + 1))
    for label, row, column, total in product_sums.collect():
        moments[label, row, column] = total

    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        zero_params = np.zeros(DIMENSIONS), np.zeros((DIMENSIONS, DIMENSIONS))
        return QualityModel(
            *(ClassDensity(*zero_params, np.log(prior)) for prior in priors)
        )

    _, overall_cov = _mean_and_covariance(moments.sum(axis=0))
    densities = []
    for prior, count, class_moments in zip(priors, counts, moments, strict=True):
        mean, class_cov = _mean_and_covariance(class_moments)
        weight = max(shrinkage, DIMENSIONS / (DIMENSIONS + count))
        shrunk_cov = (1 - weight) * class_cov + np.diag(
            weight * overall_cov.diagonal() + _NOISE**2
        )
        densities.append(ClassDensity.of(prior, mean, shrunk_cov))
    return QualityModel(*densities)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1.

    Null text is scored as an empty string, and identical texts get identical scores. No shuffle
    is required. Empty input returns an empty result.
    """
    return docs.withColumn("score", model.score(text_features(col(text_col))))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with a ``score_quality`` score of at least ``min_score``, unchanged."""
    return docs.filter(model.score(text_features(col(text_col))) >= min_score)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _compute_features(text: str) -> list[float]:
    char_counts = count_char_classes(text)
    starts, ends, hashes = split_words(text)
    lengths = ends - starts
    n_words = len(hashes)
    lines = [line for line in text.split("\n") if line.strip()]
    word_counts = _value_counts(hashes)
    trigrams = ngram_hashes(hashes, 3)

    per_word = (n_words, _PRIOR_WORDS)
    per_char = (len(text), _PRIOR_CHARS)
    per_line = (len(lines), _PRIOR_LINES)
    counts = {
        "words": (n_words, 1, 0),
        "word_length": (lengths.sum(), *per_word),
        "words_per_line": (n_words, *per_line),
        # Use minimal smoothing: symbols are rare in prose, so they matter even in very short texts.
        "symbols": (char_counts[CharClass.SYMBOL], len(text), 1),
        "punctuation": (char_counts[CharClass.PUNCTUATION], *per_char),
        "digits": (char_counts[CharClass.DIGIT], *per_char),
        "capitals": (char_counts[CharClass.CAPITAL], *per_char),
        "short_words": (np.count_nonzero(lengths <= _SHORT_WORD), *per_word),
        "repeated_words": (n_words - len(word_counts), *per_word),
        "doubled_words": (np.count_nonzero(hashes[1:] == hashes[:-1]), *per_word),
        "repeated_triples": (len(trigrams) - len(_value_counts(trigrams)), *per_word),
        "commonest_word": (word_counts.max(initial=1) - 1, *per_word),
        "duplicate_lines": (len(lines) - len(set(lines)), *per_line),
    }

    def smooth_ratio(name: str, prior_mean: float) -> float:
        numerator, denominator, pseudocount = counts[name]
        return (int(numerator) + prior_mean * pseudocount) / (denominator + pseudocount)

    sizes = [math.log1p(smooth_ratio(*item)) for item in SIZE_FEATURES.items()]
    return sizes + [
        math.asin(math.sqrt(smooth_ratio(*item))) for item in RATIO_FEATURES.items()
    ]


def _value_counts(values: np.ndarray) -> np.ndarray:
    """Count the occurrences of each distinct value."""
    return np.unique(values, return_counts=True)[1]
