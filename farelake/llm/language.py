"""Language identification with a nearest-centroid classifier.

Each text is an L2-normalized TF-IDF vector over hashed character n-grams. Each language has several
centroids, because its texts vary by script, register and topic. The centroid with the highest
cosine similarity gives the prediction, and the text is rejected if that similarity is too low.

The model is fitted on a bounded sample of each language, and its size does not depend on the
corpus. Prediction uses the full text of every document and requires no shuffle.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    lit,
    map_from_arrays,
    row_number,
    size,
    xxhash64,
)

from farelake.errors import LakeError
from farelake.llm.batches import ColumnBatch, WorkerLocal, with_batch_columns
from farelake.llm.columns import filter_by_text, sanitize_text
from farelake.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 14
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = 0x9E3779B1
_MIN_CLUSTER_SIZE = 16
_KMEANS_ITERATIONS = 20
_WORD_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid model. Column i of `centroids` belongs to `languages[i]`.

    For that language, `usual_scores[i]` is the median cosine similarity between a training text and
    the rest of its cluster, and `usual_ngrams[i]` is the median count of distinct n-grams per text.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    usual_scores: np.ndarray
    usual_ngrams: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, sample_size: int = 1000, centroids: int = 4
) -> LanguageModel:
    """Fit up to `centroids` centroids per `lang` on at most `sample_size` of its distinct texts.

    Sampling is based on a hash of the text, so duplicates count once and row order has no effect.
    Rows with a null `lang` or no letters are ignored. If none remain, the model has no languages.
    """
    spark = labelled_docs.sparkSession
    counter = WorkerLocal(spark, _NgramCounter)

    def count_batch(texts: pa.Array) -> ColumnBatch:
        features, counts = zip(
            *map(counter.get().count, texts.to_pylist()), strict=True
        )
        return {"features": features, "counts": counts}

    schema = "features array<long>, counts array<long>"
    ngram_counts = with_batch_columns(
        _sample_per_language(labelled_docs, sample_size),
        col("text"),
        count_batch,
        schema,
    )
    sample = materialize(ngram_counts.drop("text").filter(size("features") > 0))

    doc_frequencies = np.zeros(_NUM_FEATURES)
    feature_counts = (
        sample.select(explode("features").alias("at")).groupBy("at").count().toArrow()
    )
    doc_frequencies[feature_counts["at"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()
    idf = (1 + np.log((1 + sample.count()) / (1 + doc_frequencies))).astype(np.float32)

    clusters = sample.groupBy("lang").applyInArrow(
        lambda texts: _cluster_language(texts, idf, centroids),
        "lang string, cluster long, centroid array<float>, score double, ngrams double",
    )
    centroid_table = clusters.toArrow().sort_by(
        [("lang", "ascending"), ("cluster", "ascending")]
    )
    weights = centroid_table["centroid"].combine_chunks().flatten().to_numpy()
    return LanguageModel(
        tuple(centroid_table["lang"].to_pylist()),
        idf,
        np.ascontiguousarray(weights.reshape(-1, _NUM_FEATURES).T),
        centroid_table["score"].to_numpy(),
        centroid_table["ngrams"].to_numpy(),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, strictness: float = 0.55
) -> DataFrame:
    """Add `lang_pred`, the cosine similarity `score` to the nearest centroid, and `rejected`.

    A text is rejected if it scores below `strictness` times the expected score for its language and
    length. Rejected texts still get the nearest language. Ties are broken alphabetically.

    A text that is null, empty or has no letters is labelled `und`, scores 0 and is rejected. A model
    with no languages also predicts `und` for all other texts, but does not reject them. Only `text`
    is read, so duplicate rows get identical results. Empty input gives empty output, and output
    columns overwrite input columns of the same name.
    """
    worker_state = WorkerLocal(
        docs.sparkSession,
        lambda fields: (_NgramCounter(), LanguageModel(**fields)),
        vars(model),
    )

    def predict_batch(texts: pa.Array) -> ColumnBatch:
        predictions = map(
            partial(_predict, *worker_state.get(), strictness), texts.to_pylist()
        )
        languages, scores, rejected = zip(*predictions, strict=True)
        return {"lang_pred": languages, "score": scores, "rejected": rejected}

    schema = "lang_pred string, score double, rejected boolean"
    return with_batch_columns(docs, sanitize_text(), predict_batch, schema)


def drop_unknown_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that `identify_languages` rejects and return the rest unchanged."""
    return filter_by_text(
        docs, lambda texts: identify_languages(texts, model), ~col("rejected")
    )


class _NgramCounter:
    """Counts lowercase character n-grams, collapsing each run of non-letters into one separator."""

    def __init__(self):
        self._folded = np.full(sys.maxunicode + 1, _WORD_SEPARATOR, np.uint32)
        for code in range(sys.maxunicode + 1):
            if unicodedata.category(chr(code))[0] in "LM":
                self._folded[code] = ord(chr(code).lower()[0])

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's feature indices and counts. Both are empty if it has no letters."""
        if not any(map(str.isalpha, text)):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        codes = self._folded[np.frombuffer(f"  {text} ".encode("utf-32-le"), "<u4")]
        codes = codes[1:][
            (codes[1:] != _WORD_SEPARATOR) | (codes[:-1] != _WORD_SEPARATOR)
        ]
        ngram_hashes = [codes * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] ^ codes[offset:]) * _HASH_MULTIPLIER
            )
        counts = np.bincount(np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS))
        features = np.flatnonzero(counts > 0)
        return features, counts[features]


def _sample_per_language(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample the lowest-hash texts per language, shuffling only about twice `sample_size` each."""
    valid_docs = labelled_docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed_docs = valid_docs.withColumn("lot", xxhash64("text") / 2.0**64 + 0.5)
    lang_counts = (
        hashed_docs.groupBy("lang")
        .agg(approx_count_distinct("lot"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise LakeError(f"The labels name more than {MAX_LANGUAGES} languages")
    fractions = map_from_arrays(
        lit([lang for lang, _ in lang_counts]).cast("array<string>"),
        lit([(2 * sample_size + 32) / count for _, count in lang_counts]).cast(
            "array<double>"
        ),
    )
    candidates = hashed_docs.filter(col("lot") <= fractions[col("lang")]).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return (
        candidates.withColumn("rank", rank)
        .filter(col("rank") <= sample_size)
        .drop("rank")
    )


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    return _l2_normalize((1 + np.log(counts, dtype=np.float32)) * idf[features])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)


def _cluster_language(texts: pa.Table, idf: np.ndarray, max_clusters: int) -> pa.Table:
    texts = texts.sort_by("lot")
    features = texts["features"].to_numpy()
    counts = texts["counts"].to_numpy()
    active_features = np.unique(np.concatenate(features))
    vectors = np.zeros((len(texts), len(active_features)), np.float32)
    for vector, doc_features, doc_counts in zip(vectors, features, counts, strict=True):
        vector[active_features.searchsorted(doc_features)] = _normalized_tfidf(
            doc_features, doc_counts, idf
        )

    clusters, sums = _spherical_k_means(vectors, max_clusters)
    scores = [
        v @ _l2_normalize(sums[cluster] - v)
        for v, cluster in zip(vectors, clusters, strict=True)
    ]
    centroids = np.zeros((len(sums), _NUM_FEATURES), np.float32)
    centroids[:, active_features] = _l2_normalize(sums)
    return pa.table(
        {
            "lang": texts["lang"][: len(sums)],
            "cluster": range(len(sums)),
            "centroid": list(centroids),
            "score": [float(np.median(scores))] * len(sums),
            "ngrams": [float(np.median(list(map(len, features))))] * len(sums),
        }
    )


def _spherical_k_means(
    vectors: np.ndarray, max_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return cluster assignments and per-cluster sums, reassigning small outlier clusters."""
    initial_centroids = _init_centroids(
        vectors, min(len(vectors) // _MIN_CLUSTER_SIZE, max_clusters)
    )
    clusters = (vectors @ initial_centroids.T).argmax(axis=1)
    for _ in range(_KMEANS_ITERATIONS):
        sizes = np.bincount(clusters)
        valid_clusters = np.flatnonzero(sizes >= min(_MIN_CLUSTER_SIZE, sizes.max()))
        sums = (clusters == valid_clusters[:, None]).astype(np.float32) @ vectors
        prev_clusters = clusters
        clusters = (vectors @ _l2_normalize(sums).T).argmax(axis=1)
        if np.array_equal(prev_clusters, clusters):
            break
    return clusters, sums


def _init_centroids(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Sample initial centroids as in k-means++, weighted by distance to the nearest chosen one."""
    rng, seeds = np.random.default_rng(0), [0]
    while len(seeds) < n_clusters:
        distances = np.maximum(
            1 - (vectors @ vectors[seeds].T).max(axis=1), 1e-6, dtype=float
        )
        seeds.append(rng.choice(len(vectors), p=distances / distances.sum()))
    return vectors[seeds]


def _predict(
    counter: _NgramCounter, model: LanguageModel, strictness: float, text: str
) -> tuple[str, float, bool]:
    features, counts = counter.count(text)
    if len(features) == 0 or not model.languages:
        return UNDETERMINED, 0.0, len(features) == 0
    similarities = _normalized_tfidf(
        features, counts, model.idf
    ) @ model.centroids.take(features, axis=0)
    nearest = similarities.argmax()
    score = min(float(similarities[nearest]), 1.0)
    # A text with a quarter of the median n-gram count can reach about half the median similarity.
    length_factor = min(len(features) / model.usual_ngrams[nearest], 1) ** 0.5
    is_rejected = score < strictness * length_factor * model.usual_scores[nearest]
    return model.languages[nearest], score, bool(is_rejected)
