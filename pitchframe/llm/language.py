"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of letter n-grams, hashed to a fixed
number of dimensions. Each language's vectors are clustered by spherical k-means, so its registers
and spellings need not share one centroid. A text too far from the nearest centroid is rejected.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.numbers import deterministic_uniform
from pitchframe.llm.arrays import slice_batches, is_run_start
from pitchframe.llm.frames import (
    count_cells,
    cache_per_worker,
    apply_with_column_aliases,
    with_computed_columns,
)
from pitchframe.operators.relational import first_per_key

UNDETERMINED = "und"
# Bounds the size of the broadcast model: at most 256 MB with the default settings.
MAX_LANGUAGES = 512

_PREDICTION_COLUMNS = {
    "lang_pred": "string",
    "score": "double",
    "n_letters": "long",
    "rejected": "boolean",
    "centroid": "long",
}
_NGRAM_ORDERS = (1, 2, 3)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LENGTH_BANDS = 32
# Minimum number of texts per language and length band needed to estimate a rejection threshold.
_TEXTS_PER_THRESHOLD = 10
_KMEANS_ITERATIONS = 10
_MAX_BATCH_TEXT_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. ``sample_per_language`` caps clustering only; other steps use all texts.

    A text is rejected if its cosine similarity is below ``min_closeness`` times the training mean
    for its language and length, and also ``deviations`` standard deviations below that mean. This
    avoids penalizing short texts, whose similarity to every centroid is low and highly variable.
    """

    hash_bits: int = 15
    centroids_per_language: int = 4
    sample_per_language: int = 1000
    min_closeness: float = 0.5
    deviations: float = 5.0
    seed: int = 0


class _NgramCounter:
    """Counts n-grams of lowercased letters, collapsing each run of non-letters to one space."""

    def __init__(self, hash_bits: int) -> None:
        self._shift = 32 - hash_bits
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the text's distinct cells (hash buckets), their counts and its letter count."""
        code_points = np.frombuffer(f" {text or ''} ".encode("utf-32-le"), "<u4")
        letters = self._folded.take(code_points)
        if not letters.all():
            for code_point in np.unique(code_points[letters == 0]):
                self._folded[code_point] = ord(
                    chr(code_point).lower()[0] if chr(code_point).isalpha() else " "
                )
            letters = self._folded.take(code_points)
        is_letter = letters != ord(" ")
        letters = letters[is_letter | is_run_start(letters)]
        hashes = np.zeros(len(letters) + 1, np.uint32)
        cells = []
        for order in _NGRAM_ORDERS:
            hashes = (
                (hashes[:-1] ^ (hashes[:-1] >> 15)) + letters[order - 1 :]
            ) * _HASH_MULTIPLIER
            cells.append(hashes >> self._shift)
        cells = np.sort(np.concatenate(cells))
        run_offsets = np.flatnonzero(np.append(is_run_start(cells), True))
        return (
            cells[run_offsets[:-1]],
            run_offsets[1:] - run_offsets[:-1],
            np.count_nonzero(is_letter),
        )


def _normalized_tfidf(
    cells: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(cells)
    return weights / np.sqrt(weights @ weights)


def _decode_texts(column: pa.Array) -> Iterator[str | None]:
    for text in column.cast(pa.large_binary()).to_numpy(zero_copy_only=False):
        yield text and text.decode(errors="replace")


def spherical_kmeans(
    vectors: list[tuple], dimensions: int, num_clusters: int
) -> np.ndarray:
    """Fit unit centroids to sparse ``(cells, weights)`` unit vectors, seeded by the first ones."""
    clusters = {
        cluster: [vector] for cluster, vector in enumerate(vectors[:num_clusters])
    }
    for _ in range(_KMEANS_ITERATIONS):
        centroids = np.zeros((dimensions, len(clusters)), np.float32)
        for cluster, members in enumerate(clusters.values()):
            cells, weights = map(np.concatenate, zip(*members, strict=True))
            centroids[:, cluster] = np.bincount(cells, weights, dimensions)
        centroids /= np.linalg.norm(centroids, axis=0)
        clusters = {}
        for cells, weights in vectors:
            clusters.setdefault(np.argmax(weights @ centroids[cells]), []).append(
                (cells, weights)
            )
    return centroids.T


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: ``centroids`` has one column per centroid, labelled by ``languages``.

    ``least_cosines[centroid, band]`` is the rejection threshold for about ``2 ** band`` letters.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least_cosines: np.ndarray


class _Classifier:
    """Classifies texts on a worker using a fitted model's arrays."""

    def __init__(self, model_params: tuple) -> None:
        self._idf, self._languages, self._centroids, self._least_cosines = model_params
        self._grams = _NgramCounter(len(self._idf).bit_length() - 1)

    def __call__(self, text: str | None) -> tuple[str, float, int, bool, int | None]:
        cells, counts, num_letters = self._grams(text)
        if not num_letters or not self._languages:
            return UNDETERMINED, 0.0, num_letters, not num_letters, None
        similarities = _normalized_tfidf(
            cells, counts, self._idf
        ) @ self._centroids.take(cells, axis=0)
        nearest = similarities.argmax()
        similarity = min(float(similarities[nearest]), 1.0)
        is_rejected = (
            similarity < self._least_cosines[nearest, int(num_letters).bit_length() - 1]
        )
        return (
            self._languages[nearest],
            similarity,
            num_letters,
            bool(is_rejected),
            nearest,
        )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, ``score``, ``n_letters``, ``rejected`` and ``centroid``.

    The score is the cosine similarity to the nearest centroid. Each ``text`` is classified as a
    whole, and all rows are returned, including duplicates. A text that is null or has no letters is
    labelled ``und``, scores 0 and is rejected. An empty model labels all texts ``und`` but rejects
    only those that are null or have no letters. Ties go to the first language alphabetically.
    """
    arrow_types = [pa.string(), pa.float64(), pa.int64(), pa.bool_(), pa.int64()]
    model_params = (model.idf, model.languages, model.centroids, model.least_cosines)
    get_classifier = cache_per_worker(docs.sparkSession, _Classifier, model_params)

    def predict(texts: pa.Array) -> Iterator[pa.Array]:
        return map(
            pa.array,
            zip(*map(get_classifier(), _decode_texts(texts)), strict=True),
            arrow_types,
        )

    return with_computed_columns(docs, "text", _PREDICTION_COLUMNS, predict)


def drop_unrecognized(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that :func:`predict_languages` rejects, leaving the rest unchanged."""
    return apply_with_column_aliases(
        docs, lambda df: predict_languages(df, model).filter("NOT rejected")
    )


def fit_languages(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Some label noise is tolerated. If no rows qualify, the model is empty.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled = labelled.select("lang", "text")
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    get_ngram_counter = cache_per_worker(
        docs.sparkSession, _NgramCounter, settings.hash_bits
    )
    dimensions = 1 << settings.hash_bits

    def extract_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
            yield np.concatenate(
                [get_ngram_counter()(text)[0] for text in _decode_texts(batch["text"])]
            )

    doc_frequencies, _ = count_cells(labelled.select("text"), extract_cells, dimensions)
    idf = (1 + np.log((1 + sum(doc_counts.values())) / (1 + doc_frequencies))).astype(
        np.float32
    )

    def fit_centroids(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vectors_by_key = {}
        for batch in batches:
            for sample_key, text in zip(
                batch["draw"].to_pylist(), _decode_texts(batch["text"]), strict=True
            ):
                cells, counts, _ = get_ngram_counter()(text)
                vectors_by_key[sample_key] = (
                    cells,
                    _normalized_tfidf(cells, counts, idf),
                )
        vectors = [vectors_by_key[sample_key] for sample_key in sorted(vectors_by_key)]
        centroids = spherical_kmeans(
            vectors, dimensions, settings.centroids_per_language
        )
        yield pa.record_batch({"lang": list(key), "centroids": [centroids.tobytes()]})

    samples = _sample_per_language(labelled, doc_counts, settings).groupBy("lang")
    clustered = samples.applyInArrow(fit_centroids, "lang string, centroids binary")
    languages, centroids = [], [np.empty((0, dimensions), np.float32)]
    for lang, centroid_bytes in sorted(clustered.collect()):
        centroids.append(
            np.frombuffer(centroid_bytes, np.float32).reshape(-1, dimensions)
        )
        languages += [lang] * len(centroids[-1])
    centroids = np.ascontiguousarray(np.concatenate(centroids).T)
    uncalibrated_model = LanguageModel(
        idf, languages, centroids, np.zeros((len(languages), _LENGTH_BANDS))
    )
    return _calibrated(uncalibrated_model, labelled, settings)


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], settings: LanguageSettings
) -> DataFrame:
    """Sample up to ``sample_per_language`` distinct texts per language, filtering before the shuffle.

    Duplicates share a sample key (``draw``), so the cutoff is relative to each language's minimum.
    """
    keyed = labelled.withColumn("draw", deterministic_uniform("text", settings.seed))
    min_keys = dict(keyed.groupBy("lang").min("draw").collect())
    cutoffs = [
        min_keys[lang] + 2 * settings.sample_per_language / count
        for lang, count in doc_counts.items()
    ]
    cutoff_by_lang = F.map_from_arrays(
        F.lit(list(doc_counts)).cast("array<string>"),
        F.lit(cutoffs).cast("array<double>"),
    )
    candidates = keyed.filter(F.col("draw") <= cutoff_by_lang[F.col("lang")]).distinct()
    return first_per_key(candidates, ["lang"], ["draw"], settings.sample_per_language)


def _calibrated(
    model: LanguageModel, labelled: DataFrame, settings: LanguageSettings
) -> LanguageModel:
    """Calibrate rejection thresholds on all correctly classified training texts.

    Thresholds are interpolated across length bands, and nothing is rejected below the shortest
    calibrated band. A centroid that mostly matches other languages is attributed to label noise
    and dropped, unless it is the best centroid for its language.
    """
    score_if_correct = F.when(F.col("lang") == F.col("lang_pred"), F.col("score"))
    mean = F.avg(score_if_correct)
    stddev = F.stddev(score_if_correct)
    threshold = F.least(
        settings.min_closeness * mean, mean - settings.deviations * stddev
    )
    predictions = predict_languages(labelled, model).dropna(subset="centroid")
    by_band = predictions.groupBy("centroid", F.length(F.bin("n_letters")) - 1)
    stats_rows = by_band.agg(
        threshold, F.count(score_if_correct), F.count_if(score_if_correct.isNull())
    ).collect()

    stats = np.zeros((3, len(model.languages), _LENGTH_BANDS))
    for centroid, band, *band_stats in stats_rows:
        stats[:, centroid, band] = band_stats
    thresholds, num_correct, num_incorrect = stats
    net_correct = (num_correct - num_incorrect).sum(axis=1)
    languages = np.array(model.languages, object)
    keep_mask = net_correct >= 0
    bands = np.arange(_LENGTH_BANDS)
    for lang in set(model.languages):
        centroid_ids = np.flatnonzero(languages == lang)
        keep_mask[centroid_ids[net_correct[centroid_ids].argmax()]] = True
        min_thresholds = thresholds[centroid_ids].min(
            axis=0, where=num_correct[centroid_ids] > 0, initial=1
        )
        has_support = num_correct[centroid_ids].sum(axis=0) >= _TEXTS_PER_THRESHOLD
        thresholds[centroid_ids] = (
            np.interp(bands, bands[has_support], min_thresholds[has_support], left=0)
            if has_support.any()
            else 0
        )
    centroids = np.ascontiguousarray(model.centroids[:, keep_mask])
    return LanguageModel(
        model.idf, languages[keep_mask].tolist(), centroids, thresholds[keep_mask]
    )
