"""Language identification by logistic regression on TF-IDF weighted character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pmod, when, xxhash64

from tillhouse.llm import batches
from tillhouse.llm.frames import materialize, sanitize_text
from tillhouse.llm.logistic import Ftrl, fit_temperature, softmax
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordering import top_n_per_group

UNDETERMINED = "und"
MAX_NGRAM = 4
FEATURE_BITS = 18
FEATURES = 2**FEATURE_BITS
MAX_SAMPLES_PER_LANGUAGE = 1000
MAX_SAMPLE_SIZE = 20_000
# Every Nth sampled document per language is held out of training to calibrate the temperature.
CALIBRATION_STRIDE = 5

# Small enough that a slice's row index and a feature index fit together in 32 bits.
_SLICE_BYTES = 2**18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_PATTERN = r"\p{L}"


class NgramCounts(NamedTuple):
    """Sparse hashed n-gram counts for ``size`` texts, sorted by text index (``owners``)."""

    size: int
    owners: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return log-scaled term frequency times ``idf``, L2-normalized per text."""
        values = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(np.bincount(self.owners, values**2, self.size)).astype(
            np.float32
        )
        return values / norms[self.owners]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Stores only the nonzero rows of ``weights``, listed in ``features``."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    def logits(self, ngrams: NgramCounts) -> np.ndarray:
        """Return temperature-scaled logits, with one row per text and one column per language."""
        feature_to_row = np.full(FEATURES, -1, np.int32)
        feature_to_row[self.features] = np.arange(len(self.features))
        rows = feature_to_row[ngrams.features]
        known = np.flatnonzero(rows >= 0)
        text_ids, rows, values = (
            ngrams.owners[known],
            rows[known],
            ngrams.tf_idf(self.idf)[known],
        )
        scores = [
            np.bincount(text_ids, values * col[rows], ngrams.size)
            for col in self.weights.T
        ]
        return np.stack(scores, axis=1) / self.temperature


def fit_language_model(
    docs: DataFrame,
    max_per_language: int = MAX_SAMPLES_PER_LANGUAGE,
    max_sample_size: int = MAX_SAMPLE_SIZE,
    trainer: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using labelled rows that contain a letter.

    Document frequencies are computed over all such rows. The weights and temperature are fitted on
    disjoint splits of a sample selected by text hash, with at most ``max_per_language`` distinct
    texts per language and ``max_sample_size`` in total. If no rows qualify, the model is empty.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitize_text("text")).dropna()
    lang_counts = materialize(labelled.groupBy("lang").count())
    labelled = labelled.filter(F.col("text").rlike(_LETTER_PATTERN))
    idf = _inverse_document_frequencies(labelled)
    quota = min(max_per_language, max_sample_size // max(lang_counts.count(), 1))
    sample = _vectorize(_sample_per_language(labelled, lang_counts, quota), idf)
    examples = sorted(sample.collect(), key=lambda row: (row.position, row.lang))
    if not examples:
        return LanguageModel(
            [], idf, np.zeros(0, int), np.zeros((0, 0), np.float32), 1.0
        )

    languages, labels = np.unique([row.lang for row in examples], return_inverse=True)
    vectors = [
        (np.frombuffer(x.features, "i4"), np.frombuffer(x.values, "f4"))
        for x in examples
    ]
    is_holdout = np.array([row.position % CALIBRATION_STRIDE == 0 for row in examples])
    train_vectors = list(compress(vectors, ~is_holdout))
    weights = trainer.fit(train_vectors, labels[~is_holdout], FEATURES, len(languages))
    logits = [
        values @ weights[features] for features, values in compress(vectors, is_holdout)
    ]
    temperature = fit_temperature(np.array(logits, float), labels[is_holdout])
    nonzero_rows = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(
        languages.tolist(), idf, nonzero_rows, weights[nonzero_rows], temperature
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of the full ``text`` (``lang_pred``) and its ``score``.

    The score is a probability. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if the model is empty. Ties go to the language that sorts first. All rows and columns
    are preserved, except that existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        slices = batches.slices(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
        local_model = LanguageModel(**broadcast_model.value)
        return pa.concat_arrays(
            [_predict(local_model, batch["text"]) for batch in slices]
        )

    text = sanitize_text("text")
    prediction = predict(when(text.rlike(_LETTER_PATTERN), text).otherwise(""))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def count_ngrams(texts: pa.Array) -> NgramCounts:
    """Count hashed lowercase n-grams of up to ``MAX_NGRAM`` characters in at most 16,384 texts.

    Texts are padded with a space at both ends, and runs of ASCII non-letters collapse to one space.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_ids = batches.counts_to_parent_indices([len(text) for text in padded]).astype(
        np.uint32
    )
    is_separator = (codepoints < ord("a")) | (
        (codepoints > ord("z")) & (codepoints < 0x80)
    )
    keep = (
        ~is_separator
        | batches.run_start_mask(is_separator)
        | batches.run_start_mask(text_ids)
    )
    codepoints = np.where(is_separator, np.uint32(0x20), codepoints)[keep]
    text_ids = text_ids[keep]

    keys = []
    hashes = np.zeros(len(codepoints), np.uint32)
    for shift in range(min(MAX_NGRAM, len(codepoints))):
        count = len(codepoints) - shift
        hashes = (
            (hashes ^ (hashes >> 15))[:count] + codepoints[shift:]
        ) * _HASH_MULTIPLIER
        packed_keys = text_ids[:count] << FEATURE_BITS | hashes >> (32 - FEATURE_BITS)
        keys.append(packed_keys[text_ids[:count] == text_ids[shift:]])
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(batches.run_start_mask(sorted_keys))
    distinct = sorted_keys[run_starts].astype(np.int64)
    counts = np.diff(run_starts, append=len(sorted_keys))
    return NgramCounts(
        len(texts), distinct >> FEATURE_BITS, distinct & (FEATURES - 1), counts
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        has_text = pc.binary_length(texts).to_numpy() > 0
        probabilities = softmax(model.logits(count_ngrams(texts)))[has_text]
        labels[has_text] = np.array(model.languages, object)[
            probabilities.argmax(axis=1)
        ]
        scores[has_text] = probabilities.max(axis=1)
    fields = {"lang_pred": pa.array(labels, pa.string()), "score": scores}
    return pa.record_batch(fields).to_struct_array()


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_documents(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(FEATURES, np.int64)
        for batch in batches.slices(input_batches, "text", _SLICE_BYTES):
            doc_counts += np.bincount(
                count_ngrams(batch["text"]).features, minlength=FEATURES
            )
        feature_ids = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": feature_ids, "documents": doc_counts[feature_ids]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_documents, "feature long, documents long"
    )
    features, doc_counts = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    frequencies = np.bincount(features.to_numpy(), doc_counts.to_numpy(), FEATURES)
    # Every text is padded with spaces, so the maximum frequency equals the number of documents.
    return (1 + np.log((1 + frequencies.max()) / (1 + frequencies))).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, lang_counts: DataFrame, quota: int
) -> DataFrame:
    """Sample up to ``quota`` distinct texts per language, each with its rank as ``position``.

    The scan prefilters to about twice the quota, which limits the rows shuffled per language.
    """
    text_hash = xxhash64("text")
    sample = join_dimension(labelled, lang_counts, "lang").filter(
        pmod(text_hash, "count") < 2 * quota
    )
    return top_n_per_group(
        sample.select("lang", "text").distinct(), ["lang"], [text_hash], quota
    )


def _vectorize(sample: DataFrame, idf: np.ndarray) -> DataFrame:
    """Replace ``text`` with its sparse TF-IDF vector, as binary ``features`` and ``values``."""

    def vectorize(input_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slices(input_batches, "text", _SLICE_BYTES):
            ngrams = count_ngrams(batch["text"])
            offsets = np.searchsorted(ngrams.owners, np.arange(ngrams.size + 1))
            yield pa.record_batch(
                {
                    "lang": batch["lang"],
                    "position": batch["position"],
                    "features": batches.to_binary_array(
                        ngrams.features.astype(np.int32), offsets
                    ),
                    "values": batches.to_binary_array(ngrams.tf_idf(idf), offsets),
                }
            )

    return sample.mapInArrow(
        vectorize, "lang string, position int, features binary, values binary"
    )
