"""Language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from duebook.functions.sql import columns, literal
from duebook.llm.documents import TEXT
from duebook.llm.ppm import MAX_ORDER, ContextTree, extract_ngrams
from duebook.llm.sampling import bounded_sample
from duebook.llm.workers import (
    byte_lengths,
    flatten_binary,
    prepare_workers,
    slice_by_weight,
)

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_HAS_LETTER = f"text RLIKE {literal(_LETTER)}"
_SLICE_BYTES = 1 << 19
_PLAIN_BITS = 8
_SPACE = ord(" ")
# Digits and punctuation carry little language signal, so map every non-letter ASCII byte to a space.
_BYTE_NORMALISATION_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte) in string.ascii_letters else _SPACE
        for byte in range(256)
    ],
    "u1",
)


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language name, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language model (column)."""
        return self._with_plain_lengths(texts)[:, :-1]

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language, as an index into ``trees``, and its posterior probability.

        An uncompressed baseline is included as an extra class. A text that no model compresses, such as one in
        another script, therefore scores near 0 even if one model clearly outperforms the others.
        """
        bits = self._with_plain_lengths(texts)
        odds = np.exp2(bits.min(axis=1, keepdims=True) - bits)
        return bits[:, :-1].argmin(axis=1), odds[:, :-1].max(axis=1) / odds.sum(axis=1)

    def _with_plain_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code lengths, with the uncompressed length in bits appended as the last column."""
        bits = np.zeros((len(texts), len(self.trees) + 1))
        for row_slice, ngrams, offsets in _iter_ngram_slices(texts, self.order):
            bits[row_slice, -1] += _PLAIN_BITS * np.diff(offsets)
            # N-grams repeat heavily, so look up each distinct one once. Sorting speeds up the lookup further.
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams, ranks = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            ngram_indices = ranks[encoded.indices.to_numpy()]
            non_empty_rows = np.flatnonzero(np.diff(offsets))
            for column, tree in enumerate(self.trees.values()):
                bits_per_byte = tree.code_lengths(unique_ngrams)[ngram_indices]
                bits[row_slice.start + non_empty_rows, column] += np.add.reduceat(
                    bits_per_byte, offsets[non_empty_rows]
                )
        return bits


def train_language_models(
    labelled_df: DataFrame, order: int = 4, sample_bytes: int = 8 << 20
) -> LanguageModels:
    """Train a PPM model for each ``lang`` from the byte n-gram counts of its ``text``.

    Training uses a sample of whole texts with a total budget of ``sample_bytes``, split evenly across
    languages, which bounds the model size. Rows with a null language or no letters are skipped, and
    duplicate texts are counted once. Other columns are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    prepare_workers()
    valid_df = labelled_df.filter(_HAS_LETTER).selectExpr(
        "string(lang) AS lang", f"{TEXT} AS text"
    )
    sample_df = bounded_sample(
        valid_df, "text", sample_bytes, "octet_length(text)", "lang"
    ).distinct()
    partial_counts_df = sample_df.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram long, n long"
    )
    counts = (
        partial_counts_df.groupBy("lang", "gram").agg(*columns(n="sum(n)")).toArrow()
    )
    trees = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        language_counts = counts.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            language_counts["gram"].to_numpy(), language_counts["n"].to_numpy(), order
        )
    return LanguageModels(order, trees)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add a ``language`` struct with the predicted language ``name`` and its posterior probability as ``score``.

    Prediction uses only the text, in full, after lowercasing it and collapsing each run of digits, punctuation
    and whitespace to one space. A text that matches no trained language scores near 0. No shuffle is required.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if no language was trained.
    Very long texts are encoded in slices with the same result. Ties resolve to the first language name. Rows
    are scored independently, so duplicate rows and null ids are kept, and empty input gives empty output. Other
    columns pass through, but an existing ``language`` column is overwritten.
    """
    prepare_workers()
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)

    @arrow_udf("name string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        names = [*broadcast_models.value.trees, UNDETERMINED]
        predictions = np.full(len(texts), len(names) - 1)
        scores = np.zeros(len(texts))
        if broadcast_models.value.trees:
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            predictions[is_valid], scores[is_valid] = (
                values[is_valid] for values in broadcast_models.value.posteriors(texts)
            )
        return pa.StructArray.from_arrays(
            [pa.array(names).take(predictions), scores], ["name", "score"]
        )

    return docs.withColumn(
        "language", predict_language(expr(f"if({_HAS_LETTER}, {TEXT}, NULL)"))
    )


def filter_by_language(
    docs: DataFrame,
    models: LanguageModels,
    languages: Iterable[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows in one of ``languages`` (by default any trained language), preserving the input columns.

    Rows are dropped if ``identify_languages`` predicts another language or none, or scores below ``min_score``.
    If there are no trained models and ``languages`` is ``None``, only texts without letters are dropped.
    """
    if not models.trees and languages is None:
        return docs.filter(_HAS_LETTER)
    predictions_df = identify_languages(
        docs.selectExpr("struct(*) AS row", "text"), models
    )
    is_allowed = col("language.name").isin(
        list(models.trees if languages is None else languages)
    )
    return predictions_df.filter(
        is_allowed & (col("language.score") >= min_score)
    ).select("row.*")


def _iter_ngram_slices(
    texts: pa.Array, order: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield row slices with their n-grams and per-text offsets. A very long text is yielded in several parts."""
    for row_slice in slice_by_weight(byte_lengths(texts), _SLICE_BYTES):
        data, offsets = _folded(texts[row_slice])
        for start in range(0, len(data), _SLICE_BYTES):
            overlap = min(start, order)
            stop = min(start + _SLICE_BYTES, len(data))
            ngrams = extract_ngrams(
                data[start - overlap : stop],
                np.maximum(offsets - start + overlap, 0),
                order,
            )
            yield row_slice, ngrams[overlap:], np.clip(offsets, start, stop) - start


def _folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse each run of non-letter ASCII to one space, and return the bytes and offsets."""
    data, offsets = flatten_binary(pc.utf8_lower(texts))
    data = _BYTE_NORMALISATION_TABLE[data]
    is_extra_space = (data == _SPACE) & (np.roll(data, 1) == _SPACE)
    is_extra_space[offsets[offsets < len(data)]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for _, ngrams, _ in _iter_ngram_slices(
                batch["text"].filter(pc.equal(batch["lang"], language)), order
            ):
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(unique_ngrams)),
                        "gram": unique_ngrams,
                        "n": counts,
                    }
                )
