"""Classify document quality with gradient-boosted trees over document-level text features.

The features describe text structure rather than vocabulary, so one model serves all languages. Null text is
scored as empty text, whose features are all 0. Rows are scored independently, so ids may be null or
duplicated. Empty input returns no rows, and columns other than ``doc_id`` and ``text`` are not used.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.boosting import BoostingConfig, Forest, fit_forest
from tillhouse.llm.documents import transform_preserving_columns, labelled_sample
from tillhouse.llm.tasks import to_list_array, map_chunks, make_text_udf
from tillhouse.llm.words import WHITESPACE, TextBuffer, Words, extend_hashes, owners

_SENTENCE_ENDS = ".!?"
_CHARACTER_KINDS = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "full_stop": ".",
    "pause": ",;:",
    "exclamation": "!?",
    "quote": "'\"()-",
    "symbol": "#$%&*+/<=>@[\\]^_`{|}~",
}


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train the classifier on ``labels``, which has ``doc_id`` and ``quality`` (1 good, 0 bad) columns.

    Training uses the features of at most ``max_examples`` documents, which bounds the data collected to the
    driver. Null and conflicting labels are ignored, and an id with multiple texts counts as one example.
    With no training examples, every score is 0.5.
    """

    def featurize(chunk: pa.RecordBatch) -> Iterator[dict]:
        features = _extract_features(chunk["text"])
        list_sizes = np.full(len(chunk), features.shape[1])
        yield {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "features": to_list_array(features.ravel(), list_sizes),
        }

    sample = labelled_sample(documents, labels, "quality", max_examples)
    featurized = map_chunks(
        sample, featurize, "doc_id long, label int, features array<double>"
    )
    examples = (
        featurized.groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    num_features = _extract_features(pa.array([""])).shape[1]
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return fit_forest(features, examples["label"].to_numpy(), settings)


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability that it is high quality."""
    return documents.select(
        "doc_id", _score_column(documents.sparkSession, model).alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: Forest, min_score: float = 0.7
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return transform_preserving_columns(
        documents,
        lambda df: df.filter(_score_column(df.sparkSession, model) >= min_score),
    )


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return a mapping from feature name to an array with one value per text."""
    texts = TextBuffer(texts)
    return (
        _character_features(texts)
        | _words(texts.split(WHITESPACE))
        | _line_features(texts.split(b"\n"))
    )


def _score_column(spark: SparkSession, model: Forest) -> Column:
    return make_text_udf(
        spark, lambda texts: pa.array(model.predict(_extract_features(texts))), "double"
    )("text")


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values()))


def _character_features(texts: TextBuffer) -> dict[str, np.ndarray]:
    lengths = np.diff(texts.offsets)
    bin_indices = owners(lengths) * 256 + np.frombuffer(texts.content, np.uint8)
    counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    counts[:, ord("\n")] -= 1
    byte_freqs = counts / np.maximum(lengths - 1, 1)[:, None]
    class_freqs = {
        f"{char_class}_share": byte_freqs[:, list(chars.encode())].sum(1)
        for char_class, chars in _CHARACTER_KINDS.items()
    }
    return class_freqs | {
        "bytes": lengths - 1,
        "non_ascii_share": byte_freqs[:, 128:].sum(1),
        "punctuation_share": byte_freqs[:, list(string.punctuation.encode())].sum(1),
        "byte_entropy": -(
            byte_freqs * np.log2(np.where(counts > 0, byte_freqs, 1))
        ).sum(1),
    }


def _words(words: Words) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    hashes = words.hashes()
    duplicate_ratio, top_word_ratio = _repetition_stats(words, words.owners, hashes)
    in_same_text = words.owners[:-2] == words.owners[2:]
    trigrams = extend_hashes(extend_hashes(hashes[:-2], hashes[1:-1]), hashes[2:])
    return {
        "words": words.counts,
        "mean_word_bytes": _mean_per_text(words, lengths),
        "short_word_share": _mean_per_text(words, (lengths == 2) | (lengths == 3)),
        "long_word_share": _mean_per_text(words, lengths > 20),
        "capitalised_share": _mean_per_text(
            words, _byte_at_is_in(words, words.starts, string.ascii_uppercase)
        ),
        "sentence_end_share": _mean_per_text(
            words, _byte_at_is_in(words, words.ends - 1, _SENTENCE_ENDS)
        ),
        "repeated_word_share": duplicate_ratio,
        "commonest_word_share": top_word_ratio,
        "repeated_trigram_share": _repetition_stats(
            words, words.owners[2:][in_same_text], trigrams[in_same_text]
        )[0],
    }


def _line_features(lines: Words) -> dict[str, np.ndarray]:
    lengths = lines.ends - lines.starts
    return {
        "lines": lines.counts,
        "mean_line_bytes": _mean_per_text(lines, lengths),
        "short_line_share": _mean_per_text(lines, lengths < 30),
        "bullet_line_share": _mean_per_text(
            lines, _byte_at_is_in(lines, lines.starts, "-*#>")
        ),
        "finished_line_share": _mean_per_text(
            lines, _byte_at_is_in(lines, lines.ends - 1, _SENTENCE_ENDS)
        ),
        "repeated_line_share": _repetition_stats(lines, lines.owners, lines.hashes())[
            0
        ],
    }


def _byte_at_is_in(segments: Words, positions: np.ndarray, chars: str) -> np.ndarray:
    is_member = np.array([chr(code) in chars for code in range(256)])
    return is_member[np.frombuffer(segments.texts.content, np.uint8)[positions]]


def _mean_per_text(segments: Words, values: np.ndarray) -> np.ndarray:
    return np.bincount(segments.owners, values, len(segments.counts)) / np.maximum(
        segments.counts, 1
    )


def _repetition_stats(
    segments: Words, text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate hash count and highest hash frequency, both divided by its segment count."""
    unique_keys, counts = np.unique(
        text_indices << 40 | (hashes >> np.uint64(24)).view(np.int64),
        return_counts=True,
    )
    max_counts = np.zeros(len(segments.counts), np.int64)
    np.maximum.at(max_counts, unique_keys >> 40, counts)
    divisor = np.maximum(segments.counts, 1)
    return (
        np.bincount(unique_keys >> 40, counts - 1, len(segments.counts)) / divisor,
        max_counts / divisor,
    )
