"""Toxicity scoring with multiple-instance learning: sentence scores are learned from document-level labels.

Sentence toxicity is a logistic function of the sentence's terms (its words and their stems). The document
score is a noisy-or over its sentences, with a small leak probability for labels that no sentence explains.
A sentence with no weighted terms scores 0, so one insult counts as much in a long text as in a short one,
and length alone does not raise the score.

Sentences end at line feeds and at ``.``, ``!`` or ``?`` followed by whitespace. Null or empty text has no
sentences and scores the leak probability. Rows are scored independently, so ids may be null or non-unique.
Empty input produces no rows, and columns other than ``doc_id`` and ``text`` are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.boosting import sigmoid
from tillhouse.llm.documents import labelled_sample
from tillhouse.llm.tasks import to_list_array, map_chunks
from tillhouse.llm.words import (
    NOT_ALPHANUMERIC,
    WHITESPACE,
    HashSet,
    TextBuffer,
    Words,
    owners,
)
from tillhouse.sources.scratch import Workspace, enable_shuffle_cleanup

STEM_BYTES = 6

_COUNTING_CHUNK_BYTES = 4 << 20
# Fixed intercept of the sentence model, in log-odds.
_BIAS = -10.0
# Assumed fraction of toxic documents mislabelled as clean, so one false negative can't cancel a term's weight.
_MISSED = 0.01
# Adam optimiser settings: learning rate, moment decay rates (betas) and epsilon.
_RATE, _DECAYS, _GUARD = 0.3, (0.9, 0.99), 1e-8


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and hyperparameters.

    From at most ``max_examples`` documents, the ``max_terms`` terms most associated with toxicity are selected
    as features. Examples are collected up to a total of ``max_occurrences`` of those terms. ``l1`` is the L1
    penalty, in nats per unit of weight. Each step masks a ``dropout`` fraction of the occurrences,
    so that co-occurring terms learn to predict toxicity independently.
    """

    max_examples: int = 50_000
    max_terms: int = 8192
    max_occurrences: int = 5_000_000
    l1: float = 0.3
    dropout: float = 0.2
    steps: int = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters: the sorted hashes of the ``terms``, their ``weights``, and the ``leak`` in log-odds."""

    terms: np.ndarray
    weights: np.ndarray
    leak: float


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model using the ``doc_id`` and ``toxic`` (1 or 0) columns of ``labels``.

    Null and conflicting labels are ignored, and examples are deduplicated by text and label. If there are no
    toxic examples, every score is close to 0.
    """
    spark = documents.sparkSession
    sample = labelled_sample(documents, labels, "toxic", config.max_examples)
    with Workspace(spark, "toxicity") as workspace, enable_shuffle_cleanup(spark):
        sample = workspace.store(
            sample.groupBy("text", "label").agg(F.min("draw").alias("draw"))
        )
        terms = _select_toxic_terms(sample, config.max_terms)
        schema = "draw double, label int, sentence array<int>, term array<int>"
        bags = workspace.store(
            map_chunks(sample, partial(_build_term_bags, HashSet(terms)), schema)
        )
        sizes = (
            bags.groupBy("draw")
            .agg(F.sum(F.size("term") + 1).alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        draws_within_limit = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"]) <= config.max_occurrences
        ]
        examples = (
            bags.filter(F.col("draw") <= draws_within_limit.max(initial=-1.0))
            .toArrow()
            .sort_by("draw")
        )
    return _fit_noisy_or(terms, examples, config)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Return the ``doc_id``, toxicity ``score`` and ``offending`` sentences of each row.

    ``offending`` lists the sentences scoring at least ``min_sentence_score``, in document order, each with its
    ``start`` and ``end`` byte offsets, ``score`` and ``text``.
    """
    schema = "doc_id long, score double, offending array<struct<start: int, end: int, score: double, text: string>>"
    score = partial(_score_chunk, model, HashSet(model.terms), min_sentence_score)
    return map_chunks(documents.select("doc_id", "text"), score, schema)


class _Sentences:
    """Sentences containing at least one word, with their hashed ``terms`` and each term's ``sentence`` index."""

    def __init__(self, texts: pa.Array):
        texts = TextBuffer(texts, lower=True)
        words = texts.split(NOT_ALPHANUMERIC)
        boundaries = texts.marks(b"\n").copy()
        boundaries[1:] |= texts.marks(b".!?")[:-1] & texts.marks(WHITESPACE)[1:]
        boundaries = np.flatnonzero(boundaries)
        word_counts = np.diff(np.searchsorted(words.starts, boundaries), prepend=0)
        boundaries = boundaries[word_counts > 0]
        word_counts = word_counts[word_counts > 0]
        self.spans = Words(
            texts, words.starts[np.cumsum(word_counts) - word_counts], boundaries
        )

        sentence_idx = owners(word_counts)
        long_word_idx = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
        stems = Words(
            texts, words.starts[long_word_idx], words.starts[long_word_idx] + STEM_BYTES
        )
        self.terms = np.concatenate([words.hashes(), ~stems.hashes()])
        self.sentence = np.concatenate([sentence_idx, sentence_idx[long_word_idx]])


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Return sorted hashes of the top ``max_terms`` terms by G-test, among those over twice as common in toxic documents."""
    label_counts = dict(sample.groupBy("label").count().collect())
    num_toxic = label_counts.get(1, 0) + 1
    num_clean = label_counts.get(0, 0) + 1
    counts = map_chunks(
        sample, _count_terms, "term long, toxic long, clean long", _COUNTING_CHUNK_BYTES
    )
    totals = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    def g_test_component(col_name: str, num_docs: int) -> Column:
        expected = (
            (F.col("toxic") + F.col("clean")) * num_docs / (num_toxic + num_clean)
        )
        return F.when(
            F.col(col_name) > 0, F.col(col_name) * F.log(F.col(col_name) / expected)
        ).otherwise(0.0)

    candidates = totals.filter(
        (F.col("toxic") > 1)
        & (F.col("toxic") / num_toxic > 2 * F.col("clean") / num_clean)
    )
    ranked = candidates.orderBy(
        (
            g_test_component("toxic", num_toxic) + g_test_component("clean", num_clean)
        ).desc(),
        "term",
    )
    return np.sort(
        np.array([row.term for row in ranked.take(max_terms)], np.int64).view(np.uint64)
    )


def _count_terms(chunk: pa.RecordBatch) -> Iterator[dict]:
    sentences = _Sentences(chunk["text"])
    terms, term_idx = np.unique(sentences.terms, return_inverse=True)
    doc_term_keys = np.sort(sentences.spans.owners[sentences.sentence] << 32 | term_idx)
    doc_term_keys = doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0]
    labels = chunk["label"].to_numpy()[doc_term_keys >> 32]
    clean_counts, toxic_counts = (
        np.bincount(doc_term_keys[labels == label] & 0xFFFFFFFF, minlength=len(terms))
        for label in (0, 1)
    )
    yield {"term": terms.view(np.int64), "toxic": toxic_counts, "clean": clean_counts}


def _build_term_bags(terms: HashSet, chunk: pa.RecordBatch) -> Iterator[dict]:
    """Encode each document as the sentence index and term index of every occurrence of a selected term."""
    sentences = _Sentences(chunk["text"])
    match_idx, term_idx = terms.find(sentences.terms)
    order = np.argsort(sentences.sentence[match_idx], kind="stable")
    sentence_idx = sentences.sentence[match_idx][order]
    doc_idx = sentences.spans.owners[sentence_idx]
    sizes = np.bincount(doc_idx, minlength=len(chunk))
    yield {
        "draw": chunk["draw"],
        "label": chunk["label"],
        "sentence": to_list_array(
            sentence_idx - sentences.spans.offsets[doc_idx], sizes
        ),
        "term": to_list_array(term_idx[order], sizes),
    }


def _fit_noisy_or(
    terms: np.ndarray, bags: pa.Table, config: TrainingConfig
) -> ToxicityModel:
    """Maximise the likelihood of the document labels, with L1-regularised, non-negative weights."""
    labels = bags["label"].to_numpy()
    term_idx = pc.list_flatten(bags["term"]).to_numpy()
    doc_idx = owners(pc.list_value_length(bags["term"]).to_numpy())
    sentence_keys, sentence_idx = np.unique(
        doc_idx << 32 | pc.list_flatten(bags["sentence"]).to_numpy(),
        return_inverse=True,
    )
    sentence_to_doc = sentence_keys >> 32
    rng = np.random.default_rng(0)

    def compute_gradient(params: np.ndarray, l1: float) -> np.ndarray:
        weights, leak = params[:-1], params[-1]
        keep_mask = rng.random(len(term_idx)) >= config.dropout
        evidence = np.bincount(
            sentence_idx, weights[term_idx] * keep_mask, len(sentence_to_doc)
        )
        hazard = np.logaddexp(0, leak) + np.bincount(
            sentence_to_doc, _hazard(evidence), len(labels)
        )
        p_labelled_toxic = -np.expm1(-hazard) * (1 - _MISSED)
        grad_hazard = np.exp(-hazard) * (1 - _MISSED) / (1 - labels - p_labelled_toxic)
        grad_evidence = grad_hazard[sentence_to_doc] * sigmoid(_BIAS + evidence)
        grad_weights = (
            np.bincount(term_idx, grad_evidence[sentence_idx] * keep_mask, len(terms))
            + l1
        )
        return np.append(grad_weights, grad_hazard.sum() * sigmoid(leak))

    params, lower_bounds = (
        np.append(np.zeros(len(terms)), leak) for leak in (-4.0, -20.0)
    )
    first_moment = np.zeros(len(params))
    second_moment = np.zeros(len(params))
    for step in range(1, config.steps + 1):
        # Warm up the L1 penalty, because gradients are tiny while all sentences score near 0.
        grad = compute_gradient(
            params, config.l1 * min(1.0, 3 * step / config.steps) ** 3
        )
        first_moment += (1 - _DECAYS[0]) * (grad - first_moment)
        second_moment += (1 - _DECAYS[1]) * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - _DECAYS[0] ** step)
            / (np.sqrt(second_moment / (1 - _DECAYS[1] ** step)) + _GUARD)
        )
        params = np.maximum(
            params - _RATE * (1 - (step - 1) / config.steps) * update, lower_bounds
        )
    nonzero_idx = np.flatnonzero(params[:-1])
    return ToxicityModel(terms[nonzero_idx], params[nonzero_idx], float(params[-1]))


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return the negative log-probability that a sentence is non-toxic, 0 without evidence. A noisy-or sums these."""
    return np.logaddexp(0, _BIAS + evidence) - np.logaddexp(0, _BIAS)


def _score_chunk(
    model: ToxicityModel,
    terms: HashSet,
    min_sentence_score: float,
    chunk: pa.RecordBatch,
) -> Iterator[dict]:
    sentences = _Sentences(chunk["text"])
    spans = sentences.spans
    match_idx, term_idx = terms.find(sentences.terms)
    sentence_hazards = _hazard(
        np.bincount(
            sentences.sentence[match_idx], model.weights[term_idx], len(spans.starts)
        )
    )
    doc_hazards = np.logaddexp(0, model.leak) + np.bincount(
        spans.owners, sentence_hazards, len(chunk)
    )

    offending: list[list[tuple]] = [[] for _ in range(len(chunk))]
    scores = -np.expm1(-sentence_hazards)
    original = TextBuffer(chunk["text"])
    for idx in np.flatnonzero(scores >= min_sentence_score):
        start = spans.starts[idx]
        end = spans.ends[idx]
        offset = original.offsets[spans.owners[idx]]
        sentence_text = original.content[start:end].decode(errors="replace")
        offending[spans.owners[idx]].append(
            (start - offset, end - offset, scores[idx], sentence_text)
        )
    yield {
        "doc_id": chunk["doc_id"],
        "score": -np.expm1(-doc_hazards),
        "offending": offending,
    }
