"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability mixes a uniform distribution with the maximum-likelihood estimates of orders 1 to n.
The weights are bucketed by the length and count of the longest context seen in training. They are learned
by expectation-maximisation on leave-one-out counts: each training document in turn is subtracted from
the counts and predicted from all the others.

N-grams are identified by 64-bit hashes. The counts stay distributed; only the weights are collected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.ngram_counts import Block, BlockedCorpus
from tillhouse.llm.tasks import map_groups
from tillhouse.llm.words import extend_hashes, owners, positions_within_runs
from tillhouse.sources.scratch import Workspace, enable_shuffle_cleanup

MAX_ORDER = 5

# A bucket groups contexts of the same length whose counts have the same bit length.
_COUNT_DIGITS = 64
_START, _END = np.uint64(1), np.uint64(2)
_EM_STEPS, _EM_TOLERANCE = 200, 1e-7

_SCORE_COLUMNS = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class _TrainingMetadata:
    """The size of the training corpus and the order of the model."""

    order: int
    documents: int
    tokens: int
    distinct_tokens: int


def score_documents(
    documents: DataFrame, held_out: Column, order: int = 3
) -> DataFrame:
    """Train a model on the documents for which ``held_out`` is not true, and score all documents with it.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Returns one row per
    input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the text's log10 probability under an add-one unigram model (``base_score``) and
    under the interpolated model (``score``), with its per-token ``perplexity``.

    A null or empty text contains only the end token. Duplicate rows are counted and scored separately; ids,
    including nulls, are passed through. Without training documents, every token maps to the unknown token and
    scores are 0. Empty input returns no rows. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    spark = documents.sparkSession
    with Workspace(spark, "ngrams") as workspace:
        corpus = BlockedCorpus(documents, workspace, held_out)
        # The longest n-grams need the most space, so count them before any other counts are stored.
        counts_by_order = {
            n: corpus.count(n, partial(_count_ngrams, n)) for n in range(order, 0, -1)
        }
        vocab_size = counts_by_order[1].select(F.sum("counted_keys")).first()[0] or 0
        n_documents, n_words = corpus.training_size
        training = _TrainingMetadata(
            order, n_documents, n_words + n_documents, vocab_size
        )
        counts = reduce(DataFrame.unionByName, counts_by_order.values())
        weights = _learn_weights(corpus, counts, training)
        scores = corpus.map_blocks(
            counts, partial(_score_block, training, weights), _SCORE_COLUMNS
        )
        scores = Workspace(spark, "scores").store(scores)
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def maximise_likelihood(estimates: np.ndarray, event_counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by EM, weighting the rows by ``event_counts``.

    Each column gets a pseudocount of one, so that no weight falls to zero on sparse data.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(_EM_STEPS):
        expected_counts = (
            weights * ((event_counts / (estimates @ weights)) @ estimates) + 1
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _ngrams(block: Block) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token for n = 1, 2, ..., padded with start tokens."""
    tokens = hashes = np.insert(block.words, np.cumsum(block.lengths), _END)
    while True:
        yield hashes
        hashes = extend_hashes(_lag_by_token(block, hashes, _START), tokens)


def _lag_by_token(block: Block, values: np.ndarray, fill_value: int) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[np.cumsum(block.lengths + 1) - block.lengths - 1] = fill_value
    return shifted


def _count_ngrams(length: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    keys, key_idx = np.unique(
        next(islice(_ngrams(block), length - 1, None)), return_inverse=True
    )
    return keys, np.bincount(
        key_idx[np.repeat(~block.held_out, block.lengths + 1)], minlength=len(keys)
    )


def _token_counts(
    block: Block, totals: Callable, order: int, deleted: bool
) -> list[np.ndarray]:
    """Return per-order training counts of the n-gram ending at each token, excluding its document if ``deleted``."""
    counts = []
    for length, hashes in enumerate(islice(_ngrams(block), order), 1):
        keys, key_idx = np.unique(hashes, return_inverse=True)
        counts.append(totals(length)[key_idx])
        if deleted:
            doc_ngram_keys = owners(block.lengths + 1) * len(keys) + key_idx
            _, doc_ngram_idx, doc_ngram_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts[-1] -= doc_ngram_counts[doc_ngram_idx]
    return counts


def _estimate_probabilities(
    block: Block,
    counts: list[np.ndarray],
    n_documents: int,
    token_totals: np.ndarray,
    vocab_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and a matrix of token probabilities with one row per mixture component."""
    # A context is always followed by a token, so its count equals the count of the same n-gram.
    context_counts = [
        token_totals,
        *(
            _lag_by_token(block, lower_order, n_documents)
            for lower_order in counts[:-1]
        ),
    ]
    buckets = np.zeros(len(token_totals), np.int64)
    estimates = np.zeros((len(counts) + 1, len(token_totals)))
    estimates[0] = 1 / (vocab_size + 1)
    for length, (count, context_count) in enumerate(zip(counts, context_counts), 1):
        is_seen = context_count > 0
        np.divide(count, context_count, out=estimates[length], where=is_seen)
        buckets = np.where(
            is_seen, length * _COUNT_DIGITS + np.frexp(context_count)[1], buckets
        )
    return buckets, estimates


def _leave_one_out_cells(
    training: _TrainingMetadata, block: Block, totals: Callable
) -> dict:
    """Aggregate training tokens into cells whose leave-one-out estimates all agree within a factor of 2.

    Each cell holds a token count and the sums of the estimates. The number of cells is bounded regardless of
    corpus size, so expectation-maximisation can iterate without rescanning the corpus.
    """
    sizes = block.lengths + 1
    counts = _token_counts(block, totals, training.order, deleted=True)
    token_totals = np.repeat(training.tokens - sizes, sizes)
    buckets, estimates = _estimate_probabilities(
        block, counts, training.documents - 1, token_totals, training.distinct_tokens
    )
    is_training = np.repeat(~block.held_out, sizes)
    buckets, estimates = buckets[is_training], estimates[:, is_training]
    cell_keys = buckets
    for estimate in estimates[1:]:
        cell_keys = cell_keys * 128 + np.where(
            estimate > 0, 2 - np.frexp(estimate)[1], 0
        )
    cells, cell_idx = np.unique(cell_keys, return_inverse=True)
    sums = {
        f"sum_{length}": np.bincount(cell_idx, estimate)
        for length, estimate in enumerate(estimates)
    }
    return {
        "bucket": cells // 128**training.order,
        "cell": cells,
        "events": np.bincount(cell_idx),
        **sums,
    }


def _fit_bucket(cells: pa.Table) -> dict:
    cells = cells.sort_by("cell")
    bucket = cells["bucket"][0].as_py()
    event_counts = cells["events"].to_numpy()
    sums = np.column_stack(
        [cells[f"sum_{length}"] for length in range(bucket // _COUNT_DIGITS + 1)]
    )
    return {
        "bucket": [bucket],
        "weights": [maximise_likelihood(sums / event_counts[:, None], event_counts)],
    }


def _learn_weights(
    corpus: BlockedCorpus, counts: DataFrame, training: _TrainingMetadata
) -> np.ndarray:
    """Fit weights with a row per component and a column per bucket. Orders with an unseen context get zero weight."""
    sum_columns = [f"sum_{length}" for length in range(training.order + 1)]
    schema = "bucket long, cell long, events long, " + ", ".join(
        f"{name} double" for name in sum_columns
    )
    cells = corpus.map_blocks(counts, partial(_leave_one_out_cells, training), schema)
    cell_totals = cells.groupBy("bucket", "cell").agg(
        *(F.sum(name).alias(name) for name in ["events", *sum_columns])
    )
    with enable_shuffle_cleanup(counts.sparkSession):
        fitted = dict(
            map_groups(
                cell_totals,
                ["bucket"],
                _fit_bucket,
                "bucket long, weights array<double>",
            ).collect()
        )

    weights = np.zeros((training.order + 1, (training.order + 1) * _COUNT_DIGITS))
    for bucket in range(weights.shape[1]):
        length = bucket // _COUNT_DIGITS
        # A bucket with no held-out tokens falls back to the nearest fitted bucket with the same context length.
        candidates = sorted(
            other for other in fitted if other // _COUNT_DIGITS == length
        )
        nearest = min(candidates, key=lambda other: abs(other - bucket), default=None)
        weights[: length + 1, bucket] = fitted.get(nearest, 1 / (length + 1))
    return weights


def _score_block(
    training: _TrainingMetadata, weights: np.ndarray, block: Block, totals: Callable
) -> dict:
    sizes = block.lengths + 1
    counts = _token_counts(block, totals, training.order, deleted=False)
    token_totals = np.full(sizes.sum(), training.tokens)
    buckets, estimates = _estimate_probabilities(
        block, counts, training.documents, token_totals, training.distinct_tokens
    )
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
    )
    add_one_probs = (counts[0] + 1) / (training.tokens + training.distinct_tokens + 1)
    starts = np.flatnonzero(positions_within_runs(sizes) == 0)
    return {
        "doc_id": block.doc_ids,
        "held_out": block.held_out,
        "n_tokens": sizes,
        "n_known": np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
        "train_tokens": np.full(len(sizes), training.tokens),
        "base_score": np.add.reduceat(np.log10(add_one_probs), starts),
        "score": np.add.reduceat(np.log10(interpolated_probs), starts),
    }
