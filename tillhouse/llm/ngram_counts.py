"""Compute exact corpus-wide counts for each document's n-grams without shuffling one row per n-gram.

The corpus is tokenised once into blocks of a few megabytes. Each block pre-aggregates its n-gram counts and
hash-partitions them into one packed request row per shard. Each shard sums the counts and returns the totals
in request order, so responses need no keys. A block sends each n-gram once regardless of its frequency, and
the number of shards scales with the corpus so that shard size stays bounded.

With very many shards, request rows would shrink to a single key. Requests are then routed through relays,
which merge and forward many blocks' requests for one hash range, so rows stay full and their count linear.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import (
    to_list_array,
    map_batches,
    map_chunks,
    map_cogroups,
    map_groups,
    pack_byte_planes,
    unpack_byte_planes,
)
from tillhouse.llm.words import WHITESPACE, TextBuffer
from tillhouse.sources.scratch import Workspace

BLOCK_BYTES = 3 << 20
SHARD_KEYS = 1 << 20

# A block or relay partitions its keys into at most 2 ** FAN_OUT_BITS rows.
FAN_OUT_BITS = 13

_BLOCK_COLUMNS = "doc_ids array<long>, held_out array<boolean>, lengths array<long>, words binary, uses binary"
_REQUEST_COLUMNS = "asker long, shard long, gaps binary, counts binary"
_ANSWER_COLUMNS = "asker long, shard long, totals binary, counted_keys long"


@dataclass
class Block:
    """A batch of documents, with their word counts in ``lengths`` and concatenated word hashes in ``words``."""

    doc_ids: pa.Array
    held_out: np.ndarray
    lengths: np.ndarray
    words: np.ndarray


class BlockedCorpus:
    """A corpus stored as blocks of words, tokenised on whitespace with ASCII letters lowercased.

    ``training_size`` is the (document count, word count) of the documents that are not held out.
    """

    def __init__(
        self, documents: DataFrame, workspace: Workspace, held_out: Column | None = None
    ):
        is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
        texts = documents.select(
            F.col("doc_id").cast("long"), "text", is_held_out.alias("held_out")
        )
        blocks = map_chunks(texts, _encode_block, _BLOCK_COLUMNS, BLOCK_BYTES)
        self._workspace = workspace
        self._blocks = workspace.store(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )

        doc_lengths = self._blocks.select(F.inline(F.arrays_zip("held_out", "lengths")))
        split_sizes = {
            row[0]: row[1:]
            for row in doc_lengths.groupBy("held_out")
            .agg(F.count("*"), F.sum("lengths"))
            .collect()
        }
        self.training_size: tuple[int, int] = split_sizes.get(False, (0, 0))
        estimated_keys = sum(map(sum, split_sizes.values()))
        bits = round(
            math.log2(
                max(
                    estimated_keys / SHARD_KEYS,
                    8 * documents.sparkSession.sparkContext.defaultParallelism,
                )
            )
        )
        num_hops = math.ceil(bits / FAN_OUT_BITS)
        self._bits_by_hop = [bits * hop // num_hops for hop in range(1, num_hops + 1)]

    def count(
        self, query_id: int, tally: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Sum counts across blocks. ``tally`` returns one block's distinct 64-bit keys, ascending, and their counts.

        Returns the materialised responses, tagged with ``query_id``, for ``map_blocks``. Their
        ``counted_keys`` column sums to the number of distinct keys with a positive total.
        """
        requests = map_batches(
            self._blocks,
            partial(_build_count_requests, tally, self._bits_by_hop[0]),
            _REQUEST_COLUMNS,
        )
        responses = _resolve_count_requests(
            requests, self._bits_by_hop
        ).withColumnRenamed("asker", "block")
        return self._workspace.store(responses.withColumn("question", F.lit(query_id)))

    def map_blocks(
        self,
        responses: DataFrame,
        func: Callable[[Block, Callable[[int], np.ndarray]], dict],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block and a function that looks up the totals of its keys by query id."""

        def process_block(row: pa.Table, received: pa.Table) -> dict:
            def get_totals(query_id: int) -> np.ndarray:
                return _concat_responses(
                    received.filter(received["question"].to_numpy() == query_id),
                    "shard",
                )

            return func(_decode_block(row), get_totals)

        return map_cogroups(
            self._blocks,
            responses.drop("counted_keys"),
            ["block"],
            process_block,
            schema,
        )


def _encode_block(chunk: pa.RecordBatch) -> Iterator[dict]:
    words = TextBuffer(chunk["text"], lower=True).split(WHITESPACE)
    unique_hashes, inverse, counts = np.unique(
        words.hashes(), return_inverse=True, return_counts=True
    )
    # Assign the smallest dictionary codes to the most frequent words for better compression.
    by_frequency = np.argsort(-counts, kind="stable")
    codes = np.empty(len(unique_hashes), np.int64)
    codes[by_frequency] = np.arange(len(unique_hashes))
    list_sizes = np.array([len(chunk)])
    yield {
        "doc_ids": to_list_array(chunk["doc_id"], list_sizes),
        "held_out": to_list_array(chunk["held_out"], list_sizes),
        "lengths": to_list_array(words.counts, list_sizes),
        "words": [
            pack_byte_planes(np.diff(unique_hashes[by_frequency], prepend=np.uint64(0)))
        ],
        "uses": [pack_byte_planes(codes[inverse])],
    }


def _decode_block(row: pa.RecordBatch | pa.Table) -> Block:
    return Block(
        doc_ids=row["doc_ids"][0].values,
        held_out=row["held_out"][0].values.to_numpy(zero_copy_only=False),
        lengths=row["lengths"][0].values.to_numpy(),
        words=np.cumsum(unpack_byte_planes(row["words"][0].as_py()))[
            unpack_byte_planes(row["uses"][0].as_py()).view(np.int64)
        ],
    )


def _build_count_requests(
    tally: Callable, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        yield _requests(row["block"][0].as_py(), *tally(_decode_block(row)), bits)


def _requests(asker: int, keys: np.ndarray, counts: np.ndarray, bits: int) -> dict:
    """Partition the ascending keys by their leading ``bits`` and build one delta-encoded request row per shard."""
    shards = (keys >> np.uint64(64 - bits)).view(np.int64)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    deltas, counts = (
        list(map(pack_byte_planes, np.split(values, starts)[1:]))
        for values in (deltas, counts)
    )
    return {
        "asker": [asker] * len(starts),
        "shard": shards[starts],
        "gaps": deltas,
        "counts": counts,
    }


def _resolve_count_requests(requests: DataFrame, bits_by_hop: list[int]) -> DataFrame:
    """Return the totals for each request. Each hop has as many relays as the final hop has shards."""
    bits, *remaining_bits = bits_by_hop
    if not remaining_bits:
        return map_groups(requests, ["shard"], _build_responses, _ANSWER_COLUMNS)
    requests = requests.withColumn(
        "relay", F.pmod(F.xxhash64("asker"), F.lit(2 ** (remaining_bits[-1] - bits)))
    )
    forwarded = map_groups(
        requests,
        ["relay", "shard"],
        partial(_forward_requests, remaining_bits[0]),
        _REQUEST_COLUMNS,
    )
    received = _resolve_count_requests(forwarded, remaining_bits).withColumnsRenamed(
        {"asker": "relay", "shard": "part"}
    )
    received = received.withColumn(
        "shard", F.shiftright("part", remaining_bits[0] - bits)
    )
    return map_cogroups(
        requests, received, ["relay", "shard"], _relay_responses, _ANSWER_COLUMNS
    )


class _MergedRequests:
    """One shard's requests, aggregated into distinct ``keys`` and their summed ``counts``."""

    def __init__(self, requests: pa.Table):
        keys = [
            np.cumsum(unpack_byte_planes(deltas))
            for deltas in requests["gaps"].to_pylist()
        ]
        counts = np.concatenate(
            [unpack_byte_planes(packed) for packed in requests["counts"].to_pylist()]
        )
        self._requests = requests
        self._ends = np.cumsum(list(map(len, keys)))
        self.keys, self._which = np.unique(np.concatenate(keys), return_inverse=True)
        self.counts = np.bincount(self._which, counts.astype(np.float64)).astype(
            np.int64
        )

    def answers(self, totals: np.ndarray, counted_keys: int) -> dict:
        """Build one response per request with the ``totals`` of the requested keys."""
        return {
            "asker": self._requests["asker"],
            "shard": self._requests["shard"],
            "totals": list(
                map(pack_byte_planes, np.split(totals[self._which], self._ends[:-1]))
            ),
            "counted_keys": [counted_keys] + [0] * (len(self._ends) - 1),
        }


def _build_responses(requests: pa.Table) -> dict:
    merged = _MergedRequests(requests)
    return merged.answers(merged.counts, np.count_nonzero(merged.counts))


def _forward_requests(bits: int, requests: pa.Table) -> dict:
    merged = _MergedRequests(requests)
    return _requests(requests["relay"][0].as_py(), merged.keys, merged.counts, bits)


def _relay_responses(requests: pa.Table, received: pa.Table) -> dict:
    return _MergedRequests(requests).answers(
        _concat_responses(received, "part"), received["counted_keys"].to_numpy().sum()
    )


def _concat_responses(responses: pa.Table, shard: str) -> np.ndarray:
    shard_totals = map(
        unpack_byte_planes, responses.sort_by(shard)["totals"].to_pylist()
    )
    return np.concatenate([np.zeros(0, np.uint64), *shard_totals]).view(np.int64)
