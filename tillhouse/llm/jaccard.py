"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Implements a grouped prefix join (Bouros, Ge and Mamoulis, 2012). With shingles ordered from rare to common, two
sets can only be similar if their short prefixes overlap. Documents with the same size and prefix are grouped,
pairs of groups that share a prefix shingle are filtered by size and position, and only the remaining
candidate pairs are expanded to their members and verified.

Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by the set of its 64-bit
shingle hashes; a text shorter than a shingle yields one shingle. These rules apply throughout the module:

- A null, empty or blank text has an empty set and matches nothing. Rows with a null id also match nothing.
- The similarity threshold is inclusive.
- Rows with the same id are treated as one document for linking, and can match on any of their texts.
- Empty input returns no rows, and columns other than ``doc_id`` and ``text`` do not affect matching.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import join_without_broadcast, transform_preserving_columns
from tillhouse.llm.linking import components
from tillhouse.llm.ngram_counts import Block, BlockedCorpus
from tillhouse.llm.tasks import map_batches
from tillhouse.llm.words import extend_hashes, owners, positions_within_runs
from tillhouse.operators.skew import adaptive_skew_join
from tillhouse.sources.scratch import Workspace

# Target number of groups per salt bucket, used to spread the join on a frequent shingle across tasks.
SHARE_GROUPS = 256

_PROFILE_COLUMNS = "doc_id long, size long, digest binary, group binary, skipped long, prefix array<long>, shared binary"


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    A cluster of near-duplicates has quadratically many links, nearly all of them redundant. Each group is
    therefore first compared only with the most central group for each of its shingles. The full join then
    skips pairs that are already connected, so the components are still exact.
    """
    spark = documents.sparkSession
    with Workspace(spark, "jaccard") as workspace:
        join = _PrefixJoin(documents, shingle_words, threshold, workspace)
        clusters = components(
            join.copies.union(join.verify(join.central_pairs()).drop("similarity")),
            workspace,
        )
        clusters = components(
            clusters.union(join.verify(join.pairs_across(clusters)).drop("similarity")),
            workspace,
        )
        labelled = join.profiles.select("doc_id", "size").join(
            clusters.toDF("doc_id", "component"), "doc_id", "left"
        )
        result = labelled.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "doc_id").alias("component_id"),
        )
        return Workspace(spark, "classes").store(result)


def similar_pairs(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs and a membership table, without expanding exact duplicates.

    Documents with the same shingle set are represented by their smallest id. The pairs (``left_id`` <
    ``right_id``, ``similarity``) link representatives. The membership table (``doc_id``, ``representative_id``)
    maps each duplicate to its representative.
    """
    spark = documents.sparkSession
    with Workspace(spark, "jaccard") as workspace:
        join = _PrefixJoin(documents, shingle_words, threshold, workspace)
        output_workspace = Workspace(spark, "pairs")
        pairs = output_workspace.store(
            join.verify(join.all_pairs()).filter("left_id < right_id")
        )
        return pairs, output_workspace.store(
            join.copies.distinct().toDF("doc_id", "representative_id")
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the rows whose id is null or the smallest in its component, preserving all columns."""
    duplicates = cluster_near_duplicates(documents, shingle_words, threshold).filter(
        "doc_id != component_id"
    )
    return transform_preserving_columns(
        documents,
        lambda df: join_without_broadcast(df, duplicates, "doc_id", "left_anti"),
    )


class _PrefixJoin:
    """Materialises the intermediate tables of a prefix join, and generates and verifies candidate pairs.

    Each distinct shingle set is identified by ``number`` and represented by ``member``, its smallest document id;
    ``copies`` maps the other ids to that one. A group is identified by ``leader``, its smallest set number.
    Candidate pairs have the columns ``left_number`` and ``right_number``.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int,
        threshold: float,
        workspace: Workspace,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._workspace = workspace
        with Workspace(documents.sparkSession, "shingles") as shingle_workspace:
            corpus = BlockedCorpus(documents, shingle_workspace)
            frequencies = corpus.count(0, partial(_document_frequencies, shingle_words))
            build_profiles = partial(
                _build_prefix_profiles, shingle_words, self._threshold
            )
            self.profiles = workspace.store(
                corpus.map_blocks(frequencies, build_profiles, _PROFILE_COLUMNS)
            )

        eligible = self.profiles.filter("digest is not null and doc_id is not null")
        profile_aggs = _any_value_columns(
            "group", "size", "skipped", "prefix", "shared"
        )
        sets = eligible.groupBy("digest").agg(
            F.min("doc_id").alias("member"), *profile_aggs
        )
        self._sets = workspace.store(
            sets.withColumn("number", F.monotonically_increasing_id())
        )
        membership = eligible.select("doc_id", "digest").join(self._sets, "digest")
        self.copies = membership.select("doc_id", "member").filter("doc_id != member")

    def all_pairs(self) -> DataFrame:
        """Return all candidate pairs."""
        postings = _build_postings(self._sets, "group")
        postings = adaptive_skew_join(
            postings,
            postings.groupBy("shingle").agg(F.count("*").alias("holders")),
            "shingle",
        )
        return _expand_group_pairs(
            self._meet(postings, postings), self._sets, ["group"]
        ).filter("left_number < right_number")

    def central_pairs(self) -> DataFrame:
        """Return O(n) likely pairs: each set with its group's leader, and each leader with its shingles' centres."""
        postings = _build_postings(self._sets, "group").drop("group")
        # A shingle's centre is the group with the fewest preceding shingles, as it differs least from the others.
        centrality = F.struct(
            (F.col("size") - F.col("rest")).alias("before"), "leader", "size", "rest"
        )
        centres = postings.groupBy("shingle").agg(
            F.min(centrality).alias("centre"), F.count("*").alias("holders")
        )
        centres = _prefix_columns(
            centres.filter("holders > 1").select("shingle", "centre.*"),
            "left",
            "shingle",
        )
        matches = adaptive_skew_join(
            _prefix_columns(postings, "right", "shingle"), centres, "shingle"
        ).filter(self._may_match())
        members = adaptive_skew_join(
            self._sets,
            self._sets.groupBy("group").agg(F.min("number").alias("leader")),
            "group",
        )
        pairs = matches.select("left_leader", "right_leader").union(
            members.select("leader", "number")
        )
        return (
            pairs.toDF("left_number", "right_number")
            .filter("left_number != right_number")
            .distinct()
        )

    def pairs_across(self, clusters: DataFrame) -> DataFrame:
        """Return all candidate pairs except those already connected in ``clusters``."""
        members = self._sets.join(
            clusters.toDF("member", "component"), "member", "left"
        )
        members = members.withColumn("component", F.coalesce("component", "member"))
        postings = _build_postings(members, "group", "component")
        component_counts = postings.groupBy("shingle", "component").agg(
            F.count("*").alias("holders")
        )
        shingle_stats = component_counts.groupBy("shingle").agg(
            F.count("*").alias("components"),
            F.sum("holders").alias("holders"),
            F.max(F.struct("holders", "component"))["component"].alias("largest"),
        )
        unresolved = self._workspace.store(
            adaptive_skew_join(
                postings, shingle_stats.filter("components > 1"), "shingle"
            )
        )
        # Compare each pair of components once, and avoid a self-join of each shingle's largest component.
        matches = self._meet(unresolved.filter("component != largest"), unresolved)
        matches = matches.filter(
            "left_component < right_component or right_component = right_largest"
        )
        return _expand_group_pairs(matches, members, ["group", "component"])

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the candidates that meet the threshold, as ``left_id``, ``right_id`` and ``similarity``."""
        sets = self._sets.select("number", "member", "size", "shared")
        # One set may be on the left of every pair in a cluster, so salt the join and replicate the set per salt.
        n_salts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        pairs = pairs.withColumn(
            "share", F.pmod(F.xxhash64("right_number"), F.lit(n_salts))
        )
        left_sets = (
            pairs.select("left_number", "share")
            .distinct()
            .join(_prefix_columns(sets, "left"), "left_number")
        )
        pairs = pairs.join(_prefix_columns(sets, "right"), "right_number").join(
            left_sets, ["left_number", "share"]
        )
        filter_batches = partial(_filter_by_similarity, self._threshold)
        return map_batches(
            pairs, filter_batches, "left_id long, right_id long, similarity double"
        )

    def _meet(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join postings on shingle and apply the positional filter, salting frequent shingles to avoid skew."""
        n_salts = F.ceil(F.col("holders") / SHARE_GROUPS)
        left = left.withColumn(
            "share", F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
        )
        right = right.withColumn("share", F.pmod(F.xxhash64("leader"), n_salts))
        keys = ["shingle", "share"]
        return (
            _prefix_columns(left, "left", *keys)
            .join(_prefix_columns(right, "right", *keys), keys)
            .filter(self._may_match())
        )

    def _may_match(self) -> Column:
        """Build the positional filter, assuming this is the first shared shingle. Subsumes the size filter."""
        numerator, denominator = self._threshold.as_integer_ratio()
        max_overlap = F.least("left_rest", "right_rest")
        return (
            max_overlap * (numerator + denominator)
            >= (F.col("left_size") + F.col("right_size")) * numerator
        )


def _build_postings(sets: DataFrame, *keys: str) -> DataFrame:
    """Group sets by ``keys`` and emit a row per prefix ``shingle``; ``rest`` counts it and all later shingles."""
    groups = sets.groupBy(*keys).agg(
        F.min("number").alias("leader"),
        *_any_value_columns("size", "skipped", "prefix"),
    )
    exploded = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
    return exploded.selectExpr(
        "shingle", "leader", "size", "size - skipped - place as rest", *keys
    )


def _any_value_columns(*columns: str) -> list[Column]:
    return [F.any_value(name).alias(name) for name in columns]


def _prefix_columns(df: DataFrame, side: str, *keys: str) -> DataFrame:
    return df.toDF(*(name if name in keys else f"{side}_{name}" for name in df.columns))


def _expand_group_pairs(
    matches: DataFrame, members: DataFrame, keys: list[str]
) -> DataFrame:
    """Deduplicate group pairs, which occur once per shared shingle, and expand them into member pairs."""
    pairs = matches.select(
        *(f"{side}_{key}" for side in ("left", "right") for key in keys)
    ).distinct()
    for side in ("left", "right"):
        pairs = pairs.join(
            _prefix_columns(members.select(*keys, "number"), side),
            [f"{side}_{key}" for key in keys],
        )
    return pairs.select("left_number", "right_number")


def _shingle_sets(
    shingle_words: int, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingles, and its flattened sets as document and shingle indices."""
    doc_idx = owners(block.lengths)
    positions = positions_within_runs(block.lengths)
    remaining = block.lengths[doc_idx] - positions
    starts = np.flatnonzero((remaining >= shingle_words) | (positions == 0))
    hashes = block.words[starts]
    remaining = remaining[starts]
    for step in range(1, shingle_words):
        hashes = np.where(
            remaining > step,
            extend_hashes(hashes, block.words.take(starts + step, mode="clip")),
            hashes,
        )
    shingles, shingle_idx = np.unique(hashes, return_inverse=True)
    entries = np.sort(doc_idx[starts] << 32 | shingle_idx)
    entries = entries[np.diff(entries, prepend=-1) > 0]
    return shingles, entries >> 32, entries & 0xFFFFFFFF


def _document_frequencies(
    shingle_words: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, shingle_idx = _shingle_sets(shingle_words, block)
    return shingles, np.bincount(shingle_idx, minlength=len(shingles))


def _build_prefix_profiles(
    shingle_words: int, threshold: Fraction, block: Block, totals: Callable
) -> dict:
    """Return each document's set size and, if it could match another document, its prefix join fields.

    Shingles unique to one document sort first and cannot match. They are counted in ``skipped`` but excluded
    from ``prefix`` and ``shared``. For most documents, the prefix contains only such shingles.
    """
    shingles, doc_idx, shingle_idx = _shingle_sets(shingle_words, block)
    hashes = shingles[shingle_idx].view(np.int64)
    frequencies = totals(0)[shingle_idx]
    sizes = np.bincount(doc_idx, minlength=len(block.lengths))
    skipped = np.bincount(doc_idx[frequencies == 1], minlength=len(sizes))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_sizes = sizes - min_overlap + 1 - skipped
    ends = np.cumsum(sizes)

    profiles = {
        name: [None] * len(sizes) for name in ("digest", "group", "prefix", "shared")
    }
    for idx in np.flatnonzero((sizes > 0) & (prefix_sizes > 0)):
        doc_slice = slice(ends[idx] - sizes[idx], ends[idx])
        is_shared = frequencies[doc_slice] > 1
        shared = hashes[doc_slice][is_shared]
        prefix = shared[
            np.argsort(frequencies[doc_slice][is_shared], kind="stable")[
                : prefix_sizes[idx]
            ]
        ]
        profiles["digest"][idx] = xxhash.xxh3_128_digest(hashes[doc_slice])
        profiles["group"][idx] = xxhash.xxh3_128_digest(np.append(prefix, sizes[idx]))
        profiles["prefix"][idx] = prefix
        profiles["shared"][idx] = shared.tobytes()
    return {"doc_id": block.doc_ids, "size": sizes, "skipped": skipped, **profiles}


def _filter_by_similarity(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        overlaps = np.fromiter(
            map(_intersection_size, batch["left_shared"], batch["right_shared"]),
            np.int64,
        )
        unions = (
            batch["left_size"].to_numpy() + batch["right_size"].to_numpy() - overlaps
        )
        is_match = overlaps * threshold.denominator >= unions * threshold.numerator
        ids = np.sort(
            [
                batch["left_member"].to_numpy()[is_match],
                batch["right_member"].to_numpy()[is_match],
            ],
            axis=0,
        )
        yield {
            "left_id": ids[0],
            "right_id": ids[1],
            "similarity": (overlaps / unions)[is_match],
        }


def _intersection_size(left: pa.BinaryScalar, right: pa.BinaryScalar) -> int:
    left_hashes = np.frombuffer(left.as_py(), np.uint64)
    right_hashes = np.frombuffer(right.as_py(), np.uint64)
    return np.count_nonzero(
        right_hashes.take(right_hashes.searchsorted(left_hashes), mode="clip")
        == left_hashes
    )
