"""Near-duplicate detection using LSH over HyperMinHash sketches, verified by exact Jaccard similarity."""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.llm.corpus import select_id_and_text, read_table
from tillhouse.llm.group_linking import MAX_BLOCK_BYTES, link_within_groups
from tillhouse.llm.kernels.batches import (
    to_binary_array,
    flatten_bytes,
    rebatch_by_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sum,
)
from tillhouse.llm.kernels.hyperminhash import (
    BUCKETS,
    band_keys,
    estimate_jaccard,
    shingle_sets,
    sketch,
)
from tillhouse.llm.key_filter import flag_bloom_matches
from tillhouse.llm.prefix_filter import group_by_rare_elements
from tillhouse.operators.merging import aggregate_by_key
from tillhouse.operators.salting import salted_join
from tillhouse.session import store

_BATCH_BYTES = 1 << 20
_SKETCH_DTYPE = np.dtype([("size", "<i8"), ("registers", "<u2", BUCKETS)])
# Skip verifying a pair only if its estimated similarity is this many standard deviations below the threshold.
_ESTIMATE_DEVIATIONS = 5


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    band_rows: int = 5,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.
    Texts are ASCII-lowercased and split on ASCII whitespace. Documents with identical shingle sets are collapsed
    into one node. Nodes that share an LSH band of ``band_rows`` registers and have an estimated similarity near
    or above the threshold form candidate groups. Only candidate texts are shuffled, and every link is verified on
    the full shingle sets. With the defaults, the false negative rate at the threshold is about one in a million.
    Buckets and groups are never capped: oversized groups of texts that overlap but fall below the threshold are
    split by prefix filtering on their rarest shingles, which loses no matches.

    A text shorter than ``shingle_words`` words has one shingle; a null or blank text has none and never matches.
    Long texts are not truncated. Duplicate rows get the same result, and different texts with the same id are
    treated as one document. A row with a null id only matches documents with an identical shingle set; otherwise
    it is kept with a null ``component_id``. Empty input returns no rows. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = select_id_and_text(docs)
    schema = "doc_id long, n_shingles long, digest binary, sketch binary"
    sketches = store(texts.mapInArrow(partial(_sketch_texts, shingle_words), schema))
    non_empty = sketches.filter("n_shingles > 0")
    unique_sets = store(
        aggregate_by_key(
            non_empty,
            ["digest"],
            "min(doc_id) AS node",
            "count(*) AS copies",
            "min(sketch) AS payload",
        )
    )
    node_sketches = unique_sets.filter("node IS NOT NULL").select("node", "payload")

    buckets = _find_candidate_buckets(node_sketches, band_rows)
    candidate_sketches = flag_bloom_matches(node_sketches, buckets, ["node"]).filter(
        "maybe_listed"
    )
    make_comparer = partial(_make_sketch_comparer, min_similarity)
    candidates = link_within_groups(
        buckets,
        store(candidate_sketches),
        make_comparer,
        max_block_bytes,
        link_crowds=_mark_all_as_candidates,
    )
    verified = _verify_candidates(
        _join_texts(candidates, texts), min_similarity, shingle_words, max_block_bytes
    )

    duplicate_sets = unique_sets.join(verified, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    components = store(
        duplicate_sets.selectExpr(
            "digest", "copies", "coalesce(component, node) AS component"
        )
    )
    assignments = salted_join(
        non_empty.drop("sketch"),
        components,
        ["digest"],
        "doc_id",
        "left",
        counted_in="copies",
    )
    all_docs = assignments.unionByName(
        sketches.filter("n_shingles = 0"), allowMissingColumns=True
    )
    return all_docs.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "doc_id <=> coalesce(component, doc_id) AS kept",
    )


def _sketch_texts(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        hashes, offsets = shingle_sets(batch["text"], shingle_words)
        sketches = np.empty(len(batch), _SKETCH_DTYPE)
        sketches["size"], sketches["registers"] = np.diff(offsets), sketch(
            hashes, offsets
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(hashes[start:end])
                    for start, end in pairwise(offsets.tolist())
                ],
                "sketch": to_binary_array(sketches, np.arange(len(batch) + 1)),
            }
        )


def _find_candidate_buckets(sketches: DataFrame, band_rows: int) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes, deduplicating buckets with identical membership."""

    def explode_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "payload", _BATCH_BYTES):
            keys = band_keys(
                flatten_bytes(batch["payload"])[0].view(_SKETCH_DTYPE)["registers"],
                band_rows,
            )
            yield pa.record_batch(
                {
                    "group": keys.ravel(),
                    "node": batch["node"].to_numpy().repeat(keys.shape[1]),
                }
            )

    bands = sketches.mapInArrow(explode_bands, "group long, node long")
    buckets = aggregate_by_key(
        bands, ["group"], "count(*) AS members", "bit_xor(xxhash64(node)) AS roster"
    )
    candidate_buckets = store(
        aggregate_by_key(
            buckets.filter("members > 1"), ["members", "roster"], "min(group) AS group"
        ).drop("roster")
    )
    filtered_bands = flag_bloom_matches(bands, candidate_buckets, ["group"]).filter(
        "maybe_listed"
    )
    members = salted_join(
        filtered_bands, candidate_buckets, ["group"], "node", counted_in="members"
    )
    return store(
        members.select("group", "node", lit(_SKETCH_DTYPE.itemsize).alias("bytes"))
    )


def _mark_all_as_candidates(crowd: DataFrame) -> DataFrame:
    """Pass an oversized group to verification whole, as splitting it by sketch would need an all-pairs comparison."""
    return crowd.select("node", "largest")


def _join_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    filtered_texts = flag_bloom_matches(
        texts.toDF("node", "payload"), candidates, ["node"]
    ).filter("maybe_listed")
    members = filtered_texts.join(candidates, "node")
    return store(
        members.selectExpr(
            "component AS group",
            "node",
            "octet_length(payload) + 1 AS bytes",
            "payload",
        )
    )


def _verify_candidates(
    candidates: DataFrame, least: Fraction, shingle_words: int, max_block_bytes: int
) -> DataFrame:
    """Find connected components within each candidate group, linking pairs with exact Jaccard >= ``least``."""
    members = candidates.drop("payload")
    make_comparer = partial(_make_jaccard_comparer, least, shingle_words)

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "payload", _BATCH_BYTES):
            hashes, offsets = shingle_sets(batch["payload"], shingle_words)
            nodes = batch["node"].take(offsets_to_segment_ids(offsets))
            sizes = np.diff(offsets)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "size": sizes.repeat(sizes),
                    "element": hashes.view(np.int64),
                }
            )

    def split_and_link(crowd: DataFrame) -> DataFrame:
        texts = candidates.select("node", "payload").join(crowd, "node", "left_semi")
        shingles = texts.mapInArrow(
            explode_shingles, "node long, size long, element long"
        )
        regrouped = members.drop("group").join(
            group_by_rare_elements(shingles, least), "node"
        )
        return link_within_groups(
            store(regrouped), candidates, make_comparer, max_block_bytes
        )

    return link_within_groups(
        members, candidates, make_comparer, max_block_bytes, link_crowds=split_and_link
    )


def _make_sketch_comparer(
    least: Fraction, payloads: pa.Array
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = flatten_bytes(payloads)[0].view(_SKETCH_DTYPE)
    sizes = sketches["size"]
    registers = np.ascontiguousarray(sketches["registers"])
    min_estimate = (
        least
        - _ESTIMATE_DEVIATIONS * (least * (1 - least) / BUCKETS) ** 0.5
        - 1 / BUCKETS
    )

    def is_similar(index: int, other_indices: np.ndarray) -> np.ndarray:
        estimates = estimate_jaccard(
            registers[index],
            sizes[index],
            registers[other_indices],
            sizes[other_indices],
        )
        return _passes_size_filter(least, sizes[index], sizes[other_indices]) & (
            estimates >= min_estimate
        )

    return is_similar


def _make_jaccard_comparer(
    least: Fraction, shingle_words: int, texts: pa.Array
) -> Callable[[int, np.ndarray], np.ndarray]:
    hashes, offsets = shingle_sets(texts, shingle_words)
    encoded = pa.array(hashes).dictionary_encode()
    shingles = encoded.indices.to_numpy()
    sizes = np.diff(offsets)
    query_mask = np.zeros(len(encoded.dictionary), np.int32)

    def is_similar(index: int, other_indices: np.ndarray) -> np.ndarray:
        lengths = sizes[other_indices] * _passes_size_filter(
            least, sizes[index], sizes[other_indices]
        )
        query_shingles = shingles[offsets[index] : offsets[index + 1]]
        query_mask[query_shingles] = 1
        matches = query_mask.take(
            shingles.take(concat_ranges(offsets[other_indices], lengths))
        )
        query_mask[query_shingles] = 0
        intersection = segment_sum(matches, lengths_to_offsets(lengths)).astype(
            np.int64
        )
        union = sizes[index] + sizes[other_indices] - intersection
        return (intersection > 0) & (
            intersection * least.denominator >= union * least.numerator
        )

    return is_similar


def _passes_size_filter(
    least: Fraction, size: int, other_sizes: np.ndarray
) -> np.ndarray:
    return (
        np.minimum(size, other_sizes) * least.denominator
        >= np.maximum(size, other_sizes) * least.numerator
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))
