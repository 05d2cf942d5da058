"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

Matches are found with R-trees of count vectors (:mod:`threadmood.llm.rtree`). A corpus does not fit
in one tree, so this module partitions the sets into blocks without losing any similar pair:

1. Deduplicate identical sets.
2. Prune sets with too many unique shingles to match any other set. A sample of the shingles rules
   out most sets; the rest are counted in full.
3. Apply prefix filtering. Matching sets share one of their rarest shingles, and therefore its
   ``hub``, the first set containing it. Sets whose rarest shingles map to the same hub form a
   *neighbourhood*; a set may belong to several.
4. Cluster sets that share most of their shingles (the ``clan`` column). Each cluster is searched in
   cells of bounded size that all include its most typical set, the ``anchor``. This connects even a
   very large group of near-duplicates in linear time.
5. In neighbourhoods that still have several labels, search pairs of cells for remaining matches.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from threadmood.llm.batches import Columns, map_groups, map_texts
from threadmood.llm.components import connected_components
from threadmood.llm.inputs import doc_id
from threadmood.llm.joins import split_by_bloom_filter, with_row_numbers
from threadmood.llm.rtree import (
    find_similar,
    merge_similar_labels,
    meets_jaccard_threshold,
)
from threadmood.llm.words import Words, lengths_to_offsets
from threadmood.operators.ordering import top_k_per_group
from threadmood.operators.skew import MAX_HOT_KEYS, ROWS_PER_SALT, salted_lookup
from threadmood.workspace import materialise, scratch_table

SETS_PER_CELL = 256
SHINGLES_PER_CELL = 2**20
ROWS_PER_PROBE = 50
# The shingle sampling fraction is this margin plus the fraction by which matching sets may differ.
SAMPLE_MARGIN = Fraction(1, 10)


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    sets_per_cell: int = SETS_PER_CELL,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    A document's shingles are its distinct ``width``-word n-grams, with A-Z lowercased; a shorter
    text is one shingle. Two documents match if their shingle sets have a Jaccard similarity of at
    least ``threshold``, and ``component_id`` is the smallest id in the connected component. Shingles
    are compared by 64-bit hash. ``sets_per_cell`` only affects how work is partitioned.

    Null, empty or blank text has no shingles and no matches. Duplicate rows are preserved, a null id
    is never the smallest, extra columns are ignored, and empty input returns no rows.
    """
    min_similarity, fingerprints, distinct_sets, sets, routes = _prepare_join_inputs(
        docs, width, threshold
    )
    cluster_labels = materialise(
        _search_clusters(routes, sets, min_similarity, sets_per_cell), "clan-labels"
    )
    labels = _search_neighbourhoods(
        cluster_labels, routes, sets, min_similarity, sets_per_cell
    )

    set_labels = materialise(
        labels.join(distinct_sets.select("set_id", "first_id"), "set_id"), "set-labels"
    )
    groups = set_labels.groupBy("label").agg(
        F.min("first_id").alias("low"), count("*").alias("n")
    )
    components = salted_lookup(
        set_labels, groups, "label", "n", spread_by="set_id"
    ).select("set_id", "low")
    component_lookup = distinct_sets.join(components, "set_id", "left")
    min_doc_id = when(col("size") > 0, coalesce("low", "first_id"))
    return salted_lookup(
        fingerprints, component_lookup, "digest", "n_docs", spread_by="row_no"
    ).select(
        "doc_id", "n_shingles", coalesce(min_doc_id, "doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    sets_per_cell: int = SETS_PER_CELL,
) -> tuple[DataFrame, DataFrame]:
    """Return the matching pairs behind :func:`find_near_duplicate_groups`, for auditing.

    Documents with identical sets are represented by their smallest id. The first DataFrame has one
    row per matching pair of representatives, with its ``similarity``; the second maps each row's
    ``doc_id`` to its ``representative``. The number of pairs grows quadratically with group size.
    """
    min_similarity, fingerprints, distinct_sets, sets, routes = _prepare_join_inputs(
        docs, width, threshold
    )

    def search_cell_pair(cell_pair: pa.Table) -> Columns:
        cell_pair, n_probes = _order_probe_first(cell_pair)
        ids = cell_pair["first_id"].to_pylist()
        matches = list(
            find_similar(_get_shingle_arrays(cell_pair), min_similarity, n_probes)
        )
        return {
            "one": [ids[probe] for probe, _, _ in matches],
            "other": [ids[other] for _, other, _ in matches],
            "similarity": [similarity for _, _, similarity in matches],
        }

    members = routes.selectExpr(
        "explode(hubs) hub", "set_id", "size", "is_fringe", "set_id label"
    )
    sets_with_doc_ids = sets.join(distinct_sets.select("set_id", "first_id"), "set_id")
    cell_pairs = _meetings(members, sets_with_doc_ids, min_similarity, sets_per_cell)
    pairs = map_groups(
        cell_pairs,
        ["meeting"],
        search_cell_pair,
        "one bigint, other bigint, similarity double",
    )
    representative = when(col("size") > 0, col("first_id")).otherwise(col("doc_id"))
    return (
        pairs.select(
            sort_array(array("one", "other")).alias("pair"), "similarity"
        ).distinct(),
        salted_lookup(
            fingerprints,
            distinct_sets.drop("key"),
            "digest",
            "n_docs",
            spread_by="row_no",
        ).select("doc_id", representative.alias("representative")),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicate_groups` group.

    All columns are passed through unchanged. If several rows share a retained id, one row is kept
    per distinct text.
    """
    groups = find_near_duplicate_groups(docs, width, threshold)
    key = struct(doc_id()).alias("key")
    id_stats = groups.groupBy(key).agg(
        bool_or(col("doc_id").eqNullSafe(col("component_id"))).alias("leads"),
        count("*").alias("n_rows"),
    )
    duplicate_keys = materialise(
        id_stats.filter("NOT leads OR n_rows > 1"), "near-copies"
    )
    keyed_docs = docs.select(
        key, sha2("text", 256).alias("content"), struct("*").alias("row")
    )
    unmatched, candidates = split_by_bloom_filter(keyed_docs, duplicate_keys, "key")
    representatives = candidates.join(
        duplicate_keys.filter("NOT leads"), "key", "left_anti"
    )
    deduplicated = top_k_per_group(
        representatives, ["key", "content"], ["key"], 1, "copy"
    )
    return unmatched.select("row.*").union(deduplicated.select("row.*"))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.windows(width)[0].view(np.int64)
    n_windows = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    sorted_hashes = (
        np.sort(hashes[start : start + n]) for start, n in zip(words.offsets, n_windows)
    )
    return [
        np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        for shingles in sorted_hashes
    ]


class _JoinInputs(NamedTuple):
    """Precomputed inputs to the similarity join.

    ``least`` is the minimum Jaccard similarity, ``prints`` the document fingerprints, ``classes``
    the distinct sets, ``sets`` the candidates' full shingle sets, and ``routes`` the blocking keys
    of the sets to search.
    """

    least: Fraction
    prints: DataFrame
    classes: DataFrame
    sets: DataFrame
    routes: DataFrame


def _prepare_join_inputs(docs: DataFrame, width: int, threshold: float) -> _JoinInputs:
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    if width < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    texts = docs.select(
        doc_id(), struct(doc_id(), xxhash64("text")).alias("key"), "text"
    )
    sampled = _compute_shingles(texts, width, 1 - min_similarity + SAMPLE_MARGIN)
    numbered = sampled.withColumn("row_no", monotonically_increasing_id())
    with scratch_table(numbered, "shingle-samples") as samples:
        fingerprints = materialise(samples.drop("key", "shingles"), "set-digests")
        distinct_sets = samples.groupBy("digest").agg(
            F.min("row_no").alias("set_id"),
            F.min("key").alias("key"),
            F.min("doc_id").alias("first_id"),
            F.min("n_shingles").alias("size"),
            count("*").alias("n_docs"),
        )
        distinct_sets = materialise(distinct_sets, "distinct-sets")
        candidates = materialise(
            _find_candidate_sets(samples, distinct_sets, min_similarity), "suspect-sets"
        )
    sets = materialise(
        _build_full_shingle_sets(texts, candidates, width), "shingle-sets"
    )
    return _JoinInputs(
        min_similarity,
        fingerprints,
        distinct_sets,
        sets,
        materialise(_build_routes(sets, min_similarity), "routes"),
    )


def _compute_shingles(
    texts: DataFrame, width: int, sample_fraction: Fraction
) -> DataFrame:
    """Replace each text with its shingle set's size, digest and sampled ``shingles``.

    The sample contains the shingles in the lowest ``sample_fraction`` of the hash range.
    """
    max_hash = int(min(sample_fraction, 1) * 2**64) - 2**63 - 1
    metadata = texts.drop("text")

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], width)
        samples = [shingles[shingles <= max_hash] for shingles in sets]
        offsets = lengths_to_offsets([len(shingles) for shingles in samples]).astype(
            np.int32
        )
        return {
            **dict(zip(batch.column_names, batch.columns)),
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "shingles": pa.ListArray.from_arrays(offsets, np.concatenate(samples)),
        }

    schema = f"{metadata.schema.toDDL()}, n_shingles bigint, digest binary, shingles array<bigint>"
    return map_texts(texts, shingle_batch, schema)


def _can_reach_threshold(n_shingles: Column, least: Fraction) -> Column:
    """Return whether a set can reach similarity ``least`` with an overlap of ``n_shingles``."""
    return meets_jaccard_threshold(n_shingles, col("size"), n_shingles, least)


def _find_candidate_sets(
    samples: DataFrame, distinct_sets: DataFrame, least: Fraction
) -> DataFrame:
    """Return the distinct sets whose sampled shingles do not rule out a match."""
    unique_samples, possible_duplicates = split_by_bloom_filter(
        samples, distinct_sets.filter("n_docs > 1"), "digest"
    )
    deduplicated = unique_samples.union(
        possible_duplicates.join(distinct_sets, expr("row_no = set_id"), "left_semi")
    )
    unique_counts = (
        deduplicated.select(explode("shingles").alias("shingle"), "row_no")
        .groupBy("shingle")
        .agg(F.min("row_no").alias("set_id"), count("*").alias("n_sets"))
        .filter("n_sets = 1")
        .groupBy("set_id")
        .agg(count("*").alias("n_alone"))
    )
    max_overlap = col("size") - zeroifnull("n_alone")
    return (
        distinct_sets.filter("size > 0")
        .join(unique_counts, "set_id", "left")
        .filter(_can_reach_threshold(max_overlap, least))
    )


def _build_full_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Recompute shingles without sampling, using one text per candidate set."""
    candidate_keys = candidates.select("key", "set_id", "size")
    _, candidate_texts = split_by_bloom_filter(
        texts.drop("doc_id"), candidate_keys, "key"
    )
    deduplicated = candidate_texts.dropDuplicates(["key"]).join(candidate_keys, "key")
    return _compute_shingles(deduplicated, width, Fraction(1)).select(
        "set_id", "size", "shingles"
    )


def _find_shared_shingles(sets: DataFrame) -> DataFrame:
    """Return the frequency ``n_sets`` and ``hub`` (a containing set) of each set's shared shingles.

    For hot shingles, both are estimated from a row sample to avoid sending all their rows to one
    task. Matches are unaffected: the two values only need to be consistent for each shingle.
    """
    exploded = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    sample = exploded.filter(
        xxhash64("set_id", "shingle") % ROWS_PER_PROBE == 0
    ).groupBy("shingle")
    estimates = sample.agg(
        (count("*") * ROWS_PER_PROBE).alias("n"), F.min("set_id").alias("first")
    )
    hot_shingles = estimates.filter(col("n") > ROWS_PER_SALT).orderBy(
        desc("n"), "shingle"
    )
    shingle_window = Window.partitionBy("shingle", when(isnotnull("n"), col("set_id")))
    return (
        exploded.join(broadcast(hot_shingles.limit(MAX_HOT_KEYS)), "shingle", "left")
        .select(
            "set_id",
            "size",
            coalesce("n", count("*").over(shingle_window)).alias("n_sets"),
            coalesce("first", F.min("set_id").over(shingle_window)).alias("hub"),
        )
        .filter("n_sets > 1")
    )


def _join_shingles(
    members: DataFrame, sets: DataFrame, filter_keys: DataFrame
) -> DataFrame:
    """Join members to their shingle sets, using a Bloom filter to avoid shuffling unrelated sets.

    ``filter_keys`` must contain every ``set_id`` in ``members``.
    """
    return members.join(
        split_by_bloom_filter(sets.drop("size"), filter_keys, "set_id")[1], "set_id"
    )


def _build_routes(sets: DataFrame, least: Fraction) -> DataFrame:
    """Compute each candidate set's blocking keys (``hubs``, ``clan``) and ``typical`` score.

    With shingles ordered by ascending frequency, two sets' entire overlap lies at or after their
    first shared shingle. ``hubs`` covers a set's prefix, the shingles early enough to leave the
    required overlap, so matching sets always share a hub. ``is_fringe`` marks sets that share too
    few shingles to match a set of their own size; two such sets never match.
    """
    shingle_groups = _find_shared_shingles(sets).groupBy(
        "set_id", "size", "n_sets", "hub"
    )
    size = col("size")
    suffix_window = Window.partitionBy("set_id").orderBy(desc("n_sets"), desc("hub"))
    return (
        shingle_groups.count()
        .withColumn(
            "is_early", _can_reach_threshold(F.sum("count").over(suffix_window), least)
        )
        .withColumn(
            "n_at_hub", F.sum("count").over(Window.partitionBy("set_id", "hub"))
        )
        .groupBy("set_id", "size")
        .agg(
            collect_set(when(col("is_early"), col("hub"))).alias("hubs"),
            max_by("hub", struct("n_at_hub", "hub")),
            F.sum(col("count") * log("n_sets")) / size,
            ~meets_jaccard_threshold(F.sum("count"), size, size, least),
        )
        .toDF("set_id", "size", "hubs", "clan", "typical", "is_fringe")
        .filter(F.size("hubs") > 0)
    )


def _assign_cells(
    members: DataFrame, key: str, sets_per_cell: int, *more: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute the number of cells per ``key`` and assign each member to a ``cell`` by hash."""
    n_cells = ceil(
        greatest(count("*") / sets_per_cell, F.sum("size") / SHINGLES_PER_CELL)
    )
    totals = members.groupBy(key).agg(
        count("*").alias("n_sets"), n_cells.alias("n_cells"), *more
    )
    with_totals = salted_lookup(members, totals, key, "n_sets", spread_by="set_id")
    return totals, with_totals.withColumn("cell", pmod(xxhash64("set_id"), "n_cells"))


def _get_shingle_arrays(group: pa.Table) -> list[np.ndarray]:
    return [shingles.values.to_numpy() for shingles in group["shingles"]]


def _search_clusters(
    routes: DataFrame, sets: DataFrame, least: Fraction, sets_per_cell: int
) -> DataFrame:
    """Assign one ``label`` to connected sets in each cell, propagating the cluster anchor's id."""

    def label_cell(cell: pa.Table) -> Columns:
        cell = cell.sort_by([("typical", "descending"), ("set_id", "descending")])
        ids = cell["set_id"].to_numpy()
        labels = merge_similar_labels(_get_shingle_arrays(cell), ids, least)
        is_anchored = labels == labels[0]
        label_columns = {
            "label": np.where(is_anchored, ids[0], labels),
            "is_anchored": is_anchored,
        }
        return dict(zip(cell.column_names, cell.columns)) | label_columns

    anchor = max_by("set_id", struct("typical", "set_id")).alias("anchor")
    _, assignments = _assign_cells(routes.drop("hubs"), "clan", sets_per_cell, anchor)
    all_cells = sequence(lit(0), col("n_cells") - 1)
    cells = when(expr("set_id = anchor"), all_cells).otherwise(array("cell"))
    members = _join_shingles(assignments, sets, routes).withColumn(
        "cell", explode(cells)
    )
    schema = """
        set_id bigint, size bigint, is_fringe boolean, clan bigint, cell bigint, label bigint,
        is_anchored boolean
    """
    labelled = map_groups(members, ["clan", "cell"], label_cell, schema)
    return labelled.filter("NOT (is_anchored AND set_id = label AND cell > 0)")


def _size_band(least: Fraction) -> Column:
    """Bucket set sizes on a log scale so that matching sets fall in the same or adjacent bands."""
    return floor(log("size") / math.log(1.01 / least))


def _search_neighbourhoods(
    cluster_labels: DataFrame,
    routes: DataFrame,
    sets: DataFrame,
    least: Fraction,
    sets_per_cell: int,
) -> DataFrame:
    """Return each set's final ``label`` after merging matches between sets not yet compared."""

    def has_multiple_values(col_name: str) -> Column:
        return F.min(col_name) != F.max(col_name)

    members = (
        cluster_labels.join(
            routes.select("set_id", explode("hubs").alias("hub")), "set_id"
        )
        .withColumn(
            "upper_band", explode(array(_size_band(least), _size_band(least) + 1))
        )
        .withColumn("peers", struct("hub", "upper_band"))
    )
    is_divided = has_multiple_values("label") & (
        has_multiple_values("clan") | has_multiple_values("cell")
    )
    peer_stats = members.groupBy("peers").agg(
        count("*").alias("n"), is_divided.alias("is_divided")
    )
    with_stats = salted_lookup(
        members, materialise(peer_stats, "peers"), "peers", "n", spread_by="set_id"
    )
    unresolved = with_stats.filter("is_divided").select(
        "hub", "set_id", "size", "is_fringe", "label"
    )
    unresolved = materialise(unresolved.distinct(), "divided-neighbourhoods")
    if unresolved.isEmpty():
        return cluster_labels.select("set_id", "label")

    def find_label_merges(cell_pair: pa.Table) -> Columns:
        cell_pair, n_probes = _order_probe_first(cell_pair)
        old_labels = cell_pair["label"].to_numpy()
        new_labels = merge_similar_labels(
            _get_shingle_arrays(cell_pair), old_labels, least, n_probes
        )
        return dict(
            zip(("label", "merged"), np.unique([old_labels, new_labels], axis=1))
        )

    cell_pairs = _meetings(unresolved, sets, least, sets_per_cell)
    label_edges = map_groups(
        cell_pairs, ["meeting"], find_label_merges, "label bigint, merged bigint"
    )
    label_mapping = connected_components(label_edges).toDF("label", "merged")
    return cluster_labels.join(label_mapping, "label", "left").select(
        "set_id", coalesce("merged", "label").alias("label")
    )


def _meetings(
    members: DataFrame, sets: DataFrame, least: Fraction, sets_per_cell: int
) -> DataFrame:
    """Assign sets to cells, and a ``meeting`` id to each cell pair that may contain a new match.

    Matching sets fall in the same or adjacent size bands. A ``crowd`` is a group that needs no
    internal comparisons: either many sets with the same label, or the remaining ``is_fringe`` sets.
    Each such group gets its own cells, which are never paired with each other.
    """
    members = members.withColumn("alike", struct("hub", "label"))
    label_counts = members.groupBy("alike").agg(count("*").alias("n_alike"))
    exclusion_group = when(col("n_alike") >= sets_per_cell, col("label")).when(
        col("is_fringe"), -1
    )
    stratum = struct(
        "hub", _size_band(least).alias("band"), exclusion_group.alias("crowd")
    )
    members = salted_lookup(members, label_counts, "alike", "n_alike", "set_id")
    members = materialise(members.withColumn("stratum", stratum), "strata")
    strata, assignments = _assign_cells(members, "stratum", sets_per_cell)

    cell_key = struct(
        "stratum.hub", "stratum.band", "stratum.crowd", col("cell").alias("number")
    )
    cells = strata.withColumn("cell", explode(sequence(lit(0), col("n_cells") - 1)))
    lower_cells = cells.select(
        cell_key.alias("low"), explode(lit([0, 1])).alias("step")
    )
    cell_pairs = lower_cells.join(
        cells.select(cell_key.alias("high")),
        expr("low.hub = high.hub AND low.band + step = high.band AND low <= high"),
    ).filter("(low.crowd = high.crowd) IS NOT TRUE")
    exploded_pairs = with_row_numbers(cell_pairs, "cell-pairs").select(
        col("row_no").alias("meeting"),
        posexplode(array_distinct(array("high", "low"))).alias("side", "cell"),
    )
    cell_members = assignments.select(cell_key.alias("cell"), "set_id", "label")
    return (
        _join_shingles(cell_members, sets, members)
        .join(exploded_pairs, "cell")
        .drop("cell")
    )


def _order_probe_first(cell_pair: pa.Table) -> tuple[pa.Table, int]:
    """Return the rows sorted probe side first, and the probe row count (0 for a cell self-join)."""
    return (
        cell_pair.sort_by([("side", "descending")]),
        pc.sum(cell_pair["side"]).as_py(),
    )
