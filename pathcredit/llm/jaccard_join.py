"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The join works in the Jaccard metric space. Pivots partition a region into Voronoi regions, and
documents within the triangle-inequality window of a boundary are replicated across it. Regions are
split recursively: by Spark while they are too large for one task, then within the task.

Pivots cannot separate unrelated documents, since those are all at a distance of nearly 1. The
initial regions therefore come from prefix filtering on rare shingles, which loses no links.
Documents with too many unshared shingles are pruned, and identical sets are deduplicated before
the join.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from pathcredit.llm import arrays, components, corpus, jaccard_space
from pathcredit.llm.jaccard_space import JaccardSpace, shingle_sets
from pathcredit.session import get_shuffle_partitions

# A region's load is its shingle count plus this overhead per set, which also bounds the link matrix.
SET_LOAD = 2048

_CHUNK_BYTES = 1 << 19
# Each split level uses two bits of the ``marks`` bitmask, and each side of a tile uses one.
_MAX_LEVELS = 16
_TILE_BIT = 2 * _MAX_LEVELS
_MEMBER = ("region", "node", "copies", "shingles", "earlier", "typical", "marks")


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    region_load: int = 1024 * SET_LOAD,
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) into connected components of near-duplicates.

    Text is split on ASCII whitespace, with A to Z lower-cased. A document's set holds its distinct
    shingles of ``width`` words, as 64-bit hashes; a shorter text is one shingle. Two documents are
    linked if their Jaccard similarity is at least ``threshold``.

    Returns, for every input row, ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the
    smallest id in the group), ``kept`` (whether the row is the group's representative) and, with
    ``count_links``, ``n_links``. Counting links compares all near-duplicates of a text pairwise.
    Without it, documents linked to the same pivot need no comparison.

    Null texts and texts without words have no shingles and no links. Rows that share an id are
    separate documents; duplicate rows are linked and get the same result. A null id represents
    its group only if there is no other id. Other columns are ignored, and empty input returns an
    empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    space = JaccardSpace(Fraction(threshold).limit_denominator(10**6))
    texts = corpus.select_texts(docs)
    with corpus.working_tables(docs.sparkSession, coalesce_small=True) as save:
        unshared_counts = save(_count_unshared_shingles(texts, width, space))
        rows = save(
            _shingle_documents(
                texts.join(unshared_counts, "doc_id", "left"), width, space
            )
        )
        sets = save(_distinct_sets(rows))
        members = _build_initial_regions(sets, space, save)
        regions, pivot_links = _split_regions(
            members, space, region_load, not count_links, save
        )
        matches = save(_join_regions(regions, space))
        roots = components.find_component_roots(
            matches.select("node", "partner").union(pivot_links), save
        )
        labeled_docs = _label_duplicates(
            rows, _assign_groups(sets, roots, matches, save)
        )
        return corpus.stored(
            labeled_docs if count_links else labeled_docs.drop("n_links")
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate group, keeping all columns."""
    groups = jaccard_join(docs, width, threshold, count_links=False)
    return corpus.select_distinct_rows(docs, groups.filter("kept"))


def _count_unshared_shingles(
    texts: DataFrame, width: int, space: JaccardSpace
) -> DataFrame:
    """For each row with a unique id, compute a lower bound on its shingles found in no other row.

    Counting only part of the hash range is enough to show that a typical document has too many
    to match any other.
    """
    cutoff = min(2**63 - 1, int((space.radius + 0.15) * 2**64) - 2**63)

    def emit_postings(batches: arrays.Batches) -> arrays.Batches:
        for chunk in arrays.split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
            sets = shingle_sets(arrays.to_utf8_bytes(chunk["text"]), width)
            sampled = [hashes[: hashes.searchsorted(cutoff)] for hashes in sets]
            ids = chunk["doc_id"].take(
                np.repeat(np.arange(len(sampled)), [len(v) for v in sampled])
            )
            yield pa.record_batch({"doc_id": ids, "shingle": np.concatenate(sampled)})

    unshared_shingles = (
        texts.select("doc_id", "text")
        .mapInArrow(emit_postings, "doc_id long, shingle long")
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
    )
    return (
        unshared_shingles.selectExpr("doc_id", "false AS is_row")
        .union(texts.selectExpr("doc_id", "true"))
        .groupBy("doc_id")
        .agg(expr("count_if(NOT is_row) AS private"), expr("count_if(is_row) AS rows"))
        .filter("rows = 1")
        .drop("rows")
    )


def _shingle_documents(texts: DataFrame, width: int, space: JaccardSpace) -> DataFrame:
    """Return each row's shingle count, plus its shingle set and digest if it could have a link."""

    def shingle_batches(batches: arrays.Batches) -> arrays.Batches:
        for chunk in arrays.split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
            sets = shingle_sets(arrays.to_utf8_bytes(chunk["text"]), width)
            candidate_sets = [
                (
                    hashes
                    if len(hashes) and num_unshared <= space.slack(len(hashes))
                    else None
                )
                for hashes, num_unshared in zip(
                    sets, chunk["private"].fill_null(0).to_pylist()
                )
            ]
            digests = [
                None if s is None else xxhash.xxh3_128_digest(s) for s in candidate_sets
            ]
            yield (
                chunk.select(corpus.ROW)
                .append_column(
                    "size", pa.array([len(hashes) for hashes in sets], pa.int64())
                )
                .append_column("digest", pa.array(digests, pa.binary()))
                .append_column(
                    "shingles", pa.array(candidate_sets, pa.list_(pa.int64()))
                )
            )

    schema = f"{corpus.ROW_SCHEMA}, size long, digest binary, shingles array<long>"
    return texts.mapInArrow(shingle_batches, schema)


def _distinct_sets(rows: DataFrame) -> DataFrame:
    first_row = F.min(struct(isnull("doc_id").alias("nameless"), *corpus.ROW))
    return (
        rows.filter(isnotnull("digest"))
        .groupBy("digest", "size")
        .agg(
            first_row.alias("first"),
            count("*").alias("copies"),
            expr("first(shingles) shingles"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _build_initial_regions(
    sets: DataFrame, space: JaccardSpace, save: corpus.Save
) -> DataFrame:
    """Assign sets to overlapping regions so that every linked pair shares at least one.

    Uses prefix filtering: with shingles ordered from rare to common, linked sets share one among
    the first ``slack + 1`` of each. The first set containing a shingle is the pivot of a region,
    and each set is assigned to the regions of its prefix shingles. ``earlier`` lists the set's
    preceding regions, and ``typical`` is high if many of its shingles occur in many other sets.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("pivot")
    )
    shingle_groups = corpus.join_lookup(
        postings, save(shingle_stats.filter("holders > 1")), "shingle"
    )
    shingle_groups = shingle_groups.groupBy("node", "size", "holders", "pivot").count()
    frequency_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("pivot")
    )
    threshold = space.threshold
    assignments = save(
        shingle_groups.withColumn("from_here", F.sum("count").over(frequency_window))
        .filter(
            col("from_here") * threshold.denominator
            >= col("size") * threshold.numerator
        )
        .groupBy("node")
        .agg(
            expr("sort_array(collect_set(pivot)) AS pivots"),
            expr("max(from_here * ln(holders)) AS typical"),
        )
        .selectExpr(
            "*", "pivots[0] AS earliest", "posexplode(pivots) AS (place, pivot)"
        )
        .selectExpr(
            "node", "pivot", "earliest", "typical", "slice(pivots, 1, place) AS earlier"
        )
    )
    # A region is redundant if all its members already share one earlier region.
    adds_pairs = "count(*) > 1 AND (min(earliest) < max(earliest) OR min(earliest) = pivot) AS adds"
    required_pivots = assignments.groupBy("pivot").agg(expr(adds_pairs)).filter("adds")
    return (
        corpus.join_lookup(assignments, required_pivots, "pivot")
        .join(sets, "node")
        .withColumns(
            {"region": col("pivot").cast("string"), "marks": lit(0).cast("long")}
        )
        .select(
            *_MEMBER,
            expr("bigint(NULL) AS partner"),
            expr("bigint(NULL) AS parent_load"),
        )
    )


def _split_regions(
    members: DataFrame,
    space: JaccardSpace,
    max_load: int,
    use_pivot_links: bool,
    save: corpus.Save,
) -> tuple[DataFrame, DataFrame]:
    """Split regions until each fits in one task. Return the regions and the pivot links used.

    A region that barely shrinks after a pivot split is a dense cluster, and is tiled instead.
    """
    load = size("shingles") + SET_LOAD
    final_regions, links = [], []
    for level in range(_MAX_LEVELS + 1):
        members = save(members)
        links.append(members.filter(isnotnull("partner")).select("node", "partner"))
        region_loads = members.groupBy("region").agg(
            F.sum(load).alias("load"),
            F.sum(when(isnull("partner"), load)).alias("loose_load"),
        )
        large_regions = save(region_loads.filter(col("load") > max_load))
        if large_regions.isEmpty():
            final_regions.append(members.select(*_MEMBER))
            break
        members_with_load = corpus.join_stored_lookup(
            members, large_regions, "region", "left"
        )
        is_dense = expr(
            f"(load > 0.8 * parent_load) IS TRUE OR {level} = {_MAX_LEVELS}"
        )
        final_regions.append(members_with_load.filter(isnull("load")).select(*_MEMBER))
        oversized = members_with_load.filter(isnotnull("load"))
        final_regions.append(_tile_dense_regions(oversized.filter(is_dense), max_load))
        members = _split_by_pivots(
            oversized.filter(~is_dense), space, max_load, level, use_pivot_links
        )
    return functools.reduce(DataFrame.union, final_regions), functools.reduce(
        DataFrame.union, links
    )


def _split_by_pivots(
    members: DataFrame,
    space: JaccardSpace,
    max_load: int,
    level: int,
    use_pivot_links: bool,
) -> DataFrame:
    """Split each region around pivots sampled from it. The sample is replicated to every slice.

    Half the sample is chosen by highest ``typical`` score, so that a text with many
    near-duplicates becomes their pivot.
    """
    sample_hash = xxhash64("node", lit(level))
    candidate = struct("node", "shingles")
    bucket_samples = array(
        min_by(candidate, sample_hash), max_by(candidate, struct("typical", "node"))
    )
    sample = (
        members.groupBy(
            "region", "load", pmod(sample_hash, lit(jaccard_space.PIVOT_SAMPLE))
        )
        .agg(bucket_samples.alias("drawn"))
        .select(
            col("region").alias("parent"),
            inline("drawn"),
            explode(sequence(lit(0), ceil(col("load") / max_load) - 1)).alias("slice"),
        )
    )
    parent_members = members.select(
        *_MEMBER, "partner", col("load").alias("parent_load")
    )

    def assign_to_pivots(rows: pa.Table, candidates: pa.Table) -> pa.Table:
        rows, candidates = rows.drop_columns("slice"), candidates.sort_by("node")
        if not len(rows):
            return rows
        pivots = candidates.take(
            space.choose_pivots(_to_numpy_sets(candidates["shingles"]))
        )
        distances, linked = space.compare(
            _to_numpy_sets(rows["shingles"]), _to_numpy_sets(pivots["shingles"])
        )
        is_primary, is_replica = space.regions(distances)
        row_idx, pivot_idx = np.nonzero(is_primary | is_replica)
        has_pivot_link = linked[row_idx, pivot_idx] & use_pivot_links
        assigned = rows.take(row_idx)
        updates = {
            "region": pa.array([f"{rows['region'][0]}/{i}" for i in pivot_idx]),
            "marks": assigned["marks"].to_numpy()
            | (is_replica[row_idx, pivot_idx] + 2 * has_pivot_link) << (2 * level),
            "partner": pa.array(
                pivots["node"].to_numpy()[pivot_idx], mask=~has_pivot_link
            ),
        }
        return pa.table(
            {name: updates.get(name, assigned[name]) for name in rows.column_names}
        )

    sliced = parent_members.withColumn(
        "slice", expr(f"pmod(hash(node), ceil(parent_load / {max_load}))")
    )
    cogrouped = sliced.groupBy("region", "slice").cogroup(
        sample.groupBy("parent", "slice")
    )
    return cogrouped.applyInArrow(assign_to_pivots, parent_members.schema.toNullable())


def _tile_dense_regions(members: DataFrame, max_load: int) -> DataFrame:
    """Split dense regions into slice pairs, skipping pairs where both are linked to the pivot."""
    slice_load = max(1, max_load // 2)
    side_bit = f"CASE WHEN own = other THEN 0 ELSE shiftleft(1L, {_TILE_BIT} + int(own < other)) END"
    return (
        members.filter(isnotnull("loose_load"))
        .withColumn("loose", ceil(col("loose_load") / slice_load))
        .withColumn("tied", ceil((col("load") - col("loose_load")) / slice_load))
        .selectExpr(
            "*",
            "nvl2(partner, loose + pmod(hash(node), tied), pmod(hash(node), loose)) AS own",
            "explode(sequence(0, loose + nvl2(partner, 0, tied) - 1)) AS other",
        )
        .withColumn(
            "region",
            expr("concat_ws('#', region, least(own, other), abs(own - other))"),
        )
        .withColumn("marks", expr(f"marks | {side_bit}"))
        .select(*_MEMBER)
    )


def _join_regions(regions: DataFrame, space: JaccardSpace) -> DataFrame:
    """Return, per set and leaf region, a set in the same component and the linked document count."""
    schema = pa.schema({"node": pa.int64(), "partner": pa.int64(), "links": pa.int64()})

    def join_region(region: pa.Table) -> Iterator[tuple[int, int, int]]:
        nodes, copies, marks = (
            region[name].to_numpy() for name in ("node", "copies", "marks")
        )
        earlier_regions = _to_numpy_sets(region["earlier"])
        for members, linked in space.join(
            _to_numpy_sets(region["shingles"]), marks, _TILE_BIT + 2
        ):
            local_roots = nodes[members][jaccard_space.label_components(linked)]
            is_new_pair = (
                jaccard_space.intersection_sizes([earlier_regions[i] for i in members])
                == 0
            )
            matches = np.stack(
                [nodes[members], local_roots, (linked & is_new_pair) @ copies[members]]
            )
            yield from matches.T[linked.any(axis=1)].tolist()

    def join_partition(batches: arrays.Batches) -> arrays.Batches:
        matches = (
            row
            for region in arrays.iter_group_tables(batches, "region")
            for row in join_region(region)
        )
        return arrays.to_batches(matches, schema)

    num_partitions = get_shuffle_partitions(regions.sparkSession)
    sorted_regions = regions.repartition(num_partitions, "region").sortWithinPartitions(
        "region", "node"
    )
    return sorted_regions.mapInArrow(
        join_partition, "node long, partner long, links long"
    )


def _assign_groups(
    sets: DataFrame, roots: DataFrame, matches: DataFrame, save: corpus.Save
) -> DataFrame:
    """Map each set's digest to its link count and its group's representative row (``first``)."""
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    assignments = save(
        sets.join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "first",
            "nvl(root, node) root",
            "nvl(links, 0) + copies - 1 n_links",
        )
    )
    representatives = assignments.groupBy("root").agg(F.min("first").alias("first"))
    return corpus.join_lookup(assignments.drop("first"), representatives, "root")


def _label_duplicates(rows: DataFrame, groups: DataFrame) -> DataFrame:
    base_cols = (*corpus.ROW, "size AS n_shingles")
    grouped = corpus.join_lookup(
        rows.filter(isnotnull("digest")), groups, "digest"
    ).selectExpr(
        *base_cols,
        "first.doc_id AS component_id",
        "first.doc_id <=> doc_id AND first.text_hash = text_hash AS kept",
        "n_links",
    )
    return grouped.union(
        rows.filter(isnull("digest")).selectExpr(*base_cols, "doc_id", "true", "0L")
    )


def _to_numpy_sets(list_column: pa.ChunkedArray) -> list[np.ndarray]:
    return [list_scalar.values.to_numpy() for list_scalar in list_column]
