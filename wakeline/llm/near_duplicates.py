"""MinHash near-duplicate detection that scales with the number of documents rather than pairs.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Signatures are split into LSH bands, and documents that match on a band share a bucket.
3. Each bucket member is paired with the bucket's most central member (its hub). Pairs are filtered
   by signature and verified on their full shingle sets. The edges form connected components.
4. A bucket whose non-hub members still span several components may contain more edges. Its
   documents are paired on their rarest shared passages (prefix filtering, which has no false
   negatives), and those pairs are filtered and verified in the same way.
5. A passage that is in the prefix of too many documents generates no pairs. Such clusters of
   templated texts are compared in bounded tiles, which emit only spanning edges.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.limits import Limit
from wakeline.llm.components import (
    connected_components,
    merge_components,
    with_components,
)
from wakeline.llm.joins import salted_join
from wakeline.llm.scratch import ScratchDirectory
from wakeline.llm.shingles import MinHashConfig, shingle_documents, sketch_documents
from wakeline.llm.tiles import merge_components_by_tiles
from wakeline.operators.skew import lookup_join
from wakeline.workspace import materialize

# Passages in more documents than this are compared in tiles, not pairs. Both find every edge.
MAX_PAIRWISE_DOCUMENTS = Limit("spark.wakeline.maxPairedHolders", 16)


def group_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of near duplicates.

    Returns, for each row, ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id)
    and ``kept`` (whether the document has that id). The full text is used, with ASCII lowercasing.

    Null or blank text has no shingles and forms its own group. Rows with the same id are treated
    as one document. A row with a null id matches nothing, has no component and is kept.
    """
    with ScratchDirectory(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.store(sketch_documents(docs, settings))
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        exact_duplicates = scratch.store(_find_exact_duplicates(valid_sketches))
        unique_sketches = lookup_join(
            valid_sketches, exact_duplicates, ["doc_id", "digest"], "left_anti"
        )
        verifier = _PairVerifier(docs, valid_sketches, settings, scratch)

        members = scratch.store(
            _pair_with_hubs(
                scratch.store(_find_candidate_buckets(unique_sketches, settings))
            )
        )
        edges = verifier.links(members.select("hub", "doc_id"))
        components = connected_components(
            edges.union(exact_duplicates.select("doc_id", "original")), scratch
        )

        shingle_sets = verifier.sets_of(_find_unresolved_ids(members, components))
        min_percent = settings.min_percent
        prefixes = scratch.store(
            _apply_prefix_filter(
                with_components(shingle_sets, components), min_percent, scratch
            )
        )
        extra_edges = verifier.links(
            _generate_candidate_pairs(prefixes.filter("NOT crowded"), min_percent)
        )
        if (hot_prefixes := prefixes.filter("crowded")).isEmpty():
            components = merge_components(components, extra_edges, scratch)
        else:
            components = merge_components_by_tiles(
                hot_prefixes,
                shingle_sets,
                components,
                extra_edges,
                min_percent,
                scratch,
            )

        result = with_components(sketches.select("doc_id", "n_shingles"), components)
        return materialize(result.withColumn("kept", F.expr("doc_id <=> component_id")))


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of the documents that ``group_near_duplicates`` marks as ``kept``.

    Rows with the same id and text are deduplicated deterministically.
    """
    id_counts = group_near_duplicates(docs, settings).groupBy("doc_id", "kept").count()
    affected_ids = materialize(id_counts.filter("NOT kept OR count > 1"))
    packed = docs.select(F.struct("*").alias("doc"), "doc_id")
    unaffected = lookup_join(
        packed, affected_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    duplicates = lookup_join(
        packed, affected_ids.filter("kept").select("doc_id"), ["doc_id"], "left_semi"
    )
    deduplicated = duplicates.groupBy("doc_id", "doc.text").agg(
        F.expr("min_by(doc, to_json(doc)) AS doc")
    )
    return unaffected.select("doc.*").union(deduplicated.select("doc.*"))


class _PairVerifier:
    """Verifies candidate pairs, computing full shingle sets only for documents that need them."""

    def __init__(
        self,
        docs: DataFrame,
        sketches: DataFrame,
        settings: MinHashConfig,
        scratch: ScratchDirectory,
    ) -> None:
        self._texts = docs.select("doc_id", "text")
        self._signatures = sketches.select("doc_id", "signature")
        self._settings, self._scratch = settings, scratch

    def sets_of(self, ids: DataFrame) -> DataFrame:
        """Compute, store and return the ``shingles`` of the documents with these ids."""
        texts = lookup_join(
            self._texts, ids.toDF("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        return self._scratch.store(shingle_documents(texts, self._settings))

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the id pairs that are near duplicates. The first id may be heavily skewed."""
        n_minima = self._settings.n_minima
        min_percent = self._settings.min_percent
        # A margin of 4.5 standard deviations misses fewer than 1 in 100,000 pairs at the threshold.
        expected_matches = n_minima * min_percent / 100
        min_matches = expected_matches - 4.5 * math.sqrt(
            expected_matches * (1 - min_percent / 100)
        )
        n_matches = "size(array_remove(zip_with(of_a, of_b, (x, y) -> x = y), false))"
        signature_pairs = _join_pair_values(
            pairs.toDF("a", "b").distinct(), self._signatures
        )
        candidates = self._scratch.store(
            signature_pairs.filter(f"{n_matches} >= {min_matches}").select("a", "b")
        )

        shingle_sets = self.sets_of(candidates.select(F.explode(F.array("a", "b"))))
        # Jaccard threshold, where the union size is the sum of both sizes minus the intersection.
        overlap = "size(array_intersect(of_a, of_b))"
        total_size = "(size(of_a) + size(of_b))"
        is_similar = (
            f"{100 + min_percent}L * {overlap} >= {min_percent}L * {total_size}"
        )
        return (
            _join_pair_values(candidates, shingle_sets)
            .filter(f"size(of_a) > 0 AND {is_similar}")
            .select("a", "b")
        )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    with_a = salted_join(pairs, values.toDF("a", "of_a"), "a", salt_by="b")
    return with_a.join(values.toDF("b", "of_b").hint("merge"), "b")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Find documents with the same shingle set as an ``original`` that has a smaller id."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id")
    )
    duplicate_digests = id_ranges.filter("original < `max(doc_id)`").select(
        "digest", "original"
    )
    joined = lookup_join(
        sketches.select("doc_id", "digest"), duplicate_digests, ["digest"], "inner"
    )
    return joined.filter("doc_id != original")


def _find_candidate_buckets(sketches: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return the members of each LSH ``bucket`` that has at least two.

    ``company`` is the total size of all such buckets that the document belongs to.
    """
    band_rows = settings.band_rows
    bucket = f"xxhash64(band, slice(signature, band * {band_rows} + 1, {band_rows})) AS bucket"
    bands = sketches.selectExpr(
        "*", f"explode(sequence(0, {settings.bands - 1})) AS band"
    )
    members = bands.selectExpr("doc_id", bucket)
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("company")
    return lookup_join(members, shared_buckets, ["bucket"], "inner").select(
        "bucket", "doc_id", centrality
    )


def _pair_with_hubs(members: DataFrame) -> DataFrame:
    """Pair each bucket's ``hub`` with its other members.

    The hub is the member with the highest ``company``. It is the most representative of the group,
    so it is the most likely to match the others.
    """
    hubs = members.groupBy("bucket").agg(
        F.expr("max(struct(company, doc_id)).doc_id AS hub")
    )
    joined = lookup_join(members, hubs, ["bucket"], "inner")
    return joined.filter("doc_id != hub").select("bucket", "doc_id", "hub")


def _find_unresolved_ids(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ids in buckets whose non-hub members still span multiple components."""
    spans_components = F.expr("min(component_id) < max(component_id) AS several")
    buckets = (
        with_components(members, components)
        .groupBy("bucket")
        .agg(spans_components)
        .filter("several")
    )
    return lookup_join(members, buckets, ["bucket"], "left_semi").select("doc_id")


def _find_shared_passages(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per document and ``passage`` shared with another component.

    A passage groups all shingles that occur in exactly the same documents. ``reach`` is the
    cumulative count of the document's shingles in this passage and all more frequent ones.
    """
    doc_shingles = shingle_sets.selectExpr(
        "doc_id",
        "component_id",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        F.expr("min(component_id) < max(component_id) AS several"),
        F.expr("count(*) AS n_holders"),
        F.expr("sum(hash(doc_id)) AS holders"),
    )
    shared = lookup_join(
        doc_shingles,
        shingle_stats.filter("several").drop("several"),
        ["shingle"],
        "inner",
    )
    passage = F.xxhash64("n_holders", "holders").alias("passage")
    passages = shared.groupBy(
        "doc_id", "component_id", "size", "n_holders", passage
    ).count()
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("n_holders"), "passage"
    )
    cumulative_count = F.sum("count").over(frequency_window).alias("reach")
    return passages.select(
        "passage", "component_id", "doc_id", "size", cumulative_count
    )


def _meets_threshold_sql(overlap: str, total_size: str, min_percent: int) -> str:
    """Build a SQL Jaccard threshold test from two sets' ``overlap`` and the sum of their sizes."""
    return f"{100 + min_percent} * {overlap} >= {min_percent} * ({total_size})"


def _apply_prefix_filter(
    shingle_sets: DataFrame, min_percent: int, scratch: ScratchDirectory
) -> DataFrame:
    """Keep the ``_find_shared_passages`` rows that can be a matching pair's rarest shared passage.

    The overlap of two documents is at most the lower ``reach`` of their rarest shared passage. A
    widely quoted passage is therefore dropped unless it makes up most of a document. Each row also
    has the passage's smallest remaining id (``first``) and whether its document count exceeds
    ``MAX_PAIRWISE_DOCUMENTS`` (``crowded``).
    """
    prefixes = scratch.store(
        _find_shared_passages(shingle_sets).filter(
            _meets_threshold_sql("reach", "size + reach", min_percent)
        )
    )
    # The smaller document of a match would also meet the threshold against one of its own size.
    has_smaller_side = (
        f"bool_or({_meets_threshold_sql('reach', '2 * size', min_percent)})"
    )
    passage_stats = prefixes.groupBy("passage").agg(
        F.expr(
            f"min(component_id) < max(component_id) AND {has_smaller_side} AS may_link"
        ),
        F.expr(
            f"count(*) > {MAX_PAIRWISE_DOCUMENTS.of(shingle_sets.sparkSession)} AS crowded"
        ),
        F.min("doc_id").alias("first"),
    )
    return lookup_join(
        prefixes,
        passage_stats.filter("may_link").drop("may_link"),
        ["passage"],
        "inner",
    )


def _generate_candidate_pairs(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Pair documents in different components that share a passage and may meet the threshold."""
    left = prefixes.select("passage", "component_id", "doc_id", "size", "reach")
    right = left.toDF(
        "passage", "other_component", "other_id", "other_size", "other_reach"
    )
    may_match = _meets_threshold_sql(
        "least(reach, other_reach)", "size + other_size", min_percent
    )
    pairs = left.join(right.hint("merge"), "passage")
    cross_component_pairs = pairs.filter(
        "doc_id < other_id AND component_id != other_component"
    )
    return cross_component_pairs.filter(may_match).select("doc_id", "other_id")
