"""Cluster near-duplicate documents using MinHash LSH, sequential Bayesian pruning and exact verification.

Only the connected components are needed, so a bucket's full list of pairs is never generated:

1. Deduplicate identical shingle sets.
2. Compare each set with the first set (the leader) of each of its buckets. This takes linear time and connects a
   near-duplicate cluster of any size.
3. In buckets that still span several components, prune sets that share too few shingles with other components to
   form an edge. This is also linear, and empties the buckets caused by boilerplate.
4. Compare the remaining sets outside a bucket's largest component with all other sets in the bucket, in tiles of
   bounded size. No candidates are skipped.

Only signatures are shuffled to the tiles at first. Texts are joined in just for the pairs that pass signature pruning.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, expr, monotonically_increasing_id

from cohortwise.functions.columns import double, named_exprs
from cohortwise.llm.corpus import (
    ROW_KEY,
    VALID_TEXT,
    map_groups,
    map_texts,
    unused_column_name,
)
from cohortwise.llm.kernels import minhash
from cohortwise.llm.kernels.minhash import SimilarityConfig
from cohortwise.operators.components import connected_components
from cohortwise.storage import MaterializeFn, scratch_tables, store

# Approximate limits on the number of sets and shingles in each of a tile's two blocks.
BLOCK_SETS = 256
BLOCK_SHINGLES = 500_000

_SKETCH_SCHEMA = "n_shingles BIGINT, digest STRUCT<high BIGINT, low BIGINT>, signature BINARY, buckets ARRAY<BIGINT>"


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Each text is represented by its set of word shingles, after splitting on ASCII whitespace and lowercasing A-Z.
    A text shorter than a shingle counts as one shingle; a text with no words has none and matches nothing. Two
    documents share an edge if their Jaccard similarity is at least the threshold. ``component_id`` is the lowest id
    in the connected component, and ``kept`` is true if that is the row's own id. Duplicate rows therefore get
    identical results, and a row with a null id is kept only if every id in its group is null.
    """
    return _assign_groups(docs, similarity).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, the earliest, per group from ``near_duplicate_groups``, even if that row is duplicated."""
    key = unused_column_name(docs, "row_key")
    canonical_keys = (
        _assign_groups(docs, similarity)
        .filter("row_key = first.row_key")
        .selectExpr(f"row_key AS {key}")
    )
    return (
        docs.withColumn(key, expr(ROW_KEY))
        .dropDuplicates([key])
        .join(canonical_keys.distinct(), key, "semi")
        .drop(key)
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's id, key and shingle count, plus the key and id of its group's earliest row as ``first``."""
    with scratch_tables(docs.sparkSession) as save:
        sketch_col = map_texts(
            partial(minhash.sketch, similarity=similarity), _SKETCH_SCHEMA
        ).alias("sketch")
        sketches = docs.select(
            *named_exprs(doc_id="bigint(doc_id)", row_key=ROW_KEY), sketch_col
        )
        sketches = save(sketches.select("doc_id", "row_key", "sketch.*"))
        shingle_sets = save(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                *named_exprs(
                    first="min(struct(row_key, doc_id))",
                    signature="first(signature)",
                    buckets="first(buckets)",
                )
            )
            .withColumn("set_id", monotonically_increasing_id())
        )
        components = _find_components(docs, shingle_sets, similarity, save)
        labelled_sets = save(
            _with_components(
                shingle_sets.select("set_id", "digest", "first"), components
            )
        )
        canonical_rows = save(
            labelled_sets.groupBy("component").agg(*named_exprs(first="min(first)"))
        )
        canonical_by_digest = labelled_sets.select("digest", "component").join(
            canonical_rows, "component"
        )
        return store(
            sketches.join(canonical_by_digest, "digest", "left").selectExpr(
                "doc_id",
                "row_key",
                "n_shingles",
                "coalesce(first, struct(row_key, doc_id)) AS first",
            )
        )


def _find_components(
    docs: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    save: MaterializeFn,
) -> DataFrame:
    """Return the connected components of the similarity graph over shingle sets.

    Per-bucket aggregates are materialized before being joined back; otherwise Spark cannot split a skewed bucket.
    """
    bands = shingle_sets.selectExpr(
        "set_id", "n_shingles", "posexplode(buckets) AS (band, bucket)"
    )
    shared_buckets = (
        bands.groupBy("bucket")
        .agg(*named_exprs(leader="min(set_id)", n_sets="count(*)"))
        .filter("n_sets > 1")
    )
    members = save(bands.join(save(shared_buckets.drop("n_sets")), "bucket"))
    candidate_keys = shingle_sets.join(
        members.select("set_id").distinct(), "set_id"
    ).select("set_id", "first.row_key")
    texts = docs.select(*named_exprs(row_key=ROW_KEY, text=VALID_TEXT)).join(
        candidate_keys, "row_key"
    )
    texts = save(texts.select("set_id", "text").distinct())

    def find_edges(bucket_members: DataFrame) -> DataFrame:
        tiles = _tiles(
            save(bucket_members),
            shingle_sets.select("set_id", "signature", "buckets"),
            save,
        )
        prune = partial(
            minhash.prune,
            similarity=similarity,
            fewest_matches=similarity.fewest_matches(),
        )
        schema = "tile BIGINT, set_id BIGINT, component BIGINT, partners ARRAY<BIGINT>"
        candidates = map_groups(tiles, "tile", prune, schema, order=["side"]).join(
            texts, "set_id"
        )
        return save(
            map_groups(
                candidates,
                "tile",
                partial(minhash.confirm, similarity=similarity),
                "a LONG, b LONG",
            )
        )

    leader_groups = members.select(
        "set_id",
        "n_shingles",
        *named_exprs(
            bucket="leader", band="0", component="set_id", settled="set_id != leader"
        ),
    )
    leader_edges = find_edges(leader_groups.distinct())
    non_leaders = save(
        _with_components(
            members.filter("set_id != leader"), connected_components(leader_edges)
        )
    )
    multi_component_buckets = save(
        non_leaders.groupBy("bucket", "component")
        .agg(*named_exprs(n_sets="count(*)", smallest="min(n_shingles)"))
        .groupBy("bucket")
        .agg(
            *named_exprs(
                largest="max_by(component, n_sets)",
                smallest="min(smallest)",
                n_components="count(*)",
            )
        )
        .filter("n_components > 1")
    )
    remaining_members = non_leaders.join(multi_component_buckets, "bucket").withColumn(
        "settled", expr("component = largest")
    )
    remaining_members = _prune_candidates(remaining_members, texts, similarity, save)
    return connected_components(
        leader_edges.union(find_edges(remaining_members.select(*leader_groups.columns)))
    )


def _prune_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    save: MaterializeFn,
) -> DataFrame:
    """Keep the bucket members that share enough shingles with other components to possibly reach the threshold.

    The Jaccard upper bound assumes the other set contains all the shared shingles and is as small as possible: the
    greater of the shared shingle count and the bucket's ``smallest`` set size.
    """
    shingles_col = map_texts(
        partial(minhash.shingle_lists, size=similarity.shingle_words), "ARRAY<BIGINT>"
    )
    member_texts = texts.join(
        members.select("set_id", "component").distinct(), "set_id"
    )
    shingles = save(
        member_texts.withColumn("all", shingles_col).select(
            "set_id", "component", explode("all").alias("shingle")
        )
    )
    shared = (
        shingles.groupBy("shingle")
        .agg(*named_exprs(is_shared="min(component) < max(component)"))
        .filter("is_shared")
    )
    shared_counts = (
        shingles.join(save(shared), "shingle")
        .groupBy("set_id")
        .agg(*named_exprs(n_shared="count(*)"))
    )
    max_similarity = "n_shared / (n_shingles - n_shared + greatest(n_shared, smallest))"
    return members.join(shared_counts, "set_id").filter(
        f"{max_similarity} >= {double(similarity.threshold - 1e-6)}"
    )


def _with_components(shingle_sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = shingle_sets.join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "set_id"))


def _tiles(members: DataFrame, signatures: DataFrame, save: MaterializeFn) -> DataFrame:
    """Split each bucket into tiles so every pair of members is compared in exactly one, unless both are ``settled``."""
    load = f"least(greatest(n_shingles / {BLOCK_SHINGLES}, 1 / {BLOCK_SETS}), 1)"
    block_counts = members.groupBy("bucket").agg(
        *named_exprs(
            n_open=f"ceil(sum(if(settled, 0, {load})))",
            n_settled=f"ceil(sum(if(settled, {load}, 0)))",
        )
    )
    block_id = "if(settled, n_open + pmod(xxhash64(set_id), n_settled), pmod(xxhash64(set_id), n_open))"
    other_block_ids = "explode(sequence(0, n_open + if(settled, 0, n_settled) - 1))"
    tile_cols = named_exprs(
        tile="xxhash64(bucket, least(block, other), greatest(block, other))",
        side="sign(block - other)",
    )
    return (
        members.join(save(block_counts.filter("n_open > 0")), "bucket")
        .join(signatures, "set_id")
        .select("*", *named_exprs(block=block_id, other=other_block_ids))
        .select(*signatures.columns, "component", "n_shingles", "band", *tile_cols)
    )
