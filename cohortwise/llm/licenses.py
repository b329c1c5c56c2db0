"""Detect license notices in documents using MinHash LSH over sliding windows. Uses only Spark built-in functions.

Templates are grouped by length. For each group, the text is split into windows with 50% overlap, so a notice is
fully contained in at least one window. This gives a lower bound on the Jaccard similarity of window and template,
which determines the number of LSH bands. Shingles that appear in no template are dropped from each window: they
cannot contribute to a match, and dropping them only increases the similarity. Most windows are then too small to
match and are filtered out before signatures are computed.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, col, expr

from cohortwise.functions.columns import array, double, named_exprs, string_literals
from cohortwise.functions.frames import repartition_across_cores
from cohortwise.llm.corpus import ROW_KEY
from cohortwise.llm.license_notices import NOTICES
from cohortwise.operators.joins import join_lookup
from cohortwise.storage import materialize, store

_ROWS_PER_BAND = 2
_WORDS_SQL = r"regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+', 0)"


def find_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
    shingle_words: int = 3,
) -> DataFrame:
    """Return one row per document and matching template. ``notices`` maps each license to its templates.

    Texts are tokenized into lowercase alphanumeric words. A template matches if a single window contains at least
    ``min_containment`` of its shingles; LSH misses such a window with probability at most ``miss_probability``.

    The result has ``doc_id``, ``row_key``, ``license``, ``template`` (the index within that license), and the best
    window's ``containment`` with the ``start`` and ``end`` word offsets of its matching shingles. Rows with the same
    id and text are treated as one document. Raises ``ValueError`` if a template is shorter than one shingle.
    """
    if not 0 < min_containment <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "The containment and the miss probability must lie between 0 and 1."
        )
    templates = _build_templates(
        docs.sparkSession, notices, min_containment, shingle_words
    )
    length_groups = _build_length_groups(templates, miss_probability)
    windows = store(
        _find_candidate_windows(docs, templates, length_groups, shingle_words)
    )
    shingle_sets = repartition_across_cores(
        windows.select("stride", "n_bands", "shingles").distinct(), "shingles"
    )
    lsh_index = _explode_bands(
        join_lookup(templates, length_groups.select("stride", "n_bands"), ["stride"])
    )
    band_hits = join_lookup(
        _explode_bands(shingle_sets),
        materialize(lsh_index.select("band", "license", "template")),
        ["band"],
    )
    candidates = band_hits.select(
        "stride", "shingles", "license", "template"
    ).distinct()
    template_shingles = templates.select(
        "license", "template", "n_needed", col("shingles").alias("wanted")
    )
    verified = store(
        join_lookup(candidates, template_shingles, ["license", "template"])
        .withColumn("shared", array_intersect("shingles", "wanted"))
        .filter("size(shared) >= n_needed")
        .selectExpr(
            "stride",
            "shingles",
            "license",
            "template",
            "shared",
            "size(shared) / size(wanted) AS containment",
        )
    )
    offsets = "filter(hits, hit -> array_contains(shared, hit.shingle)).place"
    match = f"struct(containment, array_min({offsets}) AS start, array_max({offsets}) + {shingle_words} AS end)"
    return (
        join_lookup(windows, verified, ["stride", "shingles"])
        .select("doc_id", "row_key", "license", "template", *named_exprs(match=match))
        .groupBy("doc_id", "row_key", "license", "template")
        .agg(
            *named_exprs(
                best="max_by(match, struct(match.containment, match.start - match.end, -match.start))"
            )
        )
        .select("doc_id", "row_key", "license", "template", "best.*")
    )


def license_report(docs: DataFrame, **options) -> DataFrame:
    """Return one row per ``doc_id`` with ``has_license``, the sorted ``licenses`` and the highest ``containment``.

    Notices of related licenses differ by only a word or two, so a match is suppressed if one with higher containment
    overlaps more than half of its words. Ties are kept.
    """
    matches_by_doc = find_licenses(docs, **options).groupBy("doc_id", "row_key")
    overlap = "least(one.end, other.end) - greatest(one.start, other.start)"
    is_suppressed = f"exists(matches, other -> other.containment > one.containment AND 2 * ({overlap}) > one.end - one.start)"
    best_matches = matches_by_doc.agg(
        *named_exprs(matches="collect_list(struct(license, containment, start, end))")
    ).selectExpr("doc_id", f"inline(filter(matches, one -> NOT {is_suppressed}))")
    agg_exprs = named_exprs(
        has_license="count(license) > 0",
        licenses="sort_array(collect_set(license))",
        containment="coalesce(max(containment), 0D)",
    )
    return (
        docs.select("doc_id")
        .unionByName(best_matches, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*agg_exprs)
    )


def _build_templates(
    spark: SparkSession,
    notices: Mapping[str, Sequence[str]],
    min_containment: float,
    shingle_words: int,
) -> DataFrame:
    """Return each template's ``shingles``, the number required for a match, and its window ``stride``.

    The stride is rounded up to a power of two and allows for insertions that make a notice up to 25% longer.
    """
    rows = [
        f"({index}, {string_literals([name, text])})"
        for name in notices
        for index, text in enumerate(notices[name])
    ]
    if not rows:
        raise ValueError("There is no template to look for.")
    templates = materialize(
        spark.sql(
            f"SELECT * FROM VALUES {', '.join(rows)} AS notices(template, license, text)"
        )
        .select("license", "template", *named_exprs(words=_WORDS_SQL))
        .select(
            "license",
            "template",
            *named_exprs(
                hashes=f"transform({_shingles(shingle_words)}, run -> xxhash64(run))"
            ),
        )
        .select(
            "license",
            "template",
            *named_exprs(
                shingles="array_distinct(hashes)",
                n_needed=f"int(ceil(round(size(shingles) * {double(min_containment)}, 9)))",
                stride="shiftleft(1, int(ceil(log2(1.25D * size(hashes)))))",
            ),
        )
    )
    if short_template := templates.filter("size(shingles) = 0").first():
        raise ValueError(
            f"A template of {short_template.license} has fewer than {shingle_words} words."
        )
    return templates


def _build_length_groups(templates: DataFrame, miss_probability: float) -> DataFrame:
    """Return, per ``stride``, the minimum shingle count for a match and the bands needed at worst-case similarity."""
    min_similarity = "min(n_needed / (2 * stride + size(shingles) - n_needed))"
    n_bands = f"int(ceil({double(math.log(miss_probability))} / log1p(-pow({min_similarity}, {_ROWS_PER_BAND}))))"
    return materialize(
        templates.groupBy("stride").agg(
            *named_exprs(n_needed="min(n_needed)", n_bands=n_bands)
        )
    )


def _find_candidate_windows(
    docs: DataFrame, templates: DataFrame, length_groups: DataFrame, shingle_words: int
) -> DataFrame:
    """Return windows with enough template shingles, listed by offset in ``hits`` and as a sorted set in ``shingles``."""
    shingles = (
        docs.select("doc_id", *named_exprs(row_key=ROW_KEY, words=_WORDS_SQL))
        .selectExpr(
            "doc_id",
            "row_key",
            f"posexplode({_shingles(shingle_words)}) AS (place, run)",
        )
        .select("doc_id", "row_key", "place", *named_exprs(shingle="xxhash64(run)"))
    )
    hits = join_lookup(
        shingles,
        templates.selectExpr("explode(shingles) AS shingle"),
        ["shingle"],
        "semi",
    )
    group_params = array(f"struct{tuple(row)}" for row in length_groups.collect())
    return (
        hits.selectExpr(
            "*", f"inline({group_params}) AS ({', '.join(length_groups.columns)})"
        )
        .selectExpr(
            "*",
            "explode(sequence(greatest(place DIV stride - 1, 0), place DIV stride)) AS window",
        )
        .groupBy("doc_id", "row_key", *length_groups.columns, "window")
        .agg(*named_exprs(hits="collect_set(struct(place, shingle))"))
        .withColumn("shingles", expr("sort_array(array_distinct(hits.shingle))"))
        .filter("size(shingles) >= n_needed")
    )


def _explode_bands(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per LSH ``band`` of the MinHash signature of ``shingles``."""
    minhashes = (
        f"array_min(transform(shingles, one -> xxhash64(one, number, {row})))"
        for row in range(_ROWS_PER_BAND)
    )
    bands = f"transform(sequence(1, n_bands), number -> xxhash64(stride, {', '.join(minhashes)}))"
    return shingle_sets.selectExpr("*", f"explode({bands}) AS band")


def _shingles(size: int) -> str:
    """Return SQL for all shingles of ``size`` consecutive ``words``, as an array of structs."""
    slices = (
        f"slice(words, {start + 1}, greatest(size(words) - {size - 1}, 0))"
        for start in range(size)
    )
    return f"arrays_zip({', '.join(slices)})"
