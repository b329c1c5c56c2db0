"""Mix sources to target weights using Poisson sampling of documents."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, struct, when

from cohortwise.functions.columns import double, named_exprs, quoted, uniform
from cohortwise.functions.frames import repartition_across_cores
from cohortwise.operators.joins import join_lookup
from cohortwise.operators.ranking import running_totals
from cohortwise.storage import materialize

# Approximate limit on the copies of one document that a single task generates.
COPIES_PER_BLOCK = 1_000

_DOCUMENT_HASH = "xxhash64(bigint(doc_id), text)"


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    volume: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its text size ``n_bytes``, target ``share`` of the mix and sampling ``rate``.

    The target size of the mix is ``volume`` times the corpus size in bytes. ``weights`` need not sum to 1, and
    unlisted sources get zero weight. By default, a source's weight is its size to the power ``1 / temperature``,
    which upsamples small sources. A null source is treated like any other; a source with no text gets a zero share.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (volume, *(weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive; the volume and weights finite and not negative."
        )
    if weights is None:
        weight = F.pow("n_bytes", 1 / temperature)
    else:
        weight_cases = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    sizes = docs.groupBy("source").agg(
        *named_exprs(n_bytes="coalesce(sum(octet_length(text)), 0)")
    )
    sizes = materialize(
        sizes.withColumn("weight", when(col("n_bytes") > 0, weight).otherwise(0.0))
    )
    total_bytes, total_weight = (
        double(total or 0)
        for total in sizes.selectExpr("sum(n_bytes)", "sum(weight)").first()
    )
    share = f"if(weight > 0, weight / {total_weight}, 0D)"
    rate = f"if(weight > 0, {share} * {double(volume)} * {total_bytes} / n_bytes, 0D)"
    return sizes.select("source", "n_bytes", *named_exprs(share=share, rate=rate))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    volume: float = 1.0,
    seed: int = 0,
    copy_column: str | None = "copy",
) -> DataFrame:
    """Resample ``docs`` at the rates from ``compute_sampling_rates`` and return the rows in a global random order.

    A row's copy count is the Poisson quantile of a hash of its id, its text and the seed, so the output and its order
    are deterministic across task retries and partitionings. Rows that share an id, including a null id, are sampled
    independently; identical rows are sampled once at the sum of their rates, which is statistically equivalent. All
    columns are preserved. Unless ``copy_column`` is None, a column of that name holds the zero-based copy index for
    each id and text, replacing any existing column with the same name.
    """
    rates = compute_sampling_rates(docs, weights, temperature, volume)
    copy_cols = [copy_column] if copy_column else []
    row_struct = struct(*map(quoted, docs.drop(*copy_cols).columns)).alias("row")
    packed = docs.select(
        row_struct,
        *named_exprs(
            document=_DOCUMENT_HASH, id="struct(doc_id)", origin="struct(source)"
        ),
    )
    with_rates = join_lookup(
        packed, rates.selectExpr("struct(source) AS origin", "rate"), ["origin"]
    )
    duplicate_ids = materialize(
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select(*named_exprs(id="struct(doc_id)"))
    )
    in_blocks = not rates.filter(f"rate > {COPIES_PER_BLOCK}").isEmpty()
    if duplicate_ids.isEmpty():
        copies = _sample_unique_ids(with_rates, seed, in_blocks)
    else:
        unique_id_rows, duplicate_id_rows = (
            join_lookup(with_rates, duplicate_ids, ["id"], how)
            for how in ("anti", "semi")
        )
        copies = _sample_unique_ids(unique_id_rows, seed, in_blocks).unionByName(
            _sample_duplicate_ids(duplicate_id_rows, seed)
        )
    # The sort key is uniformly distributed, so partition boundaries are known without a global sort's sampling pass.
    sort_key = _order(seed)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = copies.repartitionById(
        n_partitions, (sort_key * n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions(sort_key).select(
        "row.*", *(col("copy").alias(name) for name in copy_cols)
    )


def with_mixed_order(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``doc_id`` and ``text`` from a stored mix, with the ``mixed_order`` sort key that ``mix_sources`` used.

    Spark does not preserve write order when reading files back, so the copy indices are regenerated.
    """
    skewed_ids = mixed.groupBy("doc_id").count().filter(f"count > {COPIES_PER_BLOCK}")
    ranges = mixed.groupBy("doc_id", "text").agg(
        *named_exprs(document=_DOCUMENT_HASH, start="0L", stop="count(*)")
    )
    return _explode_copies(ranges, in_blocks=not skewed_ids.isEmpty()).select(
        "doc_id", "text", _order(seed).alias("mixed_order")
    )


def poisson_quantile(rate: str, probability: str) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``. Both arguments are SQL expressions.

    Probabilities are accumulated relative to that of a count nine standard deviations below the mean, because
    starting from ``exp(-rate)`` would underflow for large rates.
    """
    min_count = f"greatest(floor({rate} - 9 * sqrt({rate})), 0)"
    counts = f"sequence({min_count} + 1, ceil({rate} + 9 * sqrt({rate})) + 12)"

    def sum_pmf(limit: str) -> str:
        return f"""aggregate({counts}, named_struct('count', {min_count}, 'term', 1D, 'mass', 1D), (at, next) -> if(
            at.mass > {limit}, at,
            named_struct('count', next, 'term', at.term * {rate} / next, 'mass', at.mass + at.term * {rate} / next)
        ))"""

    return expr(
        f"transform(array({probability} * {sum_pmf('double("inf")')}.mass), goal -> {sum_pmf('goal')}.count)[0]"
    )


def _sample_unique_ids(df: DataFrame, seed: int, in_blocks: bool) -> DataFrame:
    """Sample copies of rows that have a unique id."""
    n_copies = poisson_quantile("rate", uniform(str(int(seed)), "document"))
    return _explode_copies(
        df.select("row", "document", *named_exprs(start="0L"), n_copies.alias("stop")),
        in_blocks,
    )


def _sample_duplicate_ids(df: DataFrame, seed: int) -> DataFrame:
    """Sample rows with duplicate ids. Copies with the same id and text get distinct indices, so they sort independently."""
    distinct_rows = df.groupBy("document", "row", "rate").agg(
        *named_exprs(n_rows="count(*)", variant="xxhash64(string(row))")
    )
    n_copies = poisson_quantile("(rate * n_rows)", uniform(str(int(seed)), "variant"))
    with_offsets = running_totals(
        distinct_rows.withColumn("n_copies", n_copies),
        ["document"],
        ["variant"],
        stop="n_copies",
    )
    return _explode_copies(
        with_offsets.select(
            "row", "document", *named_exprs(start="stop - n_copies"), "stop"
        ),
        in_blocks=True,
    )


def _explode_copies(ranges: DataFrame, in_blocks: bool) -> DataFrame:
    """Return one row per ``copy`` index from ``start`` (inclusive) to ``stop`` (exclusive).

    ``in_blocks`` reduces skew by spreading a document's copies across tasks, at the cost of a shuffle.
    """
    if in_blocks:
        blocks = ranges.withColumn(
            "start", explode(expr(_range_sql("start", "stop", COPIES_PER_BLOCK)))
        )
        ranges = repartition_across_cores(blocks, "document", "start")
        ranges = ranges.withColumn(
            "stop", expr(f"least(start + {COPIES_PER_BLOCK}, stop)")
        )
    return ranges.selectExpr("*", f"explode({_range_sql('start', 'stop')}) AS copy")


def _order(seed: int) -> Column:
    return expr(uniform(str(int(seed)), "document", "copy"))


def _range_sql(start: str, stop: str, step: int = 1) -> str:
    return (
        f"if({start} < {stop}, sequence(bigint({start}), {stop} - 1, {step}L), array())"
    )
