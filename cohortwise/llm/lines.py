"""Remove lines that occurred earlier in the corpus, exactly or but for a few edits. Built-in functions only.

Lines within ``k`` edits become equal when at most ``k`` words are deleted from each, and the places of those
deletions tell how many edits lie between them (Bocek, Hunt and Stiller, 2007). With the places in the join key, all
lines under a key are near enough to each other, so only the earliest has to be looked up and no pairs are listed.

Deleting each word in turn multiplies a line by its length. Two steps that lose nothing keep that affordable: equal
lines are handled once, and a line takes part only if another one has a stretch of it that ``k`` edits could spare.
"""

from functools import reduce

from pyspark.sql import DataFrame

from cohortwise.functions.columns import array, named_exprs
from cohortwise.functions.frames import repartition_across_cores
from cohortwise.llm.corpus import ROW_KEY
from cohortwise.operators.joins import join_lookup
from cohortwise.storage import MaterializeFn, scratch_tables, store

_LINES_SQL = r"split(text, '\n')"
# What counts as a line's words, for each unit of an edit.
_TOKENS_SQL_BY_UNIT = {
    "word": r"regexp_extract_all(line, '\\S+', 0)",
    "character": "regexp_extract_all(line, '(?s).', 0)",
}


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5, unit: str = "word"
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, the remaining ``text``, ``n_lines`` and ``removed_lines``.

    A line is its words, split at ASCII white space; case matters. An edit inserts, deletes or replaces a word. A
    line goes if an earlier one, itself kept or not, is equal or within ``max_edits`` of it. Lines with fewer than
    ``min_words`` words only match equal ones, and those without any word always stay. With the ``unit``
    ``"character"``, each character of a line, white space included, takes the place of a word in edits and lengths.

    ``removed_lines`` holds line numbers of the original, from 0. A null text stays null and has no lines. Rows
    that are equal in id and text are one document, and get equal results.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError(
            "max_edits must not be negative, and must be less than min_words."
        )
    if unit not in _TOKENS_SQL_BY_UNIT:
        raise ValueError(
            f"Unknown unit {unit!r}; choose one of {', '.join(_TOKENS_SQL_BY_UNIT)}."
        )
    keyed = docs.select("doc_id", "text", *named_exprs(row_key=ROW_KEY))
    with scratch_tables(docs.sparkSession) as save:
        lines = save(_hash_lines(keyed, max_edits, min_words, unit))
        firsts = (
            lines.groupBy("digest")
            .agg(*named_exprs(first="min(position)", n="count(*)"))
            .filter("n > 1")
        )
        gone = join_lookup(
            lines.drop("stretches"), save(firsts.drop("n")), ["digest"]
        ).filter("position > first")
        gone = gone.select("position")
        if max_edits:
            gone = gone.union(
                _find_near_duplicate_lines(
                    _find_candidate_lines(keyed, lines, unit, save), max_edits, save
                )
            )
        removed = store(
            gone.groupBy("position.row_key").agg(
                *named_exprs(removed="collect_set(position.line_no)")
            )
        )
    staying = "array_except(sequence(0, size(lines) - 1), removed)"
    return (
        join_lookup(keyed, removed, ["row_key"], "left")
        .select(
            "doc_id",
            *named_exprs(lines=_LINES_SQL, removed="coalesce(removed, array())"),
        )
        .select(
            "doc_id",
            *named_exprs(
                text=rf"if(lines IS NULL, NULL, array_join(transform({staying}, number -> lines[number]), '\n'))",
                n_lines="coalesce(array_size(lines), 0)",
                removed_lines="sort_array(removed)",
            ),
        )
    )


def filter_by_edit_distance(
    pairs: DataFrame, left: str, right: str, max_edits: int
) -> DataFrame:
    """The rows whose two arrays are at most ``max_edits`` apart (Landau and Vishkin, 1989).

    With ``e`` edits, ``reach_e_d`` is how much of ``left`` can be turned into a start of ``right`` that is longer
    by the shift number ``d``. One more edit steps over a mismatch or to the next shift, and then runs on for free.
    """
    shifts = range(-max_edits, max_edits + 1)
    size = f"size({left})"

    def reach(edits: int, shift: int) -> str:
        return f"reach_{edits}_{shift + max_edits}" if abs(shift) <= edits else "NULL"

    def run_on(start: str, shift: int) -> str:
        differs = f"(get({left}, at) = get({right}, at + {shift})) IS NOT TRUE"
        return f"filter(sequence(least({start}, {size}), {size}), at -> {differs})[0]"

    reached = pairs.select("*", *named_exprs(**{reach(0, 0): run_on("0", 0)}))
    for done in range(max_edits):
        further = {
            reach(done + 1, shift): run_on(
                f"greatest({reach(done, shift - 1)}, {reach(done, shift)} + 1, {reach(done, shift + 1)} + 1)",
                shift,
            )
            for shift in range(-done - 1, done + 2)
        }
        reached = reached.select("*", *named_exprs(**further))
    whole = (
        f"size({right}) = {size} + {shift} AND {reach(max_edits, shift)} = {size}"
        for shift in shifts
    )
    return reached.filter(" OR ".join(whole)).select(*pairs.columns)


def _hash_lines(
    keyed: DataFrame, max_edits: int, min_words: int, unit: str
) -> DataFrame:
    """For each line with a word: its ``position``, a 128-bit ``digest`` and the hashes of its ``stretches``.

    Of ``max_edits + 1`` stretches of the shorter of two near lines, one is in the other too, shifted by the edits
    before it (Li, Deng, Wang and Feng, 2011). A line lists every stretch by which it could be found that way.
    """
    stretches = []
    for surplus in range(max_edits + 1):
        shorter = f"(size(words) - {surplus})"
        length = f"int({shorter} DIV {max_edits + 1})"
        for index in range(max_edits + 1):
            edits_after = max_edits - index
            for shift in range(
                max(-index, surplus - edits_after),
                min(index, surplus + edits_after) + 1,
            ):
                start = f"greatest({index} * {length} + {shift}, 0)"
                stretches.append(
                    f"xxhash64({shorter}, {index}, slice(words, {start} + 1, {length}))"
                )
    return (
        keyed.selectExpr("row_key", "text")
        .selectExpr("row_key", f"posexplode({_LINES_SQL}) AS (line_no, line)")
        .filter(r"line RLIKE '\\S'")
        .select(
            *named_exprs(
                position="struct(row_key, line_no)", words=_TOKENS_SQL_BY_UNIT[unit]
            )
        )
        .select(
            "position",
            *named_exprs(
                digest="struct(xxhash64(words) AS high, xxhash64(1, words) AS low)",
                stretches=f"if(size(words) >= {min_words}, {array(stretches)}, array())",
            ),
        )
    )


def _find_candidate_lines(
    keyed: DataFrame, lines: DataFrame, unit: str, save: MaterializeFn
) -> DataFrame:
    """The distinct lines that share a stretch with a different one: ``line_id``, first ``position`` and ``words``."""
    stretches = lines.selectExpr("digest", "position", "explode(stretches) AS stretch")
    shared = save(_find_shared_keys(stretches, "stretch", "digest.high"))
    sharing = join_lookup(stretches, shared, ["stretch"], "semi")
    firsts = sharing.groupBy("digest").agg(*named_exprs(position="min(position)"))
    wanted = save(
        firsts.groupBy("position.row_key").agg(
            *named_exprs(numbers="collect_list(position.line_no)")
        )
    )
    return save(
        join_lookup(keyed.select("row_key", "text"), wanted, ["row_key"])
        .selectExpr("row_key", "numbers", f"explode(array({_LINES_SQL})) AS lines")
        .selectExpr(
            "row_key",
            "inline(transform(numbers, number -> struct(number AS line_no, lines[number] AS line)))",
        )
        .distinct()
        .select(
            *named_exprs(
                line_id="monotonically_increasing_id()",
                position="struct(row_key, line_no)",
            ),
            "line",
        )
    ).select("line_id", "position", *named_exprs(words=_TOKENS_SQL_BY_UNIT[unit]))


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, save: MaterializeFn
) -> DataFrame:
    """The ``position`` of each line that has an earlier one within the edit bound.

    Deletions that two lines make in the same gap are replacements, and the others one edit each. So a variant is
    filed under each subset of its gaps, and asks for those with few enough deletions outside that subset.
    """
    variants = save(
        _hash_deletion_variants(repartition_across_cores(lines, "line_id"), max_edits)
    )
    met = join_lookup(
        variants,
        save(_find_shared_keys(variants, "variant", "line_id")),
        ["variant"],
        "semi",
    )
    met = save(
        met.join(lines.select("line_id", "position"), "line_id")
        .selectExpr("*", "explode(sequence(0, shiftleft(1, size(gaps)) - 1)) AS subset")
        .selectExpr(
            "*", "filter(gaps, (gap, index) -> getbit(subset, index) = 1) AS common"
        )
    )
    filed = met.groupBy(
        *named_exprs(key="xxhash64(variant, common, size(gaps) - size(common))")
    )
    earliest = save(filed.agg(*named_exprs(other="min(struct(position, line_id))")))
    asking = met.selectExpr(
        "*", f"explode(sequence(0, {max_edits} - size(gaps))) AS n_others"
    )
    asking = asking.select(
        "line_id", "position", *named_exprs(key="xxhash64(variant, common, n_others)")
    )
    candidates = join_lookup(asking, earliest, ["key"]).filter(
        "other.position < position"
    )
    pairs = (
        candidates.select("line_id", *named_exprs(other_id="other.line_id"))
        .distinct()
        .join(lines, "line_id")
    )
    pairs = pairs.join(
        lines.select(*named_exprs(other_id="line_id", other_words="words")), "other_id"
    )
    return filter_by_edit_distance(pairs, "words", "other_words", max_edits).select(
        "position"
    )


def _hash_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """The hash of every way to delete up to ``max_edits`` words, and the ``gaps`` that the deletions leave.

    A hash is the XOR over words of a hash of word and place. A deletion moves all later words up by one, so one
    running XOR per line gives each variant's hash in constant time. Only for all but the last deletion are the
    shortened lines written out. The ``j``-th deletion in the gap before word ``i`` is ``i * max_edits + j``.
    """
    first_place = f"coalesce(int(array_max(gaps) DIV {max_edits}), 0)"
    one_more = f"array_append(gaps, greatest(place * {max_edits}, array_max(gaps) + 1))"
    places = "sequence(0, size(rest) - 1)"

    def hashed(shift: int) -> str:
        return f"aggregate({places}, 0L, (total, place) -> total ^ xxhash64(rest[place], place - {shift}))"

    moves = "transform(rest, (word, place) -> xxhash64(word, place) ^ xxhash64(word, place - 1))"
    running = f"""aggregate(sequence(0, int(log2(size(rest)))), {moves}, (sums, step) ->
        transform(sums, (sum, place) -> sum ^ coalesce(get(sums, place - shiftleft(1, step)), 0L)))"""
    without_each = (
        f"transform({running}, (sum, place) -> sum ^ xxhash64(rest[place], place))"
    )

    whole = named_exprs(
        rest="transform(words, word -> xxhash64(word))",
        gaps="CAST(array() AS ARRAY<INT>)",
    )
    shortened = lines.select("line_id", *whole)
    found = [shortened.select("line_id", *named_exprs(variant=hashed(0)), "gaps")]
    for _ in range(max_edits):
        found.append(
            shortened.select("*", *named_exprs(all_moved=hashed(1)))
            .selectExpr(
                "line_id",
                "gaps",
                "all_moved",
                f"posexplode({without_each}) AS (place, change)",
            )
            .filter(f"place >= {first_place}")
            .select(
                "line_id", *named_exprs(variant="all_moved ^ change", gaps=one_more)
            )
        )
        shortened = (
            shortened.selectExpr("*", f"explode({places}) AS place")
            .filter(f"place >= {first_place}")
            .select(
                "line_id",
                *named_exprs(
                    rest="filter(rest, (word, index) -> index != place)", gaps=one_more
                ),
            )
        )
    return reduce(DataFrame.union, found)


def _find_shared_keys(table: DataFrame, key: str, holder: str) -> DataFrame:
    """The keys that have two different holders or more."""
    return (
        table.groupBy(key)
        .agg(*named_exprs(differ=f"min({holder}) < max({holder})"))
        .filter("differ")
        .select(key)
    )
