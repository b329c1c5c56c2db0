"""Synthetic test documents: text generated from artificial syllables, and edge cases found in web crawls."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.frames import create_small_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
SYLLABLES = {
    "north": "ka ko ku ta to tu na no nu sk st rk".split(),
    "south": "lé li lo mé mi mo vé vi vo ça ño ia".split(),
    "east": "жа жи жу да ди ду ба би бу шт щи юл".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    score kept row_key found words lines line copy place rate row digest n_shingles first set_id bucket matches
    measures repeats removed start shard offset part n_copies origin listed mixed_order window n key count
    id document variant n_rows stop text_hash
""".split()


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "north", "web"),
    (1, generate_text(1, 80), "north", "web"),
    (2, generate_text(1, 80), None, "web"),
    (3, generate_text(3, 70, "south"), "south", None),
    (3, generate_text(4, 70, "south"), "south", "books"),
    (None, generate_text(5, 60, "east"), "east", "web"),
    (None, None, None, None),
    (4, None, "north", "web"),
    (5, "", "north", "books"),
    (6, " \t\n\x0b\x0c\r\n\n", "south", "web"),
    (7, "12 34 ?! #*$", "north", "web"),
    (8, "ka", "north", ""),
    (9, "Kato nuta İß ǅ é \x00 \x1c 😀😀 <|endoftext|> it's\r\n", "north", "web"),
    (10, "漢字仮名" * 300, None, "books"),
    (11, "k" * 20_000, "north", "web"),
    (12, "kato nuta\n" * 3_000, "north", "web"),
    (-13, generate_text(6, 60_000), "north", "books"),
    (2**62, generate_text(7, 30), "north", "web"),
]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from rows of ID and text, with optional language and source."""
    return create_small_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).repartition(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with extra columns whose names conflict or need quoting."""
    return make_documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b c"])
    )


def have_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> bool:
    """Return whether both inputs contain the same rows, ignoring order."""
    return sorted(map(repr, map(tuple, actual))) == sorted(
        map(repr, map(tuple, expected))
    )
