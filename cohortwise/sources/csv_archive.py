"""Reconstruct CSV files from a table of archived lines (``file_name``, ``line_no``, ``line_text``).

Each file is written to a ``file=<id>`` directory as numbered parts that each start with the header, so even a file
with a third of all lines is written in parallel. File names may exceed the file system's length limit, so the id is
a hash of the name. The ``_names`` table alongside the files maps each id back to its name.
"""

from pyspark.sql import DataFrame

from cohortwise.functions.columns import named_exprs
from cohortwise.storage import list_matching, materialize

LINES_PER_PART = 1_000_000

_FILE_ID = "concat('id', sha1(file_name)) AS file"
_PART_PATTERN = "'/file=(id[0-9a-f]{40})/part=([0-9]+)/[^/]*$'"


def with_file_names(files: DataFrame, base_dir: str) -> DataFrame:
    """Add ``file_name`` and ``part`` for each ``path`` under ``base_dir``, for both unpacked and plain files."""
    names = files.sparkSession.read.schema("file STRING, archived STRING")
    names = names.parquet(
        *list_matching(files.sparkSession, f"{base_dir}/_names/part-*")
    ).distinct()
    basename = "url_decode(replace(substring_index(path, '/', -1), '+', '%2B'))"
    part = f"coalesce(try_cast(regexp_extract(path, {_PART_PATTERN}, 2) AS BIGINT), 0)"
    return (
        files.select(
            "*", *named_exprs(file=f"regexp_extract(path, {_PART_PATTERN}, 1)")
        )
        .join(names, "file", "left")
        .select(
            *files.columns,
            *named_exprs(file_name=f"coalesce(archived, {basename})", part=part),
        )
    )


def unpack_lines(
    lines: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Append the archived files to ``output_dir``. Each file's header is the line with its lowest ``line_no``."""
    lines = lines.selectExpr(
        "file_name",
        f"greatest(line_no, 0) DIV {lines_per_part} AS part",
        "line_no",
        "line_text",
    )
    parts = materialize(
        lines.groupBy("file_name", "part")
        .agg(*named_exprs(first="min(struct(line_no, line_text))"))
        .selectExpr("*", "min(first) OVER (PARTITION BY file_name) AS header")
    )
    names = parts.filter("first = header").selectExpr(_FILE_ID, "file_name AS archived")
    names.write.parquet(f"{output_dir}/_names", mode="append")
    extra_headers = parts.filter("first != header").select(
        "file_name", "part", "header.*"
    )
    (
        lines.unionByName(extra_headers)
        .selectExpr(_FILE_ID, "part", "line_no", "line_text")
        .repartition("file", "part")
        .sortWithinPartitions("file", "part", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file", "part")
        .text(output_dir)
    )
