"""Read a directory of transaction CSV files, each with its own header and column layout.

Spark's CSV reader applies one schema to all files by position, so it silently swaps reordered columns, and it
repairs malformed quoting instead of reporting it. The files are therefore read as splittable text, and each
line is parsed with native Spark expressions against its own file's header.
"""

import logging
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from cohortwise.functions.columns import named_exprs, string, string_literals
from cohortwise.functions.frames import create_small_df
from cohortwise.functions.threads import run_concurrently
from cohortwise.operators.joins import join_lookup
from cohortwise.schemas import TRANSACTION_COLUMNS, TRANSACTION_TYPES
from cohortwise.sources.csv_archive import with_file_names
from cohortwise.sources.outputs import write_parquet
from cohortwise.storage import fresh_folder, materialize

log = logging.getLogger(__name__)

# Possessive quantifiers keep very long fields from overflowing the regex engine's stack.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"

# Low bits of monotonically_increasing_id() that hold the row index within a task, giving the line order in a split.
_ROW_BITS = 33


@dataclass(frozen=True)
class Dialect:
    """CSV parsing rules: null tokens (quoted or unquoted) and regex patterns for unquoted fields and data types.

    ``tool_written`` marks machine-generated files, which rarely contain invalid lines.
    """

    null_tokens: tuple[str, ...]
    unquoted_field: str
    formats: Mapping[str, str]
    tool_written: bool = False

    @property
    def well_quoted(self) -> str:
        """SQL predicate that checks whether every field in ``line_text`` has valid quoting."""
        pattern = string(rf"\A{self._field}(?:,{self._field})*+\z")
        return f"""(NOT contains(line_text, '"') OR line_text RLIKE {pattern})"""

    @property
    def fields(self) -> str:
        """SQL expression that splits ``line_text`` into fields, preserving quotes."""
        quoted_fields = f"regexp_extract_all(concat(line_text, ','), {string(rf'\G({self._field}),')}, 1)"
        return (
            f"""if(contains(line_text, '"'), {quoted_fields}, split(line_text, ','))"""
        )

    @property
    def _field(self) -> str:
        return f"(?:{_QUOTED_FIELD}|{self.unquoted_field})"


STRICT = Dialect(
    null_tokens=("", "NA", "N/A", "NaN", "nan", "NULL", "null"),
    unquoted_field=r'[^",]*+',
    formats={
        "BIGINT": r"[+-]?[0-9]+(\.0)?",
        "DOUBLE": r"[+-]?[0-9]+(\.[0-9]+)?",
        "TIMESTAMP_NTZ": f"{_DAY}({_TIME})?",
    },
)

# Also accepts output from DataFrame libraries: extra null tokens, quotes inside unquoted fields, exponents, bare
# decimal points, infinities, and fractional seconds (truncated to microseconds).
DATA_FRAME = Dialect(
    null_tokens=(
        *STRICT.null_tokens,
        *(
            "None",
            "n/a",
            "<NA>",
            "#NA",
            "#N/A",
            "#N/A N/A",
            "-NaN",
            "-nan",
            "1.#IND",
            "-1.#IND",
            "1.#QNAN",
            "-1.#QNAN",
        ),
    ),
    unquoted_field=r'(?!")[^,]*+',
    formats={
        "BIGINT": r"[+-]?[0-9]+(\.0*)?",
        "DOUBLE": r"[+-]?(([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))",
        "TIMESTAMP_NTZ": rf"{_DAY}({_TIME}(\.[0-9]+)?)?",
    },
    tool_written=True,
)

DIALECTS = {"strict": STRICT, "data-frame": DATA_FRAME}


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read raw lines from a file or directory tree using ``spark.read`` or ``spark.readStream``."""
    columns = named_exprs(
        path="_metadata.file_path",
        file_size="_metadata.file_size",
        block_start="_metadata.file_block_start",
        block_length="_metadata.file_block_length",
        line_text="value",
    )
    return reader.option("recursiveFileLookup", True).text(path).select(*columns)


@dataclass(frozen=True)
class Delivery:
    """A set of parsed CSV files. ``files`` has one row per header, and ``lines`` has one row per non-empty line."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, dialect: Dialect = STRICT
    ) -> "Delivery":
        """Read and parse a file, or all files under a directory."""
        return cls.parse(read_lines(spark.read, path), path, dialect)

    @classmethod
    def parse(
        cls, raw_lines: DataFrame, path: str, dialect: Dialect = STRICT
    ) -> "Delivery":
        """Parse the output of ``read_lines`` for ``path``. The rows must not have been shuffled."""
        indexed = raw_lines.selectExpr(
            "*", f"monotonically_increasing_id() & {2**_ROW_BITS - 1} AS row_in_task"
        )
        files = materialize(_parse_headers(indexed, path, dialect))
        return cls(
            files,
            _parse_lines(
                join_lookup(indexed.filter("line_text != ''"), files, ["path"]), dialect
            ),
        )

    def accepted(self, *keep: str) -> DataFrame:
        """Return valid, typed transactions with ``file_name``. Pass ``line_order`` in ``keep`` for the input order."""
        return self.lines.filter("reason IS NULL").select(
            "file_name", *TRANSACTION_COLUMNS, *keep
        )

    def rejected(self) -> DataFrame:
        """Return the file name, raw text and rejection ``reason`` of each invalid line after the header."""
        rejected = self.lines.filter("reason IS NOT NULL")
        # Each window partition holds at most the copies of the header in a single file split.
        row_num = f"row_number() OVER (PARTITION BY shiftright(line_order, {_ROW_BITS}) ORDER BY line_order) AS copy"
        duplicates = (
            rejected.filter("may_be_header")
            .selectExpr("*", row_num)
            .filter("copy > 1")
            .drop("copy")
        )
        return (
            rejected.filter("NOT may_be_header")
            .unionByName(duplicates)
            .select("file_name", "line_text", "reason")
        )

    def refused_files(self) -> DataFrame:
        """Return the files whose header lacks required columns, listed in ``missing_columns``."""
        return (
            self.files.filter("missing_columns != ''")
            .select("file_name", "missing_columns")
            .distinct()
        )

    def audit(self) -> DataFrame:
        """Summarize each file's missing columns, line counts and date range of accepted transactions."""
        header_stats = self.files.groupBy("file_name").agg(
            *named_exprs(
                missing_columns="max(missing_columns)",
                n_headers="count_if(header != '')",
            )
        )
        line_stats = self.lines.groupBy("file_name").agg(
            *named_exprs(
                n="count(*)",
                n_accepted="count_if(reason IS NULL)",
                first_date="min(transaction_date) FILTER (WHERE reason IS NULL)",
                last_date="max(transaction_date) FILTER (WHERE reason IS NULL)",
            )
        )
        counts = named_exprs(
            n_lines="n - n_headers",
            n_accepted="n_accepted",
            n_rejected="n - n_headers - n_accepted",
        )
        return (
            header_stats.join(line_stats, "file_name", "left")
            .fillna(0, ["n", "n_accepted"])
            .select("file_name", "missing_columns", *counts, "first_date", "last_date")
        )

    def write_accepted(self, path: str) -> tuple[DataFrame, "Delivery"]:
        """Write valid transactions during parsing. Return them and the delivery, pruned of clean files' lines."""
        error_metrics = named_exprs(
            files="collect_set(if(reason IS NOT NULL AND NOT may_be_header, file_name, NULL))",
            header_repeats="count_if(may_be_header) - size(collect_set(if(may_be_header, split, NULL)))",
        )
        observation = Observation()
        lines = self.lines.selectExpr(
            "*", f"shiftright(line_order, {_ROW_BITS}) AS split"
        ).observe(observation, *error_metrics)
        accepted_df = write_parquet(Delivery(self.files, lines).accepted(), path)
        if observation.get["header_repeats"]:
            return accepted_df, self
        if files_with_errors := observation.get["files"]:
            return accepted_df, Delivery(
                self.files, self.lines.filter(col("file_name").isin(files_with_errors))
            )
        return accepted_df, Delivery(
            self.files, create_small_df(accepted_df.sparkSession, [], self.lines.schema)
        )

    def quarantine(self, output_dir: str, *partition: str) -> "Delivery":
        """Write ``rejected_lines`` and ``refused_files``. Return a materialized delivery to avoid reparsing."""
        spark = self.lines.sparkSession
        lines = (
            self.lines
            if self.lines.isLocal()
            else write_parquet(self.lines, fresh_folder(spark, "parsed_lines"))
        )
        parsed = Delivery(self.files, lines)
        run_concurrently(
            spark,
            lambda: write_parquet(
                parsed.rejected(),
                posixpath.join(output_dir, "rejected_lines", *partition),
            ),
            lambda: write_parquet(
                parsed.refused_files(),
                posixpath.join(output_dir, "refused_files", *partition),
            ),
        )
        log.info("Rejected lines and refused files are in %s", output_dir)
        return parsed


def _unquote(field: str) -> str:
    return f"""if(startswith({field}, '"'), replace(substring({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _parse_headers(lines: DataFrame, base_dir: str, dialect: Dialect) -> DataFrame:
    """Return the header, transaction column positions and first split index for each path.

    All splits of a file except the last have the same length. Split indexes are computed in a single task with one
    row per file, which is acceptable because Spark already holds the full file listing.
    """
    n_splits = "ceil(file_size / split_length)"
    required = f"array({string_literals(TRANSACTION_COLUMNS)})"
    column_names = f"if({dialect.well_quoted}, transform({dialect.fields}, field -> {_unquote('field')}), array())"
    layout = named_exprs(
        first_split=f"sum({n_splits}) OVER (ORDER BY file_name, part, path) - {n_splits}",
        header="line_text",
        n_fields="size(names)",
        positions=f"transform({required}, name -> int(array_position(names, name)) - 1)",
        missing_columns=f"array_join(array_except({required}, names), ',')",
    )
    # String aggregates force a sort unless a collection aggregate is also present, hence the single-value collect_set.
    first_lines = (
        lines.filter("block_start = 0")
        .groupBy("path", "file_size")
        .agg(
            *named_exprs(
                line_text="min_by(line_text, row_in_task)",
                split_length="collect_set(block_length)[0]",
            )
        )
    )
    headers = with_file_names(first_lines, base_dir).selectExpr(
        "*", f"{column_names} AS names"
    )
    return headers.select("path", "file_name", "split_length", *layout)


def _parse_lines(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse lines into typed columns. Only rejected lines have a ``reason`` and retain their raw text."""
    extract_exprs = {}
    null_exprs = {}
    cast_exprs = {}
    cast_checks = []
    for index, (name, data_type) in enumerate(TRANSACTION_TYPES.items()):
        field_col = f"field_{name}"
        text_col = f"text_{name}"
        extract_exprs[field_col] = _unquote(f"get(fields, positions[{index}])")
        null_exprs[text_col] = (
            f"if({field_col} IN ({string_literals(dialect.null_tokens)}), NULL, {field_col})"
        )
        cast_exprs[name] = text_col
        if data_type in dialect.formats:
            value = (
                f"substring_index({text_col}, '.', 1)"
                if data_type == "BIGINT"
                else text_col
            )
            pattern = string(rf"\A{dialect.formats[data_type]}\z")
            cast_exprs[name] = (
                f"if({text_col} RLIKE {pattern}, try_cast({value} AS {data_type}), NULL)"
            )
            cast_checks.append(
                f"WHEN {text_col} IS NOT NULL AND {name} IS NULL THEN 'unreadable {name}'"
            )
    reason = f"""CASE
        WHEN missing_columns != '' THEN 'refused file'
        WHEN line_text = header THEN 'repeated header'
        WHEN NOT {dialect.well_quoted} THEN 'broken quoting'
        WHEN size(fields) > n_fields THEN 'too many fields'
        {" ".join(cast_checks)} END"""
    metadata_columns = named_exprs(
        line_order=f"shiftleft(first_split + block_start DIV split_length, {_ROW_BITS}) + row_in_task",
        line_text="if(reason IS NULL, NULL, line_text)",
        may_be_header="block_start = 0 AND line_text = header",
    )
    for projection in (
        {"fields": dialect.fields},
        extract_exprs,
        null_exprs,
        cast_exprs,
        {"reason": reason},
    ):
        lines = lines.select("*", *named_exprs(**projection))
    return lines.select("file_name", *TRANSACTION_COLUMNS, "reason", *metadata_columns)
