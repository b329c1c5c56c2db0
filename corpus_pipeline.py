"""From raw documents to a token store for training: filter, deduplicate, decontaminate, mix and encode."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cohortwise.llm.decontamination import drop_contaminated
from cohortwise.llm.language import filter_identified, fit_language_model
from cohortwise.llm.mixing import mix_sources, with_mixed_order
from cohortwise.llm.near_duplicates import drop_near_duplicates
from cohortwise.llm.queries import stored_token_checksums
from cohortwise.session import build_session
from cohortwise.sources.outputs import write_parquet
from cohortwise.sources.warehouse import read_table
from cohortwise.storage import fresh_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the corpus's labelled languages."""
    return filter_identified(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster, at 80% similarity of five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source is weighted by the square root of its size."""
    return mix_sources(docs, copy_column=None)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write each document copy to a token store in mix order, and return its offset, length and checksum."""
    return stored_token_checksums(with_mixed_order(docs), ["mixed_order"], store)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's result.

    Each result is written to ``<output>/<stage name>`` and read back. The token store is at ``<output>/tokens``.
    """
    output = output or fresh_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = (
            encode(spark, docs, sf_dir, f"{output}/tokens")
            if stage is encode
            else stage(spark, docs, sf_dir)
        )
        docs = write_parquet(result, f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the tables documents and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder for the stages' results and the token store",
    )
    parser.add_argument(
        "--master", help="the Spark master, if the environment does not name one"
    )
    args = parser.parse_args()
    result = run(build_session(args.master), args.data, args.output)
    result.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()


if __name__ == "__main__":
    main()
