"""Build a tokenized training mix from raw documents.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All but the last return the `documents` schema and drop any extra columns. See each
stage for how it handles null or empty text, null ids, duplicate rows and empty tables.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm import mixing, near_dedup, queries, secret_scan, toxicity
from gapwatch.llm.inputs import RANK_FILE, read_table, tokenizer_file
from gapwatch.llm.stages import run_stages
from gapwatch.session import build_session
from gapwatch.workspace import create_scratch_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a toxicity classifier chain trained on the labels in `sf_dir`.

    Rows are scored on their text only. Null or empty text is treated as non-toxic.
    """
    scored_df = toxicity.with_toxicity(
        docs.select(COLUMNS), queries.train_toxicity_chain(spark, sf_dir)
    )
    return scored_df.filter(~F.col("rejected")).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Identical rows count as duplicates, as do all texts with no words. Null ids sort last.
    """
    return near_dedup.drop_near_duplicates(docs.select(COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`, preserving all rows and nulls."""
    scanner = secret_scan.SecretScanner.from_file(tokenizer_file(RANK_FILE))
    redacted_df = secret_scan.redact_secrets(docs.select(COLUMNS), scanner)
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row up to three times with the same id.

    Rows with no words are dropped. A null source forms its own group, and duplicate rows count as
    separate documents.
    """
    return mixing.repeated(queries.mix_by_word_count(docs, COLUMNS)).select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's text into its best segmentations. Null or empty text yields no tokens."""
    return queries.tokenize_documents(docs.select(COLUMNS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, *, folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet for the next stage.

    Outputs are deleted when the application exits unless `folder` is set. With a `folder`, an
    interrupted run resumes from the first incomplete stage.
    """
    return run_stages(
        spark, STAGES, sf_dir, folder or create_scratch_dir(spark, "pipeline")
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="holds documents and labels as Parquet"
    )
    parser.add_argument(
        "--folder", required=True, help="gets the result of every stage"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gapwatch").setLevel(logging.INFO)
    run(build_session("gapwatch corpus pipeline"), args.data_dir, folder=args.folder)


if __name__ == "__main__":
    main()
