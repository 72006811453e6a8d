"""From raw documents to training tokens: clean, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output, and the directory of exported tables.
All stages but the last preserve the input columns, including any extra ones. Every stage handles text of any
length without truncation and returns empty output for empty input. Duplicate rows are preserved until the
near-duplicate removal stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import bpe, plans, simhash
from playtally.llm.decontamination import decontaminate
from playtally.llm.frames import unpack_with_results
from playtally.llm.line_dedup import dedup_lines
from playtally.llm.quality import filter_by_quality
from playtally.session import build_session
from playtally.sources.folders import IterationState


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the current text if the column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, including null and empty ones."""
    return _refresh_n_chars(filter_by_quality(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines. All rows are kept, even if their text becomes empty."""
    cleaned = dedup_lines(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    return _refresh_n_chars(unpack_with_results(cleaned, text=F.col("text")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per SimHash group. Texts that are null or empty after cleaning form one group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty documents are kept."""
    return decontaminate(docs, plans.table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed `token_ids`, token count, and checksums of the tokens and decoded text.

    Null text produces no tokens.
    """
    encoded = bpe.encode_and_decode(
        docs, plans.tokenizer_path(plans.ENCODING_TOKENIZER)
    )
    return encoded.select("doc_id", *plans.token_digests(), "token_ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    corpus = IterationState(plans.table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        corpus.advance(stage(spark, corpus.rows, sf_dir))
    return corpus.rows


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
