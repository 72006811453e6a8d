"""Run each operator with its production parameters on a folder of exported tables and return a row-level report."""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import bpe, quality, sharding, warc
from playtally.llm.decontamination import find_contamination
from playtally.llm.line_dedup import dedup_lines
from playtally.llm.simhash import find_near_duplicate_groups
from playtally.llm.suffix_dedup import remove_repeats
from playtally.llm.token_counts import count_tokens
from playtally.llm.toxicity import ToxicityModel
from playtally.sources.folders import create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 512
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16
TOXICITY_THRESHOLD = 0.7

# Reference SQL implementations used to test `quality_rules` and `warc_round_trip`.
QUALITY_SQL = (resources.files(__package__) / "quality_verdicts.sql").read_text("utf-8")
ARCHIVED_PAGES_SQL = (resources.files(__package__) / "archived_pages.sql").read_text(
    "utf-8"
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `benchmark`, `labels` or `pages` table from Parquet."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, the number of lines removed per rule, and whether it is kept."""
    assessed = quality.assess_quality(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return assessed.select(
        "doc_id",
        *base_cols,
        "kept",
        *(f"n_{rule}_lines" for rule in quality.LINE_RULES),
        "lost_chars",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(
        table(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item it matches best."""
    return find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines and report each document's remaining text and removed line numbers."""
    cleaned = dedup_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shuffled shards with equal row counts and return a manifest of the written rows."""
    path = (create_scratch_folder(spark, "shards") / "documents").path
    written = sharding.write_shards(
        table(spark, data_dir, "documents"), path, NUM_SHARDS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return written.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with the labels of a third of the documents held out, then score every document."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = ToxicityModel.fit(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a checksum of the remaining content."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_digests() -> list[Column]:
    """Return token count and checksum columns for the output of `bpe.encode_and_decode`."""
    return [
        (F.octet_length("token_ids") / bpe.TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return checksums of the token ids and the decoded text."""
    round_tripped = bpe.encode_and_decode(
        table(spark, data_dir, "documents"), tokenizer_path(ENCODING_TOKENIZER)
    )
    return round_tripped.select("doc_id", *token_digests())


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and report each page's payload digest and record metadata."""
    path = (create_scratch_folder(spark, "archives") / "pages").path
    warc.write_archives(table(spark, data_dir, "pages"), path)
    digests = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    captures = (
        warc.read_captures(spark, path).withColumns(digests).drop("payload", "url")
    )
    return warc.resolve_revisits(captures, *digests).select(
        "page_id", *digests, "record_type", "refers_to", "problem"
    )
