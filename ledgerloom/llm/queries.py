"""The corpus operators applied to whole tables of an extract folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    credentials, decontamination, hard_negatives, mixing, packing, quality, repeats, sharding, shingle_join, whitening,
)
from ledgerloom.llm import token_counts as transducer
from ledgerloom.llm.tables import small_or_shuffled
from ledgerloom.session import cut_lineage


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/embeddings.parquet")


def vocabulary_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are fit for training, with the counts behind each verdict."""
    return quality.quality_verdicts(documents(spark, sf_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least 0.75."""
    return shingle_join.components(documents(spark, sf_dir))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = decontamination.contamination(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "spans",
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials found in each document: counts, places and a digest of the basic kinds."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    found = credentials.find_secrets(docs).withColumnRenamed("carry0", "doc_id")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    base = F.filter("found", lambda s: s["rank"] < len(credentials.BASE_RULES))
    counted = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[counted(rule.kind) for rule in credentials.BASE_RULES], F.sha2(F.concat_ws(",", F.transform(base, place)), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform("found", place)).alias("spans"),
    )


def training_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A place for each document in eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    columns = {"doc_id": F.col("doc_id"), "size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text)}
    placed = sharding.shuffled_shards(documents(spark, sf_dir), columns, shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack(documents(spark, sf_dir), vocabulary_path())


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds 512 tokens."""
    counted = transducer.count_tokens(documents(spark, sf_dir), vocabulary_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document without strings of 200 bytes that occur elsewhere."""
    return repeats.remove_repeats(documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn."""
    sized = documents(spark, sf_dir).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    chosen, sources = mixing.mix(cut_lineage(sized), F.array("source"), "size", "doc_id")
    sources = small_or_shuffled(sources.withColumnRenamed("source", "of"))
    return chosen.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of other labels that score almost like the positives of every hundredth embedding.

    Every seventh row is given the next label first, as made-up labelling errors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = hard_negatives.whole_numbers(F.col("embedding"), 256)
    rows = embeddings(spark, sf_dir).select(F.col("vec_id").alias("id"), label.alias("label"), vector.alias("x"))
    return hard_negatives.mine(rows, F.col("id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 32 whitened components of each embedding, one in a row."""
    whitened, fit = whitening.whiten(embeddings(spark, sf_dir), ["vec_id"], "embedding", scale=64, shift=1_000_000)
    explained = F.array(*map(F.lit, fit.explained)) if fit else F.array().cast("array<double>")
    rows = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.rows if fit else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(explained, "at").alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"),
    )
