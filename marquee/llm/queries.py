"""The operators applied to whole tables: each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    labelled,
    license_scan,
    line_dedup,
    line_quality,
    mixing,
    packing,
    ranked_search,
    token_counts,
    token_store,
    toxicity,
    vector_search,
    weighted_dedup,
)
from marquee.llm.tokens import tokenizer_path
from marquee.session import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    dealt = mixing.assign_shards(_table(spark, tables_dir, "documents"))
    return dealt.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def _classified(documents: DataFrame, score: str, fold: Column, held_out: int) -> DataFrame:
    return documents.select(
        "doc_id",
        (fold == held_out).alias("held_out"),
        F.col(score).alias("score"),
        (F.col(score) >= labelled.CUT).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without fold 1 of 3."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.fit(documents, labels.where(_fold(3) != 1))
    return _classified(toxicity.score(documents.select("doc_id", "text"), model), "toxicity", _fold(3), 1)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned without fold 2 of 4."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = line_quality.fit(documents, labels.where(_fold(4) != 2))
    return _classified(line_quality.score(documents.select("doc_id", "text"), model), "quality", _fold(4), 2)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_scan.find_notices(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = vector_search.integer_vectors(_table(spark, tables_dir, "embeddings"))
    return vector_search.search(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated lines, and what was removed from each."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents, report="removed")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of all documents written as wavelet matrices and read back."""
    path = f"{new_run_dir(spark, 'tokens')}/shards"
    token_store.write_tokens(_table(spark, tables_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return token_store.read_tokens(spark, path)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best documents for each benchmark item, to find passages that leaked into the corpus."""
    return ranked_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.add_token_counts(documents, tokenizer_path("byte_bpe_50k.json")).drop("text")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-equal documents that each document belongs to."""
    return weighted_dedup.near_classes(_table(spark, tables_dir, "documents"))
