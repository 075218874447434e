"""Jobs that run each operator on a full corpus table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm import (
    language,
    line_dedup,
    near_dedup,
    packing,
    quality,
    search,
    sentence_pieces,
    sharding,
    urls,
)
from pitchframe.llm.vocabularies import read_vocabulary
from pitchframe.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks that fit a sequence, each with token IDs and their checksum."""
    tokenizer = read_vocabulary("byte_bpe_50k.json", tokenizer_dir)
    chunks = packing.split_into_chunks(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences using best-fit bin packing.

    Return each chunk's slot assignment, with a checksum in place of its token IDs.
    """
    chunks = tokenize_into_chunks(read_corpus(spark, data_dir), tokenizer_dir)
    return packing.assign_slots(chunks.drop("ids"), SEQUENCE_TOKENS)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line from each document."""
    deduplicated = line_dedup.remove_repeated_lines(read_corpus(spark, data_dir))
    return deduplicated.select("doc_id", "text", "removed_lines", "emptied")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = read_corpus(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = language.fit_languages(docs.filter(~F.col("held_out")))
    return language.predict_languages(
        docs.select("doc_id", "held_out", "text"), model
    ).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product matches for every 50th embedding, quantized to steps of 1/256."""
    vector = search.quantize(F.col("embedding"), 256).alias("vector")
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", vector)
    return search.top_k_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_dedup.near_duplicate_groups(read_corpus(spark, data_dir))


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs and check that they round-trip."""
    proto = read_vocabulary("piece_bpe_32k.model", tokenizer_dir)
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    encoded = sentence_pieces.encode_and_check(docs, proto).drop("text")
    return encoded.withColumn("n_tokens", F.array_size("ids"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 16 shards with equal row counts, stratified by source."""
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "source")
    return sharding.assign_shards(docs, shards=16).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and evaluate document- and source-level rules."""
    metrics = quality.with_quality_metrics(
        read_corpus(spark, data_dir).select("doc_id", "source", "text")
    )
    return quality.evaluate_quality(metrics.drop("text"), host="source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed",
        "host_failure_rate",
        "host_blocked",
    )


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, training a model on rule-matched URLs to classify the rest."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    labelled = urls.apply_rules(pages, URL_RULES)
    model = urls.fit_url_model(
        labelled.withColumn("blocked", F.col("verdict") == urls.BLOCK)
    )
    return urls.filter_urls(pages, URL_RULES, model).drop("url")
