"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last preserve their input columns, regardless of name. Text is never truncated, null ids sort
last, and empty input produces empty output.

``spark-submit corpus_pipeline.py INPUT OUTPUT`` writes one row of token ids per sequence.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm import jobs, language, line_dedup, near_dedup, packing, quality
from pitchframe.llm.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked source.

    Null and empty documents always fail. Documents without a source are checked against the
    document-level rules only. Duplicate rows are kept or dropped together.
    """
    return quality.drop_low_quality(docs, host="source")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match no language in the labelled data.

    Rows without a ``lang`` are scored but excluded from training. Duplicate rows are kept or
    dropped together.
    """
    return language.drop_unrecognized(docs, language.fit_languages(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents that become empty, and update ``n_chars``.

    Each line is kept in the document with the lowest ``doc_id``. Texts that were already null or
    empty are retained, and duplicate rows are rewritten identically.
    """
    deduplicated_df = line_dedup.drop_repeated_lines(docs)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster and drop duplicate rows.

    Null and empty texts are never treated as duplicates.
    """
    return near_dedup.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into chunks and assign each chunk a position in a sequence.

    Null or empty text produces only the end token. Long text is split into multiple chunks.
    """
    return packing.assign_slots(jobs.tokenize_into_chunks(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet."""
    docs = jobs.read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the training sequences")
    arguments = parser.parse_args()
    session = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    packing.assemble_sequences(run(session, arguments.input)).write.parquet(
        arguments.output
    )
