"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. All stages except the last
preserve the columns of `docs`. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.corpus import Corpus
from tillcast.llm.decontamination import remove_contaminated
from tillcast.llm.frames import stage
from tillcast.llm.jaccard_join import drop_near_duplicates
from tillcast.llm.language_id import fit_languages
from tillcast.llm.line_chunks import drop_repeated_chunks
from tillcast.llm.packing import pack_documents, tokenizer_file
from tillcast.llm.queries import VOCABULARY
from tillcast.llm.shingles import SimilarityConfig


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the languages in `lang`.

    Filtering uses the predicted language, not the row's own `lang`. If no row is labelled, all rows are kept.
    """
    return fit_languages(docs).keep_identified(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents that become empty as a result."""
    return drop_repeated_chunks(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return remove_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences, returning each piece with its position."""
    return pack_documents(docs, tokenizer_file(VOCABULARY))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to Parquet for the next stage to read."""
    docs = Corpus(spark, sf_dir).documents()
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
