"""Queries that run each corpus operator on a full table in a corpus directory, using production settings."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.corpus import Corpus
from tillcast.llm.decontamination import DecontaminationSettings, find_contamination
from tillcast.llm.embedding_dedup import GraphSearchSettings, near_duplicate_vectors
from tillcast.llm.frames import covered_length
from tillcast.llm.jaccard_join import near_duplicate_groups
from tillcast.llm.language_id import fit_languages
from tillcast.llm.licenses import scan_licenses
from tillcast.llm.line_chunks import remove_repeated_chunks
from tillcast.llm.packing import pack_documents, tokenizer_file
from tillcast.llm.pseudonyms import pseudonymise
from tillcast.llm.quality import fit_quality
from tillcast.llm.repeated_substrings import remove_repeated_substrings
from tillcast.llm.shingles import SimilarityConfig

VOCABULARY = "byte_bpe_50k.json"
# Spark redacts a config value from its logs if the key contains "secret".
SECRET_SETTING = "spark.tillcast.pseudonym.secret"
_DEMO_SECRET = "public, for trial runs only"


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to the given fold. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing line chunks that occur earlier in the corpus."""
    cleaned = remove_repeated_chunks(Corpus(spark, data_dir).documents())
    return cleaned.select(
        "doc_id",
        "text",
        covered_length("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at cosine similarity >= 0.93."""
    return near_duplicate_vectors(
        Corpus(spark, data_dir).embeddings(), GraphSearchSettings(min_cosine=0.93)
    )


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's coverage by repeated 400-byte substrings, with a SHA-256 digest of the remaining bytes."""
    cleaned = remove_repeated_substrings(
        Corpus(spark, data_dir).documents(), window=400
    )
    return cleaned.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        covered_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at Jaccard similarity >= 0.9 over 3-word shingles."""
    return near_duplicate_groups(
        Corpus(spark, data_dir).documents(),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% `held_out` split."""
    corpus = Corpus(spark, data_dir)
    held_out = _in_fold(0, 5)
    docs = corpus.documents().select("doc_id", "text")
    scored = fit_quality(docs, corpus.labels().where(~held_out)).score(docs)
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs = Corpus(spark, data_dir).documents()
    held_out = _in_fold(2, 4)
    predictions = fit_languages(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(Corpus(spark, data_dir).documents())


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise each document's PII using the secret in the session's SECRET_SETTING config.

    If it is unset, warn and fall back to a public secret, which lets anyone restore the original values.
    """
    if not (secret := spark.conf.get(SECRET_SETTING, None)):
        warnings.warn(
            f"{SECRET_SETTING} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    rewritten = pseudonymise(
        Corpus(spark, data_dir).documents(), (secret or _DEMO_SECRET).encode()
    )
    return rewritten.select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("long").alias("n_pseudonyms"),
        "pseudonyms",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    chunks = pack_documents(
        Corpus(spark, data_dir).documents(),
        tokenizer_file(VOCABULARY),
        capacity=1024,
        end_id=0,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_length",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in benchmark 10-grams, and summarise the matched items."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(
        corpus.documents(), corpus.benchmark(), DecontaminationSettings(window_words=10)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce("longest_match.length", F.lit(0)).alias("longest_match_words"),
    )
