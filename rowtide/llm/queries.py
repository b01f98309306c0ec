"""Predefined jobs over the corpus tables in a data directory.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has
``quality`` and ``toxic`` (0 or 1) for some documents; ``pages`` has ``page_id``, ``url`` and
``html``; and ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
)

from rowtide.llm import recipe
from rowtide.llm.columns import WORD_PATTERN
from rowtide.llm.embeddings import find_near_duplicate_vectors
from rowtide.llm.html_text import extract_text
from rowtide.llm.minhash import MinHash, find_near_duplicates
from rowtide.llm.substrings import remove_repeated_substrings
from rowtide.llm.warc import extract_pages, write_archives
from rowtide.llm.warc_members import normalise_archives, read_index, read_records
from rowtide.plans.inputs import table
from rowtide.plans.outputs import create_output_path
from rowtide.storage.scratch import Workspace


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by word bigram Jaccard similarity >= 0.8 and mark one of each as kept."""
    return find_near_duplicates(
        table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated passages of at least 35 words and summarise the result per document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_substrings(docs, recipe.SUBSTRING_DEDUP_SETTINGS)
    words = regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0)
    return deduplicated.withColumn("kept_words", words).select(
        "doc_id",
        (size("kept_words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept_words", " "), 256).alias("kept_sha256"),
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document as toxic (0), junk (1) or clean (2), and mark the clean ones as kept."""
    graded = recipe.grade_by_quality(
        spark, table(spark, data_dir, "documents"), data_dir
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 256 to 2,048 tokens and return each piece's position."""
    return recipe.tokenise_and_pack(table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample as many words as the corpus contains at the target weights, in up to three epochs."""
    mixture = recipe.mix_by_domain(
        table(spark, data_dir, "documents"), share=1.0, max_epochs=3
    )
    return mixture.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    return extract_text(table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, make them seekable, and read the records back by index."""
    output_path = create_output_path(spark, "archives")
    with Workspace(spark, "crawl") as workspace:
        write_archives(
            table(spark, data_dir, "pages"), workspace.location.path, datetime.now(UTC)
        )
        manifest = normalise_archives(spark, workspace.location.path, output_path)
    if corrupt_archive := manifest.filter("damage IS NOT NULL").first():
        raise OSError(f"{corrupt_archive.source} is damaged: {corrupt_archive.damage}")
    return extract_pages(
        read_records(read_index(spark, output_path)), with_html=False
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors by cosine similarity >= 0.9 and mark one per cluster as kept."""
    return find_near_duplicate_vectors(table(spark, data_dir, "embeddings"))
