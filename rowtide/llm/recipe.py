"""Configuration shared by the predefined corpus jobs and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, when

from rowtide.llm.columns import word_count
from rowtide.llm.mixing import Level, Recipe, mix_corpus
from rowtide.llm.packing import pack_documents
from rowtide.llm.quality import fit_quality_model, grade_documents
from rowtide.llm.substrings import SubstringDedupSettings
from rowtide.llm.tokens import token_ids
from rowtide.plans.inputs import table

GRADES = ("toxic", "junk", "clean")
SUBSTRING_DEDUP_SETTINGS = SubstringDedupSettings(min_words=35)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Sources not listed here default to the "web" domain.
DOMAIN_SOURCES = {
    "books": ("src10", "src11", "src12", "src13"),
    "news": ("src14", "src15", "src16", "src17"),
    "science": ("src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.2, "news": 0.15, "science": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def grade_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Grade documents with a model fitted on ``labels``, marking likely clean ones as kept."""
    grade = expr("CASE WHEN toxic = 1 THEN 0 WHEN toxic = 0 THEN 1 + quality END")
    ratings = table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    model = fit_quality_model(docs, ratings, len(GRADES))
    return grade_documents(docs, model, GRADES.index("clean"))


def mix_by_domain(docs: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Sample documents by domain, language and source, targeting ``share`` of the total words."""
    domain = coalesce(
        *(
            when(col("source").isin(*sources), name)
            for name, sources in DOMAIN_SOURCES.items()
        ),
        lit("web"),
    )
    levels = (
        Level("domain", DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        Level("source"),
    )
    enriched_docs = docs.withColumns(
        {"domain": domain, "n_tokens": word_count(col("text"))}
    )
    return mix_corpus(
        enriched_docs, col("n_tokens"), Recipe(levels, None, share, max_epochs)
    )


def tokenise_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack documents. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env var."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ids = token_ids(docs.sparkSession, col("text"), path, END_OF_DOCUMENT)
    return pack_documents(docs, ids).withColumn("ids_crc32", crc32("ids"))
