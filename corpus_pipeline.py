"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last
preserve the columns of ``docs``, including any extra ones. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from rowtide.llm import recipe
from rowtide.llm.columns import nest_columns, unnest_columns
from rowtide.llm.minhash import drop_near_duplicates
from rowtide.llm.substrings import remove_repeated_substrings
from rowtide.plans.inputs import table
from rowtide.storage.scratch import IterationCheckpointer, Workspace

MIXTURE_SHARE = 0.8


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank, junk and toxic texts, using a classifier trained on ``sf_dir`` labels."""
    return unnest_columns(
        recipe.grade_by_quality(
            spark, _select_with_required(docs, "doc_id", "text"), sf_dir
        ).filter("kept"),
        {},
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the lowest id per cluster.

    Exact duplicate rows are kept once. Rows with no id or no words are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated substrings and recompute ``n_chars`` for modified texts.

    No rows are dropped, even if their text becomes empty. Null texts stay null.
    """
    deduped_df = remove_repeated_substrings(
        _select_with_required(docs, "text"), recipe.SUBSTRING_DEDUP_SETTINGS
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    return unnest_columns(deduped_df, {"text": col("text"), "n_chars": n_chars})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count at the target weights, without replacement.

    A null language or source forms its own group, and a null text counts as zero words.
    """
    nested_df = _select_with_required(docs, "doc_id", "text", "lang", "source")
    return unnest_columns(
        recipe.mix_by_domain(nested_df, MIXTURE_SHARE, max_epochs=1), {}
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into segments with ids. Null text counts as empty."""
    return recipe.tokenise_and_pack(docs)


STAGES = [
    ("quality_classifier", keep_clean),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, checkpointing to Parquet between stages."""
    docs = table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        checkpointer = IterationCheckpointer(workspace)
        for _, stage in upstream_stages:
            docs = checkpointer.save(stage(spark, docs, sf_dir))
        return workspace.result(last_stage(spark, docs, sf_dir))


def _select_with_required(docs: DataFrame, *names: str) -> DataFrame:
    """Select an operator's input columns, nesting the rest so it cannot overwrite them."""
    return nest_columns(docs, **{name: col(name) for name in names})
