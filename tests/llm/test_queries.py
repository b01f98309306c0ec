"""Test the built-in corpus jobs on sample data against reference SQL or expected invariants."""

import html
import re
from collections import Counter

import pytest

from rowtide.llm import queries, queries_sql, recipe
from rowtide.llm.__main__ import main
from tests.brute_force.feeds import InputTables
from tests.helpers import assert_same_rows, collect_dicts, run_sql, arrow_to_tuples

SQL_BY_QUERY = {
    queries.near_duplicate_documents: queries_sql.NEAR_DUPLICATE_DOCUMENTS_SQL,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES_SQL,
    queries.page_archives: queries_sql.PAGE_ARCHIVES_SQL,
    queries.near_duplicate_embeddings: queries_sql.NEAR_DUPLICATE_EMBEDDINGS_SQL,
}


@pytest.fixture(scope="module")
def corpus(data_root):
    return InputTables(data_root / "sf0.01")


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_job_matches_reference_sql(spark, corpus, job):
    expected = run_sql(SQL_BY_QUERY[job], corpus.folder)
    result_df = job(spark, corpus.folder)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, arrow_to_tuples(expected))


def test_page_texts_extracts_article_blocks(spark, corpus):
    expected = []
    for page in corpus.rows("pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            re.sub("<.*?>", " ", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, corpus.folder), expected)


def test_mixture_matches_target_weights(spark, large_sample):
    rows = collect_dicts(queries.source_mixture(spark, large_sample.folder))
    total_tokens = sum(
        len(doc["text"].split()) for doc in large_sample.rows("documents")
    )
    for level, weights in (
        ("domain", recipe.DOMAIN_WEIGHTS),
        ("lang", recipe.LANGUAGE_WEIGHTS),
    ):
        shares = Counter()
        for row in rows:
            shares[row[level]] += row["n_tokens"] / total_tokens
        assert shares == pytest.approx(weights, abs=0.01)


def test_at_most_one_packed_sequence_is_padded(spark, corpus):
    pieces = collect_dicts(queries.packed_sequences(spark, corpus.folder))
    sequence_lengths = Counter()
    for piece in pieces:
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    doc_lengths = {piece["doc_id"]: piece["doc_tokens"] for piece in pieces}
    assert len(doc_lengths) == len(
        corpus.rows("documents")
    ) and sequence_lengths.total() == sum(doc_lengths.values())
    assert (
        sum(
            length not in (256, 512, 1024, 2048) for length in sequence_lengths.values()
        )
        <= 1
    )


def test_grades_match_labels(spark, corpus):
    kept_by_id = {
        r["doc_id"]: r["kept"]
        for r in collect_dicts(queries.document_grades(spark, corpus.folder))
    }
    labels = corpus.rows("labels")
    misclassified = [
        r
        for r in labels
        if kept_by_id[r["doc_id"]] != (r["quality"] == 1 and r["toxic"] == 0)
    ]
    assert len(kept_by_id) == len(corpus.rows("documents")) and len(
        misclassified
    ) < 0.02 * len(labels)


def test_job_runs_from_command_line(spark, sample, tmp_path):
    main(["page_texts", "--data", sample.folder, "--output", str(tmp_path / "texts")])
    assert spark.read.parquet(str(tmp_path / "texts")).count() == len(
        sample.rows("pages")
    )
