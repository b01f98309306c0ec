"""Test each stage of the corpus pipeline on the output of the previous stage."""

import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, collect_dicts, collect_rows
from tests.llm.helpers import create_df, generate_prose

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS_SCHEMA = (
    "kept string, row int, n_removed string, epoch string, domain string"
)
SHARED_PASSAGE = generate_prose("shared", 55)


def make_corpus():
    """Return clean documents (IDs 0-99) followed by synthetic test cases."""
    texts = {n: generate_prose(n, 120) for n in range(100)}
    texts |= {n: generate_prose(n, 120).replace(" ", "### ") for n in range(100, 120)}
    texts |= {n: f"{generate_prose(n, 120)} rotten" for n in range(120, 140)}
    texts |= {200: texts[1], 201: f"{texts[2]} more", 202: None, 203: ""}
    texts |= {
        n: f"{generate_prose(n, 120)} own{n}\n{SHARED_PASSAGE}" for n in (210, 211)
    }
    rows = [
        (
            doc_id,
            text,
            ("en", "de", None)[doc_id % 3],
            ("src0", None)[doc_id % 2],
            text and len(text) or 0,
        )
        for doc_id, text in texts.items()
    ]
    return [*rows, rows[3], (None, generate_prose("no id", 120), None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(*row, "mine", 7, "mine", "mine", "mine") for row in make_corpus()]
    create_df(spark, rows, f"{DOC_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}").write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(n, int(not 100 <= n < 120), int(n >= 120)) for n in range(140) if n % 4]
    labels_df = create_df(spark, labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_produces_expected_output(spark, folder, tmp_path):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    schema, results = docs_df.schema, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == schema
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        results.append(
            collect_dicts(docs_df := spark.read.parquet(str(tmp_path / name)))
        )
    filtered_ids, deduplicated_ids, trimmed_ids, mixed_ids, _ = (
        [(row["doc_id"],) for row in rows] for rows in results
    )

    expected_ids = [(doc_id,) for doc_id in (*range(100), 210, 211, None)]
    assert_same_rows(filtered_ids, [*expected_ids, (3,), (200,), (201,)])
    assert_same_rows(deduplicated_ids, expected_ids)
    assert_same_rows(trimmed_ids, expected_ids)
    originals = {row[0]: row for row in make_corpus()}
    for row in results[2]:
        assert row["text"] == originals[row["doc_id"]][1].removesuffix(
            f"\n{SHARED_PASSAGE}"
        )
        assert row["n_chars"] == (None if row["doc_id"] is None else len(row["text"]))
    assert (
        len(set(mixed_ids))
        == len(mixed_ids)
        == pytest.approx(0.8 * len(expected_ids), abs=3)
    )
    assert {tuple(row.values())[5:] for row in results[3]} == {
        ("mine", 7, "mine", "mine", "mine")
    }
    assert {(piece["doc_id"],) for piece in results[4]} == set(mixed_ids)
    assert_same_rows(corpus_pipeline.run(spark, folder), collect_rows(docs_df))


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=lambda value: str(value)[:20]
)
def test_stage_handles_nulls_long_text_and_empty_input(spark, folder, name, stage):
    rows = [
        (None,) * 5,
        (1, "", None, None, 0),
        (2, generate_prose("long", 60_000), "en", "src0", None),
    ]
    docs_df = create_df(spark, rows, DOC_SCHEMA)
    ids = {row["doc_id"] for row in collect_dicts(stage(spark, docs_df, folder))}
    drops_blanks = name in ("quality_classifier", "source_mixing")
    assert ids == ({2} if drops_blanks else {None, 1, 2})
    assert collect_rows(stage(spark, docs_df.limit(0), folder)) == []
