"""Test licence detection on a synthetic file tree and cosine scores against reference TF-IDF."""

import math
import random
from collections import Counter

import pytest

from rowtide.llm.licence_templates import TEMPLATES
from rowtide.llm.licences import scan_licences
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.helpers import create_df, generate_prose, generate_words

FILE_SCHEMA = "repository string, path string, text string"


def comment_out(text):
    return "".join(f"# {line.strip()}\n" for line in text.splitlines())


def test_resolves_licence_from_header_or_nearest_licence_file(spark):
    mit = f"Copyright (c) 2020 Nobody\n\n{TEMPLATES['MIT'][-1]}\n\nNo warranty."
    clauses = TEMPLATES["BSD-3-Clause"][-1].replace(". ", ".\n\n")
    bsd = f"Copyright Nobody\nAll rights reserved.\n\n{clauses}"
    apache = comment_out(
        f"Copyright Nobody\n\n{TEMPLATES['Apache-2.0'][-1]}\n\n"
    ) + generate_prose(1, 200)
    trailing_spdx = f"{generate_prose(2, 100_000)}\n// SPDX-License-Identifier: MPL-2.0"
    cases = [
        ("a", "LICENSE", mit, "MIT", "licence_file", "LICENSE"),
        ("a", "main.py", generate_prose(3, 50), "MIT", "inherited", "LICENSE"),
        ("a", "main.py", generate_prose(3, 50), "MIT", "inherited", "LICENSE"),
        ("a", "/src//deep/x.py", None, "MIT", "inherited", "LICENSE"),
        ("a", "src/license.py", "", "MIT", "inherited", "LICENSE"),
        ("a", "src/own.py", apache, "Apache-2.0", "header", "src/own.py"),
        ("a", "src/long.c", trailing_spdx, "MPL-2.0", "header", "src/long.c"),
        ("a", "lib/COPYING", bsd, "BSD-3-Clause", "licence_file", "lib/COPYING"),
        ("a", "lib/x/y.c", "int y;", "BSD-3-Clause", "inherited", "lib/COPYING"),
        ("a", "library/z.c", "int z;", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "odd/Licence.txt",
            "Ask first.",
            "NOASSERTION",
            "licence_file",
            "odd/Licence.txt",
        ),
        ("a", "odd/w.c", "int w;", "NOASSERTION", "inherited", "odd/Licence.txt"),
        ("a", None, "The license of a pilot", None, "none", None),
        ("b", "main.py", "Er kommt mit.", None, "none", None),
        (
            None,
            "LICENSE",
            "Licensed under CC BY 4.0.",
            "CC-BY-4.0",
            "licence_file",
            "LICENSE",
        ),
        (None, "notes", "", "CC-BY-4.0", "inherited", "LICENSE"),
    ]
    rows = [(*case[:3], "old", 7) for case in cases]
    files_df = create_df(spark, rows, f"{FILE_SCHEMA}, basis string, row int")
    result_df = scan_licences(files_df)
    assert_same_rows(
        result_df.select(
            "repository", "path", "licence", "basis", "licence_path", "row"
        ),
        [(*case[:2], *case[3:], 7) for case in cases],
    )
    assert not any(
        word in get_executed_plan(result_df) for word in ("Python", "Arrow", "RDD")
    )


def test_key_term_prefilter_preserves_all_matches(spark):
    rng = random.Random(4)
    vocabulary = generate_words("terms", 30)
    zipf_weights = [1 / rank for rank in range(1, 31)]
    templates = {
        name: [" ".join(rng.choices(vocabulary, zipf_weights, k=8))] for name in "ABC"
    }
    texts = [
        " ".join(rng.choices(vocabulary, zipf_weights, k=rng.randint(1, 9)))
        for _ in range(300)
    ]
    doc_freq = Counter(term for text in texts for term in set(text.split()))

    def compute_tfidf(text):
        counts = Counter(text.split()).items()
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(301 / (1 + doc_freq[t])))
            for t, n in counts
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    expected = {}
    for doc_id, text in enumerate(texts):
        template_vectors = (
            compute_tfidf(template) for [template] in templates.values()
        )
        max_similarity = max(
            sum(w * vector[t] for t, w in compute_tfidf(text).items())
            for vector in template_vectors
        )
        if max_similarity >= 0.5:
            expected[str(doc_id)] = max_similarity
    rows = [("r", str(doc_id), text) for doc_id, text in enumerate(texts)]
    result_df = scan_licences(
        create_df(spark, rows, FILE_SCHEMA), templates, 0.5
    ).filter("basis = 'header'")
    assert len(expected) > 20
    assert dict(collect_rows(result_df.select("path", "similarity"))) == pytest.approx(
        expected, abs=1e-5
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_licences(create_df(spark, [], FILE_SCHEMA))) == []
