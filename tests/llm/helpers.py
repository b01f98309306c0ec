"""Synthetic text, small DataFrames and reference connected components for the corpus tests."""

import random

from rowtide.frames import local_frame

DOC_SCHEMA = "doc_id long, text string"
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü".split()


def create_df(spark, rows, schema=DOC_SCHEMA):
    names = [column.split()[0].strip("`") for column in schema.split(", ")]
    return local_frame(spark, [dict(zip(names, row)) for row in rows], schema)


def generate_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 6))) for _ in range(count)]


def generate_prose(seed, count):
    """Generate synthetic text in which about 40% of the words are English stop words."""
    rng = random.Random(f"stops {seed}")
    stop_words = "the of and to a in is that".split()
    return " ".join(
        rng.choice(stop_words) if rng.random() < 0.4 else w
        for w in generate_words(seed, count)
    )


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
