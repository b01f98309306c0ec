"""Per-file licence detection using only built-in Spark functions.

Headers and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors,
with document frequencies computed over the whole corpus. A file that declares no licence inherits
one from the nearest ancestor directory that has a licence file.

Prefix filtering avoids vectorising most passages. A template's most common terms carry too little
weight to reach the threshold alone, so a passage with none of the remaining *key terms* can't match
and is skipped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    expr,
    greatest,
    inline,
    lit,
    ln,
    lower,
    max_by,
    md5,
    regexp_extract_all,
    split,
    sqrt,
    struct,
    unhex,
    when,
)

from rowtide.frames import lookup_join, named
from rowtide.llm.columns import nest_columns, unnest_columns
from rowtide.llm.licence_templates import TEMPLATES
from rowtide.storage.scratch import Workspace

UNRECOGNISED = "NOASSERTION"

_MAX_TEMPLATE_CHARS = 16_000_000
_TERM = r"[\p{L}\p{N}]++(?:\.\p{N}++)?"
_LICENCE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?$"
# A line without letters or digits, such as a bare comment marker, ends a paragraph.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"


def scan_licences(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.8,
    repository_column: str = "repository",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Detect the licence of each file.

    Drops the text column and adds or replaces ``licence``, ``similarity``, ``basis`` and
    ``licence_path`` (the file that declares the licence).

    Any line or paragraph can match as a header, and licence files are also compared in full. If
    several passages match, the highest dot product wins, with ties broken by the greatest licence
    name. ``basis`` is ``header``, ``licence_file``, ``inherited`` or ``none``. A licence file that
    matches no template gives ``NOASSERTION``, which is also inherited because the file overrides
    those in parent directories.

    Null or empty text declares no licence. Files with a null path neither inherit nor propagate a
    licence, and a null repository is treated as its own repository. Duplicate rows get the same
    result. Empty input returns an empty DataFrame.
    """
    if (
        not 0
        < sum(len(t) for texts in templates.values() for t in texts)
        <= _MAX_TEMPLATE_CHARS
    ):
        raise ValueError("there must be templates, and few enough to broadcast them")
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie between 0 and 1")
    text = named(text_column)
    path = named(path_column)
    path_parts = array_remove(split(path, "/"), "")
    nested = nest_columns(
        files,
        repository=named(repository_column),
        path=path,
        directory=F.slice(path_parts, 1, greatest(array_size(path_parts) - 1, lit(0))),
        is_licence_file=coalesce(path.rlike(_LICENCE_FILE), lit(False)),
        digest=unhex(md5(text)),
        text=text,
    )
    with Workspace(files.sparkSession, "licences") as workspace:
        matches = workspace.result(
            _find_best_matches(workspace, nested, templates, threshold)
        )
        metadata = nested.withColumn("row", col("row").dropFields(text_column)).drop(
            "text"
        )
        declared = lookup_join(
            metadata, matches, ["digest", "is_licence_file"]
        ).withColumn("own", _own())
        inherited = workspace.result(
            _resolve_inherited_licences(
                workspace.store(declared.drop("row", "digest", "match"))
            )
        )
    resolved = lookup_join(declared, inherited, ["repository", "directory"])
    effective_licence = coalesce("own", "inherited")
    basis = (
        when(col("is_licence_file"), "licence_file")
        .when(col("own").isNotNull(), "header")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    output_columns = {
        name: effective_licence[name]
        for name in ("licence", "similarity", "licence_path")
    }
    return unnest_columns(resolved, output_columns | {"basis": basis})


def _terms(text_column: str) -> Column:
    return regexp_extract_all(lower(text_column), lit(_TERM), 0)


def _find_best_matches(
    workspace: Workspace,
    files: DataFrame,
    templates: Mapping[str, Sequence[str]],
    threshold: float,
) -> DataFrame:
    """Return the best template ``match`` per content ``digest`` and ``is_licence_file`` flag."""
    terms = files.select(explode(array_distinct(_terms("text"))).alias("term"))
    doc_freqs = workspace.store(terms.groupBy("term").agg(count("*").alias("files")))
    n_files = files.count()
    template_df = _templates_to_frame(files.sparkSession, templates)
    template_vectors = workspace.store(
        _tfidf_vectors(template_df, ["licence", "wording"], doc_freqs, n_files)
    )

    passages = workspace.store(
        _extract_passages(files, _select_key_terms(template_vectors, threshold))
    )
    distinct_passages = passages.select("passage", "text").distinct()
    scores = (
        _tfidf_vectors(distinct_passages, ["passage"], doc_freqs, n_files)
        .join(
            broadcast(
                template_vectors.withColumnsRenamed({"weight": "w", "norm": "n"})
            ),
            "term",
        )
        .groupBy("passage", "licence", "wording")
        .agg(expr("sum(weight * w) AS dot"), expr("max(norm * n) AS norms"))
        .selectExpr(
            "*", "round(dot, 6) AS evidence", "round(dot / norms, 6) AS similarity"
        )
    )
    match = struct("evidence", "licence", "similarity")
    best_per_passage = (
        scores.filter(col("similarity") >= threshold)
        .groupBy("passage")
        .agg(max_by(match, struct("similarity", "evidence", "licence")).alias("match"))
    )
    matched = lookup_join(passages.drop("text"), best_per_passage, ["passage"], "inner")
    return matched.groupBy("digest", "is_licence_file").agg(
        F.max("match").alias("match")
    )


def _templates_to_frame(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    entries = (
        struct(lit(licence), lit(index), lit(text))
        for licence, texts in templates.items()
        for index, text in enumerate(texts)
    )
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(inline(array(*entries))).toDF("licence", "wording", "text")


def _tfidf_vectors(
    texts: DataFrame, keys: list[str], doc_freqs: DataFrame, n_files: int
) -> DataFrame:
    """Return the ``weight`` (sublinear TF, smoothed IDF) and vector ``norm`` per text and term."""
    grouped = texts.select(*keys, explode(_terms("text")).alias("term")).groupBy(
        *keys, "term"
    )
    idf = 1 + ln((1 + n_files) / (1 + coalesce("files", lit(0))))
    weighted = lookup_join(grouped.count(), doc_freqs, ["term"]).select(
        *keys, "term", ((1 + ln("count")) * idf).alias("weight")
    )
    squared_norm = F.sum(col("weight") ** 2).over(Window.partitionBy(keys))
    return weighted.withColumn("norm", sqrt(squared_norm))


def _select_key_terms(template_vectors: DataFrame, threshold: float) -> list[str]:
    """Return the key terms. A passage must contain at least one to match any template."""
    weight_window = Window.partitionBy("licence", "wording").orderBy("weight", "term")
    upper_bound = sqrt(F.sum(col("weight") ** 2).over(weight_window)) / col("norm")
    key_terms = template_vectors.withColumn(
        "is_key", F.round(upper_bound, 6) >= threshold
    ).filter("is_key")
    return sorted({row.term for row in key_terms.select("term").collect()})


def _extract_passages(files: DataFrame, key_terms: list[str]) -> DataFrame:
    """Extract the lines, paragraphs and full licence files that contain a key term."""
    has_key_term = exists(_terms("text"), lambda term: term.isin(key_terms))
    full_text = array(when(col("is_licence_file"), col("text")))
    lines = split("text", "\n")
    paragraphs = split("text", _PARAGRAPH_BREAK)
    passages = array_distinct(concat(lines, paragraphs, full_text))
    return (
        files.filter(has_key_term)
        .select("digest", "is_licence_file", explode(passages).alias("text"))
        .filter(has_key_term)
        .withColumn("passage", unhex(md5("text")))
    )


def _own() -> Column:
    """Return a struct for the licence declared in the file itself, or null if there is none."""
    declared_licence = struct(
        coalesce("match.evidence", lit(0.0)).alias("evidence"),
        coalesce("match.licence", lit(UNRECOGNISED)).alias("licence"),
        "match.similarity",
        col("path").alias("licence_path"),
    )
    return when(col("match").isNotNull() | col("is_licence_file"), declared_licence)


def _resolve_inherited_licences(files: DataFrame) -> DataFrame:
    """Resolve each directory's licence from the nearest licence files in it or its ancestors."""
    licensed_dirs = (
        files.filter("is_licence_file")
        .groupBy("repository", col("directory").alias("ancestor"))
        .agg(F.max("own").alias("own"))
    )
    ancestors = (
        files.filter("directory IS NOT NULL")
        .select("repository", "directory")
        .distinct()
        .withColumn("depth", expr("explode(sequence(0, size(directory)))"))
        .withColumn("ancestor", expr("slice(directory, 1, depth)"))
    )
    return (
        lookup_join(ancestors, licensed_dirs, ["repository", "ancestor"], "inner")
        .groupBy("repository", "directory")
        .agg(max_by("own", "depth").alias("inherited"))
    )
