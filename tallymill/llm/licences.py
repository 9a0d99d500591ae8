"""Detect the licence of each file in a directory tree from its own notice or the nearest ancestor licence file.

Headers and licence files are matched to templates by cosine similarity of sparse unigram and bigram
TF-IDF vectors, computed as a join on terms. Inheritance is resolved by joining each directory's ancestors to
the directories that contain a licence file. No Python runs on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.expressions import (
    constant_table,
    named_columns,
    quoted,
    struct_of,
)
from tallymill.llm.columns import let
from tallymill.llm.licence_files import takes_precedence_in_directory, is_licence_file
from tallymill.llm.licence_templates import FULL_TEXTS, RIGHTS_RESERVED, TEMPLATES
from tallymill.operators.skew import join_summary
from tallymill.task_sizes import repartition_by_keys
from tallymill.workspace import materialize

UNRECOGNISED = "NOASSERTION"

# Every header and every template contains at least one of these keywords.
_LEGAL_WORDS = quoted(
    "(?i)licen[cs]|copyright|rights reserved|released |permission|redistribut|public domain"
)
# A header matching this pattern declares its own licence, even if no template matches.
_DECLARATION = quoted(
    r"(?i:SPDX-License-Identifier:|\bthis (?:work|file|code|software|program) is (?:licen[cs]ed|released) under\b)"
    r"|\A\W*+(?=[LR])(?i:licen[cs]ed|released) (?i:under)\b"
)
# Negations (up to the end of the sentence or paragraph) and string literals in code are not notices.
_NOTICE_EXCLUSION = quoted(
    r"(?i)\b(?:not|never|no longer)\W++(?:be\W++)?(?:licen[cs]ed|released|distributed|available|covered)\W++"
    r"(?:under|by)\b(?:(?![.!?;](?!\S)|\bbut\b|\n\W*?(?:\n|SPDX))(?s:.))*+"
    r'|[=(] *+"[^"\n]*+"'
)
_BLANK_LINE = quoted(r"\n[ \t\r]*\n")
_SENTENCE_END = quoted(r"(?<=[.!?;])\s+")
_TOKEN = quoted(r"\p{L}+|[0-9]+(?:\.[0-9]+)?")
# Single-token forms of the legal keywords.
_ANCHOR = quoted("licens|^(copyright|reserved|released|permission|redistribut|domain)")

# Matches at or above this similarity are treated as verbatim.
_HIGH_CONFIDENCE_THRESHOLD = 0.95

# A word plus a space averages about six characters and yields two terms (a unigram and a bigram).
_CHARS_PER_TERM = 3

_PATH_SEGMENTS = "filter(split(file.path, '/'), name -> name NOT IN ('', '.'))"
_DIRECTORY = f"array_prepend(slice({_PATH_SEGMENTS}, 1, greatest(size({_PATH_SEGMENTS}) - 1, 0)), file.tree)"


def scan_licences(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
    full_texts: Mapping[str, str] = FULL_TEXTS,
    tree: str | None = None,
) -> DataFrame:
    """Return the applicable licence for each row of `files` (`doc_id`, `path`, `text`).

    The output has `doc_id`, `path`, `licence` (a key of `templates`), the cosine `similarity`, an
    `inherited` flag, `declared_in` (the declaring file's path) and `all_licences` (every licence offered by
    that header or directory); the licence columns are null if none applies. If `tree` names a column,
    paths are resolved only among rows with the same value in that column.

    A header is any line, sentence or paragraph anywhere in the text that contains a legal keyword, or any
    template-length token window around such a keyword. Negations ("not released under") and string literals
    are excluded. To match, a header must also share a word with the template that most licences lack. Among
    multiple matches, a licence grant outranks an all-rights-reserved notice; ties go to the match that covers
    the most template text, then to the last name in code point order.

    A licence file (see `is_licence_file`) is also compared in full with the `full_texts` of the licences
    in `templates`, and a full-text match outranks any passage match. An unmatched licence file is reported as
    `NOASSERTION`, which is inherited in place of any licence higher in the tree. A file whose header
    declares an unrecognised licence is also `NOASSERTION`.

    A null or empty text has no header. A file without a path inherits nothing. Rows with the same
    `doc_id` and path are treated as one file. Other columns are ignored, and empty input returns no rows.
    """
    file_key = struct_of("doc_id", "path", tree=f"string(`{tree}`)" if tree else "''")
    files = files.select(*named_columns(file=file_key), "text")
    file_keys = files.select("file")
    passages = materialize(_extract_passages(files, templates), "headers")
    best_matches = _match_templates(
        _deduplicate_passages(passages, templates), templates, min_similarity
    )
    if full_text_templates := {
        licence: [full_texts[licence]] for licence in templates if licence in full_texts
    }:
        # Index full texts separately so that they do not affect the IDF weights of notice terms.
        licence_files = _deduplicate_passages(
            passages.filter("whole"), full_text_templates
        )
        best_matches = best_matches.union(
            _match_templates(
                licence_files, full_text_templates, min_similarity, in_full=True
            )
        )
    declaration = struct_of(
        "match",
        declared_in="file.path",
        licences=f"array_union(sure, array({_licence_name('match')}))",
    )
    declared_licences = materialize(
        join_summary(passages.drop("text"), best_matches, ["key"])
        .groupBy("file")
        .agg(
            *named_columns(
                match="max(match)",
                sure=f"collect_set(match.licence) FILTER (WHERE match.grants AND match.similarity >= {_HIGH_CONFIDENCE_THRESHOLD})",
                declares="any(declares)",
            )
        )
        .filter("match IS NOT NULL OR declares")
        .select("file", *named_columns(own=declaration)),
        "declared-licences",
    )

    with_directory = file_keys.join(declared_licences, "file", "left").select(
        "*", *named_columns(directory=_DIRECTORY)
    )
    resolved = join_summary(
        with_directory,
        _resolve_inherited_licences(file_keys, declared_licences),
        ["directory"],
    )
    effective_licence = "coalesce(own, above)"
    return resolved.select(
        "file.doc_id",
        "file.path",
        *named_columns(
            licence=f"if({effective_licence} IS NULL, NULL, {_licence_name(f'{effective_licence}.match')})",
            similarity=f"{effective_licence}.match.similarity",
            inherited=f"if({effective_licence} IS NULL, NULL, own IS NULL)",
            declared_in=f"{effective_licence}.declared_in",
            all_licences=f"sort_array({effective_licence}.licences)",
        ),
    )


def _extract_passages(
    files: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract candidate passages: lines, sentences, paragraphs and windows with a legal keyword, and full licence files.

    A window is compared only with templates whose token count equals its `width`. All other passages have width 0.
    """
    paragraphs = f"split(said, {_BLANK_LINE})"
    sentences = f"flatten(transform(parts, part -> split(part, {_SENTENCE_END})))"
    has_keyword = f"part -> part RLIKE {_LEGAL_WORDS}"
    parts = f"filter(concat(split(said, '\\n'), {paragraphs}), {has_keyword})"
    texts = let(
        "parts", parts, f"array_union(parts, filter({sentences}, {has_keyword}))"
    )
    passages = f"transform({texts}, part -> {struct_of(text='part', width='0', whole='false')})"
    cleaned_text = _expand_spdx_expressions(
        f"regexp_replace(text, {_NOTICE_EXCLUSION}, ' ')"
    )
    all_passages = let(
        "said",
        cleaned_text,
        f"concat({passages}, {_candidate_windows(files.sparkSession, templates)})",
    )
    notices = f"if(text RLIKE {_LEGAL_WORDS}, {all_passages}, array())"
    full_text = struct_of(text="coalesce(text, '')", width="0", whole="true")
    full_text_passages = (
        f"if({is_licence_file('file.path')}, array({full_text}), array())"
    )
    exploded = files.selectExpr(
        "file", f"inline(concat({notices}, {full_text_passages}))"
    )
    return exploded.select(
        "*",
        *named_columns(
            key="xxhash64(text, width, whole)",
            declares=f"whole OR text RLIKE {_DECLARATION}",
        ),
    )


def _expand_spdx_expressions(text: str) -> str:
    """Return SQL that expands SPDX expressions in `text`, such as "MIT OR Apache-2.0", into one tag per licence."""
    operand_pattern = quoted(
        r"(?i)(SPDX-License-Identifier:\W*+|\G(?!\A))([\w.+-]++)\)* (?:OR|AND) \(*"
    )
    return f"regexp_replace({text}, {operand_pattern}, '$1$2\\n\\nSPDX-License-Identifier: ')"


def _candidate_windows(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> str:
    """Return SQL for the template-length token windows of `said`, each aligned with a template on a shared legal keyword.

    A template is anchored on its first keyword. Single-line templates are also anchored on later keywords,
    to find "available under the MIT License". Those windows require an "under", so that passing mentions do not match.
    """
    anchors_expr = f"filter(transform(words, (word, i) -> {struct_of('word', 'i')}), place -> place.word RLIKE {_ANCHOR})"
    templates_df = _build_template_table(spark, templates).select(
        "text", *named_columns(words=_tokenize("text"))
    )
    specs_by_anchor: dict[str, list[dict[str, int]]] = {}
    for text, width, anchors in templates_df.selectExpr(
        "text", "size(words)", anchors_expr
    ).collect():
        for anchor_index, (word, offset) in enumerate(
            anchors[:1] if "\n" in text else anchors
        ):
            spec = {"before": offset, "width": width, "opening": anchor_index == 0}
            if spec not in specs_by_anchor.setdefault(word, []):
                specs_by_anchor[word].append(spec)
    specs_schema = "map<string, array<struct<before int, width int, opening boolean>>>"
    word_specs = (
        f"from_json({quoted(json.dumps(specs_by_anchor))}, '{specs_schema}')[word]"
    )

    start = "(i + 1 - shape.before)"
    # "under" can appear up to three tokens before the window, as in "under the terms of the".
    follows_under = f"array_contains(slice(words, greatest({start} - 3, 1), shape.before + 3), 'under')"
    is_valid = f"{start} >= 1 AND {start} + shape.width - 1 <= size(words) AND (shape.opening OR {follows_under})"
    window = struct_of(
        text=f"array_join(slice(words, {start}, shape.width), ' ')",
        width="shape.width",
        whole="false",
    )
    word_windows = f"coalesce(transform(filter({word_specs}, shape -> {is_valid}), shape -> {window}), array())"
    return let(
        "words",
        _tokenize("said"),
        f"flatten(transform(words, (word, i) -> {word_windows}))",
    )


def _deduplicate_passages(
    passages: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Deduplicate passages by `key`, sizing partitions by the estimated number of terms and template dot products."""
    rows_per_passage = f"length(text) DIV {_CHARS_PER_TERM} + if(width = 0, {sum(map(len, templates.values()))}, 1)"
    (n_rows,) = (
        passages.select("key", *named_columns(n=rows_per_passage))
        .distinct()
        .selectExpr("coalesce(sum(n), 0)")
        .first()
    )
    # Deduplicate before repartitioning so that a very common notice does not skew a partition.
    return repartition_by_keys(passages.dropDuplicates(["key"]), "key", n_rows=n_rows)


def _match_templates(
    passages: DataFrame,
    templates: Mapping[str, Sequence[str]],
    min_similarity: float,
    in_full: bool = False,
) -> DataFrame:
    """Return the best `match` for each passage `key` that has one. A passage's terms stay within its partition."""
    index, unseen_idf = _build_template_index(passages.sparkSession, templates)
    weighted = _term_frequencies(passages, "key", "width").join(
        F.broadcast(index), "term", "left"
    )
    weighted = weighted.select(
        "key",
        "width",
        "postings",
        *named_columns(own_weight=f"tf * coalesce(idf, {unseen_idf})"),
    )
    # A posting with a null template computes the passage's dot product with itself, which gives its norm.
    self_posting = struct_of(template="NULL", weight="own_weight", is_telling="true")
    postings = f"array_append(coalesce(postings, array()), {self_posting})"
    dot_products = (
        weighted.selectExpr("key", "width", "own_weight", f"inline({postings})")
        .filter("template IS NULL OR width IN (0, template.n_words)")
        .groupBy("key", "template")
        .agg(
            *named_columns(
                product="sum(own_weight * weight)",
                shares_a_telling_word="any(is_telling)",
            )
        )
        .filter("shares_a_telling_word")
    )
    candidate = struct_of(
        projection="round(product / template.norm, 9)", template="template"
    )
    best_matches = dot_products.groupBy("key").agg(
        *named_columns(
            norm="sqrt(max(product) FILTER (WHERE template IS NULL))",
            closest=f"max({candidate})",
        )
    )
    scored = best_matches.select(
        "key",
        "closest.template",
        *named_columns(similarity="round(closest.projection / norm, 6)"),
    )
    match = struct_of(
        in_full=str(in_full),
        grants=f"template.licence != {quoted(RIGHTS_RESERVED)}",
        evidence="similarity * template.norm",
        licence="template.licence",
        similarity="similarity",
    )
    return scored.filter(F.col("similarity") >= min_similarity).select(
        "key", *named_columns(match=match)
    )


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, str]:
    """Return an inverted index (`term`, `idf`, `postings`), bounded by the size of `templates`, and the IDF of unseen terms."""
    templates_df = _build_template_table(spark, templates).select(
        "*", *named_columns(n_words=f"size({_tokenize('text')})")
    )

    def idf_expr(n_templates: str) -> str:
        return (
            f"(1 + ln({1 + sum(map(len, templates.values()))} / (1 + {n_templates})))"
        )

    n_licences = "size(collect_set(licence) OVER (PARTITION BY term))"
    index = (
        _term_frequencies(templates_df, "number", "licence", "n_words")
        .select("*", *named_columns(idf=idf_expr("count(*) OVER (PARTITION BY term)")))
        .select(
            "*",
            *named_columns(
                norm="round(sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY number)), 9)"
            ),
        )
        .select(
            "*",
            *named_columns(
                is_telling=f"term % 2 = 0 AND {n_licences} <= {(len(templates) + 1) // 2}"
            ),
        )
        .select(
            "*",
            *named_columns(
                template=struct_of("licence", "number", "norm", "n_words"),
                weight="tf * idf",
            ),
        )
        .groupBy("term", "idf")
        .agg(
            *named_columns(
                postings=f"collect_list({struct_of('template', 'weight', 'is_telling')})"
            )
        )
    )
    return index, idf_expr("0")


def _build_template_table(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    licence_texts = [
        (licence, text) for licence, texts in templates.items() for text in texts
    ]
    rows = [
        {"number": template_id, "licence": licence, "text": text}
        for template_id, (licence, text) in enumerate(licence_texts)
    ]
    return constant_table(spark, rows, "number int, licence string, text string")


def _tokenize(text: str) -> str:
    """Return SQL that tokenizes `text`, normalizing "licence" to "license" and stripping SPDX -only/-or-later suffixes."""
    normalized = f"regexp_replace(replace(lower({text}), 'licenc', 'licens'), '(?<=[0-9])-(only|or-later)', '')"
    return f"regexp_extract_all({normalized}, {_TOKEN}, 0)"


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute sublinear term frequencies per `keys`. Each `term` is a hash: even for unigrams, odd for bigrams."""
    bigrams = "transform(slice(words, 2, size(words)), (word, i) -> xxhash64(words[i], word) | 1)"
    terms = let(
        "words",
        _tokenize("text"),
        f"concat(transform(words, word -> xxhash64(word) & -2), {bigrams})",
    )
    occurrences = texts.select(*keys, *named_columns(term=f"explode({terms})"))
    return occurrences.groupBy(*keys, "term").agg(*named_columns(tf="1 + ln(count(*))"))


def _resolve_inherited_licences(
    file_keys: DataFrame, declared_licences: DataFrame
) -> DataFrame:
    """For each `directory`, return the declaration of the nearest licence file in it or an ancestor, as `above`."""
    precedence = struct_of(
        amends=takes_precedence_in_directory("own.declared_in"), own="own"
    )
    directory_licences = (
        declared_licences.filter(is_licence_file("file.path"))
        .select(
            "own", *named_columns(ancestor=_DIRECTORY, offered="explode(own.licences)")
        )
        .groupBy("ancestor")
        .agg(
            *named_columns(
                first=f"max_by(own, {precedence})", licences="collect_set(offered)"
            )
        )
        .select(
            "ancestor",
            *named_columns(above="struct(first.match, first.declared_in, licences)"),
        )
    )
    ancestors = (
        "transform(sequence(1, size(directory)), depth -> slice(directory, 1, depth))"
    )
    directories = (
        file_keys.filter("file.path IS NOT NULL")
        .select(*named_columns(directory=_DIRECTORY))
        .distinct()
    )
    directory_ancestors = directories.select(
        "directory", *named_columns(ancestor=f"explode({ancestors})")
    )
    # Spark's size estimate ignores the rows added by explode, so without the merge hint it would broadcast this side.
    candidates = join_summary(
        directory_ancestors.hint("merge"), directory_licences, ["ancestor"], "inner"
    )
    return candidates.groupBy("directory").agg(
        *named_columns(above="max_by(above, size(ancestor))")
    )


def _licence_name(match: str) -> str:
    return f"coalesce({match}.licence, '{UNRECOGNISED}')"
