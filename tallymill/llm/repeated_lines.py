"""Line-level deduplication: remove exact and near duplicates of earlier lines.

Exact duplicates are detected by digest, and near duplicates by the deletion-neighbourhood join in
`neighbourhoods`. Only candidate lines enter that join: k edits leave at least one of a line's k + 1 segments
unchanged, so a line that shares no segment has no near duplicate. No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns, quoted, struct_of
from tallymill.llm.columns import WHITE_SPACE, let
from tallymill.llm.neighbourhoods import find_near_duplicate_lines
from tallymill.operators.bloom import BloomFilter
from tallymill.operators.skew import join_summary
from tallymill.workspace import materialize, materialize_result

_DOCUMENT = struct_of(
    unnumbered="doc_id IS NULL", doc_id="doc_id", text_hash="xxhash64(text)"
)
_LINES = "split(text, '\\n')"
_DIGEST = "unhex(left(sha1(line), 32))"


def remove_repeated_lines(docs: DataFrame, max_edits: int = 2) -> DataFrame:
    """Deduplicate lines, returning `doc_id`, the cleaned `text`, `n_lines` and `removed_lines` for each input row.

    Lines are split on line feeds and numbered from 0. A line is removed if an earlier line, ordered by `doc_id`
    (nulls last) and line number, is within `max_edits` code point insertions, deletions or substitutions,
    even if that earlier line is also removed. Lines of any length are compared. The edit distance is verified
    on the region where two lines differ; the surrounding text is compared by a 64-bit hash.

    Blank lines are always kept. A null text stays null and has no lines. Rows with the same `doc_id` and
    text count as one document and get the same result; different texts with the same `doc_id` are ordered by
    their hash. Extra columns are ignored, and empty input returns no rows.
    """
    if max_edits < 0:
        raise ValueError("max_edits must be at least 0")
    removals = materialize_result(
        docs.sparkSession,
        lambda: _find_lines_to_remove(docs, max_edits),
        "removed-lines",
    )
    joined = docs.select("text", *named_columns(document=_DOCUMENT)).join(
        removals, "document", "left"
    )
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), number -> lines[number])"
    return joined.select(
        "document.doc_id",
        *named_columns(
            text=f"if(removed_lines IS NULL, text, array_join({let('lines', _LINES, retained_lines)}, '\\n'))",
            n_lines="coalesce(octet_length(text) - octet_length(replace(text, '\\n')) + 1L, 0)",
            removed_lines="coalesce(removed_lines, array())",
        ),
    )


def _find_lines_to_remove(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return the line numbers to remove (`removed_lines`) for each `document` that has duplicate lines."""
    lines = _explode_lines(docs)
    hash_columns = named_columns(
        digest=_DIGEST, line_hash="xxhash64(line)", parts=_segment_hashes(max_edits)
    )
    fingerprints = materialize(lines.select("place", *hash_columns), "line-prints")

    duplicate_digests = (
        fingerprints.groupBy("digest")
        .agg(*named_columns(first="min(place)", n="count(*)"))
        .filter("n > 1")
    )
    removals = (
        join_summary(fingerprints, duplicate_digests, ["digest"], "inner")
        .filter("place > first")
        .select("place")
    )
    if max_edits:
        candidates = materialize(
            _find_candidate_lines(lines, fingerprints), "suspect-lines"
        )
        removals = removals.union(find_near_duplicate_lines(candidates, max_edits))
    return removals.groupBy("place.document").agg(
        *named_columns(removed_lines="sort_array(collect_set(place.line_no))")
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select("text", *named_columns(document=_DOCUMENT))
    lines = keyed_docs.selectExpr(
        "document", f"posexplode({_LINES}) AS (line_no, line)"
    )
    non_blank = lines.filter(f"ltrim({quoted(WHITE_SPACE)}, line) != ''")
    return non_blank.select(
        "line",
        *named_columns(place=struct_of("document", "line_no"), n_chars="length(line)"),
    )


def _segment_hashes(max_edits: int) -> str:
    """Return SQL for the segment hashes of `line`. Any two lines within `max_edits` share at least one hash.

    Some unchanged segment has at most one edit per segment before it, and likewise after it (Li et al.,
    "Pass-Join", 2011). The last segment is therefore anchored to the end, and segment j is hashed at j + 1
    consecutive offsets. The shorter line determines the segment width, which is rounded down so that
    the longer line almost always gets the same width.
    """

    def segment_width(n_chars: str) -> str:
        exact_width = (
            f"int(greatest({n_chars} - {sum(range(max_edits))}, 0) div {max_edits + 1})"
        )
        dropped_bits = f"greatest(int(log2({exact_width} + 1)) - 2, 0)"
        return f"shiftleft(shiftright({exact_width}, {dropped_bits}), {dropped_bits})"

    def hash_segments(width: str) -> str:
        starts = [
            (j, f"{j} * {width} + {sum(range(j)) + shift}")
            for j in range(max_edits)
            for shift in range(j + 1)
        ]
        hashes = [
            f"xxhash64({j}, substr(line, {start} + 1, {width}))" for j, start in starts
        ]
        return f"array({', '.join([*hashes, f'xxhash64({max_edits}, substr(line, n_chars - {width} + 1, {width}))'])})"

    widths = [
        segment_width(f"n_chars - {length_diff}")
        for length_diff in range(max_edits + 1)
    ]
    extra_hashes = (
        f"if({width} = {prev}, array(), {hash_segments(width)})"
        for prev, width in zip(widths, widths[1:])
    )
    return f"concat({', '.join([hash_segments(widths[0]), *extra_hashes])})"


def _find_candidate_lines(lines: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Return each distinct `line` that shares a segment with a different line, with its earliest `place`.

    The Bloom filters may add a few false positives.
    """
    segments = fingerprints.select("line_hash", *named_columns(part="explode(parts)"))
    shared = (
        segments.groupBy("part")
        .agg(*named_columns(shared="min(line_hash) != max(line_hash)"))
        .filter("shared")
    )
    candidate_filter = BloomFilter.of_keys(
        BloomFilter.of_keys(shared, "part").narrow(segments, "part"), "line_hash"
    )
    return (
        candidate_filter.narrow(lines, "xxhash64(line)")
        .groupBy("line")
        .agg(*named_columns(place="min(place)"))
    )
