"""Finding credentials in texts, by fixed patterns and by how random a token looks.

Two character Markov models, one of random strings and one of ordinary identifiers, are trained from
labelled samples. A long token whose log-likelihood ratio favours the first is reported, whatever
surrounds it. Scanning is one projection in the JVM: no Python on the executors, and no shuffle.
"""

from __future__ import annotations

import json
import string
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from tallymill.functions.expressions import (
    named_columns,
    quoted,
    struct_of,
    string_array,
)
from tallymill.llm.columns import let


@dataclass(frozen=True)
class SecretRule:
    """The secret is `group` of each leftmost match, with which the match ends, if it has `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The characters of a token, and of its parts between separators.
RANDOM_TOKEN_RULE = SecretRule("random", "[A-Za-z0-9+/_-]")
_RANDOM_SUBTOKEN_RULE = replace(RANDOM_TOKEN_RULE, pattern="[A-Za-z0-9+]")

# Symbol 0 is the start of a token, or any character outside these classes.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_N_SYMBOLS = len(_ALPHABET) + 1
# The share of a transition's probability that comes from the classes of its two characters.
_BACK_OFF = 0.3

# Words that are common in identifiers, so that a corpus of prose does not make all code look random.
_CODE_WORDS = """
    abstract access account adapter add address application array async attribute authentication backup base buffer
    build cache callback check class client column command component config connection context controller count create
    current data default delete directory document element error event exception execute factory field file filter
    format function get global group handler header http id image index init input instance interface item job json
    key layout length list load local lookup manager map max message method model module name network node number
    object option output package page parser path policy process project property provider proxy query queue read
    request resource response result schema server service session set size source state stream string system table
    task test thread time type update user util value version view window worker write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """`log_ratios[a, b]`: how much likelier symbol `b` follows `a` in a secret than in an identifier, in nats."""

    log_ratios: np.ndarray

    def score(self, token: str) -> str:
        """SQL for the log-likelihood ratio of the string `token`."""
        table = f"from_json({quoted(json.dumps(self.log_ratios.ravel().round(2).tolist()))}, 'array<double>')"
        return f"aggregate({_transition_indices(token)}, 0D, (total, transition) -> total + {table}[transition])"


def fit(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models on the strings `sample`, labelled by `is_secret`.

    Rows with a null in either are ignored. A model without samples makes all classes of characters equally likely.
    """
    counted = (
        samples.filter("sample != '' AND is_secret IS NOT NULL")
        .select(
            "is_secret",
            *named_columns(transition=f"explode({_transition_indices('sample')})"),
        )
        .groupBy("is_secret", "transition")
        .count()
    )
    counts = np.zeros((2, _N_SYMBOLS * _N_SYMBOLS))
    for is_secret, transition, count in counted.collect():
        counts[int(is_secret), transition] = count
    ordinary, random = (
        _transition_probabilities(table.reshape(_N_SYMBOLS, _N_SYMBOLS))
        for table in counts
    )
    return RandomnessModel(np.log(random / ordinary))


def generate_labelled_samples(
    docs: DataFrame, sample_documents: int = 300, generated: int = 10_000
) -> DataFrame:
    """Samples for `fit` that need no labelling by hand.

    Identifiers are made, in the usual spelling styles, of the phrases of about `sample_documents`
    distinct texts, drawn by their hash, and of `generated` runs of programming words; some are mere
    placeholders of one repeated character. Secrets are as many hashes, in the encodings that keys come in.
    """
    share = sample_documents / max(docs.count(), 1)
    texts = (
        docs.select("text")
        .filter(f"shiftrightunsigned(xxhash64(text), 11) < {share!r}D * pow(2, 53)")
        .distinct()
    )
    phrase = quoted(r"\b[A-Za-z][a-z]* [a-z]+ [a-z]+\b")
    seeds = docs.sparkSession.range(generated)
    code_words = (
        f"{string_array(_CODE_WORDS)}[pmod(hash(id, {place}), {len(_CODE_WORDS)})]"
        for place in range(3)
    )
    phrases = texts.select(
        *named_columns(phrase=f"explode(regexp_extract_all(text, {phrase}, 0))")
    ).union(
        seeds.select(*named_columns(phrase=f"concat_ws(' ', {', '.join(code_words)})"))
    )

    camel_case = "replace(initcap(phrase), ' ')"
    number = "pmod(xxhash64(phrase), 100000)"
    spellings = (
        "replace(phrase, ' ')",
        "replace(phrase, ' ', '_')",
        "replace(phrase, ' ', '-')",
        "replace(phrase, ' ', '/')",
        "upper(replace(phrase, ' ', '_'))",
        "concat('__', replace(phrase, ' ', '--'), '//')",
        f"repeat(substr({quoted(_ALPHABET)}, 1 + int({number} % {len(_ALPHABET)}), 1), 16)",
        camel_case,
        f"concat({camel_case}, {number})",
        f"concat({number}, '-', {number} % 100, '/', replace(phrase, ' ', '_'), '_', {number} % 10)",
    )
    noise = "sha2(string(id), 256)"
    base64 = f"rtrim('=', base64(unhex({noise})))"
    encodings = (
        noise,
        base64,
        f"translate({base64}, '+/', '-_')",
        f"translate({base64}, '+/', '')",
        f"upper(translate({base64}, '+/', ''))",
        f"lower(translate({base64}, '+/', ''))",
    )
    return phrases.select(
        *named_columns(sample=_choose_by_hash(spellings, "phrase"), is_secret="false")
    ).union(
        seeds.select(
            *named_columns(sample=_choose_by_hash(encodings, "id"), is_secret="true")
        )
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = 8.0,
    min_length: int = 12,
    whole_matches: bool = False,
) -> DataFrame:
    """One row per row of `docs`: `doc_id` and `spans`, the `kind`, `start` and `end` of each secret in its whole text.

    Positions count code points from 0, with the end excluded. Spans are ordered by start, then by
    kind: those of the `RULES`, then `random` for each token that reaches `min_log_ratio` and that no
    rule found in just that place. Of a token that falls short, such as a URL path, each part between
    `/`, `_` and `-` is scored on its own. Tokens and parts are scored from `min_length` characters on.
    With `whole_matches`, a rule's span starts where its match does, so that of `token = ...` includes the name.

    A null or empty text has no spans. Repeated rows are answered again, other columns are ignored,
    and an empty table gives no rows.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    by_rule = (_rule_spans(rank, rule) for rank, rule in enumerate(RULES))
    by_model = _random_token_spans(
        f"{model.score('found.secret')} >= {float(min_log_ratio)!r}D", min_length
    )
    kinds = string_array(rule.kind for rule in (*RULES, RANDOM_TOKEN_RULE))
    reported = struct_of(
        start="span.match_start" if whole_matches else "span.start",
        rank="span.rank",
        end="span.end",
    )
    together = f"concat(transform(base, span -> {reported}), {_exclude_duplicate_spans(by_model, 'base')})"
    ordered = let("base", f"concat({', '.join(by_rule)})", f"sort_array({together})")
    spans = f"transform({ordered}, span -> {struct_of(kind=f'{kinds}[span.rank]', start='span.start', end='span.end')})"
    return docs.select("doc_id", *named_columns(text="coalesce(text, '')")).select(
        "doc_id", *named_columns(spans=spans)
    )


def _rule_spans(rank: int, rule: SecretRule) -> str:
    """The spans of a rule's secrets in `text` that are long enough, each with its `match_start`."""
    secret = f"regexp_extract(found.secret, {quoted(rule.pattern)}, {rule.group})"
    start, match_start = (
        f"found.stop - length({part})" for part in (secret, "found.secret")
    )
    span = struct_of(
        start=start, rank=str(rank), end="found.stop", match_start=match_start
    )
    spans = f"transform({_extract_matches(replace(rule, group=0), 'text')}, found -> {span})"
    return f"filter({spans}, span -> span.end - span.start >= {rule.min_length})"


def _random_token_spans(condition: str, min_length: int) -> str:
    """The spans of the tokens in `text` that meet the `condition`, and of the parts of other tokens that do."""
    token, part = (
        replace(run, pattern=f"{run.pattern}{{{min_length},}}={{0,2}}")
        for run in (RANDOM_TOKEN_RULE, _RANDOM_SUBTOKEN_RULE)
    )
    parts = f"filter({_extract_matches(part, 'token.secret')}, found -> {condition})"
    part_span = _span_struct(len(RULES), offset="token.stop - length(token.secret)")
    in_parts = let("token", "found", f"transform({parts}, found -> {part_span})")
    spans = f"""CASE WHEN {condition} THEN array({_span_struct(len(RULES))})
        WHEN found.secret RLIKE '[/_-]' THEN {in_parts} ELSE array() END"""
    return f"flatten(transform({_extract_matches(token, 'text')}, found -> {spans}))"


def _span_struct(rank: int, offset: str = "0") -> str:
    stop = f"{offset} + found.stop"
    return struct_of(start=f"{stop} - length(found.secret)", rank=str(rank), end=stop)


def _extract_matches(rule: SecretRule, text: str) -> str:
    """Each `secret` of a rule in `text`, and the position of its `stop`.

    SQL does not tell where matches are, so the lengths of the matches and of the gaps before them are summed up.
    """
    pattern = quoted(rule.pattern)
    gaps = f"slice(split({text}, {pattern}), 1, size(secrets))"
    wholes = f"regexp_extract_all({text}, {pattern}, 0)"
    strides = f"zip_with({gaps}, {wholes}, (gap, whole) -> length(gap) + length(whole))"
    located = f"zip_with(secrets, {_prefix_sums(strides)}, (secret, stop) -> {struct_of('secret', 'stop')})"
    secrets = f"regexp_extract_all({text}, {pattern}, {rule.group})"
    return let("secrets", secrets, f"if(size(secrets) > 0, {located}, array())")


def _exclude_duplicate_spans(spans: str, others: str) -> str:
    """The model's `spans` that are not in the same place as one of the `others`, compared through a hash set."""
    place = "span -> shiftleft(bigint(span.start), 32) + span.end"
    span = struct_of(
        start="int(shiftright(place, 32))",
        rank=str(len(RULES)),
        end="int(place % shiftleft(1L, 32))",
    )
    return f"transform(array_except(transform({spans}, {place}), transform({others}, {place})), place -> {span})"


def _prefix_sums(values: str) -> str:
    """Prefix sums of a non-empty array by doubling, since appending one sum at a time would copy it for each."""
    add_earlier = "transform(sums, (own, i) -> own + coalesce(get(sums, i - shiftleft(1, step)), 0))"
    return let(
        "terms",
        values,
        f"aggregate(sequence(0, int(log2(size(terms)))), terms, (sums, step) -> {add_earlier})",
    )


def _transition_indices(token: str) -> str:
    """For each character of `token`, a number for its symbol together with the one before it."""
    symbols = (
        f"transform(split({token}, ''), letter -> instr({quoted(_ALPHABET)}, letter))"
    )
    pairs = f"transform(symbols, (symbol, i) -> coalesce(get(symbols, i - 1), 0) * {_N_SYMBOLS} + symbol)"
    return let("symbols", symbols, pairs)


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Transition probabilities from counts, backed off to those between classes of characters."""
    sizes = np.array([1, *map(len, _CHARACTER_CLASSES)])
    membership = np.repeat(np.eye(len(sizes)), sizes, axis=0)
    class_counts = membership.T @ counts @ membership + 1
    by_class = (
        membership
        @ (class_counts / class_counts.sum(axis=1, keepdims=True) / sizes)
        @ membership.T
    )
    by_symbol = (counts + by_class) / (counts.sum(axis=1, keepdims=True) + 1)
    return (1 - _BACK_OFF) * by_symbol + _BACK_OFF * by_class


def _choose_by_hash(options: tuple[str, ...], seed: str) -> str:
    return f"elt(1 + pmod(hash({seed}), {len(options)}), {', '.join(options)})"
