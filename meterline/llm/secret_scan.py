"""Secret detection and redaction using only built-in Spark functions, with no shuffle.

Three regex rules detect secrets with a recognizable format. Randomness tests detect other keys,
which are reported with the kind `random`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import column, record
from meterline.llm.expressions import let, null_to_empty, running_totals
from meterline.llm.randomness import benjamini_hochberg_cutoff, p_ordinary


class SecretRule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    The secret is capture group `group` of `pattern`. It must extend to the end of the match and
    have at least `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Default rules: credential assignments, cloud access keys and long hexadecimal strings.
RULES = (
    SecretRule(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
RANDOM_SECRET_KIND = "random"

# Indexing into UTF-8 requires a linear scan, so substrings are taken from chunks of this length.
_CHUNK_SIZE = 512


def find_secrets(
    documents: DataFrame,
    *,
    rules: Sequence[SecretRule] = RULES,
    whole_matches: bool = False,
    min_token_length: int = 20,
    false_discovery_rate: float = 0.05,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace a `secrets` column listing the secrets detected in each document.

    Each entry has a `kind`, `start` and exclusive `end`, with offsets in code points into the full
    text. Entries are sorted by start, then by rule order, with `random` last. Each rule yields its
    leftmost non-overlapping matches; different kinds may overlap. Null text has no secrets, and
    rows are scanned independently. A span covers the rule's capture group, which is the part to
    redact. With `whole_matches` it covers the full match, e.g. an assignment including its name.

    Each run of at least `min_token_length` letters, digits and `+/_-` is tested for randomness.
    Keys never mix `+/` with `_-`, so a run that does is split into its maximal base64 and base64url
    segments of that minimum length, which may overlap. The expected fraction of false positives
    among a document's reported tokens is at most about `false_discovery_rate`, so documents with
    many tokens need stronger evidence for each.
    """
    text = null_to_empty(column(text_column))
    spans_by_rule = [_located(text, rule, whole_matches) for rule in rules]
    spans_by_rule.append(
        _find_random_tokens(text, min_token_length, false_discovery_rate)
    )
    kinds = F.lit([*(rule.kind for rule in rules), RANDOM_SECRET_KIND])

    def add_rule_index(spans: Column, rule_idx: Column) -> Column:
        return F.transform(
            spans, lambda s: record(start=s["start"], number=rule_idx, end=s["end"])
        )

    sorted_spans = F.sort_array(
        F.flatten(F.transform(F.array(*spans_by_rule), add_rule_index))
    )
    secrets = F.transform(
        sorted_spans,
        lambda s: record(kind=kinds[s["number"]], start=s["start"], end=s["end"]),
    )
    return documents.withColumn("secrets", secrets)


def redact_text(
    text: Column, secrets: Column, placeholder: str = "<redacted>"
) -> Column:
    """Replace each merged span of `secrets` with one `placeholder`. Null text stays null."""

    def join_segments(chunks: Column, boundaries: Column) -> Column:
        def get_unredacted_segment(i: Column) -> Column:
            return _substring_from_chunks(
                chunks, boundaries[2 * i], boundaries[2 * i + 1]
            )

        segment_indices = F.sequence(F.lit(0), F.shiftright(F.size(boundaries), 1) - 1)
        return F.array_join(
            F.transform(segment_indices, get_unredacted_segment), placeholder
        )

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
    boundaries = F.concat(
        F.array(F.lit(0)), _merge_span_boundaries(secrets), F.array(F.length(text))
    )
    redacted = let(
        record(pieces=chunks, borders=boundaries),
        lambda b: join_segments(b["pieces"], b["borders"]),
    )
    return F.when(F.size(secrets) > 0, redacted).otherwise(text)


def _located(text: Column, rule: SecretRule, whole_matches: bool = False) -> Column:
    """Return the `start`, `end` and `value` of each secret a rule finds, or of its full match.

    Spark does not expose the offsets of all regex matches, so they are derived from the cumulative
    lengths of the matches and the gaps between them.
    """
    pattern = F.lit(rule.pattern)

    def build_span(end: Column, value: Column) -> Column:
        return record(start=end - F.length(value), end=end, value=value)

    def compute_spans(values: Column) -> Column:
        matches = F.regexp_extract_all(text, pattern, 0) if rule.group else values
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = running_totals(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        spans = F.zip_with(ends, matches if whole_matches else values, build_span)
        valid_spans = F.filter(
            spans, lambda _, i: F.length(values[i]) >= rule.min_length
        )
        # Avoid rescanning the text in the common case where there are no matches.
        return F.when(F.size(values) > 0, valid_spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, rule.group), compute_spans)


def _find_candidate_tokens(text: Column, min_token_length: int) -> Column:
    """Return candidate key spans, splitting runs that mix base64 and base64url characters."""

    def find_runs(source: Column, special_chars: str) -> Column:
        return _located(
            source,
            SecretRule(
                RANDOM_SECRET_KIND,
                f"[A-Za-z0-9{special_chars}]{{{min_token_length},}}={{0,2}}",
            ),
        )

    def split_by_alphabet(run: Column) -> Column:
        def to_absolute_span(segment: Column) -> Column:
            start, end = (run["start"] + segment[field] for field in ("start", "end"))
            return record(start=start, end=end, value=segment["value"])

        value = run["value"]
        segments = F.transform(
            F.concat(find_runs(value, "+/"), find_runs(value, "_-")), to_absolute_span
        )
        return F.when(value.rlike("[+/]") & value.rlike("[_-]"), segments).otherwise(
            F.array(run)
        )

    return F.flatten(F.transform(find_runs(text, "+/_-"), split_by_alphabet))


def _find_random_tokens(text: Column, min_token_length: int, fdr: float) -> Column:
    def add_p_value(span: Column) -> Column:
        return record(span=span, p=let(F.btrim(span["value"], F.lit("=")), p_ordinary))

    def select_significant_spans(results: Column) -> Column:
        cutoff = benjamini_hochberg_cutoff(results["p"], fdr)
        return let(cutoff, lambda max_p: F.filter(results, lambda r: r["p"] <= max_p))[
            "span"
        ]

    return let(
        F.transform(_find_candidate_tokens(text, min_token_length), add_p_value),
        select_significant_spans,
    )


def _merge_span_boundaries(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into an array of alternating start and end offsets."""

    def to_events(span: Column) -> Column:
        start_event = record(at=span["start"], closes=F.lit(-1))
        return F.array(start_event, record(at=span["end"], closes=F.lit(1)))

    def sweep_events(sorted_events: Column) -> Column:
        # The running total is the negated count of open spans. It is 0 just before or just after
        # each boundary of a merged span.
        def get_boundary(event: Column, running_total: Column) -> Column:
            return F.when(
                (running_total == 0) | (running_total == event["closes"]), event["at"]
            )

        return F.array_compact(
            F.zip_with(
                sorted_events, running_totals(sorted_events["closes"]), get_boundary
            )
        )

    return let(F.sort_array(F.flatten(F.transform(spans, to_events))), sweep_events)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    first_chunk, last_chunk = (
        F.floor(offset / _CHUNK_SIZE).cast("int") for offset in (start, end)
    )
    chunk_text = F.array_join(
        F.transform(F.sequence(first_chunk, last_chunk), lambda i: F.get(chunks, i)), ""
    )
    return F.substring(chunk_text, start - first_chunk * _CHUNK_SIZE + 1, end - start)
