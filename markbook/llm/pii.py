"""Detect and mask personally identifiable information (PII).

Four PII types have a strict format and are matched by regex: email addresses, IPv4 addresses, card numbers
and international phone numbers. These base spans are always kept. A semi-Markov CRF then segments the rest
of each line to find entities that depend on token shape and context, such as names, street addresses, birth
dates, local phone numbers, ID and account numbers, and secrets.
"""

from __future__ import annotations

import functools
import re
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.batches import apply_kernel
from markbook.llm.pii_examples import generate_synthetic_lines
from markbook.llm.pii_features import (
    MAX_ENTITY_TOKENS,
    TRIGGER,
    TokenizedLine,
    Span,
    has_trigger,
)
from markbook.llm.semi_crf import SemiCrf

BASE_KINDS = ("email", "ip", "card", "phone")
MAX_EXAMPLE_CHARS = 2_000

# Base span patterns. Lookbehinds and possessive quantifiers avoid rescanning long runs of letters or digits.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_BOUNDARY = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)


def find_personal_data(
    docs: DataFrame,
    model: SemiCrf | None = None,
    text_col: str = "text",
    output_col: str = "spans",
) -> DataFrame:
    """Add a column of the PII spans found in the full text of each row, without a shuffle.

    Each span has a `start` and exclusive `end` in code points, and a `kind`. Base spans come first, in
    `BASE_KINDS` order, and may overlap each other. Model spans follow, sorted by kind and start, and never
    overlap another span. Null or empty texts have no spans. All rows are preserved, including duplicates,
    and empty input yields empty output. An existing `output_col` column is replaced.
    """
    model = model or default_model()

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in _scan(texts, model)], _SPANS_TYPE)

    return_type = "array<struct<start: int, end: int, kind: string>>"
    return docs.withColumn(
        output_col,
        apply_kernel(F.make_valid_utf8(text_col), lambda: kernel, return_type),
    )


def mask_personal_data(
    docs: DataFrame, model: SemiCrf | None = None, text_col: str = "text"
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans merge into one placeholder. Nulls stay null, and all other text, rows and columns are unchanged.
    """
    model = model or default_model()

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_spans(text, spans) if spans else text
                for text, spans in _scan(texts, model)
            ],
            pa.string(),
        )

    return docs.withColumn(
        text_col, apply_kernel(F.make_valid_utf8(text_col), lambda: kernel, "string")
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def train_model(labelled_df: DataFrame, max_examples: int = 20_000) -> SemiCrf:
    """Fit a CRF to annotated lines with `text` and `spans`, in the format returned by `find_personal_data`.

    Samples the `max_examples` distinct lines with the lowest hashes among those of at most `MAX_EXAMPLE_CHARS`
    characters. Rows containing nulls are skipped. If any span does not start near a digit or cue word, the model
    scores spans from every token of every line, which is much slower. A warning reports how many sampled lines
    still cannot be used for training.
    """
    spans_valid = F.forall(
        "spans", lambda span: F.isnotnull(span["kind"]) & (span["start"] < span["end"])
    )
    lines_df = (
        labelled_df.select("text", "spans")
        .filter(spans_valid & (F.length("text") <= MAX_EXAMPLE_CHARS))
        .distinct()
    )
    sample = lines_df.orderBy(F.xxhash64("text", "spans")).take(max_examples)
    return _fit(
        (text, [(span.start, span.end, span.kind) for span in spans])
        for text, spans in sample
    )


@functools.cache
def default_model(example_count: int = 2_500) -> SemiCrf:
    """Return a CRF trained on synthetic lines. The result is deterministic across runs."""
    return _fit(generate_synthetic_lines(example_count))


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base pattern, excluding those that fail validation."""
    matches = {
        "email": _find_emails(text) if "@" in text else (),
        "ip": (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [(*match.span(), kind) for kind in BASE_KINDS for match in matches[kind]]


def predict_model_spans(
    text: str, model: SemiCrf, base_spans: Iterable[Span] = ()
) -> list[Span]:
    """Return the spans from each line's best segmentation, excluding text covered by `base_spans`."""
    covered = _coverage_mask(text, base_spans)
    spans = []
    for match in re.finditer(".+", text):
        if model.starts_anywhere or has_trigger(match[0]):
            line = TokenizedLine(text, *match.span())
            spans += line.spans(
                model.best_segments(line.candidates(covered, model.starts_anywhere))
            )
    return sorted(spans, key=lambda span: (span[2], span[0]))


def _scan(texts: pa.Array, model: SemiCrf) -> Iterator[tuple[str | None, list[Span]]]:
    """Yield each text with its spans, using a single Arrow pass to identify texts with no candidates."""
    candidate_mask = pc.match_substring_regex(texts, f"{TRIGGER}|@").to_pylist()
    for text, has_candidates in zip(texts.to_pylist(), candidate_mask, strict=True):
        base_spans = find_base_spans(text) if has_candidates else []
        yield text, (
            base_spans + predict_model_spans(text, model, base_spans)
            if has_candidates or (text and model.starts_anywhere)
            else []
        )


def _fit(lines: Iterable[tuple[str, list[Span]]]) -> SemiCrf:
    """Fit a CRF to the lines whose spans are all candidates. Base spans are masked out, as at inference time."""
    annotated = []
    for text, spans in lines:
        line, covered = TokenizedLine(text), _coverage_mask(
            text, [span for span in spans if span[2] in BASE_KINDS]
        )
        annotated.append(
            (
                line,
                covered,
                line.segments(span for span in spans if span[2] not in BASE_KINDS),
            )
        )
    starts_anywhere = not all(
        line.opens_all(segments) for line, _, segments in annotated
    )
    examples = [
        (line.lattice(covered, starts_anywhere), segments)
        for line, covered, segments in annotated
    ]
    examples = [
        (lattice, segments)
        for lattice, segments in examples
        if all(map(lattice.holds, segments))
    ]
    if skipped_count := len(annotated) - len(examples):
        warnings.warn(
            f"{skipped_count} of {len(annotated)} annotated lines were left out: a span splits a token, ends in punctuation, "
            f"overlaps a base span or has over {MAX_ENTITY_TOKENS} tokens.",
            stacklevel=3,
        )
    return replace(SemiCrf.fit(examples), starts_anywhere=starts_anywhere)


def _coverage_mask(text: str, spans: Iterable[Span]) -> bytearray:
    covered = bytearray(len(text))
    for start, end, _ in spans:
        covered[start:end] = b"\1" * len(covered[start:end])
    return covered


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, position = [], 0
    for start, end, kind in sorted(spans):
        if start >= position:
            parts += text[position:start], f"<{kind.upper()}>"
        position = max(position, end)
    return "".join(parts) + text[position:]


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches that start right after the previous match or at a local-part boundary."""
    position = 0
    while match := _EMAIL.match(text, position) or _EMAIL_AT_BOUNDARY.search(
        text, position
    ):
        yield match
        position = match.end()


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def _is_card_number(digits: list[int]) -> bool:
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
