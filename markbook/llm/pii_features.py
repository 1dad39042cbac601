"""Candidate span generation and span-level feature extraction for the PII CRF."""

from __future__ import annotations

import ipaddress
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import compress, groupby, pairwise

import numpy as np

from markbook.llm.semi_crf import Candidates, Lattice, Segment, feature_slot

MAX_ENTITY_TOKENS = 10
MAX_CACHE_ENTRIES = 10_000

# Words that precede or appear within PII, grouped by cue category.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme monsieur madame señor señora",
    "name": "name",
    "secret": "token password passwd secret key api_key apikey access_token bearer",
    "birth": "born birth birthday dob",
    "phone": "call phone tel telephone mobile fax",
    "identity": "ssn security passport",
    "street": "street st road rd avenue ave lane drive boulevard way court square",
    "month": "january february march april may june july august september october november december",
    "spelled": "at dot",
    "domain": "com org net edu gov io",
}
_CUES = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}

# Prefilter for lines with a digit or cue word that can start a span. Valid in both Python and Arrow regex syntax.
TRIGGER = rf"(?i)[0-9]|\b(?:{'|'.join(_CUES)})\b"

_TOKEN = re.compile(r"[\[(](?i:at|dot)[\])]|\w++(?:(?:::|[-.:/+@])\w++)*+|\S")
_DIGIT = re.compile("[0-9]")
# Python tries regex alternatives sequentially, so group the cue words by first letter.
_CUE_GROUPS = [
    f"{first}(?:{'|'.join(cue[1:] for cue in cues)})"
    for first, cues in groupby(sorted(_CUES), lambda cue: cue[0])
]
_CUE = re.compile(rf"(?i)(?<!\w)(?:{'|'.join(_CUE_GROUPS)})\b")

# (start, exclusive end, entity type), with offsets in code points.
Span = tuple[int, int, str]
# (token class, token shape, whether any part of the token is masked).
_TokenFeatures = tuple[str, str, bool]


def has_trigger(line: str) -> bool:
    """Return whether the line matches `TRIGGER`."""
    return bool(_DIGIT.search(line) or _CUE.search(line))


class TokenizedLine:
    """A line split into tokens. Numbers, addresses and keys with internal punctuation are single tokens."""

    def __init__(self, text: str, start: int = 0, end: int | None = None) -> None:
        self._text = text
        self._starts, self._ends = array("i"), array("i")
        for token in _TOKEN.finditer(text, start, len(text) if end is None else end):
            self._starts.append(token.start())
            self._ends.append(token.end())

    def candidates(
        self, mask: bytearray, starts_anywhere: bool = False
    ) -> Iterator[tuple[int, Candidates]]:
        """Yield all spans of up to `MAX_ENTITY_TOKENS` tokens with valid entity boundaries, by start token.

        Spans never cover a code point where `mask` is nonzero. With `starts_anywhere`, any token can start a span.
        """
        # Sliding window of token features from `start`, so overlapping spans compute each token's features only once.
        window, prev_start = [], 0
        for start in range(len(self._starts)) if starts_anywhere else self._openers():
            window = window[start - prev_start :]
            prev_start = start
            new_indices = range(
                start + len(window),
                min(start + MAX_ENTITY_TOKENS, len(self._starts)) + 1,
            )
            window += [self._traits(index, mask) for index in new_indices]
            if spans := dict(self._spans_from(start, window)):
                yield start, (
                    np.array(list(spans)),
                    np.array(list(spans.values()), np.uint16),
                )

    def lattice(self, mask: bytearray, starts_anywhere: bool = False) -> Lattice:
        """Collect all `candidates` into a lattice for training."""
        return Lattice(len(self._starts), dict(self.candidates(mask, starts_anywhere)))

    def spans(self, segments: Iterable[Segment]) -> list[Span]:
        """Convert token segments to code point spans."""
        return [
            (self._starts[start], self._ends[end - 1], entity_type)
            for start, end, entity_type in segments
        ]

    def segments(self, spans: Iterable[Span]) -> list[Segment]:
        """Convert code point spans to token segments, using -1 for offsets that are not on a token boundary."""
        starts = {offset: index for index, offset in enumerate(self._starts)}
        ends = {offset: index for index, offset in enumerate(self._ends, 1)}
        return [
            (starts.get(start, -1), ends.get(end, -1), entity_type)
            for start, end, entity_type in spans
        ]

    def opens_all(self, segments: Iterable[Segment]) -> bool:
        """Return whether the digit and cue word heuristics find every token-aligned segment start."""
        return {start for start, _, _ in segments if start >= 0} <= set(self._openers())

    def _openers(self) -> Iterator[int]:
        """Return candidate start indices: tokens with a digit, `(` before a digit, and tokens within three of a cue."""
        is_start = bytearray(len(self._starts))
        for index, (start, end) in enumerate(
            zip(self._starts, self._ends, strict=True)
        ):
            token = self._text[start:end]
            if token.lower().strip("[]()") in _CUES:
                context = slice(max(index - 3, 0), index + 4)
                is_start[context] = b"\1" * len(is_start[context])
            elif not token.isalpha() and _DIGIT.search(
                self._token(index + 1)[:1] if token == "(" else token
            ):
                is_start[index] = 1
        return compress(range(len(is_start)), is_start)

    def _spans_from(
        self, start: int, window: list[_TokenFeatures]
    ) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Yield (end, feature slots) for each span from `start`, given the token features from that index onward."""
        prev_token, (cue, distance) = self._token(start - 1).lower(), self._cue_before(
            start
        )
        cue_context = feature_slot(
            7, (cue, distance, prev_token if cue else "", window[0][0])
        )
        left_context = feature_slot(10, (prev_token, window[0][0]))
        classes = ()
        shape = ""
        end_offset = self._starts[start]
        for last, (
            (token_class, token_shape, is_masked),
            (following, _, _),
        ) in enumerate(pairwise(window), start):
            if is_masked:
                return
            shape += self._text[end_offset : self._starts[last]] + token_shape
            classes = (*classes, token_class)
            end_offset = self._ends[last]
            text = self._text[self._starts[start] : end_offset]
            if not text[-1].isalnum():
                continue
            digits = min(shape.count("9"), 24)
            has_letters = "a" in shape.lower()
            is_iban = digits > 1 and _is_iban(text)
            is_ipv6 = text.count(":") > 1 and _is_ipv6(text)
            is_obfuscated_email = token_class == "domain" and "spelled" in classes
            bias, span_shape, char_stats, cue_char_stats, checks = _SHAPE_SLOTS[
                shape if len(shape) <= 24 else "long",
                digits,
                has_letters,
                cue,
                (is_iban, is_ipv6, is_obfuscated_email),
            ]
            sequence, boundaries, suffix, length, cue_sequence = _CLASS_SLOTS[
                classes, following, cue
            ]
            yield last + 1, (
                bias,
                span_shape,
                sequence,
                boundaries,
                suffix,
                char_stats,
                length,
                cue_context,
                cue_sequence,
                cue_char_stats,
                left_context,
                checks,
            )

    def _traits(self, index: int, mask: bytearray) -> _TokenFeatures:
        token = self._token(index)
        return (
            _token_class(token),
            _shape(token),
            bool(token) and any(mask[self._starts[index] : self._ends[index]]),
        )

    def _token(self, index: int) -> str:
        return (
            self._text[self._starts[index] : self._ends[index]]
            if 0 <= index < len(self._starts)
            else ""
        )

    def _cue_before(self, index: int) -> tuple[str, int]:
        """Return the category and distance of the nearest cue in the previous three tokens, ignoring "at" and "dot"."""
        for distance in (1, 2, 3):
            cue = _CUES.get(self._token(index - distance).lower())
            if cue and cue != "spelled":
                return cue, distance
        return "", 0


class _BoundedCache(dict):
    """A memoization cache keyed by function arguments and cleared when full."""

    def __init__(self, function: Callable[..., tuple[int, ...]]) -> None:
        self._function = function

    def __missing__(self, arguments: tuple) -> tuple[int, ...]:
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        result = self[arguments] = self._function(*arguments)
        return result

    def __reduce__(self) -> tuple:
        return type(self), (self._function,)


def _shape_slots(
    shape: str, digits: int, has_letters: bool, cue: str, checks: tuple[bool, ...]
) -> tuple[int, ...]:
    features = {
        0: "bias",
        1: shape,
        5: (digits, has_letters),
        9: (cue, digits, has_letters),
        11: checks,
    }
    return tuple(map(feature_slot, features, features.values()))


def _class_slots(
    sequence: tuple[str, ...], following: str, cue: str
) -> tuple[int, ...]:
    classes = list(sequence)
    boundaries = (sequence[0], sequence[-1])
    features = {
        2: classes,
        3: boundaries,
        4: (classes[-2:], following),
        6: (len(classes), cue),
        8: (cue, classes),
    }
    return tuple(map(feature_slot, features, features.values()))


# Cache by shape and token class, which have much lower cardinality than the words themselves.
_SHAPE_SLOTS = _BoundedCache(_shape_slots)
_CLASS_SLOTS = _BoundedCache(_class_slots)


def _shape(text: str) -> str:
    """Return the word shape: each digit becomes 9, each uppercase run A, and each run of other letters a."""
    if text.isalpha() and text.islower():
        return "a"
    symbols = (
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.isalpha() else char
        )
        for char in text
    )
    return re.sub(r"(?<=a)a+|(?<=A)A+", "", "".join(symbols))


def _token_class(token: str) -> str:
    if cue := _CUES.get(token.lower().strip("[]()")):
        return cue.title() if token[0].isupper() else cue
    if token.isalpha():
        return "Word" if token.istitle() else "WORD" if token.isupper() else "word"
    if token.isdigit():
        return "number"
    if len(token) >= 20 and token.replace("_", "").replace("-", "").isalnum():
        return "long code"
    return "code" if token.isalnum() else re.sub(r"\w+", "w", token[:24])


def _is_iban(text: str) -> bool:
    account = text.replace(" ", "")
    if not re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", account):
        return False
    return (
        int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97 == 1
    )


def _is_ipv6(text: str) -> bool:
    try:
        return ":" in text and ipaddress.ip_address(text).version == 6
    except ValueError:
        return False
