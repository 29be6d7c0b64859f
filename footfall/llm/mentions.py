"""Detect personal data in known formats and other identifiers, and extract their context."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Regexes for the four base kinds. An email can only start at the beginning of a character run or
# right after the previous match. Enforcing this keeps the search linear on long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_RUN_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CARD_DIGITS = range(12, 20)

# Any other potential identifier: a token containing a digit or "@", optionally with separators.
_IDENTIFIER = re.compile(
    r"(?<![\w@])(?=[-(./+_A-Za-z]{0,64}+[0-9@])(?:\([0-9]++\) ?|@)?"
    r"\w++(?:(?:[-./@+]|(?<=[0-9]) (?=[0-9]))\w++)*+"
)
_MIN_IDENTIFIER_LENGTH = 6

_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_CONTEXT_CHARACTERS = 64
# Number of tokens (before, after) a mention in each of its context patterns.
_PATTERN_SHAPES = [(1, 0), (2, 0), (3, 0), (0, 1), (0, 2), (1, 1)]
# English stop words. They never signal an identifier, but a small corpus may not reveal that.
_STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with".split()
)

BASE_KINDS = ("email", "ip", "card", "phone")
OTHER_KIND = "identifier"

MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value": pa.string(),
            "lookalike": pa.bool_(),
            "patterns": pa.list_(pa.string()),
        }
    )
)

Span = tuple[str, int, int]


def find_base_spans(text: str) -> list[Span]:
    """Return each base kind's leftmost matches that pass validation, sorted by start, then kind."""
    matches = {
        "email": _find_emails(text),
        "ip": (match for match in _IP.finditer(text) if _has_valid_octets(match[0])),
        "card": (
            match for match in _CARD.finditer(text) if _is_card(_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_digits(match[0])) <= 15
        ),
    }
    spans = [(kind, *match.span()) for kind in BASE_KINDS for match in matches[kind]]
    return sorted(spans, key=lambda span: span[1])


def _find_emails(text: str) -> Iterator[re.Match]:
    position, last_at_index = 0, text.rfind("@")
    while position < last_at_index and (
        match := _EMAIL.match(text, position)
        or _EMAIL_AT_RUN_START.search(text, position)
    ):
        yield match
        position = match.end()


def _has_valid_octets(address: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in address.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_card(digits: list[int]) -> bool:
    checksum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return len(digits) in _CARD_DIGITS and checksum % 10 == 0


def _is_lookalike(value: str) -> bool:
    """Return whether a value matches the IP address or card number format but fails validation."""
    if _IP.fullmatch(value):
        return not _has_valid_octets(value)
    digits = _digits(value) if _CARD.fullmatch(value) else []
    return len(digits) in _CARD_DIGITS and not _is_card(digits)


def _find_other_identifiers(text: str, base_spans: list[Span]) -> Iterator[Span]:
    position = 0
    for _, start, end in [*base_spans, ("", len(text), len(text))]:
        for match in _IDENTIFIER.finditer(text, position, max(start, position)):
            if len(match[0]) >= _MIN_IDENTIFIER_LENGTH and re.search(
                "[0-9@]", match[0]
            ):
                yield OTHER_KIND, *match.span()
        position = max(position, end)


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a mention's context patterns that contain a content word, e.g. ``call me at <>``."""
    before, after = (
        _CONTEXT_TOKEN.findall(re.sub(r"\w*\d\w*", "0", context.lower()))
        for context in (
            text[max(start - _CONTEXT_CHARACTERS, 0) : start],
            text[end : end + _CONTEXT_CHARACTERS],
        )
    )
    candidates = [
        [*before[len(before) - left :], "<>", *after[:right]]
        for left, right in _PATTERN_SHAPES
        if left <= len(before) and right <= len(after)
    ]
    return [
        " ".join(tokens) for tokens in candidates if any(map(_is_content_word, tokens))
    ]


def _is_content_word(token: str) -> bool:
    return token.isalpha() and token not in _STOP_WORDS


def find_mentions(texts: pa.Array) -> pa.ListArray:
    """Return each text's base matches and other identifiers in order, with context patterns."""
    mentions = [[] for _ in range(len(texts))]
    is_candidate = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
    for row in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)):
        text = texts[row].as_py()
        base_spans = find_base_spans(text)
        spans = sorted(
            [*base_spans, *_find_other_identifiers(text, base_spans)],
            key=lambda span: span[1],
        )
        for kind, start, end in spans:
            value = text[start:end]
            patterns = _extract_context_patterns(text, start, end)
            mentions[row].append(
                (kind, start, end, value, _is_lookalike(value), patterns)
            )
    return pa.array(mentions, MENTIONS_TYPE)
