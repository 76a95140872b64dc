"""Detect identifiers in UTF-8 text: PII recognisable by its format, and candidates that need context to classify.

All searches run in linear time, even on megabytes of letters or digits without whitespace. Offsets are in bytes.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import xxhash

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Text that does not match this pattern cannot contain an identifier.
PREFILTER_PATTERN = r"[0-9@_]|[\[(]at[\])]"
MIN_CANDIDATE_BYTES = 6

_LOCAL_PART_BYTES = (string.ascii_letters + string.digits + "._%+-").encode()
_DOMAIN_PATTERN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IPV4_PATTERN = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS_PATTERN = re.compile(rb"[0-9](?:[ -]?[0-9]+)+")
_INTERNATIONAL_PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_BYTES = bytes(set(range(256)) - set(string.digits.encode()))
_CANDIDATE_PATTERN = re.compile(
    rb"""(?<![\w.%+@\x80-\xff-])
    (?: \+?\(?\d++(?![\w@:]) (?:[ ()./-]{1,2}\d++(?![\w@]))*                # a number, perhaps in groups
      | (?=[A-Za-z.%+-]*+(?:[\d_@]|[ ]?[\[(]at[\])]))                       # or a word with a telltale,
        \w++ (?:(?:[.%+@:-]{1,2}|[ ]?[\[(](?:at|dot)[\])][ ]?)\w++)*        # and whatever is attached to it
    )""",
    re.VERBOSE,
)


def find_seed_identifiers(text: bytes) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, index in `IDENTIFIER_KINDS`) for email addresses, IPv4 addresses, and card and phone numbers.

    Each kind is matched independently, left to right and without overlaps. Matches that fail validation are not
    retried.
    """
    end = search_start = 0
    for domain_match in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain_match.start()].rstrip(_LOCAL_PART_BYTES)
        )
        if start < domain_match.start():
            end = domain_match.end()
            yield start, end, IDENTIFIER_KINDS.index("email")
        search_start = max(end, domain_match.start())
    for kind, pattern, is_valid in _NUMBER_RULES:
        yield from (
            (*match.span(), IDENTIFIER_KINDS.index(kind))
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_identifiers(text: bytes) -> list[tuple[int, int, int | None]]:
    """Return seed identifiers plus non-overlapping candidates (numbers, handles, obfuscated emails) of kind None."""
    spans = list(find_seed_identifiers(text))
    seed_mask = bytearray(len(text))
    for start, end, _ in spans:
        seed_mask[start:end] = b"\x01" * (end - start)
    for start, end in (match.span() for match in _CANDIDATE_PATTERN.finditer(text)):
        if end - start >= MIN_CANDIDATE_BYTES and seed_mask.find(1, start, end) < 0:
            spans.append((start, end, None))
    return spans


def hash_identifier(identifier: bytes) -> int:
    """Return a signed 64-bit hash of the identifier, ignoring case and digit grouping."""
    return int.from_bytes(
        xxhash.xxh3_64_digest(identifier.lower().translate(None, b" ()/+-")),
        signed=True,
    )


def _is_ip_address(match: bytes) -> bool:
    octets = (octet.lstrip(b"0") for octet in match.split(b"."))
    return all((len(octet), octet) <= (3, b"255") for octet in octets)


def _is_card_number(match: bytes) -> bool:
    digits = match.translate(None, _NON_DIGIT_BYTES).decode()
    luhn_terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


def _is_phone_number(match: bytes) -> bool:
    return 9 <= len(match.translate(None, _NON_DIGIT_BYTES)) <= 15


_NUMBER_RULES = (
    ("ip", _IPV4_PATTERN, _is_ip_address),
    ("card", _DIGIT_GROUPS_PATTERN, _is_card_number),
    ("phone", _INTERNATIONAL_PHONE_PATTERN, _is_phone_number),
)
