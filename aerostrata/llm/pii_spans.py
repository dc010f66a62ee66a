"""Find high-confidence and candidate PII spans in text, and extract features for classifying the candidates."""

import math
import re
from collections import Counter
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")


class Span(NamedTuple):
    """A labelled range of code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int, int]:
        return PII_KINDS.index(self.kind), self.start, self.end


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(text: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = re.sub("[^0-9A-Za-z]", "", text)
    return (
        int("0" + "".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
        % 97
    )


def _is_valid_ipv4(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


# (pattern, validator) pairs whose valid matches are always treated as PII. The leading assertions don't change
# the matches; they stop the search from restarting inside a long word or number.
_HIGH_CONFIDENCE_RULES = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        bool,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_valid_ipv4),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9]+)+"),
        lambda text: 13 <= len(_extract_digits(text)) <= 19
        and passes_luhn(_extract_digits(text)),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}

_AT_PATTERN = r"(?: ?@ ?| ?[\[(]at[\])] ?)"
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot )"
# High-recall patterns that can overlap and produce false positives. Capture group 1 is the span.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "email",
            rf"(?i)(?<![\w.+-])([\w.+-]{{1,64}}+{_AT_PATTERN}[\w-]{{1,63}}(?:(?:\.|{_DOT_PATTERN})[\w-]{{1,63}}){{1,5}})",
        ),
        (
            "email",
            rf"(?i)(?<![\w.+-])([\w.+-]{{1,64}}+ at [\w-]{{1,63}}(?:{_DOT_PATTERN}[\w-]{{1,63}}){{1,5}})",
        ),
        (
            "ip",
            r"(?<![\w:])(?=[a-fA-F:]{0,38}[0-9])((?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4})(?!\w)",
        ),
        ("card", r"(?<!\w)([0-9]{13,19})(?!\w)"),
        (
            "card",
            r"(?<!\w)([0-9]{4}([ .-])[0-9]{4,6}\2[0-9]{4,5}(?:\2[0-9]{4})?)(?!\w)",
        ),
        ("phone", r"(?<![\w+(])([+(]?[0-9][0-9 ()./-]{5,18}[0-9])(?!\w)"),
        (
            "phone",
            r"(?<![\w+(])((?:\+[0-9]{1,3}[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})(?!\w)",
        ),
        (
            "iban",
            r"(?<!\w)([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)(?!\w)",
        ),
        ("national_id", r"(?<!\w)([0-9]{3}([ -]?)[0-9]{2}\2[0-9]{4})(?!\w)"),
        (
            "secret",
            r"(?<![\w+/-])(?=[A-Za-z_+/-]{0,199}+[0-9])([A-Za-z0-9_+/-]{16,200}+={0,2})(?!\w)",
        ),
        (
            "secret",
            r"""(?i)(?:password|passwd|pwd|secret|token|key)["']? ?[:=] ?["']?([^\s"']{6,200})""",
        ),
    )
]

# Every match of the patterns above contains a match of this prefilter, so most texts can skip the full scan.
PREFILTER_PATTERN = r"""(?i)[0-9@]|[\[(](at|dot)[\])]| dot |(password|passwd|pwd|secret|token|key)["']? ?[:=]"""

# Context words: keywords that precede PII, keywords that precede non-PII numbers, and units that follow quantities.
PII_KEYWORDS = frozenset(
    "account amex api apikey auth bank bearer call card cell contact credit email fax host iban ip key login mail "
    "mastercard mobile passwd password phone pwd secret security social ssn tel telephone token visa whatsapp".split()
)
NON_PII_KEYWORDS = frozenset(
    "barcode build checksum commit date digest doi figure hash invoice isbn item model order page pages part patent "
    "population price ref release revision serial sha sku ticket time timestamp total tracking uuid version".split()
)
UNITS = frozenset(
    "bytes dollars eur euros items kg km ms people points seconds units usd views".split()
)
_CONTEXT_CHARS = 48
_DATE_PATTERN = re.compile(
    r"(19|20)\d\d([-./]\d\d?[-./]\d\d?|-(19|20)\d\d)( \d\d?)?|\d\d?[-./]\d\d?[-./](19|20)\d\d"
)


def find_high_confidence_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII kind, excluding those that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _HIGH_CONFIDENCE_RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_candidate_spans(text: str) -> list[Span]:
    """Return the distinct candidate PII spans, sorted by kind and position."""
    spans = {
        Span(kind, *match.span(1))
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
    }
    return sorted(spans, key=Span.order)


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate's kind, format, and surrounding characters and words."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    digits = _extract_digits(value)
    char_counts = Counter(value)
    digit_group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    words_before = re.findall("[a-z]+", before.lower())[:-5:-1]
    words_after = re.findall("[a-z]+", after.lower())[:1]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        len(value),
        len(digits),
        sum(map(str.islower, value)) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(char_counts[char] for char in "0123456789abcdefABCDEF") / len(value),
        -sum(
            count / len(value) * math.log2(count / len(value))
            for count in char_counts.values()
        ),
        *(char_counts[char] for char in " .-/:@(+_"),
        len(digit_group_lengths),
        digit_group_lengths[0],
        digit_group_lengths[-1],
        max(digit_group_lengths),
        value.startswith("0"),
        passes_luhn(digits),
        iban_remainder(value) == 1,
        bool(_DATE_PATTERN.fullmatch(value)),
        bool(re.search(r"[0-9][-./:)]\Z", before))
        or bool(re.match(r"[-./:][0-9]", after)),
        bool(re.search(r"[0-9A-Z] \Z", before)) + bool(re.match(" [0-9]", after)),
        bool(re.search(r"""[:=] ?["']?\Z""", before)),
        _score_keyword_proximity(words_before, PII_KEYWORDS),
        _score_keyword_proximity(words_before, NON_PII_KEYWORDS),
        _score_keyword_proximity(words_after, UNITS),
    ]


def _score_keyword_proximity(words: list[str], keywords: frozenset[str]) -> float:
    return next(
        (1 / distance for distance, word in enumerate(words, 1) if word in keywords),
        0.0,
    )
