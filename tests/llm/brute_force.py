"""Brute-force reference implementations of the operators."""

import re
from collections import Counter

from xxhash import xxh64_intdigest


def smallest_reachable(labels: list, pairs) -> list:
    """Return the minimum non-null label in each row's connected component, using row index ``pairs`` as edges."""
    components = [{row} for row in range(len(labels))]
    for a, b in pairs:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for row in components[b]:
                components[row] = components[a]
    return [
        min((labels[row] for row in component if labels[row] is not None), default=None)
        for component in components
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_repeated_ranges(
    texts: list[str | None], width: int, keep_first: bool
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte ranges covered by duplicate windows. ``texts`` must be in corpus order."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[i : i + width]
        for content in contents
        for i in range(len(content) - width + 1)
    )
    seen, ranges = set(), []
    for content in contents:
        removal_mask = bytearray(len(content))
        for i in range(len(content) - width + 1):
            window = content[i : i + width]
            if window in seen or (window_counts[window] > 1 and not keep_first):
                removal_mask[i : i + width] = b"x" * width
            seen.add(window)
        ranges.append([match.span() for match in re.finditer(b"x+", removal_mask)])
    return ranges


def find_validated_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_luhn_valid(digits):
        values = [
            int(digit) * (1 + position % 2)
            for position, digit in enumerate(reversed(digits))
        ]
        return sum(value - 9 * (value > 9) for value in values) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
