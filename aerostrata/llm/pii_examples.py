"""Generate labelled training data by injecting synthetic PII and hard negatives into passages of an unlabelled corpus."""

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.pii_spans import (
    NON_PII_KEYWORDS,
    PREFILTER_PATTERN,
    UNITS,
    Span,
    iban_remainder,
    passes_luhn,
)
from aerostrata.llm.sampling import sample_by_hash

Example = tuple[str, Sequence[Span]]

_PASSAGE_CHARS = 160
# Fallback for a corpus with no usable passages.
_FILLER_WORDS = "there was not much more to say about it than this".split()
# Each template placeholder expands to a random character from its charset; ~ expands to a word from the passage.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "23456789",
    "^": "0123456789abcdef",
    "&": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
# Each entry is (PII kind, value templates, possible prefixes).
_PII_TEMPLATES = [
    (
        "email",
        [
            "~ at ~ dot com",
            "~.~ [at] ~ [dot] org",
            "~##(at)~.net",
            "~ @ ~.com",
            "~é@~.fr",
        ],
        ["", "", "mail "],
    ),
    (
        "ip",
        [
            "2001:db8:^^^^:^^^::^^^^",
            ":".join(["^^^^"] * 8),
            "fe80::^^^^:^^^^",
            ":".join(["^^"] * 6),
        ],
        ["", "host "],
    ),
    (
        "card",
        [
            "#" * 16,
            "#" * 16,
            "#### #### #### ####",
            "####-####-####-####",
            "3### ###### #####",
        ],
        ["", "card "],
    ),
    (
        "card",
        ["####.####.####.####", "3" + "#" * 14, "4" + "#" * 12],
        ["visa ", "credit card no. "],
    ),
    (
        "phone",
        [
            "(%##) ###-####",
            "%##-###-####",
            "%##.###.####",
            "+1 (###) ###-####",
            "0# ## ## ## ##",
        ],
        ["", "call "],
    ),
    (
        "phone",
        ["%##-####", "0### #######", "%#########", "0##/#######", "00## ### ######"],
        ["tel: ", "phone "],
    ),
    (
        "iban",
        [
            "DE00" + "#" * 18,
            "GB00 &&&& #### #### #### ##",
            "FR00 #### #### #### #### #### ###",
        ],
        ["", "IBAN "],
    ),
    ("national_id", ["###-##-####"], ["", "SSN "]),
    ("national_id", ["#########", "### ## ####"], ["SSN: ", "social security number "]),
    (
        "secret",
        ["^" * 32, "^" * 40, "*#" * 5, "*" * 39 + "#", "~##!"],
        ['token = "', "password: ", "API_KEY="],
    ),
    ("secret", ["sk_" + "*" * 23 + "#", "*" * 42 + "#="], ["", "Bearer "]),
]
# Templates that are non-PII in any context: dates and times, quantities, catalogue numbers and software identifiers.
_NON_PII_TEMPLATES = [
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/2#/20##",
        "19##-19##",
        "1#:3#:0#",
        "20##-0%-2# 1#:0#",
        "1" + "#" * 12,
    ),
    *(
        "##.######",
        "% ### ###",
        "## ### ### ###",
        "1" + "#" * 9,
        "%#######",
        "## ## ##",
        "~ @ #.##",
    ),
    *("978-#-####-####-#", "###-###", "^^^^^^^^-^^^^-4^^^-a^^^-^^^^^^^^^^^^"),
    *("#.##.####", "~-~-~-20##", "~/~/~_##", "~@#.#.##", "~@2x.png", "key: ~~"),
]
# Templates that are non-PII next to a keyword or unit such as "order" or "km".
_CONTEXTUAL_NON_PII_TEMPLATES = [
    *("#" * n for n in (9, 10, 13, 16, 18)),
    "###-####",
    "####-####-####",
    "^" * 32,
    "^" * 40,
]


def sample_passages(documents: DataFrame, count: int) -> list[str]:
    """Hash-sample up to ``count`` short mid-document passages, dropping any that match the PII prefilter."""
    start = F.greatest(F.lit(1), ((F.length("text") - _PASSAGE_CHARS) / 2).cast("int"))
    passage = F.substring("text", start, _PASSAGE_CHARS)
    sampled = sample_by_hash(
        documents.select(passage.alias("passage")), "passage", count, documents.count()
    )
    return sorted(
        row.passage
        for row in sampled.filter(~F.col("passage").rlike(PREFILTER_PATTERN)).collect()
    )


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` labelled examples with one to three synthetic values each. About half the values are PII."""
    rng = random.Random(seed)
    word_lists = [
        words for passage in passages if len(words := passage.split()) >= 6
    ] or [_FILLER_WORDS]
    examples = []
    for _ in range(count):
        words, text, spans = rng.choice(word_lists), "", []
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(words))
            text += "".join(
                f"{word} "
                for word in words[start : start + rng.choice([0, 2, 5, 8, 8])]
            )
            kind, prefix, value, suffix = _generate_synthetic_value(
                rng, [word.lower() for word in words if word.isalpha()] or ["name"]
            )
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += (
                prefix + value + suffix + rng.choice([" ", " ", " ", ", ", ". ", "\n"])
            )
        examples.append((text + " ".join(words[:4]), spans))
    return examples


def _generate_synthetic_value(
    rng: random.Random, words: Sequence[str]
) -> tuple[str | None, str, str, str]:
    """Return a random (kind, prefix, value, suffix) tuple. ``kind`` is None for non-PII values."""

    def render_template(templates: Sequence[str]) -> str:
        return "".join(
            rng.choice(words if char == "~" else _PLACEHOLDER_CHARSETS.get(char, char))
            for char in rng.choice(templates)
        )

    draw = rng.random()
    if draw < 0.3:
        return None, "", render_template(_NON_PII_TEMPLATES), ""
    if draw < 0.45:
        keyword_prefix = rng.choice(sorted(NON_PII_KEYWORDS)) + rng.choice(
            [" ", ": ", " no. ", " = "]
        )
        return None, keyword_prefix, render_template(_CONTEXTUAL_NON_PII_TEMPLATES), ""
    if draw < 0.5:
        return (
            None,
            "",
            render_template(_CONTEXTUAL_NON_PII_TEMPLATES),
            f" {rng.choice(sorted(UNITS))}",
        )
    kind, templates, prefixes = rng.choice(_PII_TEMPLATES)
    value = render_template(templates)
    prefix = rng.choice(prefixes)
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    # A mistyped card number still leaks its other digits, so only correct the Luhn check digit half the time.
    if kind == "card" and rng.random() < 0.5:
        digits = "".join(filter(str.isdigit, value[:-1]))
        value = value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    return kind, prefix, value, prefix[-1] if prefix.endswith(("'", '"')) else ""
