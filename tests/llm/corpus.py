"""Small test corpora. All texts, names and numbers are synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"
_SYLLABLES = [
    "th",
    "er",
    "on",
    "an",
    "re",
    "in",
    "ed",
    "st",
    "ing",
    "tion",
    "é",
    "ß",
    "ña",
    "ble",
    "ou",
]

# Synthetic texts covering edge cases in whitespace, Unicode scripts, casing and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two Words",
    "tabs\tand\x0bvertical\x0cfeeds\r\nand  double   blanks \n \n end ",
    "no-break\u00a0 space,\u2003 em space,\u0085 next line,\u3000 wide\u2028 and \x1c separators\x1f \x00 nul",
    "ΟΔΟΣ Σ İstanbul ẞ ǅ e\u0301 \u0301 ﬁ 한국어 中文 😀😀 👩\u200d👩\u200d👧 ١٢٣",
    "it's we'll I'M they'RE 'tis 12345 3.14 aaaaaaa !!!!! ....",
    "before<|endoftext|>after  <|endoftext|> <|startoftext|>\n<|ENDOFTEXT|>",
    "a" * 3001,
    "ab " * 700,
]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words, averaging about 30 words per line."""
    words, starts_sentence = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [25, 2, 2, 1])[0]
        words.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(words).rstrip(" ,.\n") + "."


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build rows with the edge-case texts, prose, a very long text, null IDs, a duplicate ID and a duplicate row."""
    rng = random.Random(1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_prose(rng, rng.randint(5, 400)) for _ in range(20)),
            ],
            -3,
        )
    )
    rows += [rows[-1], (90, generate_prose(rng, 30_000))]
    return [
        *rows,
        (None, generate_prose(rng, 60)),
        (None, None),
        (20, generate_prose(rng, 70)),
    ]


def sorted_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
