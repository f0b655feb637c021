"""Small test corpora. All texts are synthetic."""

import random
import re
import string

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate a text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


LONG_TEXT = generate_text("long", 120_000)

# Covers nulls in every column, empty, blank and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\x0b\x0c ", "en", None),
    (4, "One", "en", "b"),
    (5, generate_text(5, 80), "en", "b"),
    (5, generate_text(5, 80), "en", "b"),
    (6, generate_text(6, 80), "en", "é"),
    (6, generate_text(7, 80), "en", "é"),
    (None, generate_text(8, 80), "en", None),
    (None, None, None, None),
    (
        9,
        "no\u00a0break É😀\x00 \x1c\x85\u2028 <|endoftext|> it's\n\nit's\nit's",
        "",
        "",
    ),
    (10, LONG_TEXT, "en", "a"),
]
