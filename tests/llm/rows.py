"""Small documents for the tests. All texts, secrets and pages in these tests are made up."""

import random

WORDS = [a + b + c for a in ("ka", "lo", "mi", "su", "te") for b in ("ran", "vel", "dor", "pim") for c in ("", "a", "en", "ost")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, digest string, weight int"


def prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    lines = []
    while words > 0:
        n = min(words, draw.randint(5, 14))
        lines.append(" ".join(draw.choice(WORDS) for _ in range(n)).capitalize() + ".")
        words -= n
    return "\n".join(lines) if seed % 2 else " ".join(lines)


def odd_texts() -> list[str | None]:
    """Missing, blank, very short, very long and strangely spaced texts."""
    return [None, "", "  \n\t ", "one", "two words", "a  b   c \n d", "\x0bé\xa0ß 漢字 😀", "x" * 5000, prose(3, 20_000), "<|endoftext|> end"]


def documents(spark, texts, first: int = 0, lang="en", source="web"):
    """Rows with the columns of documents and others whose names operators use themselves."""
    rows = [(first + i, text, lang, source, len(text or ""), "own", "own", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
