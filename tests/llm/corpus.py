"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba do fi gu ka le mo nu pa ri so tu vé wa xo zü".split()
ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words_of((text or "").translate(ASCII_LOWER))


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate one line of random words. Texts from different seeds share no passage."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, blanks, unusual characters, long texts and duplicate texts and ids."""
    passage = generate_text(1, 60)
    article = generate_text(2, 200)
    texts = [
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c ",
        "x",
        "Two WORDS",
        "12 345 !?",
        "ÀÉ İß Ǆ     é 日本語 🙂 \x00 ▁ a▁b <s> </s> <|endoftext|>  it's ",
        f"{generate_text(3, 30)} {passage}\n{generate_text(4, 30)}",
        f"{passage.replace(' ', '  ')}\r\n\r\n{generate_text(5, 70)}\n",
        f"{generate_text(6, 5)}\t{passage}",
        article,
        article,
        article.upper(),
        replace_random_words(article, 1, 1),
        replace_random_words(article, 2, 9),
        "# $5 | <b> & 10% *\n" * 12,
        "again " * 300,
        "again " * 20,
        "y" * 700_000,
        f"{generate_text(7, 120_000)} {passage} {'y' * 60}",
    ]
    rows = list(enumerate(texts, 10))
    duplicate_ids = [
        (5, generate_text(8, 80)),
        (5, generate_text(8, 80)),
        (5, generate_text(9, 80)),
        (40, generate_text(9, 80)),
    ]
    null_ids = [
        (None, article),
        (None, None),
        (None, generate_text(10, 80)),
        (None, generate_text(10, 80)),
    ]
    extreme_ids = [(-(2**63), generate_text(11, 60)), (2**62, generate_text(11, 60))]
    return rows + duplicate_ids + null_ids + extreme_ids
