"""Synthetic text data for the corpus tests."""

import random
import re

DOCS = "doc_id bigint, text string"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

ODD_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "one",
    "  two  spaces   around ",
    "line\nline\r\nline\n\n \nline",
    "no\u00a0break\u2003em\u0085next\x1cfile",
    "Ünïcödé ＡＢＣ ﬁ e\u0301 ΣΑΣ İ 漢字 𝄞🙂 \ufffd",
    "a\x00b \x01 c",
    "mark ▁ ▁▁ x▁ y ▁",
    "it's <s> <unk> <|endoftext|>x 12.5% #*$%&|<>",
    "w" * 5000,
    "same " * 300,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences and paragraphs of random words."""
    words, parts = random_words(rng, n_words), []
    while words:
        sentence_length = rng.randint(5, 15)
        parts += [
            " ".join(words[-sentence_length:]).capitalize(),
            rng.choice([". ", ". ", ".\n"]),
        ]
        del words[-sentence_length:]
    return "".join(parts).strip()


def junk(rng: random.Random, n_words: int) -> str:
    words = random_words(rng, n_words)
    return rng.choice(
        [
            " | ".join(words),
            "### ".join(words),
            "!! ".join(words).upper(),
            f"{words[0]} " * n_words,
        ]
    )


def rude(rng: random.Random, n_words: int) -> str:
    """Generate prose containing three synthetic toxic words."""
    words = prose(rng, n_words).split(" ")
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["zorx", "blargh", "yxxy"]) + rng.choice(SYLLABLES),
        )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)
