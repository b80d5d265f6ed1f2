"""Small made-up documents for the tests, odd ones included."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lowered(text: str | None) -> str:
    """A-Z in lower case, other letters as they are."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_documents(seed: int = 7, n: int = 120) -> list[tuple[int, str | None, str | None]]:
    """Random prose with exact copies, edited copies, shared passages, and texts that are null, empty or odd."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéßñ漢😀XY", k=rng.randint(1, 6))) for _ in range(300)]

    def prose(size: int) -> list[str]:
        return rng.choices(vocabulary, k=size)

    shared = [prose(25) for _ in range(3)]
    texts: list[list[str]] = []
    for _ in range(n):
        kind = rng.random()
        if texts and kind < 0.3:
            copy = list(rng.choice(texts))
            for _ in range(rng.randint(0, 3)):
                if copy:
                    copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(copy)
        elif kind < 0.5:
            texts.append(prose(rng.randint(0, 40)) + rng.choice(shared) + prose(rng.randint(0, 40)))
        else:
            texts.append(prose(rng.randint(1, 120)))
    rows = [("".join(w + rng.choice([" ", "  ", "\n", "\t", " "]) for w in t)) for t in texts]
    odd = [None, "", " \n\t ", "one", "one", "One two", "one two", "a b c", " ", "x " * 400, "  a\x1cb \x85"]
    found = [(i * 3 + 1, t, f"host{i % 5}") for i, t in enumerate(rows + odd)]
    rng.shuffle(found)
    return found
