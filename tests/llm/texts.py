"""Made-up documents for the tests, with copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text) if lower else text)


def made_up_documents(seed: int = 1, n: int = 80) -> list[tuple[int, str | None, str | None]]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeiouéstrnlm", k=rng.randint(2, 7))) for _ in range(400)]

    def text(size: int) -> str:
        return "".join(w + rng.choice([" "] * 8 + ["\n", "  "]) for w in rng.choices(vocabulary, k=size))

    passage = text(45)
    texts: list[str | None] = [text(rng.randint(1, 200)) for _ in range(n)]
    texts += [texts[k] for k in (0, 0, 1)]
    for k in range(2, 12):
        changed = (texts[k] or "").split(" ")
        for _ in range(k % 4):
            changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed).upper() if k % 5 == 0 else " ".join(changed))
    texts += [text(30) + passage + text(9) for _ in range(6)]
    texts += [None, "", " \n\t ", "one", "one", "Two words", "two words", "same " * 120, "x" * 3000]
    sources = [None, "a.example", "b.example", "c.example"]
    return [(k, t, sources[k % 4]) for k, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, source string"
