"""Small document tables with odd rows, and what is expected of any job on them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, id string"


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n)]


def documents(spark, texts: dict[int, str | None]):
    """A table with ``texts`` by id, null sources in part, and columns whose names jobs use too."""
    return spark.createDataFrame(
        [(i, text, None, None if i % 5 == 0 else f"s{i % 3}", None, "x", "y", "z") for i, text in texts.items()], SCHEMA)


def odd_texts() -> dict[int, str | None]:
    """Null, empty, blank, long, repeated and nearly repeated texts."""
    base = words(300, 1)
    near = [*base[:100], "other", *base[101:]]
    far = [w if i % 12 else "changed" + str(i) for i, w in enumerate(base)]
    lines = ["\n".join(" ".join(words(8, 50 + k)) for k in range(40))]
    return {
        1: None, 2: "", 3: " \t\n", 4: "one", 5: "One", 6: "two words", 7: " ".join(base), 8: " ".join(base),
        9: " ".join(base).upper(), 10: " ".join(near), 11: " ".join(far), 12: "  ".join(base), 13: " ".join(words(30_000, 2)),
        14: lines[0], 15: "start of another text\n" + lines[0] + "\nand its end", 16: " ".join([*words(90, 3), *base[50:130], *words(90, 4)]),
        17: "word " * 400, 18: "word " * 200, 19: "é ç 𝄞 " + " ".join(base[:60]), 20: " ".join(base[:60]),
    }
