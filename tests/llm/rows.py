"""Small documents made up for the tests; the words mean nothing."""

import random

DOCUMENTS = "doc_id long, text string, digest string, score string, n_chars long"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def corpus() -> list[tuple[int, str | None]]:
    """Nulls, empty texts, exact copies, a family of near copies around one text, and one very long text."""
    rows: list[tuple[int, str | None]] = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one TWO"), (6, "one two three")]
    base = words(200, 1)
    rng = random.Random(2)
    for i in range(40):
        copy = list(base)
        for at in rng.sample(range(len(base)), i // 4):
            copy[at] = f"w{i}x{at}"
        rows.append((100 + i, " ".join(copy)))
    rows += [(200 + i, " ".join(words(60, 50 + i) + base[:50])) for i in range(20)]
    rows += [(300, " ".join(words(30_000, 3))), (301, rows[-1][1]), (302, "One two")]
    return rows


def table(spark, rows):
    """The rows as a documents table with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", len(t or "")) for i, t in rows], DOCUMENTS)
