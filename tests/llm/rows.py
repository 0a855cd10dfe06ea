"""Documents made up for the tests: copies, shared passages, odd and empty texts."""

import random


def words(draw: random.Random, n: int, letters: str = "abcdeé") -> str:
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(1, 6))) for _ in range(n))


def documents(n: int = 120, seed: int = 5) -> list[tuple]:
    """(doc_id, text, lang, source) with exact and near copies, ties and nulls."""
    draw = random.Random(seed)
    base = [words(draw, draw.randint(20, 120)) for _ in range(8)]
    rows = [(0, None, None, None), (1, "", "en", "a"), (2, " \n\t", "en", "a"), (3, "one two", None, "b"), (4, "x" * 3000, "en", None)]
    for i in range(5, n):
        text = draw.choice(base).split(" ") if draw.random() < 0.5 else words(draw, draw.randint(0, 90)).split(" ")
        for _ in range(draw.randint(0, 3)):
            text[draw.randrange(len(text))] = words(draw, 1)
        rows.append((i, " ".join(text), draw.choice(["en", None]), draw.choice("aab") if i % 9 else None))
    return rows


def frame(spark, rows: list[tuple]):
    """The rows with extra columns whose names operators use themselves."""
    schema = "doc_id long, text string, lang string, source string, part string, node string"
    return spark.createDataFrame([(*r, "p", "n") for r in rows], schema).repartition(3)
