"""Small made-up documents for the text operators."""

import random

SCHEMA = "doc_id bigint, text string, kept string, row_id int"


def prose(seed: int, n: int = 60) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnoprstuv", k=draw.randint(3, 8))) for _ in range(n))


def documents(spark, texts):
    """Documents numbered from 0, with columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], SCHEMA)
