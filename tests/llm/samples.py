"""Small document tables made up for the tests, odd rows included."""

import random

WORDS = [a + b for a in "ba ke li mo nu".split() for b in "dor fin gal hep rus tam".split()]

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


def odd_documents() -> list[tuple]:
    """Nulls in every column, empty and long texts, equal ids, repeated rows, copies and near copies."""
    base = prose(1, 120)
    changed = base.split()
    changed[60] = "changed"
    texts = [
        (5, base), (3, base.replace(" ", "\n\t", 4)), (9, " ".join(changed)), (4, None), (7, ""), (8, " \n"), (None, base), (None, prose(2, 40)),
        (11, prose(3, 30)), (11, prose(3, 30)), (11, prose(4, 30)), (12, "one"), (13, "ONE"), (14, prose(5, 30_000)), (15, "Größe, naïve é  x 𝛼"),
    ]
    return [(i, t, None if k % 3 else "en", None if k % 4 else "web", None if t is None else len(t)) for k, (i, t) in enumerate(texts)]


def documents(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, DOCS)


def written(df, folder):
    """The table written and read again, as stages get theirs."""
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
