import pytest


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Made-up documents with copies, shared lines and passages, control characters, and empty and null texts."""
    import random

    pick = random.Random(7)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mé", "ti", "Su", "日") for b in ("ra", "n", "vel", "o", "th")]
    prose = [" ".join(pick.choices(vocabulary, k=pick.randint(1, 160))) for _ in range(60)]
    shared = " ".join(pick.choices(vocabulary, k=90))
    rows = [*prose, *prose[:9], *(f"{p[:200]} {shared}\nAll Rights  kept \n{p[200:]}" for p in prose[:14]),
            *(" all rights  KEPT\t" for _ in range(3)), None, "", "  \n\t", "one", "spam ham " * 300, "x" * 1200, "\x1c a\x85b <|endoftext|>#"]
    near = prose[20].split()
    rows += [" ".join([*near[:i], "other", *near[i + 1 :]]) for i in range(0, len(near), 9)]
    return list(enumerate(rows))


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table with columns whose names could clash with those of results."""
    rows = [(i, text, f"s{i % 4}" if i % 5 else None, 1, "k") for i, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long, keys string").repartition(3)
