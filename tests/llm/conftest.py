import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents made up for the tests: nulls, empty and long texts, copies, near copies and clashing column names."""
    long = " ".join(f"word{i % 977}x{i}" for i in range(3000))
    base = " ".join(f"term{i}" for i in range(120))
    rows = [(1, None, "a"), (2, "", None), (3, " \n\t ", "a"), (4, long, "b"), (5, long, "b"), (6, base, "a"),
            (7, base.replace("term60", "other"), "a"), (8, base + " end", None), (9, "Short text", "b"), (10, "short TEXT", "b"),
            (11, "é\n\n  日本 語 <|endoftext|> x", "c"), (12, long[:400] + " " + long[:400], "c")]
    return spark.createDataFrame([(*r, "kept", 7) for r in rows],
                                 "doc_id long, text string, source string, keep_id string, _maybe int").repartition(3).cache()


@pytest.fixture(scope="session")
def texts(corpus):
    return {r.doc_id: r.text or "" for r in corpus.collect()}
