import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, id string, size int, word string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with further columns whose names operators use inside."""

    def make(rows):
        return spark.createDataFrame([(i, text, "en", f"s{(i or 0) % 3}", "x", 1, "y") for i, text in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: null, empty and blank texts, repeated rows, copies, one long text and one long word."""
    long_text = " ".join(f"w{i % 977}x{i % 31}." for i in range(30_000))
    return [(1, None), (2, ""), (3, " \t\n"), (4, "One two three."), (4, "One two three."), (5, "One  two\nthree."),
            (6, long_text), (7, "ab" * 20_000), (8, "née 漢字 \U0001f600 #tag"), (9, long_text + " end")]
