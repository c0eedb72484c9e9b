import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (doc_id, text) or (doc_id, text, source)."""

    def build(rows, parts=3):
        rows = [(*r, None)[:3] for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(parts)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: copies, near copies, blanks, a very long one, rows without an id or a text."""
    base = " ".join(f"word{i % 37} item{i}" for i in range(60))
    near = base.replace("item50", "other")
    long = " ".join(f"w{i * 7919 % 100003}" for i in range(30000))
    return [(1, base), (2, base.replace(" ", "\n ")), (3, near), (4, None), (5, ""), (6, "  "), (7, "one two"),
            (8, "ONE two"), (9, long), (10, long[:-9] + "the end"), (3, near), (None, base), (None, None),
            (11, "é'l ß🙂\t" * 20), (12, "aaaa" * 40), (13, "xaaaa" + "aaaa" * 40), (14, "prefix " + base[:200])]
