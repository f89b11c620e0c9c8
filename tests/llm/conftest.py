import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copies string, part string"


@pytest.fixture(scope="session")
def make(spark):
    """A table of documents from texts, with columns named like some that operators add."""
    def table(texts, sources=("a", "b", None)):
        rows = [(i, text, None, sources[i % len(sources)], None, "x", "y") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS)

    return table


#: Texts that operators must get through: null, empty, blank, one word, very long, not ASCII, repeated.
ODD = [None, "", " \n\t\n", "word", "long text " * 30_000, "Äpfel und Öl İ ſ K 漢字 🙂", "same line\nsame line", "same line\nsame line"]


@pytest.fixture
def odd(make):
    return make(ODD)
