import os

import pytest

#: Made-up documents with what real tables get wrong: nulls, repeated rows,
#: empty and very long texts, and columns named like those that operators add.
ODD = [
    (1, "A plain text of seven words here.", "en", 1), (1, "A plain text of seven words here.", "en", 1),
    (2, None, None, None), (3, "", "de", 2), (4, "   \n\t ", "de", 2), (None, "No id here", "fr", 3),
    (5, "word " * 60_000, "en", 4), (6, "日本語のテキスト　です。 Ünï", None, 5), (7, "x" * 50_000, "en", 6),
]
COLUMNS = "doc_id long, text string, lang string, n_tokens long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
