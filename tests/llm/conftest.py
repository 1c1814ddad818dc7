import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session", autouse=True)
def workers_find_the_library(spark):
    """Python workers import the library from here, wherever the tests start."""
    paths = [ROOT, *filter(None, os.environ.get("PYTHONPATH", "").split(os.pathsep))]
    spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(paths)


WORDS = "the of and to in a is that for it as was with be by on not he his but at are this have from".split()

# Invented texts: empty ones, odd white space, long and repeated ones, other scripts.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "One two\x0bthree\n\none two three\none two three FOUR",
    " ".join(WORDS),
    " ".join(WORDS).upper(),
    " ".join(WORDS[:24]) + " there",
    " ".join(WORDS * 3),
    "\n".join(WORDS * 200),
    "Żółć ǅ İstanbul 漢字 x²y 😀 naïve space, end. #1 $2",
    "word" * 3000,
    "don't stop: they're <|endoftext|> here!!! 12345",
    "<|EndOfText|> is no token, nor are <|ENDOFTEXT|>. and a<|StartOfText|>b; <|startoftext|> IS",
]


@pytest.fixture(scope="session")
def texts():
    return TEXTS


@pytest.fixture(scope="session")
def docs(spark):
    """The invented texts as documents, some rows repeated or without an id or a source, and a
    column whose name operators also use."""
    rows = [(i, t, f"host{i % 3}" if i % 5 else None, len(t or ""), "mine") for i, t in enumerate(TEXTS)]
    rows += [rows[5], rows[8], (None, "no id here", "host1", 10, "mine")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, words string").repartition(3)
