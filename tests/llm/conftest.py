import random

import pytest


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, long, repeated, and random mixes of spaces, marks and scripts."""
    r = random.Random(3)
    parts = [" ", " ", " ", "\n", "\t", "  ", "a", "the", "ing", "B", "é", "'s", "1", "!", "§", "×", "▁", "\u0301", "字", "\U0001F600"]
    return [None, "", " ", "\n \n", "one", "one two", "one two", "x\n y", "end\n \nnext  ", " lead", "<|endoftext|> <s>", "see <|endoftext|> here", "x<|startoftext|>", "<|ENDOFTEXT|>",
            "end.' 's it's, (so) 'tis. ΑΣ. naïve?! a_b, x² ½, Ж.", "ﬁ １",
            "w" * 30000, "word " * 20000, *["".join(r.choices(parts, k=r.randint(1, 40))) for _ in range(300)]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """With columns whose names clash with those of results; one id occurs twice and one is missing."""
    rows = [(i * 7 % 1000 if i else None, t, "x", "y", None) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id bigint, text string, ids string, start string, lang string").repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
