"""Small documents for the tests of text operators; every text here is made up."""

import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, `a.b` int"


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="session")
def odd_rows():
    """Copies, near copies, shared passages, nulls, empty, long and repeated rows."""
    rng = random.Random(7)

    def prose(n):
        return " ".join("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 9))) for _ in range(n))

    base, passage = prose(120), prose(30)
    near = [base.replace(w, "changed", 1) for w in (base.split()[5], base.split()[60])]
    texts = [base, base, *near, f"{prose(40)} {passage}", f"{passage}\n{prose(50)}", None, "", " \t\n", "one", "one", "1 2 3"]
    texts += [prose(12), prose(13), prose(30_000), f"{prose(5)} {prose(5)}", "x" * 20_000, "é" * 50 + " ÀB \U0001f600"]
    rows = [(3 * i + 1, t, None if i % 5 == 0 else "en", [None, "b", "a", "b"][i % 4], None, "kept", i) for i, t in enumerate(texts)]
    return rows + [rows[0], rows[6]]


@pytest.fixture(scope="session")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts(odd_rows):
    """Text by document id."""
    return {r[0]: r[1] for r in odd_rows}
