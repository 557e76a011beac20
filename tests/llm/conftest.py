import pytest
from samples import prose

from visitflow.sources.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: copies, near copies, nulls, empty and very long texts, repeated ids."""
    base = prose(1, 120)
    changed = base.split()
    changed[60] = "changed"
    shared = prose(2, 60)
    texts = [
        base,
        base,
        base.upper(),
        " ".join(changed),
        None,
        "",
        " \n\t ",
        "one two",
        "ONE  two",
        prose(3, 40) + " " + shared,
        prose(4, 50) + " " + shared + " é漢😀 ",
        "na " * 300,
        prose(5, 30_000),
        "x" * 5_000,
    ]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", i) for i, t in enumerate(texts)]
    rows += [rows[9], (3, prose(6, 30), "en", "s1", None), (None, base, "en", "s1", 1), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def work(spark):
    return Workspace.for_run(spark, "test")
