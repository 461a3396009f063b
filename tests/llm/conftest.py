import pytest
from sparkfixtures import data_root, odd, sf001, sf01, spark

__all__ = ["data_root", "odd", "sf001", "sf01", "spark"]

#: Made-up texts with the shapes that break text code: nothing, blanks, no letters, one long
#: run, repeated rows under other ids.
SHAPES = [None, "", " \n\t ", "?!", "x" * 50_000, "one", "Ein Satz, der zweimal vorkommt und lang genug ist.", "Ein Satz, der zweimal vorkommt und lang genug ist."]


@pytest.fixture(scope="session")
def shapes(spark):
    """Odd documents with extra columns whose names the operators use themselves."""
    rows = [(i, text, None if i % 2 else "de", 0.5, "kept", 1) for i, text in enumerate(SHAPES)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, doc string, removed int")


@pytest.fixture(scope="session")
def nothing(shapes):
    return shapes.where("doc_id < 0")
