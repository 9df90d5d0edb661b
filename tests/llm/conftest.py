import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, score string, hash string, block string"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text[, lang[, source]]); its further columns have names that operators use themselves."""
    def make(rows):
        full = [(*r, *(None,) * (4 - len(r))) for r in rows]
        return spark.createDataFrame([(*r, len(r[1] or ""), 7, "s", "h", "b") for r in full], DOCUMENTS).repartition(3)

    return make
