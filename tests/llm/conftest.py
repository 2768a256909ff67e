import pytest
from pyspark.sql import SparkSession

from tests.llm.rows import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    save,
    with_conflicting_columns,
)

_LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of edge-case documents and labels, with nulls in every column plus conflicting columns."""
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    rows = [
        (doc_id, text, ("en", None, "de")[i % 3], None, None)
        for i, (doc_id, text) in enumerate(EDGE_CASE_TEXTS)
    ]
    labels = [
        (1, 1),
        (2, 0),
        (4, 0),
        (4, 0),
        (5, None),
        (6, 0),
        (9, 1),
        (9, 0),
        (None, 1),
        (404, 1),
    ]
    save(
        with_conflicting_columns(spark.createDataFrame(labels, _LABELS_SCHEMA)),
        data_dir,
        "labels",
    )
    return save(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)),
        data_dir,
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": _LABELS_SCHEMA,
        "pages": "page_id long, url string, html string",
        "embeddings": "vec_id long, embedding array<float>",
    }
    for name, schema in schemas.items():
        save(spark.createDataFrame([], schema), data_dir, name)
    return str(data_dir)
