from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from starloom.llm.blocks import BLOCK_BYTES_SETTING
from tests.llm.corpora import (
    generate_edge_case_documents,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def awkward_rows() -> list[tuple]:
    return generate_edge_case_documents()


@pytest.fixture(scope="session")
def awkward_docs(spark, awkward_rows, tmp_path_factory) -> DataFrame:
    """Edge-case documents with extra columns whose names collide with those the operators use."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    with_conflicting_columns(make_documents_df(spark, awkward_rows)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return make_documents_df(spark, [])


@pytest.fixture
def tiny_blocks(spark) -> Iterator[None]:
    """Shrink blocks to about one document each, so that some blocks produce no output."""
    spark.conf.set(BLOCK_BYTES_SETTING, "32")
    yield
    spark.conf.unset(BLOCK_BYTES_SETTING)
