"""Check the exact (non-approximate) parts of the corpus queries against DuckDB SQL. Edge-case rows are synthetic."""

import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from markloom.llm import queries
from markloom.llm.corpus import SCHEMAS
from markloom.plain_sql import load_statement
from markloom.workspace import literal_table
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS

QUERY_BY_STATEMENT = {
    "base_likelihoods": queries.document_likelihoods,
    "maximal_conversations": queries.rendered_conversations,
    "archived_pages": queries.archived_pages,
    "licence_phrases": queries.licence_findings,
    "near_copy_classes": queries.near_copy_classes,
}
# Adjacent texts have a Jaccard similarity of exactly 0.8; all other pairs score lower.
SLIDING_TEXTS = [
    " ".join(f"w{position}" for position in range(start, start + 13))
    for start in range(4)
]
LICENCE_NOTICES = [
    "Under the MIT license; CC-BY-NC, cc by nc",
    "Apache License, Version 2.0",
    "under the mit licence",
]
TEXTS = [*EDGE_CASE_TEXTS, *SLIDING_TEXTS, *LICENCE_NOTICES, LICENCE_NOTICES[0]]
URLS = [None, "", "https://example.org/a b?é=%20#\r\n"]
EDGE_CASE_ROWS = {
    "documents": [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(TEXTS), (3, "one"), (None, "one")]
    ],
    "pages": [
        *((page_id, URLS[page_id % 3], html) for page_id, html in enumerate(TEXTS)),
        (None, None, "one"),
    ],
    "conversations": [
        *(
            (conv_id, 10 * turn + conv_id, "user", f"t{turn}")
            for conv_id in range(5)
            for turn in range(min(conv_id, 3))
        ),
        *((7, None, None, text) for text in EDGE_CASE_TEXTS),
        *[(8, 0, "assistant", "t0"), (None, 0, "user", "no id")] * 2,
    ],
}


@pytest.fixture(scope="module")
def awkward_corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        pq.write_table(
            literal_table(spark, rows, SCHEMAS[name]).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _run_sql(tables_dir, sql):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in EDGE_CASE_ROWS:
            connection.register(
                name, pq.read_table(Path(tables_dir, f"{name}.parquet"))
            )
        return pa.table(connection.sql(sql))


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_corpus"])
@pytest.mark.parametrize("name", QUERY_BY_STATEMENT)
def test_query_matches_reference_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    expected = _run_sql(tables_dir, load_statement(name))
    assert len(expected) > 0
    result = QUERY_BY_STATEMENT[name](spark, tables_dir)
    assert_same_rows(
        to_tuples(result.select(*expected.column_names)), to_tuples(expected)
    )
