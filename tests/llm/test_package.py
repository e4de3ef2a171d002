"""Package-level tests for the corpus operators: CLI, query plans and task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import udf

from hirelake.llm import queries
from hirelake.llm.__main__ import main
from hirelake.llm.ngram_join import jaccard_components
from hirelake.llm.packing import pack_by_hilbert_order
from hirelake.llm.repeats import remove_repeats
from hirelake.llm.tokens import read_tokenizer
from tests.helpers import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    read_stored_rows,
)
from tests.llm.samples import documents


def test_cli_writes_output(spark, data_dir, tmp_path):
    main(["document_licences", "--data", data_dir, "--out", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        read_stored_rows(data_dir, "documents")
    )


@pytest.mark.parametrize(
    "query",
    [queries.conversation_windows, queries.distinct_lines, queries.document_quality],
)
def test_plans_have_no_python_execution_or_cartesian_joins(
    spark, data_dir, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    final_plan = get_query_plan(query(spark, data_dir))
    assert plans and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join([*plans, final_plan])
    )


def packed(rows):
    return pack_by_hilbert_order(rows, read_tokenizer(queries.TOKENIZER), 1, 64)


@pytest.mark.parametrize("operator", [remove_repeats, jaccard_components, packed])
def test_task_retries_do_not_change_results(spark, operator):
    @udf("boolean")
    def fail_on_first_attempt(doc_id):
        if doc_id == 7 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")
        return True

    docs_df = documents(
        spark,
        [
            (n, " ".join(f"w{n % 3}x{word_id}" for word_id in range(n, 80)))
            for n in range(12)
        ],
    )
    flaky_df = docs_df.where(fail_on_first_attempt.asNondeterministic()("doc_id"))
    assert_same_rows(collect_rows(operator(flaky_df)), collect_rows(operator(docs_df)))
