"""Check that labels from the held-out split (a third of the data) do not leak into the reports' models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendmill.llm import queries
from lendmill.llm.corpus import is_held_out, read_table
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "report", [queries.toxicity_scores, queries.document_languages]
)
def test_corrupting_held_out_labels_does_not_change_scores(
    spark, data_root, tmp_path, report
):
    source_dir = str(data_root / "sf0.001")
    for table, column, corruption_expr in [
        ("documents", "lang", "reverse(lang)"),
        ("labels", "toxic", "1 - toxic"),
    ]:
        label = F.when(is_held_out(), F.expr(corruption_expr)).otherwise(F.col(column))
        read_table(spark, source_dir, table).withColumn(column, label).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert_same_rows(report(spark, str(tmp_path)), report(spark, source_dir))
