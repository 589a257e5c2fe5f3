"""Tests for CSV cell parsing: parsed values and codegen method size on wide tables."""

import re

import pytest
from pyspark.sql.types import DoubleType, StringType

from driftgauge.sources import cells
from driftgauge.sources.schemas import string_fields
from driftgauge.sources.tables import read_table
from tests.compare import assert_rows

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.mark.parametrize("kind", [DoubleType(), StringType()], ids=["double", "string"])
def test_wide_table_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, capsys, kind
):
    columns = [f"signal_{i}" for i in range(40)]
    (tmp_path / "wide.csv").write_text(",".join(["1.5"] * len(columns)))
    raw_df = spark.read.csv(str(tmp_path), string_fields(columns))
    raw_df.selectExpr(
        *(cells.parse_cell(name, kind, name) for name in columns)
    ).explain("codegen")
    codegen_output = capsys.readouterr().out
    assert "WholeStageCodegen subtrees" in codegen_output
    method_sizes = map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))
    assert max(method_sizes, default=0) <= MAX_COMPILED_METHOD_BYTES


def test_distinguishes_padded_nulls_and_infinities_from_valid_values(spark, tmp_path):
    lines = ["cell,note", " NA ,-INF", "  ,+Infinity", " 2.5 ,info", "-1,NA", "3, inf"]
    (tmp_path / "odd.csv").write_text("\n".join(lines))
    expected = [(None, None), (None, None), (2.5, "info"), (-1.0, None), (3.0, " inf")]
    assert_rows(read_table(spark, str(tmp_path), "cell double, note string"), expected)
