"""Read Parquet and CSV input tables, and read and write weekly batches."""

import csv
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, trim
from pyspark.sql.types import IntegerType, NumericType, StructType

from driftgauge.operators.columns import quoted, require_columns
from driftgauge.operators.volume import list_weeks
from driftgauge.session import stage
from driftgauge.sources import cells, files
from driftgauge.sources.schemas import HEADER_SYNONYMS, string_fields
from driftgauge.sources.storage import conform_to_schema, replace_partitions

# A batch is a partition folder like week=6, or a file or folder like week_06.csv.
_BATCH_NAME = r"/week[_=](-?\d+)(?:\.(?:csv|csv\.gz|parquet))?"

# Part files that share this ID come from the same Spark write, so they have the same schema.
_WRITE_ID = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")

_CSV_OPTIONS = {"header": "true", "mode": "FAILFAST", "escape": '"'}

# A line is a complete CSV record if every cell either contains no quotes or is fully quoted.
_CELL = r'(?:(?:"[^"]*+")++|[^",]*+)'
_WHOLE_RECORD = rf"\A{_CELL}(?:,{_CELL})*+\z"


class _FileLayout(NamedTuple):
    """Properties that files must share to be read in a single scan."""

    is_csv: bool
    columns: tuple[str, ...]
    folder_depth: int


class MissingBatchError(FileNotFoundError):
    """Raised when a requested weekly batch does not exist."""


class TableFiles:
    """Reader for a table's Parquet or CSV files, which may have different schemas.

    With ``multiline``, quoted cells may contain line breaks. Files stay splittable unless such a
    cell is found, in which case each file is read by a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        paths: Sequence[str] | None = None,
        multiline: bool = False,
    ) -> None:
        self._spark = spark
        self._root = root
        self._paths = list(paths or [root])
        self._layouts = _layouts(spark, self._paths)
        if not self._layouts:
            raise FileNotFoundError(f"There is no data at {root}")
        csv_paths = [
            path
            for layout, group in self._layouts.items()
            if layout.is_csv
            for path in group
        ]
        self._csv_options = {
            **_CSV_OPTIONS,
            "multiLine": multiline and _has_multiline_records(spark, csv_paths),
        }

    def read(
        self, schema: str, optional: Collection[str] = (), week_from_name: bool = False
    ) -> DataFrame:
        """Read the columns in ``schema``. CSV input is staged to avoid reparsing on every use."""
        df = self._scan(StructType.fromDDL(schema), optional, week_from_name)
        return stage(df) if any(layout.is_csv for layout in self._layouts) else df

    def number_shares(self, excluded: Collection[str] = ()) -> dict[str, float | None]:
        """Return the fraction of numeric values in each non-excluded column, in column order.

        Parquet columns are classified by data type. CSV columns with no values map to None.
        """
        layout, layout_paths = next(iter(self._layouts.items()))
        source_columns = [name.lower() for name in layout.columns]
        excluded_names = {
            "",
            *(_resolve_source_column(name, source_columns) for name in excluded),
        }
        included_names = [
            name for name in dict.fromkeys(source_columns) if name not in excluded_names
        ]
        names = [layout.columns[source_columns.index(name)] for name in included_names]
        if not names:
            return {}
        if not layout.is_csv:
            fields = self._spark.read.parquet(layout_paths[0]).schema
            numeric_names = {
                field.name
                for field in fields
                if isinstance(field.dataType, NumericType)
            }
            return {name: float(name in numeric_names) for name in names}
        raw_df = self._scan(StructType.fromDDL(string_fields(names)), optional=names)
        return dict(
            zip(names, raw_df.selectExpr(*map(cells.share_of_numbers, names)).first())
        )

    def numeric_columns(self, excluded: Collection[str] = ()) -> list[str]:
        """Return columns that are empty or at least half numeric. Invalid values fail on read."""
        fractions = self.number_shares(excluded)
        return [
            name
            for name, fraction in fractions.items()
            if fraction is None or fraction >= 0.5
        ]

    def _scan(
        self,
        target_schema: StructType,
        optional: Collection[str],
        week_from_name: bool = False,
    ) -> DataFrame:
        """Run one scan per file layout and union the results."""
        options = (
            {"basePath": self._root} if files.is_folder(self._spark, self._root) else {}
        )
        dfs = []
        for layout, layout_paths in self._layouts.items():
            source_paths = self._paths if len(self._layouts) == 1 else layout_paths
            reader = self._spark.read.options(**options)
            if layout.is_csv:
                df = reader.options(**self._csv_options).csv(
                    source_paths, _positional_schema(layout.columns)
                )
            else:
                df = reader.parquet(*source_paths)
            if week_from_name and not re.search(r"/week=-?\d+/[^/]+$", layout_paths[0]):
                week = regexp_extract(
                    "_metadata.file_path", _BATCH_NAME + "(?:/[^/]+)?$", 1
                )
                df = df.withColumn("week", week.cast("int"))
            dfs.append(
                _select_and_cast(
                    df, layout.is_csv, target_schema, optional, layout_paths[0]
                )
            )
        return reduce(DataFrame.unionByName, dfs)


def read_table(
    spark: SparkSession, path: str, schema: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read the columns in ``schema``, by name, from a Parquet or CSV file or folder.

    Columns are resolved against each CSV file's own header, ignoring case and order. A missing
    column raises an error unless it is ``optional``, in which case it is read as null. Cells such
    as ``NA`` or ``null`` are treated as missing values.
    """
    return TableFiles(spark, path).read(schema, optional)


def list_batch_paths(spark: SparkSession, folder: str) -> dict[int, list[str]]:
    """Return the batch paths in a folder, grouped by week."""
    paths_by_week = defaultdict(list)
    for path in files.glob_paths(spark, f"{folder}/week*"):
        if match := re.search(_BATCH_NAME + "$", path):
            paths_by_week[int(match[1])].append(path)
    return dict(paths_by_week)


def read_batches(
    spark: SparkSession,
    folder: str,
    schema: str,
    weeks: Sequence[int] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a folder's weekly batches like :func:`read_table`, optionally limited to ``weeks``.

    Files for other weeks are skipped, and a missing requested week raises an error. ``week`` is
    parsed from the batch name. An unpartitioned table with a ``week`` column is also accepted.
    """
    schema = f"week int, {schema}"
    paths_by_week = list_batch_paths(spark, folder)
    if not paths_by_week:
        df = TableFiles(spark, folder, multiline=multiline).read(schema)
        if weeks is None:
            return df
        filtered_df = df.filter(col("week").isin(list(weeks)))
        _require_weeks(weeks, list_weeks(filtered_df), folder)
        return filtered_df
    weeks = list(paths_by_week if weeks is None else weeks)
    _require_weeks(weeks, paths_by_week, folder)
    paths = [path for week in weeks for path in paths_by_week[week]]
    return TableFiles(spark, folder, paths, multiline).read(schema, week_from_name=True)


def write_batches(rows: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Write one partition per week, overwriting only the weeks present in ``rows``."""
    replace_partitions(rows.hint("rebalance", "week"), folder, ["week"], file_format)


def _require_weeks(
    requested: Iterable[int], available: Collection[int], folder: str
) -> None:
    missing = [str(week) for week in requested if week not in available]
    if missing:
        raise MissingBatchError(f"{folder} has no batch for week {', '.join(missing)}")


def _layouts(spark: SparkSession, paths: Sequence[str]) -> dict[_FileLayout, list[str]]:
    """Group non-empty files by layout.

    Only one file is sampled per Spark write, or per folder for other Parquet files.
    """
    for path in paths:
        if not files.exists(spark, path):
            raise FileNotFoundError(f"There is no data at {path}")
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    file_groups = defaultdict(list)
    for path in sorted(map(unquote, listing_df.inputFiles())):
        write_match = _WRITE_ID.search(path)
        fallback_key = path.rpartition("/")[0] if path.endswith(".parquet") else path
        file_groups[write_match[1] if write_match else fallback_key].append(path)

    sample_paths = [group[0] for group in file_groups.values()]
    first_lines = {
        path: files.PARQUET_MAGIC for path in sample_paths if path.endswith(".parquet")
    }
    first_lines |= files.read_first_lines(
        spark, [path for path in sample_paths if path not in first_lines]
    )
    paths_by_layout = defaultdict(list)
    for group in file_groups.values():
        if line := first_lines.get(group[0]):
            paths_by_layout[_detect_layout(spark, group[0], line)] += group
    return paths_by_layout


def _detect_layout(spark: SparkSession, path: str, first_line: str) -> _FileLayout:
    is_csv = first_line != files.PARQUET_MAGIC
    if is_csv:
        header = next(csv.reader([first_line.removeprefix("\ufeff")]))
    else:
        header = spark.read.parquet(path).columns
    return _FileLayout(is_csv, tuple(name.strip() for name in header), path.count("/"))


def _has_multiline_records(spark: SparkSession, paths: list[str]) -> bool:
    """Check whether the CSV files may need multiline parsing, using a splittable text scan."""
    if not paths:
        return False
    lines_df = spark.read.option("recursiveFileLookup", True).text(paths)
    line = col("value")
    # Single-line parsing would skip a record that contains only spaces.
    only_spaces = (line != "") & (trim(line) == "")
    return (
        lines_df.filter(
            only_spaces | line.contains('"') & ~line.rlike(_WHOLE_RECORD)
        ).count()
        > 0
    )


def _positional_schema(header: Sequence[str]) -> str:
    """Build an all-string schema in header order, using the first of any duplicate names."""
    names = [name.lower() for name in header]
    return string_fields(
        [n if n and names.index(n) == i else f"unused_{i}" for i, n in enumerate(names)]
    )


def _select_and_cast(
    df: DataFrame,
    is_csv: bool,
    target_schema: StructType,
    optional: Collection[str],
    source_path: str,
) -> DataFrame:
    """Select, rename and cast to ``target_schema``. Fractions in integer columns become null."""
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    source_names = {
        field.name: _resolve_source_column(field.name, source_types)
        for field in target_schema
    }
    require_columns(
        source_types,
        [source_names[name] for name in source_names if name not in optional],
        source_path,
    )
    select_exprs = []
    for field in target_schema:
        expr, dtype = quoted(source_names[field.name]), source_types.get(
            source_names[field.name]
        )
        if is_csv and dtype == "string":
            expr = cells.parse_cell(
                source_names[field.name], field.dataType, field.name
            )
        elif dtype == "double" and field.dataType == IntegerType():
            expr = cells.whole_number_or_null(expr)
        select_exprs.append(f"{expr if dtype else 'NULL'} AS {quoted(field.name)}")
    return conform_to_schema(df.selectExpr(*select_exprs), target_schema.toDDL())


def _resolve_source_column(name: str, source_columns: Collection[str]) -> str:
    name = name.lower()
    synonym = HEADER_SYNONYMS.get(name)
    return synonym if name not in source_columns and synonym in source_columns else name
