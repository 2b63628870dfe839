"""File sources and sinks: typed CSV in, CSV and text out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text that stands for a value of each type, spaces around it aside.
_FORMS = {
    "bigint": r"[+-]?\d+", "int": r"[+-]?\d+", "date": r"\d{4}-\d{2}-\d{2}",
    "timestamp_ntz": r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?",
}


def _typed(name: str, kind: str) -> Column:
    """The column's text as ``kind``; text that stands for no such value stops the job."""
    text = F.col(f"`{name}`")
    if kind == "string":
        return text
    bare = F.trim(text)
    if kind == "boolean":
        value = F.when(F.lower(bare).isin("1", "true"), True).when(F.lower(bare).isin("0", "false"), False)
        form = None
    else:
        value, form = bare.try_cast(kind), _FORMS.get(kind)
    if kind.startswith("decimal"):
        scale = kind.rstrip(")").split(",")[1].strip()
        form = rf"[+-]?\d+(\.\d{{0,{scale}}}0*)?"            # more digits would be rounded off
    fits = value.isNotNull() if form is None else value.isNotNull() & bare.rlike(f"^{form}$")
    message = F.concat(F.lit(f"column {name}: no {kind}: "), text)
    return F.when(text.isNull() | (bare == ""), F.lit(None)).when(fits, value).otherwise(F.raise_error(message).cast(kind))


def read_csv_table(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """The ``columns`` (name, type) of a headed CSV file, or of a folder of them.

    Columns are found by the header's names; others are ignored.  A missing
    column, a row with more or fewer fields than the header, a file whose header
    differs from the others', or a value that doesn't fit its type stops the job.
    Text keeps every character, line breaks and outer spaces included; an empty
    field is null.  A file with line breaks inside values can't be split, so each
    file is one task: large exports should come in many files.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("mode", "FAILFAST").option("enforceSchema", False))
    header = reader.csv(path).columns
    missing = [name for name, _ in columns if name not in header]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    text = reader.schema(", ".join(f"`{name}` string" for name in header)).csv(path)
    return text.select(*[_typed(name, kind).alias(name) for name, kind in columns])


def csv_sink(df: DataFrame, path: str) -> None:
    """Headed CSV that ``read_csv_table`` reads back unchanged: null is an empty field, quotes are doubled."""
    # Spark's own format for times drops microseconds
    plain = df.select(*[F.col(f"`{name}`").cast("string").alias(name) if kind.startswith("timestamp") else F.col(f"`{name}`")
                        for name, kind in df.dtypes])
    (plain.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def text_sink(df: DataFrame, path: str, line_col: str = "line",
              order_by: Sequence[str] = ()) -> None:
    """Write one text line per row, in ``order_by`` order, as a single file.

    Meant for small, bounded reports (such as top-k rule lists).
    """
    out = df.orderBy(*order_by) if order_by else df
    out.select(line_col).coalesce(1).write.mode("overwrite").text(path)
