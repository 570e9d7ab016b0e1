"""Column profiling for raw tables: nulls, ranges, skew and code frequencies."""

from collections.abc import Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import rules
from tallyhouse.functions.text import clean_code, standardize
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.staging import small_partitions
from tallyhouse.session import run_concurrently, create_small_dataframe
from tallyhouse.sources import feeds

#: The raw code columns of each feed, with their mappings to standard values.
CODE_COLUMNS = {
    feeds.CUSTOMERS: {
        "cst_marital_status": rules.MARITAL_STATUSES,
        "cst_gndr": rules.GENDERS,
    },
    feeds.PRODUCTS: {"prd_line": rules.PRODUCT_LINES},
    feeds.DEMOGRAPHICS: {"gen": rules.GENDERS},
    feeds.LOCATIONS: {"cntry": rules.COUNTRIES},
    feeds.CATEGORIES: {"maintenance": rules.YES_OR_NO},
}

#: All columns share one aggregation. Values go in typed columns (slots) to preserve sort order.
_SLOT_TYPES = {"number": "bigint", "text": "string", "moment": "timestamp_ntz"}
_SLOT_BY_TYPE = {
    "int": "number",
    "bigint": "number",
    "string": "text",
    "date": "moment",
    "timestamp_ntz": "moment",
}

#: Arrow batches (10,000 rows each by default) that a task reads before emitting partial counts.
BATCHES_PER_COUNT = 50


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count, exact distinct count, min, max and most frequent value.

    Each table is scanned once, and all statistics are derived from a single set of value counts.
    """
    column_metadata, count_dfs = [], []
    for table_name, df in tables.items():
        count_dfs.append(
            _compute_partial_counts(df, first_column_no=len(column_metadata))
        )
        for name, dtype in df.dtypes:
            column_metadata.append((len(column_metadata), table_name, name, dtype))

    spark = count_dfs[0].sparkSession
    row_count = sum(run_concurrently(spark, [df.count for df in tables.values()]))
    counts_df = union_all(count_dfs).repartition(
        small_partitions(spark, row_count), "column_no", *_SLOT_TYPES
    )
    schema = "column_no int, table_name string, column_name string, kind string"
    metadata_df = create_small_dataframe(spark, column_metadata, schema)
    profiles_df = metadata_df.join(
        _compute_statistics(counts_df), "column_no", "left"
    ).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        f"{_format_as_text('smallest')} AS min_value",
        f"{_format_as_text('greatest')} AS max_value",
        f"{_format_as_text('top.value')} AS top_value",
        "-top.minus_count AS top_count",
    )
    return profiles_df.fillna(0)


def _compute_partial_counts(df: DataFrame, first_column_no: int) -> DataFrame:
    """Count values per ``column_no`` and chunk of rows, storing each value in its type's slot.

    Spark's built-in partial aggregation would hold every distinct value in a task's entire input.
    """
    slots = [_SLOT_BY_TYPE[dtype] for _, dtype in df.dtypes]
    slots_ddl = ", ".join(f"{slot} {dtype}" for slot, dtype in _SLOT_TYPES.items())
    schema = StructType.fromDDL(f"column_no int, {slots_ddl}, count bigint")
    arrow_schema = to_arrow_schema(schema)

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_COUNT):
            columns = zip(slots, pa.Table.from_batches(chunk).columns)
            for column_no, (slot, column) in enumerate(columns, first_column_no):
                values, counts = column.value_counts().flatten()
                arrays = {
                    field.name: pa.nulls(len(values), field.type)
                    for field in arrow_schema
                }
                column_numbers = pa.repeat(
                    pa.scalar(column_no, pa.int32()), len(values)
                )
                arrays |= {"column_no": column_numbers, slot: values, "count": counts}
                yield pa.RecordBatch.from_pydict(arrays, arrow_schema)

    cast_exprs = [
        f"CAST(`{name}` AS {_SLOT_TYPES[slot]})"
        for name, slot in zip(df.columns, slots)
    ]
    typed_df = df.selectExpr(*cast_exprs).toDF(
        *[f"column_{index}" for index in range(len(slots))]
    )
    return typed_df.mapInArrow(count_values, schema)


def _compute_statistics(counts_df: DataFrame) -> DataFrame:
    is_null = " AND ".join(f"{slot} IS NULL" for slot in _SLOT_TYPES)
    return (
        counts_df.groupBy("column_no", *_SLOT_TYPES)
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "value", F.expr(f"if({is_null}, NULL, struct({', '.join(_SLOT_TYPES)}))")
        )
        .groupBy("column_no")
        .agg(
            F.expr("sum(count) AS row_count"),
            # This list has at most one entry. collect_list makes Spark keep one aggregation buffer
            # per column; with min and max alone, it would first sort all distinct values.
            F.expr(
                "get(collect_list(if(value IS NULL, count, NULL)), 0) AS null_count"
            ),
            F.expr("count(value) AS distinct_count"),
            F.expr("min(value) AS smallest"),
            F.expr("max(value) AS greatest"),
            F.expr(
                "min(if(value IS NULL, NULL, struct(-count AS minus_count, value))) AS top"
            ),
        )
    )


def _format_as_text(value_col: str) -> str:
    """Build SQL to format a value as text, omitting the time for dates and any fractional seconds."""
    datetime_expr = (
        f"split_part(string({value_col}.moment), if(kind = 'date', ' ', '.'), 1)"
    )
    return f"coalesce(string({value_col}.number), {value_col}.text, {datetime_expr})"


def count_codes(
    raw_df: DataFrame, code_mappings: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return each code in the given columns with its row count and standard value (null if unmapped).

    Null and blank values are counted as the empty code, which maps to Unknown.
    """
    codes_df = raw_df.select(
        [F.coalesce(clean_code(name), F.lit("")).alias(name) for name in code_mappings]
    )
    counts_df = (
        codes_df.unpivot([], list(code_mappings), "column_name", "code")
        .groupBy("column_name", "code")
        .count()
    )
    standard_value = F.when(F.col("code") == "", rules.UNKNOWN)
    for name, mapping in code_mappings.items():
        standard_value = standard_value.when(
            F.col("column_name") == name, standardize("code", mapping)
        )
    return counts_df.select(
        "column_name",
        "code",
        standard_value.alias("standard_value"),
        F.expr("count AS row_count"),
    )
