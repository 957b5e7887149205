"""Parse the lines of person and group files into typed rows.

Both formats are headerless and semicolon-delimited, and fields are read by position.
Parsing never raises. Each line gets a ``status``, and values are null unless it is ``'ok'``:

* ``'blank'``: null or empty
* ``'short'``, ``'long'``: too few or too many fields
* ``'bad_id'``: the second field is not a 64-bit integer, e.g. in a header row
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.functions.preferences import PREFERENCE_COLUMNS
from rankseat.functions.text import split_fields, to_integer, unquote


def parse_person_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` as ``name;person_id;pref_1;pref_2;pref_3``, keeping the input columns.

    Extra fields are ignored, and non-integer preferences become null.
    """
    return _parse_lines(
        lines, "name", ["person_id", *PREFERENCE_COLUMNS], extra_fields_allowed=True
    )


def parse_group_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` as exactly ``group_name;group_id``, keeping the input columns."""
    return _parse_lines(lines, "group_name", ["group_id"], extra_fields_allowed=False)


def is_valid_line() -> Column:
    return F.col("status") == "ok"


def is_blank_line() -> Column:
    return F.col("status") == "blank"


def is_invalid_line() -> Column:
    return ~F.col("status").isin("ok", "blank")


def _parse_lines(
    lines: DataFrame,
    name_col: str,
    integer_cols: list[str],
    *,
    extra_fields_allowed: bool
) -> DataFrame:
    fields = F.col("_fields")
    parsed_cols = {name_col: unquote(F.get(fields, 0))} | {
        column: to_integer(unquote(F.get(fields, position)))
        for position, column in enumerate(integer_cols, start=1)
    }
    status = (
        F.when(F.coalesce("line", F.lit("")) == "", "blank")
        .when(F.size(fields) < len(parsed_cols), "short")
        .when(
            (F.size(fields) > len(parsed_cols)) & F.lit(not extra_fields_allowed),
            "long",
        )
        .when(F.col(integer_cols[0]).isNull(), "bad_id")
        .otherwise("ok")
    )
    # The explode blocks predicate pushdown. Without it, a filter on the status would split the
    # line again for every field reference.
    split_once = F.explode(F.array(split_fields(F.col("line"))))
    return (
        lines.withColumn("_fields", split_once)
        .withColumns(parsed_cols)
        .withColumn("status", status)
        .select(
            *lines.columns,
            "status",
            *(F.when(is_valid_line(), F.col(c)).alias(c) for c in parsed_cols)
        )
    )
