"""Split multiline CSV files into records without reading a whole file in a single task.

Whether a line ends inside a quoted cell depends on whether it began inside one. The end state is computed for both
start states on each line independently. Composing these state transitions within each file block, and then across
blocks, gives the actual start state of every line.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    ltrim,
    max_by,
    regexp_count,
    sort_array,
    struct,
    when,
)

from martwright.operators.checks import require_no_violations
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import add_running_totals
from martwright.runtime import checkpoint, materialize

# A quote opens a quoted cell only at the start of the cell. Elsewhere in unquoted text, as in 5" disc, it is a literal.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_INVALID_CLOSING_QUOTE_PATTERN = rf'^{_QUOTED_CONTENT_PATTERN}"(?!,|\r?\z)'
_CELL_AND_COMMA_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+[^,]*+,'

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` as bytes with its ``file`` and position (``place``), materialized to keep positions stable."""
    return materialize(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS file",
            "(_metadata.file_block_start AS block, monotonically_increasing_id() AS line_id) AS place",
            "binary(value) AS line",
        )
    )


def ends_in_quoted_cell(text: Column) -> Column:
    """Return whether a line ends inside a quoted cell, assuming that it starts a record."""
    return text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)


def count_cells(record: Column) -> Column:
    """Count the cells in a complete record."""
    return regexp_count(
        concat(ltrim(record, lit(BYTE_ORDER_MARK)), lit(",")),
        lit(_CELL_AND_COMMA_PATTERN),
    )


def compute_record_widths(records: DataFrame) -> DataFrame:
    """Return each file's min (``fewest``) and max (``most``) cell count, with ``is_open`` flagging an unclosed quote."""
    cell_counts = records.where("text != ''").withColumn(
        "cells", count_cells(col("text"))
    )
    has_unclosed_quote = bool_or(ends_in_quoted_cell(col("text"))).alias("is_open")
    return materialize(
        cell_counts.groupBy("file").agg(
            F.min("cells").alias("fewest"),
            F.max("cells").alias("most"),
            has_unclosed_quote,
        )
    )


def validate_record_widths(widths: DataFrame) -> None:
    """Raise if any record's cell count differs from that of its file's header."""
    require_no_violations(
        widths.where("fewest < most").drop("is_open"),
        "a row does not have as many cells as its header",
    )


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into complete records. Input and output have ``file``, ``place``, ``text`` and ``encoding`` columns.

    Raises if a quoted cell is never closed, or is closed only by a quote in the middle of a later cell.
    """
    if lines.where(ends_in_quoted_cell(col("text"))).isEmpty():
        return lines
    lines_with_state = _add_quote_state(lines)
    require_no_violations(
        lines_with_state.where(
            col("begins_open") & col("text").rlike(_INVALID_CLOSING_QUOTE_PATTERN)
        ).select("file", "text"),
        "a quoted cell is not closed",
    )
    fragments = lines_with_state.where("begins_open OR ends_open").withColumn(
        "record", expr("int(NOT begins_open)")
    )
    record_text = array_join(
        sort_array(collect_list(struct("place", "text")))["text"], "\n"
    )
    merged_records = (
        add_running_totals(fragments, ["file"], ["place"], ["record"])
        .groupBy("file", "encoding", "record_running")
        .agg(F.min("place").alias("place"), record_text.alias("text"))
    )
    return (
        lines_with_state.where("NOT (begins_open OR ends_open)")
        .select(*lines.columns)
        .union(merged_records.select(*lines.columns))
    )


def _add_quote_state(lines: DataFrame) -> DataFrame:
    """Add ``begins_open`` and ``ends_open``, which flag lines that begin or end inside a quoted cell."""
    text = col("text")
    block_window = Window.partitionBy("file", "block").orderBy("place")
    transitions = {
        "from_closed": ends_in_quoted_cell(text),
        "from_open": ends_in_quoted_cell(concat(lit('"'), text)),
    }
    line_states = materialize(
        _compose_state_transitions(
            lines.withColumns({"block": col("place.block"), **transitions}),
            block_window,
        )
    )

    file_window = Window.partitionBy("file").orderBy("block")
    block_states = line_states.groupBy("file", "block").agg(
        *(max_by(name, "place.line_id").alias(name) for name in transitions)
    )
    block_states = checkpoint(
        _compose_state_transitions(block_states, file_window).select(
            "file",
            "block",
            lag("from_closed", default=False).over(file_window).alias("entered_open"),
            (col("from_closed") & lead("block").over(file_window).isNull()).alias(
                "left_open"
            ),
        )
    )
    require_no_violations(
        block_states.where("left_open").select("file"), "a quoted cell is not closed"
    )
    return materialize(
        lookup_join(line_states, block_states, ["file", "block"])
        .withColumn("ends_open", expr("if(entered_open, from_open, from_closed)"))
        .withColumn(
            "begins_open", coalesce(lag("ends_open").over(block_window), "entered_open")
        )
        .select(*lines.columns, "begins_open", "ends_open")
    )


def _compose_state_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``from_closed`` and ``from_open`` with the composition of all transitions up to that row.

    A transition preserves the state, flips it, or resets it to a constant. The result is therefore the value of the
    last reset (or the initial state if there was none), flipped once for each subsequent flip.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flipped = col("flipped")
    is_reset = col("from_closed") == col("from_open")
    return (
        transitions.withColumn(
            "flipped",
            count_if(expr("from_closed AND NOT from_open")).over(cumulative_window) % 2
            == 1,
        )
        .withColumn(
            "unflipped",
            last(when(is_reset, col("from_closed") != flipped), True).over(
                cumulative_window
            ),
        )
        .withColumn("from_closed", coalesce("unflipped", lit(False)) != flipped)
        .withColumn("from_open", coalesce("unflipped", lit(True)) != flipped)
        .drop("flipped", "unflipped")
    )
