"""Read CSV files of any size as records, splitting each file across tasks.

Spark's CSV reader can either split a file or allow multiline cells, and the two modes parse the
same bytes differently. Files are therefore read as text lines and parsed by `functions.csv_text`.

Whether a line break ends a record depends on all preceding quotes, but two flags summarize any
range of lines: whether it ends inside quotes when it starts outside (`opens`) and when it starts
inside (`stays`). The flags are composed over the lines of a block, then over the blocks of a file.

Most lines are plain: they quote either no cells or all cells, and contain no other quotes. These
are split on read and materialized once, one column per cell, so jobs benefit from column pruning.
Only the remaining lines and multiline records are parsed and materialized in a second pass.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import parse_record, ends_inside_quotes
from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.operators.skew import fits_broadcast, lookup_join
from tallyhouse.sources.feeds import FeedError
from tallyhouse.storage.workspace import ScratchSpace, materialize

_LINE = ["file", "line_no"]
_BLOCK_KEY = ["file", "block"]
_ORIGIN_COLUMNS = [*_LINE, "modified_at"]
_LINES_PER_TASK = 2**33
_LINES_PER_SEGMENT = 128

# A record's leading cells each get a column; any overflow goes in the `more_cells` array.
_CELL_COLUMNS = [f"cell_{index}" for index in range(12)]


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return `file`, `line_no`, `modified_at` and unquoted `cells` per record, including headers.

    `width` is the cell count; use `cell_at` to read a single cell. `line_no` increases within a
    file but is not consecutive. Raises `FeedError` if a file has an unclosed quote.
    """
    lines = materialize(_read_lines(spark, paths))
    plain_df = lines.filter("text IS NULL")
    complex_df = lines.filter("text IS NOT NULL")
    with ScratchSpace() as scratch:
        if not lines.filter("opens").isEmpty():
            fragments = materialize(_find_multiline_fragments(lines, scratch))
            plain_df, complex_df = _exclude_fragments(
                plain_df, fragments
            ), _reassemble_records(lines, fragments, scratch)
        complex_df = complex_df.withColumn(
            "text", _strip_trailing_cr(F.col("text"))
        ).filter("text != ''")
        complex_df = complex_df.withColumn("cells", parse_record(F.col("text")))
        complex_df = materialize(
            complex_df.select(*_ORIGIN_COLUMNS, *_cells_to_columns(F.col("cells")))
        )
    return (
        plain_df.select(*complex_df.columns)
        .union(complex_df)
        .withColumn("cells", _all_cells())
    )


def cell_at(index: int) -> Column:
    """Return the `read_records` cell at a zero-based index, or null if the record is too short."""
    overflow_index = index - len(_CELL_COLUMNS)
    return (
        F.col(_CELL_COLUMNS[index])
        if overflow_index < 0
        else F.get("more_cells", overflow_index)
    )


def _cells_to_columns(cells: Column) -> list[Column]:
    width = F.array_size(cells)
    n_columns = len(_CELL_COLUMNS)
    return [
        width.alias("width"),
        *[F.get(cells, index).alias(name) for index, name in enumerate(_CELL_COLUMNS)],
        F.when(width > n_columns, F.slice(cells, n_columns + 1, width)).alias(
            "more_cells"
        ),
    ]


def _all_cells() -> Column:
    padded = F.concat(F.array(*_CELL_COLUMNS), F.coalesce("more_cells", F.array()))
    return F.slice(padded, 1, F.col("width"))


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line with its quote flags and raw `text` or, if plain, the fields to rebuild it."""
    escaped_paths = [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths]
    text = F.col("value")
    block = F.col("_metadata.file_block_start")
    lines = spark.read.text(
        escaped_paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file"),
        # A task reads fewer lines than a block has bytes, so this increases across file splits too.
        (block + F.monotonically_increasing_id() % _LINES_PER_TASK).alias("line_no"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        block.alias("block"),
        text,
        _strip_trailing_cr(text).alias("bare"),
    )
    stripped = F.col("bare")
    delimited = F.col("parted")
    cells = F.col("cells")
    is_quoted = stripped.startswith('"') & stripped.endswith('"') & (stripped != '"')
    # Lines never contain a line feed, so it is a safe cell delimiter.
    unquoted = F.replace(
        F.substring(stripped, 2, F.length(stripped) - 2), F.lit('","'), F.lit("\n")
    )
    plain_cells = F.when(~delimited.contains('"'), F.split(delimited, "\n")).when(
        ~stripped.contains('"') & (stripped != ""), F.split(stripped, ",")
    )
    return (
        lines.withColumn("parted", F.when(is_quoted, unquoted))
        .withColumn("cells", plain_cells)
        .select(
            *_ORIGIN_COLUMNS,
            "block",
            (cells.isNull() & ends_inside_quotes(stripped)).alias("opens"),
            (
                ~stripped.contains('"')
                | ends_inside_quotes(F.concat(F.lit('"'), stripped))
            ).alias("stays"),
            F.when(cells.isNull(), text).alias("text"),
            is_quoted.alias("is_quoted"),
            text.endswith("\r").alias("has_return"),
            *_cells_to_columns(cells),
        )
    )


def _cumulative_quote_flags(window: WindowSpec) -> dict[str, Column]:
    """Compose the two quote flags from the window's first row through the current row.

    A row with equal flags resets the quote state, and a row with only `opens` set toggles it.
    """
    opens, stays = F.col("opens"), F.col("stays")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    toggle_count = F.count_if(opens & ~stays).over(running_window)
    last_reset = F.last(
        F.when(opens == stays, opens.cast("int") + toggle_count), True
    ).over(running_window)
    return {
        name: (F.coalesce(last_reset, F.lit(initial_state)) + toggle_count) % 2 == 1
        for initial_state, name in enumerate(("opens", "stays"))
    }


def _filter_near_open_quotes(lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return line flags, skipping segments known to start outside quotes and leave none open."""
    segment_key = [*_BLOCK_KEY, "stretch"]
    flags = lines.select(*_LINE, "block", "opens", "stays")
    flags = flags.withColumn("stretch", F.expr(f"line_no DIV {_LINES_PER_SEGMENT}"))
    may_end_inside = F.when(F.bool_or("opens"), True).when(~F.bool_and("stays"), False)
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("stretch")
    may_start_inside = F.last("in_doubt", True).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_segments = (
        flags.groupBy(*segment_key)
        .agg(may_end_inside.alias("in_doubt"))
        .withColumn("entered_in_doubt", F.coalesce(may_start_inside, F.lit(True)))
        .filter("in_doubt OR entered_in_doubt")
    )
    return lookup_join(
        flags,
        scratch.table(candidate_segments.select(*segment_key)),
        segment_key,
        "inner",
        "line_no",
    )


def _find_multiline_fragments(lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the lines that belong to multiline records, with a per-file `record` number."""
    block_window = Window.partitionBy("file", "block").orderBy("line_no")
    file_window = Window.partitionBy("file").orderBy("block")
    line_states = scratch.table(
        _filter_near_open_quotes(lines, scratch).withColumns(
            _cumulative_quote_flags(block_window)
        )
    )
    block_states = scratch.table(
        line_states.groupBy("file", "block")
        .agg(*[F.max_by(flag, "line_no").alias(flag) for flag in ("opens", "stays")])
        .withColumns(_cumulative_quote_flags(file_window))
        .select(
            "file",
            "block",
            F.lag("opens", default=False).over(file_window).alias("entered_inside"),
            (F.col("opens") & F.lead("block").over(file_window).isNull()).alias(
                "left_open"
            ),
        )
    )
    if malformed_file := block_states.filter("left_open").agg(F.min("file")).first()[0]:
        raise FeedError(f"{unquote(malformed_file)} has a quote that is never closed")
    ends_inside = F.expr("if(entered_inside, stays, opens)")
    fragments = (
        lookup_join(line_states, block_states, ["file", "block"], "inner", "line_no")
        .withColumn(
            "continues",
            F.coalesce(F.lag(ends_inside).over(block_window), "entered_inside"),
        )
        .filter(F.col("continues") | ends_inside)
        .select(*_LINE, (~F.col("continues")).cast("int").alias("begins"))
    )
    fragments = scratch.table(fragments)
    numbered = with_running_sums(
        fragments, ["file"], ["line_no"], {"record": F.col("begins")}
    )
    return numbered.drop("begins")


def _exclude_fragments(lines: DataFrame, fragments: DataFrame) -> DataFrame:
    """Anti-join the fragments: broadcast them if small, else materialize to shuffle only once."""
    if fits_broadcast(fragments):
        return lines.join(F.broadcast(fragments), _LINE, "left_anti")
    return materialize(lines.join(fragments.hint("merge"), _LINE, "left_anti"))


def _reassemble_records(
    lines: DataFrame, fragments: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the full `text` of every record that is not a single plain line."""
    quote = F.when(F.col("is_quoted"), '"')
    line_ending = F.when(F.col("has_return"), "\r")
    cells = F.nvl2(
        quote, F.array_join(_all_cells(), '","'), F.array_join(_all_cells(), ",")
    )
    text = F.coalesce("text", F.concat_ws("", quote, cells, quote, line_ending))
    tagged_lines = lookup_join(lines, fragments, _LINE, "left", "line_no")
    tagged_lines = tagged_lines.filter("text IS NOT NULL OR record IS NOT NULL")
    tagged_lines = scratch.table(
        tagged_lines.select(*_ORIGIN_COLUMNS, "record", text.alias("text"))
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    multiline = tagged_lines.filter("record IS NOT NULL").groupBy(
        "file", "modified_at", "record"
    )
    multiline = multiline.agg(
        F.min("line_no").alias("line_no"),
        F.array_join(sorted_texts, "\n").alias("text"),
    )
    return tagged_lines.filter("record IS NULL").unionByName(multiline).drop("record")
