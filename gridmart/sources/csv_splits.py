"""Parallel record reader for CSV files that are too large for a single task.

Spark can only read a CSV file in parallel if no field contains a line break. This module reads each
split as plain lines and parses it speculatively for both initial states: outside and inside quotes.
Per-split summaries then determine each split's actual initial state and record number offset.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    collect_list,
    concat,
    count_if,
    get,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    sort_array,
    struct,
    when,
)

from gridmart.functions import csv_text
from gridmart.operators.joins import lookup_join
from gridmart.schema import FILE_ID
from gridmart.sources.csv_format import CsvFormat
from gridmart.sources.filesystem import literal
from gridmart.workspace import materialize

# Column holding the URI of a file that is too large to load into ``conteudo``.
SPLIT_PATH = "split_path"

# Subdivide Spark's splits into at most 2^16 lines each so they distribute evenly across tasks.
LINES_PER_SPLIT_BITS = 16

_SPLIT_KEY = (FILE_ID, "split")
_INITIAL_QUOTE_STATES = {"if_outside": False, "if_inside": True}


def read_large_file_records(files: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return the file ID, is_utf8, delimiter, zero-based record_no and ``line`` of each record."""
    lines = materialize(
        _with_speculative_quote_states(
            _read_physical_lines(files, csv_format), csv_format
        )
    )
    lines = lookup_join(
        lines,
        materialize(_resolve_split_start_states(lines)),
        _SPLIT_KEY,
        spread_by=["seq"],
    )
    decoded = csv_format.decode(F.col("bytes"), F.col("is_utf8"), starts_file=False)
    text = F.col("text")
    starts_in_quotes = F.col("state.inside")
    ends_in_quotes = F.col("state.ends_inside")
    lines = (
        lines.withColumns({"state": _resolve_quote_state(), "text": decoded})
        .withColumn("record_no", F.col("records_before") + F.col("state.n_records") - 1)
        .withColumn(
            "line", when(ends_in_quotes, text).otherwise(_strip_trailing_cr(text))
        )
        .filter(starts_in_quotes | ~F.col("is_skipped"))
        # Truncate a record with an unclosed quote to its first line, as is done for small files.
        .filter(
            ~(
                starts_in_quotes
                & F.col("record_no").eqNullSafe(F.col("unclosed_record"))
            )
        )
    )
    record_cols = [FILE_ID, "is_utf8", "delimiter", "record_no"]
    sorted_lines = sort_array(collect_list(struct("split", "seq", "line")))
    multiline_groups = lines.filter(starts_in_quotes | ends_in_quotes).groupBy(
        *record_cols
    )
    multiline_records = multiline_groups.agg(
        array_join(sorted_lines["line"], "\n").alias("line")
    )
    return (
        lines.filter(~starts_in_quotes & ~ends_in_quotes)
        .select(*record_cols, "line")
        .unionByName(multiline_records)
    )


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _resolve_quote_state() -> Column:
    return when(F.col("starts_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )


def _read_physical_lines(files: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Read each physical line with its split, sequence number and file's delimiter."""
    file_uris = materialize(files.select(FILE_ID, SPLIT_PATH))
    # Planning a scan requires a list of paths. No other file data is collected to the driver.
    paths = [
        literal(unquote(uri))
        for uri in file_uris.agg(collect_list(SPLIT_PATH)).first()[0]
    ]
    lines = files.sparkSession.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias(SPLIT_PATH),
        F.col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("seq"),
        "value",
    )
    lines = lines.withColumn(
        "split", struct("offset", shiftright("seq", LINES_PER_SPLIT_BITS))
    )
    lines = lookup_join(
        lines, file_uris, [SPLIT_PATH], spread_by=["split"], table_rows=len(paths)
    )
    if csv_format.delimiter:
        return lines.withColumn("delimiter", lit(csv_format.delimiter))
    delimiters = csv_format.with_delimiter(
        _count_header_delimiters(lines), F.col("counts")
    ).drop("counts")
    return _with_file_metadata(lines, delimiters).fillna(",", "delimiter")


def _with_file_metadata(lines: DataFrame, metadata: DataFrame) -> DataFrame:
    return lookup_join(lines, materialize(metadata), [FILE_ID], spread_by=["split"])


def _count_header_delimiters(lines: DataFrame) -> DataFrame:
    """Return the ``counts`` of each unquoted delimiter in the first record of each file.

    If the first non-empty line leaves a quote open, the record extends through the next line with
    an odd number of quotes.
    """
    value = F.col("value")
    position = struct("offset", "seq")
    has_odd_quotes = regexp_count(value, lit('"')) % 2 == 1
    header_starts = lines.filter(~value.isin("", "\r")).groupBy(FILE_ID)
    header_starts = header_starts.agg(
        F.min(position).alias("first"),
        min_by(has_odd_quotes, position).alias("runs_on"),
    )
    lines = _with_file_metadata(lines, header_starts)
    may_continue = F.col("runs_on") & (position > F.col("first"))
    header_ends = (
        lines.filter(may_continue & has_odd_quotes)
        .groupBy(FILE_ID)
        .agg(F.min(position).alias("last"))
    )
    is_continuation = may_continue & coalesce(position <= F.col("last"), lit(True))
    counts = csv_text.count_unquoted_delimiters(
        concat(when(may_continue, '"').otherwise(""), value)
    )
    totals = array(*(F.sum(counts[i]) for i in range(len(csv_text.DELIMITERS))))
    header_lines = _with_file_metadata(lines, header_ends).filter(
        (position == F.col("first")) | is_continuation
    )
    return header_lines.groupBy(FILE_ID).agg(totals.alias("counts"))


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert per-row quote state transitions into the cumulative state after each row.

    A transition preserves the state, toggles it or resets it to a fixed value, so the result
    depends only on the last reset and the number of toggles since.
    """
    if_outside = F.col("if_outside")
    if_inside = F.col("if_inside")
    flipped = F.col("flipped")
    last_reset = last(
        when(if_outside == if_inside, if_outside != flipped), ignorenulls=True
    ).over(window)
    transitions = transitions.withColumn(
        "flipped", count_if(if_outside & ~if_inside).over(window) % 2 == 1
    )
    base_states = {
        name: coalesce(last_reset, lit(initial))
        for name, initial in _INITIAL_QUOTE_STATES.items()
    }
    return transitions.withColumns(
        {name: state != flipped for name, state in base_states.items()}
    )


def _with_speculative_quote_states(
    lines: DataFrame, csv_format: CsvFormat
) -> DataFrame:
    """Add each line's start/end quote state and running record count for both initial states."""
    value = F.col("value")
    delimiter = F.col("delimiter")
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("seq")
    quote_prefixed = concat(lit('"'), value)
    line_flags = {
        "if_outside": csv_text.ends_inside_quotes(value, delimiter),
        "if_inside": ~value.contains('"')
        | csv_text.ends_inside_quotes(quote_prefixed, delimiter),
        "is_skipped": value.isin("", "\r") & lit(csv_format.skip_empty_lines),
    }
    states = []
    for name, initial in _INITIAL_QUOTE_STATES.items():
        starts_in_quotes = lag(name, default=initial).over(split_window)
        n_records = count_if(~starts_in_quotes & ~F.col("is_skipped")).over(
            split_window
        )
        fields = {
            "inside": starts_in_quotes,
            "ends_inside": F.col(name),
            "n_records": n_records,
        }
        states.append(
            struct(*(col.alias(alias) for alias, col in fields.items())).alias(name)
        )
    return _accumulate_quote_state(lines.withColumns(line_flags), split_window).select(
        *_SPLIT_KEY,
        "seq",
        delimiter,
        value.cast("binary").alias("bytes"),
        "is_skipped",
        *states,
    )


def _resolve_split_start_states(lines: DataFrame) -> DataFrame:
    """Resolve each split's actual initial quote state, record offset and file-level metadata."""
    file_window = Window.partitionBy(FILE_ID)
    ordered_window = file_window.orderBy("split")
    summaries = lines.groupBy(*_SPLIT_KEY).agg(
        bool_and(csv_text.is_utf8(F.col("bytes"))).alias("is_utf8"),
        *(
            max_by(f"{name}.ends_inside", "seq").alias(name)
            for name in _INITIAL_QUOTE_STATES
        ),
        array(*(F.max(f"{name}.n_records") for name in _INITIAL_QUOTE_STATES)).alias(
            "counts"
        ),
    )
    n_records = get("counts", F.col("starts_inside").cast("int"))
    last_record_no = F.sum(n_records).over(file_window) - 1
    ends_in_quotes = max_by("if_outside", "split").over(file_window)
    return (
        _accumulate_quote_state(summaries, ordered_window)
        .withColumn(
            "starts_inside", lag("if_outside", default=False).over(ordered_window)
        )
        .select(
            *_SPLIT_KEY,
            "starts_inside",
            (F.sum(n_records).over(ordered_window) - n_records).alias("records_before"),
            bool_and("is_utf8").over(file_window).alias("is_utf8"),
            when(ends_in_quotes, last_record_no).alias("unclosed_record"),
        )
    )
