"""Parallel reads of large CSV files that may contain multiline records.

Spark reads such a file in a single task, because a split can't tell whether it starts inside a
quoted field. This module reads the file as blocks of plain text lines. It computes each block's
ending quote state for both possible starting states, then resolves the actual starting states with
a running sum. The blocks are then split at record boundaries (line feeds outside quotes), and Spark
parses each record.

This costs two shuffles and several times the work of a plain read, so it is only used for files
larger than one Spark input split; see `get_large_file_threshold`.
"""

from __future__ import annotations

import csv
import logging
import math
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapwatch.functions import csv_fields
from gapwatch.sources.folders import Folder
from gapwatch.sources.raw_files import literal_path
from gapwatch.workspace import get_max_partition_bytes

logger = logging.getLogger(__name__)

LARGE_FILE_SETTING = "spark.gapwatch.csv.longFileBytes"
LINES_PER_BLOCK = 5_000
LINES_PER_TAIL = 50

_BYTES_PER_TASK = 32 << 20
_HEADER_BYTES = 64 << 10
_BLOCK_KEY = ["file", "block"]
# Record boundary detection assumes this dialect. The neutral options don't affect the boundaries.
_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "utf-8",
}
_NEUTRAL_OPTIONS = {
    "columnnameofcorruptrecord",
    "columnpruning",
    "emptyvalue",
    "linesep",
    "multiline",
    "nullvalue",
    "pathglobfilter",
    "recursivefilelookup",
}


def split_large_files(
    df: DataFrame,
    path: str | list[str],
    schema: StructType,
    options: Mapping[str, str],
    is_header: Callable[[list[str]], bool],
) -> DataFrame:
    """Replace single-task reads of large files in `df`, a CSV scan of `path`, with parallel reads.

    A large file is split if `is_header` accepts the lowercased column names in its first line.
    Other files, such as compressed ones, are left for Spark's reader to read whole or reject.
    """
    options = {
        name.lower(): str(value) for name, value in options.items() if value is not None
    }
    if options.get("multiline", "").lower() != "true":
        return df
    spark = df.sparkSession
    files_by_line_sep = defaultdict(list)
    for file in _list_large_files(spark, path, options):
        if line_sep := _detect_line_separator(spark, file.path, options, is_header):
            files_by_line_sep[line_sep].append(file)
        else:
            logger.warning(
                "One task reads all of %s, as its form allows no splits.", file.path
            )
    if splittable_uris := [
        file.uri for files in files_by_line_sep.values() for file in files
    ]:
        df = df.filter(~F.col("_metadata.file_path").isin(splittable_uris))
    for line_sep, files in files_by_line_sep.items():
        parsed_df = _parse_records(
            _read_records(spark, files), line_sep, schema, options
        )
        df = df.unionByName(parsed_df, allowMissingColumns=True)
    return df


def get_large_file_threshold(spark: SparkSession) -> int:
    """Return the size in bytes above which a file is split.

    Uses `LARGE_FILE_SETTING` if set, otherwise Spark's split size with a minimum of
    `_BYTES_PER_TASK`, since a file that one task would parse anyway isn't worth the shuffles.
    """
    return int(
        spark.conf.get(
            LARGE_FILE_SETTING,
            str(max(get_max_partition_bytes(spark), _BYTES_PER_TASK)),
        )
    )


def _list_large_files(
    spark: SparkSession, path: str | list[str], options: Mapping[str, str]
) -> list[Row]:
    """Return the `path`, `length` and `uri` of files above the threshold, without opening them."""
    files = spark.read.options(**options).load(path, "binaryFile")
    large_files = files.filter(
        F.col("_metadata.file_size") > get_large_file_threshold(spark)
    )
    return large_files.select(
        "path", "length", F.col("_metadata.file_path").alias("uri")
    ).collect()


def _detect_line_separator(
    spark: SparkSession,
    path: str,
    options: Mapping[str, str],
    is_header: Callable[[list[str]], bool],
) -> str | None:
    """Detect the line separator from a file's header, or return None if it isn't splittable."""
    if any(
        options[name].lower() != _DIALECT.get(name)
        for name in set(options) - _NEUTRAL_OPTIONS
    ):
        return None
    prefix = Folder.at(spark, path).head(_HEADER_BYTES).decode("utf-8-sig", "replace")
    header = re.match(r"([^\r\n]+)(\r?\n)", prefix)
    if not (header and is_header(next(csv.reader([header[1].lower()])))):
        return None
    return header[2] if options.get("linesep", header[2]) == header[2] else None


def _parse_records(
    records: DataFrame, line_sep: str, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Parse CSV records. Like Spark, normalize CRLF in fields to LF unless `lineSep` is set."""
    raw_record = normalized = F.col("record")
    if line_sep == "\r\n":
        raw_record = F.regexp_replace("record", r"\r\z", "")
        normalized = (
            raw_record
            if "linesep" in options
            else F.regexp_replace(raw_record, line_sep, "\n")
        )
    else:
        # Without a trailing line feed, a quoted last field would lose its NUL characters.
        normalized = F.when(
            normalized.endswith('"'), F.concat(normalized, F.lit(line_sep))
        ).otherwise(normalized)
        options = {**options, "linesep": line_sep}
    # Wrap from_csv in a generator so each record is parsed once, however many filters use it.
    parsed = F.explode(F.array(F.from_csv(normalized, schema.toDDL(), options)))
    parsed_df, fields = records.filter(raw_record != "").withColumn(
        "fields", parsed
    ), F.col("fields")
    if corrupt_column := options.get("columnnameofcorruptrecord"):
        fields = fields.withField(
            corrupt_column, F.when(fields[corrupt_column].isNotNull(), raw_record)
        )
    return parsed_df.select(*(fields[name].alias(name) for name in schema.names))


def _read_records(spark: SparkSession, files: Sequence[Row]) -> DataFrame:
    """Return the raw text of each `record` or blank line, skipping the file headers."""
    num_partitions = math.ceil(sum(file.length for file in files) / _BYTES_PER_TASK)
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    blocks = _concat_ordered_parts(
        _lines(spark, files), _BLOCK_KEY, "read_order", num_partitions
    )
    pieces = _concat_ordered_parts(
        _split_at_record_boundary(blocks), ["file", "piece"], "block", num_partitions
    )
    exploded_records = F.posexplode(csv_fields.split_records(F.col("text"))).alias(
        "place", "record"
    )
    return pieces.select("piece", exploded_records).filter(
        (F.col("piece") > 1) | (F.col("place") > 0)
    )


def _lines(spark: SparkSession, files: Sequence[Row]) -> DataFrame:
    """Read the `text` of each line, including its line feed, and assign it to a `block`."""
    lines = spark.read.text(
        [literal_path(file.path) for file in files], lineSep="\n"
    ).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.concat("value", F.lit("\n")).alias("text"),
    )
    first_line = F.col("read_order") - F.col("read_order") % LINES_PER_BLOCK
    return lines.withColumn(
        "block", F.struct("split_start", first_line.alias("first_line"))
    )


def _concat_ordered_parts(
    parts: DataFrame, keys: Sequence[str], order_by: str, num_partitions: int
) -> DataFrame:
    """Concatenate `text` in order per key. Larger inputs use more partitions, not larger ones."""
    texts = F.sort_array(F.collect_list(F.struct(order_by, "text")))["text"]
    return (
        parts.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.array_join(texts, "").alias("text"))
    )


def _split_at_record_boundary(blocks: DataFrame) -> DataFrame:
    """Split each block at its first record boundary and assign each part to a `piece`.

    A piece spans from one such boundary to the next, so it contains only complete records.
    """
    text = F.col("text")
    piece_id = F.col("cuts_before")
    # Both join sides should come from the same shuffle. If not, fail rather than misparse lines.
    in_quotes = F.when(
        F.col("size") == F.octet_length(text), F.col("in_quotes")
    ).otherwise(F.raise_error("files changed while being split"))
    record_end, remainder = csv_fields.split_first_record(_prepend_open_quote(text))
    before_boundary = F.when(in_quotes, F.substr(record_end, F.lit(2))).otherwise("")
    after_boundary = F.when(in_quotes, remainder).otherwise(text)
    parts = F.stack(
        F.lit(2), piece_id, before_boundary, piece_id + 1, after_boundary
    ).alias("piece", "text")
    return blocks.join(_resolve_block_start_states(blocks), _BLOCK_KEY, "left").select(
        *_BLOCK_KEY, parts
    )


def _resolve_block_start_states(blocks: DataFrame) -> DataFrame:
    """Determine if each block starts `in_quotes`, and count earlier blocks with a record boundary.

    A block's ending quote state is either independent of its starting state, equal to it, or its
    inverse. If the last lines end in the same state for both starting states, the rest of the block
    doesn't need to be scanned.
    """
    text = F.col("text")
    tail = F.substring_index(text, "\n", -LINES_PER_TAIL - 1)
    tail_ends_in_quotes = csv_fields.ends_in_quotes(tail)
    tail_state = F.when(
        tail_ends_in_quotes == csv_fields.ends_in_quotes(_prepend_open_quote(tail)),
        tail_ends_in_quotes,
    )
    transitions = blocks.select(
        *_BLOCK_KEY,
        F.octet_length(text).alias("size"),
        F.coalesce(tail_state, csv_fields.ends_in_quotes(text)).alias("opens"),
        F.coalesce(
            tail_state, csv_fields.ends_in_quotes(_prepend_open_quote(text))
        ).alias("leaves_open"),
        csv_fields.has_complete_record(_prepend_open_quote(text)).alias(
            "ends_open_record"
        ),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.col("opens")
    leaves_open = F.col("leaves_open")
    flips = F.col("flips")
    parity_offset = F.last(
        F.when(opens == leaves_open, flips + opens.cast("int")), True
    ).over(preceding_window)
    has_boundary = ~F.col("in_quotes") | F.col("ends_open_record")
    return (
        transitions.withColumn(
            "flips", F.count_if(opens & ~leaves_open).over(preceding_window)
        )
        .withColumn("in_quotes", (F.coalesce(parity_offset, F.lit(0)) + flips) % 2 == 1)
        .select(*_BLOCK_KEY, "size", "in_quotes", has_boundary.alias("has_boundary"))
        .withColumn("cuts_before", F.count_if("has_boundary").over(preceding_window))
    )


def _prepend_open_quote(text: Column) -> Column:
    """Prepend a quote so the block parses as if it started inside a quoted field."""
    return F.concat(F.lit('"'), text)
