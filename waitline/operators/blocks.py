"""Split extract files into blocks of complete records, so that one file can be parsed in parallel.

Each block row has its file's ``file_path``, ``byte_count`` and ``header`` record, a 0-based
``block_number``, the ``block`` text, and an ``is_whole`` flag set if the block is the entire file.
The header is the file's first record. An unreadable file has a ``fault`` instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions import csv_text
from waitline.operators.partitioning import broadcast_if_small
from waitline.sources.scratch import materialize

RECORDS_PER_BLOCK = 10_000
MAX_SINGLE_BLOCK_BYTES = 2**20


def is_extract_file() -> Column:
    """Return whether ``file_path`` is a top-level ``RTT_*.csv`` file."""
    return F.col("file_path").rlike(r"\ARTT_[^/]*\.csv\z")


def split_files_into_blocks(
    files_df: DataFrame,
    records_per_block: int = RECORDS_PER_BLOCK,
    max_single_block_bytes: int = MAX_SINGLE_BLOCK_BYTES,
    any_name: bool = False,
) -> DataFrame:
    """Split whole-file rows (``file_path``, ``byte_count`` and ``content``) into blocks.

    A file of up to ``max_single_block_bytes`` becomes one block and stays in its input partition.
    Only the blocks of larger files are shuffled. Unless ``any_name`` is set, files that do not match
    the extract naming pattern are marked ``ignored``.
    """
    is_utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    strip_bom_sql = "if(startswith(content, X'EFBBBF'), substring(content, 4), content)"
    texts_df = (
        files_df.withColumn(
            "fault",
            F.when(~(is_extract_file() | any_name), "ignored").when(
                ~is_utf8, "bad_encoding"
            ),
        )
        .withColumn("text", F.expr(f"if(fault IS NULL, string({strip_bom_sql}), NULL)"))
        .withColumns(
            {
                "header": csv_text.extract_first_record("text"),
                "is_whole": F.col("byte_count") <= max_single_block_bytes,
            }
        )
    )
    file_cols = ["file_path", "byte_count", "fault", "header", "is_whole"]
    single_block_df = texts_df.filter("is_whole").selectExpr(
        *file_cols, "0 AS block_number", "text AS block"
    )
    exploded_blocks = F.posexplode_outer(
        csv_text.split_blocks("text", records_per_block)
    ).alias("block_number", "block")
    split_df = texts_df.filter("NOT is_whole").select(*file_cols, exploded_blocks)
    return single_block_df.unionByName(
        split_df.hint("rebalance", "file_path", "block_number")
    )


def group_lines_into_blocks(
    lines_df: DataFrame, records_per_block: int = RECORDS_PER_BLOCK
) -> DataFrame:
    """Build blocks for files too large for one task, from :func:`waitline.sources.landing.read_large_file_lines`.

    Lines are grouped into chunks. Quoted fields can contain line breaks, so a chunk may start
    mid-record. In that case the rest of the record is moved to the block where the record started.
    """
    sorted_texts_sql = "transform(sort_array(collect_list(struct(position, text))), piece -> piece.text)"
    concatenated_text = F.expr(f"array_join({sorted_texts_sql}, '')")
    chunks_df = materialize(
        lines_df.withColumn("text", F.concat("line", F.lit("\n")))
        .groupBy(
            "file_path",
            "byte_count",
            F.expr(f"struct(split_start, position DIV {records_per_block}) AS chunk"),
        )
        .agg(concatenated_text.alias("text"))
    )
    fragments_df = chunks_df.join(
        _find_record_boundaries(chunks_df).hint("shuffle_hash"), ["file_path", "chunk"]
    ).selectExpr(
        "file_path",
        "byte_count",
        "fault",
        "chunk AS position",
        """stack(2, earlier_blocks - 1, left(text, carried),
                    earlier_blocks, substring(text, carried + 1)) AS (block_number, text)""",
    )
    blocks_df = materialize(
        fragments_df.filter("text <> ''")
        .groupBy("file_path", "byte_count", "fault", "block_number")
        .agg(F.when(F.col("fault").isNull(), concatenated_text).alias("block"))
    )
    headers_df = (
        blocks_df.withColumn("first_record", csv_text.extract_first_record("block"))
        .groupBy("file_path")
        .agg(
            F.expr(
                "min_by(first_record, struct(first_record = '', block_number)) AS header"
            )
        )
    )
    with_header_df = blocks_df.join(
        broadcast_if_small(headers_df, max_rows=50_000), "file_path", "left"
    )
    return with_header_df.withColumn("is_whole", F.lit(False))


def _find_record_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's record boundary and block number, along with its file's ``fault``.

    ``carried`` is the number of leading characters that belong to the previous block, and
    ``earlier_blocks`` is the number of blocks started before the chunk.

    Chunks are speculatively parsed in parallel for both start states: outside and inside quotes. If
    both parses end in the same state, the chunk resets the quote state; otherwise it preserves or
    toggles it. A window over one small summary row per chunk then resolves the actual states.
    """
    quote_prefixed_text = F.concat(F.lit('"'), "text")
    quote_states_df = chunks_df.select(
        "file_path",
        "chunk",
        F.length("text").alias("length"),
        F.is_valid_utf8("text").alias("is_utf8"),
        csv_text.has_unclosed_quote(F.col("text")).alias("opens"),
        csv_text.has_unclosed_quote(quote_prefixed_text).alias("stays_open"),
        (csv_text.first_record_length(quote_prefixed_text) - 1).alias("remainder"),
    )
    file_window = Window.partitionBy("file_path")
    running_window = file_window.orderBy("chunk")
    since_reset_window = Window.partitionBy("file_path", "settlings").orderBy("chunk")
    fault = F.when(~F.bool_and("is_utf8").over(file_window), "bad_encoding").when(
        F.max_by("ends_open", "chunk").over(file_window), "malformed"
    )
    starts_in_quotes = F.col("fault").isNull() & F.lag("ends_open", default=False).over(
        running_window
    )
    blocks_started = F.count_if(F.col("carried") < F.col("length"))
    return (
        quote_states_df.withColumn(
            "settlings",
            F.count_if(F.col("opens") == F.col("stays_open")).over(running_window),
        )
        .withColumn("ends_open", F.count_if("opens").over(since_reset_window) % 2 == 1)
        .withColumn("fault", fault)
        .withColumn(
            "carried", F.when(starts_in_quotes, F.col("remainder")).otherwise(0)
        )
        .withColumn(
            "earlier_blocks",
            blocks_started.over(
                running_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .selectExpr(
            "file_path",
            "chunk",
            "fault",
            "carried",
            "int(earlier_blocks) AS earlier_blocks",
        )
    )
