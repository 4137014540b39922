"""Write flat token files for model training, and count the tokens of each document in them.

A flat file contains only little-endian token ids, with a separator id after each document. It has no index, so its
blocks are scanned in parallel, and a prefix scan over the blocks resolves documents that span block boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, posexplode

from skyledger.llm.batches import (
    Batches,
    lists_from_offsets,
    map_batches,
    slice_batches_by_bytes,
)
from skyledger.llm.corpus import select_texts
from skyledger.llm.files import (
    commit_manifest,
    create_file,
    repartition_file_tasks,
    open_file,
    qualify_path,
)
from skyledger.llm.tokens import ENCODE_BATCH_BYTES, TextEncoder
from skyledger.session import checkpoint_as_table

# The manifest stores all of a file's document ids in one row, so cap the number of documents per file.
DOCUMENTS_PER_FILE = 1 << 20


@dataclass(frozen=True)
class TokenFormat:
    """The document separator id and the width of a token id in bytes (2 or 4)."""

    separator: int
    width: int = 2

    def __post_init__(self) -> None:
        if self.width not in (2, 4) or not 0 <= self.separator < 256**self.width:
            raise ValueError(
                "ids take 2 or 4 bytes, and the separator must fit into them"
            )

    @property
    def dtype(self) -> str:
        return f"<u{self.width}"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: Broadcast[str],
    layout: TokenFormat,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize documents into files of about ``file_bytes``; return each file's ``path``, ``size`` and ``doc_ids``.

    A null or empty text is written as just a separator, and a document is never split across files. Special tokens
    that appear literally in a text are encoded as plain text. The job fails if a text still produces the separator,
    or an id that exceeds the token width. Documents are deduplicated with ``deduplicate_by_key``; other columns are
    ignored; empty input writes no token files.
    """
    folder = qualify_path(documents.sparkSession, folder)
    options = {
        "folder": folder,
        "tokenizer": tokenizer,
        "layout": layout,
        "file_bytes": file_bytes,
    }
    manifest = map_batches(
        select_texts(documents),
        _write,
        "path string, size long, doc_ids array<long>",
        **options,
    )
    return commit_manifest(manifest, folder)


def count_tokens(
    files: DataFrame, layout: TokenFormat, block_tokens: int = 1 << 21
) -> DataFrame:
    """Return ``path``, ``ordinal``, ``start``, ``n_tokens`` and ``terminated`` for each document in ``files``.

    ``files`` has the columns ``(path, size)``. ``ordinal`` is the document's index in its file and ``start`` is its
    token offset, both zero-based. ``n_tokens`` excludes the separator, so consecutive separators delimit a document of
    0 tokens. Any data after the last separator, even a partial id, is a document that is not ``terminated``. Documents
    may span any number of blocks, but not files. Empty files and rows with a null are skipped, paths are deduplicated,
    and other columns are ignored.
    """
    valid_files = files.select("path", "size").filter("path is not null and size > 0")
    valid_files = valid_files.groupBy("path").agg(
        F.max("size").cast("long").alias("size")
    )
    block_starts = expr(
        f"explode(sequence(0L, (size - 1) div {layout.width}, {block_tokens}L)) as first"
    )
    blocks = repartition_file_tasks(
        valid_files.select("path", "size", block_starts), "path", "first"
    )
    schema = "path string, first long, ends array<long>, open_ended boolean"
    scanned = checkpoint_as_table(
        map_batches(
            blocks,
            _find_document_ends,
            schema,
            layout=layout,
            block_tokens=block_tokens,
        )
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats = scanned.selectExpr(
        "path", "first", "size(ends) as count", "array_max(ends) as last"
    )
    prefix_stats = block_stats.select(
        "path",
        "first",
        coalesce(F.sum("count").over(preceding_blocks), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last").over(preceding_blocks), lit(-1)).alias("end_before"),
    )
    ends = scanned.join(prefix_stats, ["path", "first"]).select(
        "*", posexplode("ends").alias("place", "end")
    )
    start = coalesce(get("ends", col("place") - 1), "end_before") + 1
    return ends.select(
        "path",
        (col("documents_before") + col("place")).alias("ordinal"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        (~col("open_ended") | (col("place") < F.size("ends") - 1)).alias("terminated"),
    )


def _find_document_ends(
    batches: Batches, layout: TokenFormat, block_tokens: int
) -> Batches:
    """Yield the end offsets of the documents in each block. End of file also ends the last document."""
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = block["path"]
        block_start = block["first"]
        remaining_bytes = block["size"] - block["first"] * layout.width
        read_size = min(remaining_bytes, block_tokens * layout.width)
        with open_file(path) as file:
            data = file.read_at(read_size, block_start * layout.width)
        if len(data) < read_size:
            raise OSError(f"{path} is shorter than its listed {block['size']} bytes")
        ids = np.frombuffer(data, layout.dtype, len(data) // layout.width)
        ends = block_start + np.flatnonzero(ids == layout.separator)
        is_unterminated = read_size == remaining_bytes and bool(
            len(data) % layout.width or ids[-1] != layout.separator
        )
        if is_unterminated:
            ends = np.append(ends, block_start + len(ids))
        ends_column = lists_from_offsets(ends, np.array([0, len(ends)]))
        yield pa.record_batch(
            {
                "path": [path],
                "first": [block_start],
                "ends": ends_column,
                "open_ended": [is_unterminated],
            }
        )


def _write(
    batches: Batches,
    folder: str,
    tokenizer: Broadcast[str],
    layout: TokenFormat,
    file_bytes: int,
) -> Batches:
    slices = slice_batches_by_bytes(batches, limit=ENCODE_BATCH_BYTES)
    encoder = None
    for first_batch in slices:
        encoder = encoder or TextEncoder(
            tokenizer.value, layout.separator, specials_as_text=True
        )
        (path, file), size, doc_ids = create_file(folder, ".bin"), 0, []
        with file:
            for batch in chain([first_batch], slices):
                ids, _ = encoder.encode(batch["text"])
                if ids.max() >= 256 ** layout.width or np.count_nonzero(
                    ids == layout.separator
                ) != len(batch):
                    raise ValueError(
                        f"the tokenizer yields ids that {layout} cannot hold"
                    )
                size += file.write(ids.astype(layout.dtype).tobytes())
                doc_ids += batch["doc_id"].to_pylist()
                if size >= file_bytes or len(doc_ids) >= DOCUMENTS_PER_FILE:
                    break
        yield pa.record_batch({"path": [path], "size": [size], "doc_ids": [doc_ids]})
