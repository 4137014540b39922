"""Flatten arbitrarily nested JSON hierarchies in a single pass over each body.

Spark's JSON functions need a schema as deep as the data and, like ``json.loads``, are recursive. This step therefore
runs in Python on Arrow batches and falls back to an explicit stack for deeply nested input. Large bodies are first
split between root nodes so that they can be parsed in parallel.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    when,
    zeroifnull,
)

from skyledger.functions.array_splits import (
    BLOCK_BYTES,
    split_into_blocks,
    split_arrays,
)
from skyledger.operators.frames import union_all
from skyledger.operators.lookup import Lookup
from skyledger.session import checkpoint, limit_arrow_batches

_COLUMNS = {
    "file_id": ("bigint", pa.int64()),
    "segment": ("bigint", pa.int64()),
    "post_order": ("bigint", pa.int64()),
    "code": ("string", pa.string()),
    "name": ("string", pa.string()),
    "level": ("int", pa.int32()),
    "pcode": ("string", pa.string()),
    "depth": ("int", pa.int32()),
    "parent_code": ("string", pa.string()),
    "parent_name": ("string", pa.string()),
    "failed_body": ("string", pa.string()),
}
_ROWS_PER_BATCH = 10_000

_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\.)*+"'
# Matches the next token: a closing bracket, or a value optionally preceded by a comma and a key.
_TOKEN_PATTERN = re.compile(
    rf"""{_WHITESPACE_PATTERN}(?: ([\]}}]) | (,?){_WHITESPACE_PATTERN} (?:({_STRING_PATTERN}){_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN})?
        ([\[{{] | {_STRING_PATTERN} | -?[0-9][-+.eE0-9]*+ | true | false | null) ){_WHITESPACE_PATTERN}""",
    re.VERBOSE,
)
_CLOSING_BRACKETS = {list: "]", dict: "}"}


def parse_tree_nodes(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Flatten ``(file_id, body)`` into one row per node. A malformed file yields one depth-0 row with ``failed_body``.

    A valid body is a JSON array of nodes; non-object elements are skipped. A body may also span several rows,
    numbered by ``block``. Such bodies, and any larger than ``block_bytes``, are parsed in segments. This produces
    the same nodes, but ``failed_body`` then holds only the first malformed segment.
    """
    block = col("block") if "block" in files.columns else lit(None).cast("bigint")
    is_split = block.isNotNull() | (zeroifnull(octet_length("body")) > block_bytes)
    unsplit_nodes = _flatten_arrays(
        files.filter(~is_split).withColumn("segment", lit(0))
    ).drop("segment")
    if files.filter(is_split).isEmpty():
        return unsplit_nodes
    input_blocks = files.filter(block.isNotNull()).select(
        "file_id", block.alias("block"), expr("binary(body) as bytes")
    )
    blocks = union_all(
        [
            input_blocks,
            split_into_blocks(files.filter(is_split & block.isNull()), block_bytes),
        ]
    )
    return union_all(
        [
            unsplit_nodes,
            _merge_segments(checkpoint(_flatten_arrays(split_arrays(blocks)))),
        ]
    )


def decode(text: str) -> object:
    """Parse standard JSON like ``json.loads``, but iteratively, so nesting depth is unlimited."""
    root: list = []
    stack, offset = [root], 0
    while match := _TOKEN_PATTERN.match(text, offset):
        (closing_bracket, comma, key, token), offset, parent = (
            match.groups(),
            match.end(),
            stack[-1],
        )
        if closing_bracket:
            if parent is root or closing_bracket != _CLOSING_BRACKETS[type(parent)]:
                break
            stack.pop()
        elif bool(comma) != bool(parent) or bool(key) != isinstance(parent, dict):
            break
        else:
            value = [] if token == "[" else {} if token == "{" else _parse_scalar(token)
            if key:
                parent[_parse_scalar(key)] = value
            else:
                parent.append(value)
            if type(value) in _CLOSING_BRACKETS:
                stack.append(value)
        if stack[-1] is root:
            if offset == len(text):
                return root[0]
            break
    raise ValueError(f"malformed JSON before character {offset}")


def _parse_scalar(token: str) -> object:
    return token[1:-1] if token[0] == '"' and "\\" not in token else json.loads(token)


def _flatten_arrays(arrays: DataFrame) -> DataFrame:
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    limit_arrow_batches(arrays.sparkSession)
    schema = ", ".join(
        f"{name} {spark_type}" for name, (spark_type, _) in _COLUMNS.items()
    )
    return arrays.select(
        "file_id", "segment", make_valid_utf8("body").alias("body")
    ).mapInArrow(_flatten_batches, schema)


def _merge_segments(nodes: DataFrame) -> DataFrame:
    """Renumber nodes consecutively across each file's segments. A malformed file keeps only its first error row."""
    file_window = Window.partitionBy("file_id")
    failed_segment = when(col("depth") == 0, col("segment"))
    segments = nodes.groupBy("file_id", "segment").agg(
        count("*").alias("nodes"), F.min(failed_segment).alias("failed")
    )
    node_offset = F.sum("nodes").over(file_window.orderBy("segment")) - col("nodes")
    segment_stats = segments.withColumns(
        {"earlier": node_offset, "failed": F.min("failed").over(file_window)}
    )
    segment_offsets = segment_stats.filter("failed is null or failed = segment").select(
        "file_id", "segment", "earlier"
    )
    nodes_with_offsets = Lookup.of(segment_offsets, "file_id", "segment").join(
        nodes, "post_order"
    )
    return nodes_with_offsets.withColumn(
        "post_order", col("post_order") + col("earlier")
    ).drop("segment", "earlier")


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({name: arrow_type for name, (_, arrow_type) in _COLUMNS.items()})
    for batch in batches:
        keyed_bodies = zip(
            batch.select(["file_id", "segment"]).to_pylist(), batch["body"], strict=True
        )
        rows = (
            row
            for segment_key, body in keyed_bodies
            for row in _iter_node_rows(segment_key, body.as_py() or "")
        )
        yield from (
            pa.RecordBatch.from_pylist(list(chunk), schema)
            for chunk in batched(rows, _ROWS_PER_BATCH)
        )


def _decode_fast(text: str) -> object:
    """Parse with ``json.loads``, delegating to ``decode`` to reject ``NaN`` and to handle very deep nesting."""
    try:
        return json.loads(text, parse_constant=decode)
    except RecursionError:
        return decode(text)


def _iter_node_rows(segment_key: dict, body: str) -> Iterator[dict]:
    try:
        roots = _decode_fast(body)
    except ValueError:
        roots = None
    if not isinstance(roots, list):
        yield {**segment_key, "depth": 0, "failed_body": body}
        return
    for post_order, (node, parent, depth) in enumerate(_traverse_post_order(roots), 1):
        level = node.get("level")
        yield {
            **segment_key,
            "post_order": post_order,
            **{field: _to_text(node.get(field)) for field in ("code", "name", "pcode")},
            "level": (
                level if type(level) is int and -(2**31) <= level < 2**31 else None
            ),
            "depth": depth,
            **{
                f"parent_{field}": _to_text(parent.get(field))
                for field in ("code", "name")
            },
        }


def _traverse_post_order(roots: list) -> Iterator[tuple[dict, dict, int]]:
    """Yield ``(node, parent, depth)`` for each node in post-order."""
    stack = [({}, _iter_objects(roots))]
    while stack:
        if (child := next(stack[-1][1], None)) is not None:
            stack.append((child, _iter_objects(child.get("children"))))
            continue
        node, _ = stack.pop()
        if stack:
            yield node, stack[-1][0], len(stack)


def _iter_objects(values: object) -> Iterator[dict]:
    return (
        value
        for value in (values if isinstance(values, list) else ())
        if isinstance(value, dict)
    )


def _to_text(value: object) -> str | None:
    """Convert a string, number or boolean to text. Lone surrogates, which UTF-8 cannot encode, become ``?``."""
    if isinstance(value, str):
        return value.encode(errors="replace").decode()
    return json.dumps(value) if isinstance(value, int | float) else None
