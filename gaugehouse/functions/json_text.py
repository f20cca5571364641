"""Fallback parser for the few response bodies that Spark's JSON parser rejects or would reformat.

Spark limits the length of numbers, keys and strings, the nesting depth and the total document
size. Standard JSON has none of these limits, and one oversized element must not cause the other
records in a response to be lost.
"""

import json
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Text shorter than this cannot exceed any of Spark's limits.
MIN_OVERSIZED_LENGTH = 1_000
_MAX_NUMBER = 500
_MAX_KEY = 10_000
_MAX_STRING = 1_000_000
_MAX_DEPTH = 100

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:
        (?P<s>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<v>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
      | (?P<sign>.))""",
    re.VERBOSE | re.DOTALL,
)
# Valid token sequences inside arrays and objects, where s is a string and v any other value.
_CONTAINER_PATTERNS = {
    "[]": re.compile("(?:[sv](?:,[sv])*+)?"),
    "{}": re.compile("(?:s:[sv](?:,s:[sv])*+)?"),
}
_SPLIT_JSON_TYPE = pa.struct(
    {
        "envelope": pa.string(),
        "tamed": pa.list_(pa.string()),
        "as_written": pa.list_(pa.string()),
    }
)


class _JsonItem(NamedTuple):
    kind: str
    tamed: str
    start: int
    end: int


def _truncate_json_string(literal: str, max_length: int) -> str:
    return (
        literal
        if len(literal) <= max_length
        else json.dumps(json.loads(literal)[:max_length])
    )


def _sanitize_token(kind: str, token: str) -> str:
    if kind == "v" and len(token) > _MAX_NUMBER:
        return repr(float(token)).replace("inf", "1e999")
    return _truncate_json_string(token, _MAX_STRING)


def _split_json_text(text: str) -> tuple[str, list[str], list[str]] | None:
    stack: list[list[_JsonItem]] = [[]]
    elements: list[_JsonItem] = []
    for token in _TOKEN.finditer(text.rstrip(" \t\n\r")):
        kind, level = token["sign"] or token.lastgroup, stack[-1]
        item = _JsonItem(
            kind,
            _sanitize_token(kind, token[token.lastgroup]),
            *token.span(token.lastgroup),
        )
        if token["sign"] and kind not in "[]{}:,":
            return None
        if kind in "[{":
            stack.append([])
        elif kind == ":" and level and level[-1].kind == "s":
            level[-1] = level[-1]._replace(
                tamed=_truncate_json_string(level[-1].tamed, _MAX_KEY)
            )
        elif kind in "]}":
            grammar = len(stack) > 1 and _CONTAINER_PATTERNS.get(level[0].kind + kind)
            if not grammar or not grammar.fullmatch(
                "".join(part.kind for part in level[1:])
            ):
                return None
            open_bracket, *children = stack.pop()
            key = stack[-1][-2:] if len(stack) == 2 and kind == "]" else []
            if [part.kind for part in key] == ["s", ":"] and json.loads(
                key[0].tamed
            ) == "data":
                elements, children = children[::2], []
            content = (
                "".join(part.tamed for part in children)
                if len(stack) < _MAX_DEPTH
                else ""
            )
            item = _JsonItem(
                "v", open_bracket.kind + content + kind, open_bracket.start, item.end
            )
        stack[-1].append(item)
    if len(stack) > 1 or [part.kind for part in stack[0]] not in (["s"], ["v"]):
        return None
    raw_elements = [text[element.start : element.end] for element in elements]
    return stack[0][0].tamed, [element.tamed for element in elements], raw_elements


def split_json_body(text: Column) -> Column:
    """Split a body into parts that Spark can parse. Return null unless it is one JSON document.

    ``envelope`` is the document with its ``data`` array emptied. ``as_written`` lists that array's
    raw elements, and ``tamed`` lists them with oversized values truncated, preserving their types.
    """

    def split_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [body and _split_json_text(body) or None for body in bodies.to_pylist()],
            _SPLIT_JSON_TYPE,
        )

    return F.arrow_udf(split_bodies, from_arrow_type(_SPLIT_JSON_TYPE))(text)
