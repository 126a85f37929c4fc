"""Text rules over log columns: error families, fenced blocks, JSON tool calls, themes.

All of them are built-in string, regex and JSON expressions, so they run
inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforge.functions.columns import col

# Error families and their keywords, matched as plain lower-case substrings;
# the first family with a hit wins, in this order.
ERROR_FAMILIES = [
    ("syntax", ["syntaxerror", "invalid syntax", "unexpected eof"]),
    ("memory", ["killed", "oom", "out of memory", "memoryerror"]),
    ("timeout", ["timeout", "timed out", "deadline exceeded"]),
    ("data_schema", ["keyerror", "column", "schema", "not found"]),
    ("runtime", ["typeerror", "valueerror", "attributeerror"]),
]

# Planning themes a strategy text is scored on; each family found adds 0.2.
STRATEGY_THEMES = [
    ["baseline", "benchmark"],
    ["feature", "engineering"],
    ["cross-validation", "cv", "fold"],
    ["ensemble", "stacking", "blend"],
    ["hypothesis", "experiment"],
]


def error_text(message: str | Column, stderr: str | Column) -> Column:
    """Lower-cased ``message + ' ' + stderr``, with a NULL part read as 'none'."""
    return F.lower(F.concat_ws(" ", F.coalesce(col(message), F.lit("none")), F.coalesce(col(stderr), F.lit("none"))))


def classify_error(text: str | Column) -> Column:
    """The first error family with a keyword in ``text``, else 'unknown'."""
    t = col(text)
    expr = None
    for family, words in ERROR_FAMILIES:
        hit = None
        for w in words:
            h = t.contains(w)
            hit = h if hit is None else (hit | h)
        expr = F.when(hit, F.lit(family)) if expr is None else expr.when(hit, F.lit(family))
    return expr.otherwise(F.lit("unknown"))


def strategy_coherence(text: str | Column) -> Column:
    """0.2 for each planning theme mentioned (any case), capped at 1; NULL text scores 0."""
    t = F.lower(col(text))
    total = F.lit(0.0)
    for words in STRATEGY_THEMES:
        hit = None
        for w in words:
            h = t.contains(w)
            hit = h if hit is None else (hit | h)
        total = total + F.when(F.coalesce(hit, F.lit(False)), F.lit(0.2)).otherwise(F.lit(0.0))
    return F.least(total, F.lit(1.0))


def executability(status: str | Column) -> Column:
    """1 for 'success', 0.5 for 'error_fixed', 0 for anything else."""
    s = col(status)
    return F.when(s == "success", 1.0).when(s == "error_fixed", 0.5).otherwise(0.0)


def _fence_pattern(tag: str) -> str:
    return r"(?s)```" + tag + r"(.*?)```"


def fenced_block(text: str | Column, tag: str) -> Column:
    """Text between the first ```` ```{tag} ```` and the next ```` ``` ````, trimmed; NULL if absent."""
    t = col(text)
    found = F.regexp_extract(t, _fence_pattern(tag), 1)
    return F.when(has_fenced_block(t, tag), F.regexp_replace(found, r"^\s+|\s+$", ""))


def has_fenced_block(text: str | Column, tag: str) -> Column:
    return F.coalesce(col(text).rlike(_fence_pattern(tag)), F.lit(False))


def extract_code(text: str | Column) -> Column:
    """The first fenced python block, else the whole response unchanged; NULL stays NULL."""
    t = col(text)
    return F.when(has_fenced_block(t, "python"), fenced_block(t, "python")).otherwise(t)


def _valid_json(s: Column) -> Column:
    """Whether the whole text is one JSON value: the parser ignores what follows a value, so the text is also tried inside others."""
    alone = F.try_parse_json(F.concat(F.lit("["), s, F.lit("]"))).isNotNull()
    member = F.try_parse_json(F.concat(F.lit('{"v":'), s, F.lit("}"))).isNotNull()
    return F.try_parse_json(s).isNotNull() & alone & member


def braces_span(text: str | Column) -> Column:
    """From the first '{' to the last '}' when the '{' comes first; else NULL."""
    t = col(text)
    first = F.instr(t, "{")
    last = F.length(t) - F.instr(F.reverse(t), "}") + 1
    ok = (first > 0) & (F.instr(t, "}") > 0) & (first < last)
    return F.when(ok, F.substr(t, first, last - first + 1))


def tool_call_json(text: str | Column) -> Column:
    """The tool call's JSON text: a valid fenced json block, else a valid brace span, else NULL."""
    t = col(text)
    block = F.when(has_fenced_block(t, "json"), fenced_block(t, "json"))
    span = braces_span(t)
    return F.when(block.isNotNull() & _valid_json(block), block).when(span.isNotNull() & _valid_json(span), span)


def tool_call_fields(json_text: str | Column) -> tuple[Column, Column]:
    """(action, n_keys) of a parsed tool call: the top-level string 'action' member and the
    number of top-level members of an object."""
    j = col(json_text)
    v = F.try_parse_json(j)
    member = F.variant_get(v, "$.action", "variant")
    action = F.when(F.schema_of_variant(member) == "STRING", F.variant_get(v, "$.action", "string"))
    n_keys = F.size(F.json_object_keys(j))
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    return action, F.when(is_obj, n_keys).cast("int")
