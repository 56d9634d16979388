"""Link the tool calls of conversations with their results.

Assistant messages carry calls, each with an identifier, a tool and arguments;
tool messages carry results by identifier.  Calls and results are joined, the
arguments are checked against the tool's schema, and each pair is written as
one canonical JSON line.  An argument may stand for the result of another
call, as ``{"$result": "<identifier>"}``; calls are put in an order in which
every call comes after those it needs.

The order is found in rounds over all conversations at once, one per link of
the longest chain of calls, so that no conversation has to fit one task.
"""

from __future__ import annotations

import json
import math
import re
from fractions import Fraction
from functools import lru_cache
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnflow.llm.text import by_batch
from returnflow.session import materialize

_DIGITS = 4000               # longer whole numbers are read as floating-point ones
_TYPES = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "object": dict, "array": list,
          "null": type(None)}
# Keywords by what they hold: schemas by name, a list of schemas, one schema, or plain values.
_NAMED = {"properties", "patternProperties", "$defs", "definitions"}
_LISTED = {"anyOf", "oneOf", "allOf", "prefixItems"}
_SINGLE = {"items", "additionalProperties", "not"}
_LIMITS = {"minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "multipleOf", "minLength", "maxLength", "minItems",
           "maxItems", "minProperties", "maxProperties"}
_PLAIN = {"type", "enum", "const", "required", "pattern", "uniqueItems", "$ref"}
# These only describe a value; by the JSON Schema standard so does "format".
_REMARKS = {"title", "description", "default", "examples", "format", "deprecated", "readOnly", "writeOnly", "$schema", "$id",
            "$comment"}


def canonical(value) -> str:
    """JSON with sorted keys, no spaces and whole numbers without a fraction."""
    def plain(x):
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        if isinstance(x, float) and not math.isfinite(x):
            return None
        return int(x) if isinstance(x, float) and x.is_integer() and abs(x) < 2 ** 53 else x
    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def references(value) -> list[str]:
    """Identifiers of the calls whose results a value stands for."""
    if isinstance(value, dict):
        if isinstance(value.get("$result"), str) and len(value) == 1:
            return [value["$result"]]
        return [r for v in value.values() for r in references(v)]
    return [r for v in value for r in references(v)] if isinstance(value, list) else []


@lru_cache(maxsize=1000)
def _pattern(text: str) -> re.Pattern:
    """A schema's regular expression, in which ``$`` is the very end of the text."""
    return re.compile(re.sub(r"(\\.|\[(?:\\.|[^\]\\])*\])|\$", lambda m: m[1] or r"\Z", text))


def _referred(root, pointer: str):
    """The part of a schema that a ``$ref`` within it names."""
    if pointer != "#" and not pointer.startswith("#/"):
        raise LookupError(pointer)
    for name in unquote(pointer).split("/")[1:]:
        root = root[int(name) if isinstance(root, list) else name.replace("~1", "/").replace("~0", "~")]
    return root


def unsupported(schema, root=None) -> str | None:
    """The first keyword of a schema that :func:`problem` can't check."""
    root = schema if root is None else root
    if isinstance(schema, bool):
        return None
    if not isinstance(schema, dict):
        return "schema"
    for key, held in sorted(schema.items()):
        inner = []
        try:
            if key in _NAMED:
                inner = list(held.values())
                if key == "patternProperties":
                    list(map(_pattern, held))
            elif key in _LISTED:
                inner = list(held)
            elif key in _SINGLE:
                inner = [held]
                if isinstance(held, list):
                    return key
            elif key == "pattern":
                _pattern(held)
            elif key == "$ref":
                _referred(root, held)
            elif key == "type" and not set([held] if isinstance(held, str) else held) <= set(_TYPES):
                return key
            elif key in _LIMITS and (isinstance(held, bool) or not isinstance(held, (int, float)) or key == "multipleOf" and held <= 0):
                return key
            elif key not in _LIMITS | _PLAIN | _REMARKS and not key.startswith("x-"):
                return key
        except (LookupError, ValueError, TypeError, AttributeError, re.error):
            return key
        if found := next(filter(None, (unsupported(part, root) for part in inner)), None):
            return found
    return None


def problem(value, schema, at: str = "arguments", root=None) -> str | None:
    """The first way in which a value breaks a schema; references fit everywhere."""
    root = schema if root is None else root
    if isinstance(value, dict) and set(value) == {"$result"} or schema is True:
        return None
    if schema is False:
        return f"{at} is not allowed"

    def fits(part) -> bool:
        return problem(value, part, at, root) is None

    kinds = schema.get("type")
    kinds = [kinds] if isinstance(kinds, str) else kinds or []
    whole = isinstance(value, float) and value.is_integer()
    if kinds and not any(
            (isinstance(value, _TYPES[k]) or k == "integer" and whole) and (k == "boolean" or not isinstance(value, bool))
            for k in kinds):
        return f"{at} is not {' or '.join(kinds)}"
    for allowed in [schema[k] if k == "enum" else [schema[k]] for k in ("enum", "const") if k in schema]:
        if canonical(value) not in map(canonical, allowed):
            return f"{at} is not one of the values allowed"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if (value < schema.get("minimum", value) or value > schema.get("maximum", value)
                or value <= schema.get("exclusiveMinimum", -math.inf) or value >= schema.get("exclusiveMaximum", math.inf)):
            return f"{at} is out of range"
        if "multipleOf" in schema and Fraction(str(value)) % Fraction(str(schema["multipleOf"])):
            return f"{at} is not a multiple of {schema['multipleOf']}"
    for kind, unit in ((str, "Length"), (list, "Items"), (dict, "Properties")):
        if isinstance(value, kind) and not schema.get(f"min{unit}", 0) <= len(value) <= schema.get(f"max{unit}", math.inf):
            return f"{at} is too short or too long"
    if isinstance(value, str) and "pattern" in schema and not _pattern(schema["pattern"]).search(value):
        return f"{at} does not match its pattern"
    if isinstance(value, dict):
        own = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        for name in sorted(value):
            parts = [own[name]] if name in own else []
            parts += [part for text, part in schema.get("patternProperties", {}).items() if _pattern(text).search(name)]
            if not parts and schema.get("additionalProperties") is False:
                return f"{at}.{name} is not known"
            for part in parts or [schema.get("additionalProperties", True)]:
                if found := problem(value[name], part, f"{at}.{name}", root):
                    return found
    if isinstance(value, list):
        first = schema.get("prefixItems", [])
        for k, item in enumerate(value):
            if found := problem(item, first[k] if k < len(first) else schema.get("items", True), f"{at}[{k}]", root):
                return found
        if schema.get("uniqueItems") and len(set(map(canonical, value))) < len(value):
            return f"{at} has equal items"
    for part in [*([_referred(root, schema["$ref"])] if "$ref" in schema else []), *schema.get("allOf", [])]:
        if found := problem(value, part, at, root):
            return found
    if "anyOf" in schema and not any(map(fits, schema["anyOf"])):
        return f"{at} fits none of its alternatives"
    if "oneOf" in schema:
        n = sum(map(fits, schema["oneOf"]))
        if n == 0 or n > 1 and not references(value):       # a result still to come may tell them apart
            return f"{at} fits {'several' if n else 'none'} of its alternatives"
    if "not" in schema and not references(value) and fits(schema["not"]):
        return f"{at} is not allowed"
    return None


@lru_cache(maxsize=1000)
def _schema(text: str):
    """A tool's schema and its first keyword that can't be checked."""
    schema = json.loads(text)
    return schema, unsupported(schema)


def _check(value, text: str) -> str | None:
    """What is wrong with the arguments or with the schema itself."""
    try:
        schema, keyword = _schema(text)
    except (ValueError, RecursionError):
        return "schema is not JSON"
    if keyword:
        return f"schema keyword {keyword} is not supported"
    try:
        return problem(value, schema)
    except RecursionError:
        return "schema keyword $ref is not supported"       # it refers to itself without end


def _integer(text: str) -> int | float:
    return int(text) if len(text) < _DIGITS else float(text)


def _load(text: str | None):
    """The value of a JSON text, None for other text; half a character becomes U+FFFD."""
    try:
        value = json.loads(text or "", parse_int=_integer)
        if "\\ud" in (text or "").lower():
            whole = json.dumps(value, ensure_ascii=False).encode("utf-16", "surrogatepass").decode("utf-16", "replace")
            value = json.loads(whole)
        return value
    except (ValueError, RecursionError):
        return None


def _written(value) -> str | None:
    """Canonical JSON; None for what is nested too deeply."""
    try:
        return canonical(value)
    except RecursionError:
        return None


def _events(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The calls and results in messages; other text has none."""
    rows = []
    for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        value = _load(text) if role in ("assistant", "tool") and text and text.lstrip()[:1] == "{" else None
        if not isinstance(value, dict):
            continue
        if role == "tool" and isinstance(value.get("tool_call_id"), str):
            rows.append((conv, turn, 0, value["tool_call_id"], None, None, None, _written(value.get("content"))))
        calls = value.get("tool_calls") if role == "assistant" else None
        for place, call in enumerate(calls if isinstance(calls, list) else []):
            if isinstance(call, dict) and isinstance(call.get("id"), str):
                given = call.get("arguments")
                given = _load(given) if isinstance(given, str) else given
                arguments = _written(given)
                needs = [] if arguments is None else sorted({*references(given)} - {call["id"]})
                rows.append((conv, turn, place, call["id"], str(call.get("name")), arguments, needs, None))
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string()]
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
        ["conv_id", "turn", "place", "call_id", "tool", "arguments", "needs", "result"])


def _with_steps(calls: DataFrame) -> DataFrame:
    """Add ``step``: 0 for calls that need no other, else one more than the latest they need; null in a circle."""
    key = ["conv_id", "call_id"]
    needs = (calls.select(*key, F.explode("needs").alias("needed"))
             .join(calls.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"]))
    waiting = materialize(needs)
    free = calls.join(waiting.select(*key).distinct(), key, "left_anti").select(*key, F.lit(0).alias("step"))
    steps = done = materialize(free)
    step = 0
    while not waiting.isEmpty() and not done.isEmpty():
        step += 1
        left = materialize(waiting.join(done.select("conv_id", F.col("call_id").alias("needed")),
                                        ["conv_id", "needed"], "left_anti"))
        done = materialize(waiting.select(*key).distinct().join(left.select(*key).distinct(), key, "left_anti")
                           .withColumn("step", F.lit(step)))
        steps, waiting = steps.unionByName(done), left
    return calls.join(steps, key, "left")


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call, in canonical form and with its result.

    ``messages`` has ``conv_id, turn, role, text``, ``tools`` has ``tool`` and
    ``schema`` (JSON).  Messages that aren't JSON objects have no calls.  Of
    calls with one identifier in a conversation the first is linked, with the
    first result after it; the others have a row and no step.  Returns ``conv_id, step, turn, place,
    call_id, status, record``; ordered by these, calls follow what they need.
    ``status`` is ``linked``, ``no result``, ``circular``, ``unknown tool``,
    ``repeated identifier``, ``nested too deeply`` or what is wrong with the arguments, or the schema's keyword that can't be checked.
    """
    events = materialize(messages.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
        F.col("text").cast("string")).mapInArrow(
            by_batch(lambda: _events), "conv_id long, turn long, place int, call_id string, tool string, "
                                       "arguments string, needs array<string>, result string"))
    key = ["conv_id", "call_id"]
    events = events.where("conv_id is not null")
    order = Window.partitionBy(*key).orderBy("turn", "place", "tool", "arguments")
    every = materialize(events.where("tool is not null").select(*key, "turn", "place", "tool", "arguments", "needs",
                                                                F.row_number().over(order).alias("nth")))
    calls = _with_steps(every.where("nth = 1"))
    results = (events.where("tool is null").select(*key, F.col("turn").alias("_at"), "result")
               .join(calls.select(*key, "turn"), key).where(F.col("_at") > F.col("turn"))
               .groupBy(*key).agg(F.min(F.struct("_at", "result")).alias("_first")).select(*key, "_first.result"))
    tools = tools.where("tool is not null").groupBy("tool").agg(F.min("schema").alias("schema"))
    linked = (calls.join(results, key, "left").unionByName(every.where("nth > 1"), allowMissingColumns=True)
              .join(tools, "tool", "left"))

    @F.pandas_udf("status string, record string")
    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for call, tool, arguments, schema, result, step, nth in rows.itertuples(index=False, name=None):
            given = None if arguments is None else json.loads(arguments)
            status = ("repeated identifier" if nth > 1 else "nested too deeply" if arguments is None
                      else "unknown tool" if schema is None else _check(given, schema)
                      or ("circular" if pd.isna(step) else "no result" if result is None else "linked"))
            out.append((status, canonical({"arguments": given, "id": call, "name": tool,
                                           "result": None if result is None else json.loads(result)})))
        return pd.DataFrame(out, columns=["status", "record"])

    done = finish(F.struct("call_id", "tool", "arguments", "schema", "result", F.col("step").cast("double").alias("step"), "nth"))
    return linked.withColumn("_done", done).select("conv_id", "step", "turn", "place", "call_id", "_done.*")
