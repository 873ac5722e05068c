"""Link the tool calls of chats to their results, in an order in which they can run.

Calls and results meet in a join on conversation and call id.  A call may use an
earlier call's result by an argument ``{"$result": "<call id>"}``.  Where such a
reference points to a later message, the conversation's calls get levels: a call
stands one level above the highest call that it uses.  Sorting by ``level, turn,
place`` is then a valid order in every conversation, without sorting any of them
in one task.  Arguments are checked against the tools' JSON schemas, and every
linked call is written as canonical JSON: sorted keys, no spaces, plain UTF-8.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ordering import checkpointed
from tessera.llm.batches import map_batches

RESULT = "$result"
_SURROGATE = re.compile("[\ud800-\udfff]")
_KINDS = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def canonical_json(value) -> str:
    """One text for equal JSON values.  Whole floats are written as integers; NaN and infinities are refused.
    Halves of surrogate pairs, which no text encoding has, stay escaped."""
    def plain(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        return [plain(x) for x in v] if isinstance(v, list) else v
    text = json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return _SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def checked_arguments(arguments: str | None, schema: str | None, parsed=json.loads):
    """The value behind a call's arguments, and why they are invalid, if they are.

    Arguments that are no JSON, hold numbers out of range or are nested too deeply stay text."""
    try:
        value = json.loads(arguments or "{}")
        canonical_json(value)
    except ValueError:
        return arguments, "arguments are not JSON"
    except RecursionError:
        return arguments, "arguments are nested too deeply"
    if schema is None:
        return value, "unknown tool"
    try:
        return value, schema_problem(value, parsed(schema))
    except (ValueError, TypeError, AttributeError, RecursionError, re.error):
        return value, "the tool's schema can't be used"


def schema_problem(value, schema, path: str = "$") -> str | None:
    """The first way in which a value breaks a schema (types, required and extra properties, items, enums,
    ranges, lengths, patterns).  A reference to a result fits everywhere."""
    if isinstance(value, dict) and set(value) == {RESULT} or not isinstance(schema, dict):
        return None if schema is not False else f"{path}: not allowed"
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    fits = {"number": number, "integer": number and value == value // 1}
    if kinds and not any(fits.get(k, isinstance(value, _KINDS.get(k, ()))) for k in kinds):
        return f"{path}: not of type {' or '.join(kinds)}"
    if "enum" in schema and canonical_json(value) not in {canonical_json(v) for v in schema["enum"]}:
        return f"{path}: not an allowed value"
    if number and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{path}: out of range"
    if isinstance(value, str):
        if not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)):
            return f"{path}: wrong length"
        if "pattern" in schema and not re.search(schema["pattern"], value):
            return f"{path}: does not match the pattern"
    if isinstance(value, list) and "items" in schema:
        return next((p for i, v in enumerate(value) if (p := schema_problem(v, schema["items"], f"{path}[{i}]"))), None)
    if isinstance(value, dict):
        known = schema.get("properties", {})
        missing = [k for k in schema.get("required", []) if k not in value]
        if missing:
            return f"{path}: {missing[0]} is missing"
        for k in sorted(value):
            inner = known.get(k, schema.get("additionalProperties", True))
            if problem := schema_problem(value[k], inner, f"{path}.{k}"):
                return problem
    return None


def _levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level`` for the calls of conversations where a call uses a later one's result.
    Calls in a circle, and calls that need them, get no level."""
    uses = (calls.select("conv_id", "call_id", "turn", "place",
                         F.explode(F.regexp_extract_all("arguments", F.lit(r'"\$result"\s*:\s*"([^"]+)"'))).alias("used")).distinct())
    at = calls.select("conv_id", F.col("call_id").alias("used"), F.struct("turn", "place").alias("used_at"))
    uses = checkpointed(uses.join(at, ["conv_id", "used"]).withColumn("late", F.col("used_at") >= F.struct("turn", "place")))
    mixed = uses.where("late").select("conv_id").distinct()
    uses = uses.join(mixed, "conv_id", "left_semi").select("conv_id", "call_id", "used")
    open_calls = calls.select("conv_id", "call_id").join(mixed, "conv_id", "left_semi")
    done, level = None, 0
    while True:
        if done is not None:
            uses = checkpointed(uses.join(ready.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left_anti"))
        ready = checkpointed(open_calls.join(uses, ["conv_id", "call_id"], "left_anti"))
        found = ready.withColumn("level", F.lit(level))
        done = found if done is None else done.unionByName(found)
        if ready.isEmpty():
            blocked = open_calls.withColumn("level", F.lit(None).cast("int"))
            return done.unionByName(blocked)
        open_calls = checkpointed(open_calls.join(ready, ["conv_id", "call_id"], "left_anti"))
        level += 1


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call and per result that answers none.

    ``messages`` has ``conv_id, turn, role, text``, ``tool_calls`` (array of
    ``id, name, arguments`` with JSON text) and, in rows with role ``tool``,
    ``tool_call_id``; ``schemas`` has ``name`` and ``schema`` (JSON text).

    Returns ``conv_id, call_id, level, turn, place, name, status, problem, record``.
    ``status`` is ``linked``, ``no result``, ``no call``, ``no id``, ``repeated id``
    (an earlier call of the conversation has the id) or ``circular``.  The first
    result of an id is its call's result; later ones are ``no call`` rows.
    ``problem`` tells why the arguments are invalid and is null if they are valid;
    a tool without a schema is a problem too.  ``record`` is the canonical JSON.
    """
    listed = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call"))
    calls = checkpointed(listed.select("conv_id", "turn", "place", F.col("call.id").alias("call_id"),
                                       F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments")))
    results = messages.where("role = 'tool'").select("conv_id", F.col("tool_call_id").alias("call_id"), "turn",
                                                     F.coalesce("text", F.lit("")).alias("result"))
    key = ["conv_id", "call_id"]
    leaders = (calls.where("call_id is not null").groupBy(*key).agg(F.min(F.struct("turn", "place")).alias("first_call")))
    answers = (results.where("call_id is not null").groupBy(*key)
               .agg(F.min(F.struct("turn", "result")).alias("answer")))
    named = calls.join(leaders, key, "left").withColumn("first", F.struct("turn", "place") == F.col("first_call"))
    levels = _levels(named.where("first").select(*key, "turn", "place", "arguments"))
    linked = (named.join(answers, key, "left").join(levels.withColumn("leveled", F.lit(True)), key, "left")
              .select(*key, F.when(F.col("leveled"), F.col("level")).otherwise(0).alias("level"), "turn", "place", "name", "arguments",
                      F.when(F.col("first"), F.col("answer.result")).alias("result"),
                      F.when(F.col("call_id").isNull(), "no id").when(~F.col("first"), "repeated id")
                      .when(F.col("leveled") & F.col("level").isNull(), "circular")
                      .when(F.col("answer").isNull(), "no result").otherwise("linked").alias("status")))
    unasked = (results.join(leaders, key, "left").join(answers, key, "left")
               .where(F.col("first_call").isNull() | (F.struct("turn", "result") != F.col("answer")))
               .select(*key, F.lit(0).alias("level"), "turn", F.lit(None).cast("int").alias("place"), F.lit(None).cast("string").alias("name"),
                       F.lit(None).cast("string").alias("arguments"), "result", F.lit("no call").alias("status")))
    rows = linked.unionByName(unasked).join(schemas.dropDuplicates(["name"]).select("name", "schema"), "name", "left")
    columns = ["conv_id", "call_id", "level", "turn", "place", "name", "status", "arguments", "result", "schema"]
    types = dict(rows.dtypes)

    def run(batches):
        parsed = lru_cache(maxsize=10_000)(json.loads)
        for batch in batches:
            data = dict(zip(columns, (c.to_pylist() for c in batch.columns)))
            problems, records = [], []
            for call_id, name, status, arguments, result, schema in zip(
                    *(data[c] for c in ("call_id", "name", "status", "arguments", "result", "schema"))):
                record, problem = {"id": call_id, "result": result}, None
                if status != "no call":
                    value, problem = checked_arguments(arguments, schema, parsed)
                    record |= {"name": name, "arguments": value}
                problems.append(problem)
                records.append(canonical_json(record))
            yield {c: data[c] for c in columns[:7]} | {"problem": problems, "record": records}

    return map_batches(rows.select(*columns), run, ", ".join(f"{c} {types[c]}" for c in columns[:7]) + ", problem string, record string")
