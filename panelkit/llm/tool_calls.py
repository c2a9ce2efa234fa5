"""Tool calls in chats: results linked to calls, in order, checked and written as JSON.

Messages have ``conv_id, turn, role, tool_call_id, tool, content``. An assistant message
with a ``tool_call_id`` is a call whose ``content`` holds its arguments as JSON; a tool
message with the same id in the same conversation is its result. Only joins and native
functions are used, and no conversation is gathered in one place, so one conversation may
hold any share of all rows.

Sorting by ``conv_id, after_turn, step, turn`` puts every result behind its call, also
where the log has it earlier; other messages keep their turn. Results whose call is missing
keep their turn as ``orphan``; a repeated call id belongs to its first call. Null ids link
nothing. Repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import quoted

MESSAGE = ("conv_id", "turn", "role", "tool_call_id", "tool", "content")

# Variant type names that each JSON schema type accepts.
TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}


def argument_errors(schemas: dict[str, dict]) -> Column:
    """What is wrong with the arguments of a call, as an array of texts.

    ``schemas`` maps a tool's name to its JSON schema: ``properties`` with a ``type``
    each, ``required`` and ``additionalProperties``.
    """
    value = F.try_parse_json("content")
    keys = F.coalesce(F.json_object_keys("content"), F.array().cast("array<string>"))
    found = F.when(F.col("tool").isNull() | ~F.col("tool").isin(*schemas), F.array(F.lit("unknown tool")))
    found = found.when(value.isNull() | ~F.schema_of_variant(value).startswith("OBJECT"), F.array(F.lit("arguments are not a JSON object")))
    for tool, schema in schemas.items():
        errors = [F.when(~F.array_contains(keys, name), F.lit(f"missing {name}")) for name in schema.get("required", ())]
        for name, rule in schema.get("properties", {}).items():
            path = "$['" + name.replace("'", "\\'") + "']"
            kind = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
            errors.append(F.when(F.array_contains(keys, name) & ~F.coalesce(kind, F.lit("VOID")).rlike(f"^({TYPES[rule['type']]})$"), F.lit(f"{name} is no {rule['type']}")))
        listed = F.array(*errors) if errors else F.array().cast("array<string>")
        if schema.get("additionalProperties") is False:
            known = F.array(*[F.lit(n) for n in schema.get("properties", {})]).cast("array<string>")
            listed = F.concat(listed, F.transform(F.array_except(keys, known), lambda k: F.concat(F.lit("unknown "), k)))
        found = found.when(F.col("tool") == tool, F.filter(listed, lambda e: e.isNotNull()))
    return found


def _canonical() -> Column:
    """The message as JSON with sorted keys, no spare blanks and no null fields."""
    parsed = F.when(F.col("kind") == "call", F.try_parse_json("content"))
    text = F.when(parsed.isNull(), F.col("content"))
    return F.to_json(F.struct(parsed.alias("arguments"), text.alias("content"), "role", "tool", "tool_call_id"))


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """``conv_id, after_turn, step, turn, kind, answered, errors, message`` of every message.

    ``kind`` is ``call``, ``result``, ``orphan`` or ``message``; ``answered`` tells whether
    a call has a result; ``errors`` lists what breaks the tool's schema.
    """
    named = messages.select(*[quoted(c).alias(c) for c in MESSAGE])
    keyed = F.col("conv_id").isNotNull() & F.col("tool_call_id").isNotNull()
    kind = F.when(keyed & (F.col("role") == "assistant"), "call").when(keyed & (F.col("role") == "tool"), "result").otherwise("message")
    named = named.withColumn("kind", kind)
    calls, results, plain = (named.where(F.col("kind") == k) for k in ("call", "result", "message"))

    key = ["conv_id", "tool_call_id"]
    called = calls.groupBy(*key).agg(F.min("turn").alias("called"), F.lit(True).alias("known"))
    replied = results.groupBy(*key).agg(F.lit(True).alias("replied"))
    none = lambda kind: F.lit(None).cast(kind)
    rows = [
        plain.select("*", F.col("turn").alias("after_turn"), F.lit(0).alias("step"), none("boolean").alias("answered"), none("array<string>").alias("errors")),
        calls.join(replied, key, "left").select(
            *[calls[c] for c in calls.columns], F.col("turn").alias("after_turn"), F.lit(0).alias("step"), F.coalesce("replied", F.lit(False)).alias("answered"), argument_errors(schemas).alias("errors")
        ),
        results.join(called, key, "left").select(
            *[F.when(F.col("known").isNull(), "orphan").otherwise("result").alias(c) if c == "kind" else results[c] for c in results.columns],
            F.coalesce("called", "turn").alias("after_turn"), F.when(F.col("known").isNull(), 0).otherwise(1).alias("step"), none("boolean").alias("answered"), none("array<string>").alias("errors"),
        ),
    ]
    every = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return every.select("conv_id", "after_turn", "step", "turn", "kind", "answered", "errors", _canonical().alias("message"))
