"""Link tool calls of conversations with their results, order and check them, and write canonical JSON.

Calls and results meet in a hash join on conversation and call identifier.  A call may name an
earlier one whose result it uses; a call's level is the length of that chain, found by doubling
the steps along it, and orders calls within their turn.  Arguments are checked against the
tool's schema by type.  The JSON of a message has its keys in order and no white space, so that
equal messages give equal bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import checkpointed

#: Names of parameter types, by the type that a JSON value has when parsed.
JSON_TYPES = {"BIGINT": "integer", "STRING": "string", "BOOLEAN": "boolean", "DOUBLE": "number", "DECIMAL": "number", "OBJECT": "object", "ARRAY": "array"}


def levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): steps from each call to the first of its chain; null in a circle.

    ``calls`` has each ``call_id`` of a conversation once, and ``uses``, null or a call_id.  A
    call that uses one that does not exist begins a chain.
    """
    key = ["conv_id", "call_id"]
    there = calls.select("conv_id", F.col("call_id").alias("uses"), F.lit(True).alias("there"))
    chains = calls.join(there, ["conv_id", "uses"], "left").select(
        *key, F.when(F.col("there"), F.col("uses")).alias("up"), F.when(F.col("there"), 1).otherwise(0).cast("long").alias("level")
    )
    chains, steps, total = checkpointed(chains), 1, calls.count()
    while steps <= total and not chains.where("up is not null").isEmpty():
        above = chains.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("higher"), F.col("level").alias("more"))
        chains = checkpointed(chains.join(above, ["conv_id", "up"], "left").select(
            *key, F.col("higher").alias("up"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")
        ))
        steps *= 2
    return chains.select(*key, F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def json_object(text: Column) -> Column:
    """Map from the names in a JSON object to their values; null unless the whole text is one, with each name once.

    Spark reads JSON up to the end of the first value.  So the text is read as a part of an object
    that ends with a mark of its own, which is missing if the text ends it earlier.
    """
    mark = F.md5(text)
    framed = F.try_parse_json(F.concat(F.lit('{"text":'), text, F.lit(',"'), mark, F.lit('":0}'))).try_cast("map<string,variant>")
    whole = (F.cardinality(framed) == 2) & F.map_contains_key(framed, mark)
    return F.when(whole, F.element_at(framed, "text").try_cast("map<string,variant>"))


def argument_types(values: Column) -> Column:
    """Map from the names of some arguments to the types of their values."""
    kind = lambda value: F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0)
    named = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))
    return F.transform_values(values, lambda _, value: F.get(F.array(F.element_at(named, kind(value))), F.lit(0)))


def fits(types: Column, parameters: Column) -> Column:
    """Whether arguments of these types have every parameter of a schema, and no other, in its type."""
    number = lambda have, want: (have == want) | ((want == "number") & (have == "integer"))
    each = F.forall(F.map_entries(parameters), lambda p: F.coalesce(number(F.element_at(types, p.key), p.value), F.lit(False)))
    return F.coalesce(each & (F.cardinality(types) == F.cardinality(parameters)), F.lit(False))


def canonical(values: Column) -> Column:
    """A JSON object with its names in order and without white space; null for null."""
    return F.to_json(F.map_from_arrays(F.array_sort(F.map_keys(values)), F.transform(F.array_sort(F.map_keys(values)), lambda k: F.element_at(values, k))))


def format_chat(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message: its place in the conversation, a status, and its canonical JSON.

    ``messages`` has conv_id, turn, role and text; calls (role ``call``) also have call_id, tool,
    ``uses`` and JSON ``arguments``, and results (role ``result``) the call_id they answer.
    ``tools`` maps each ``tool`` to ``parameters``, their types by name.  A call takes its result
    into its own row.  Of repeated identifiers the first call and result in the order of turn and
    content count; the others, those without an identifier, and results without a call keep a row
    with their turn and content, and that status.  Nothing
    is gathered per conversation, so one of any length is written by many tasks.

    Arguments that are not one JSON object, or that name a value twice, are invalid, and null in
    the message.
    """
    plain = messages.where("role is null or role not in ('call', 'result')").select(
        "conv_id", "turn", F.lit(0).cast("long").alias("level"), F.lit(None).cast("string").alias("call_id"), F.lit("message").alias("status"),
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"),
    )
    key = ["conv_id", "call_id"]

    def first(role: str, *columns: str) -> tuple[DataFrame, DataFrame]:
        rows = messages.where((F.col("role") == role) & F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
        copies = rows.groupBy(*key, F.struct("turn", *columns).alias("m")).agg(F.count("*").alias("n"))
        best = copies.groupBy(*key).agg(F.min("m").alias("best"), F.sum("n").alias("total"))
        others = F.col("n") - F.col("m").eqNullSafe(F.col("best")).cast("int")
        more = copies.join(best.where("total > 1"), key).select(*key, "m.*", F.explode(F.array_repeat(F.lit(0), others.cast("int"))).alias("copy"))
        return best.select(*key, "best.*"), more.drop("copy")

    calls, more_calls = first("call", "tool", "uses", "arguments")
    results, more_results = first("result", "text")
    answers = results.select(*key, F.col("turn").alias("answered"), F.col("text").alias("result"))
    linked = calls.join(answers, key, "full").join(levels(calls), key, "left").join(tools, "tool", "left")
    status = (
        F.when(F.col("turn").isNull(), "result without call")
        .when(F.col("parameters").isNull(), "unknown tool")
        .when(~fits(argument_types(json_object(F.col("arguments"))), F.col("parameters")), "invalid arguments")
        .when(F.col("level").isNull(), "circular")
        .when(F.col("answered").isNull(), "no result")
        .otherwise("linked")
    )
    body = F.concat(
        F.lit('{"arguments":'), F.coalesce(canonical(json_object(F.col("arguments"))), F.lit("null")), F.lit(","),
        F.substring(F.to_json(F.struct(F.col("call_id").alias("id"), "result", F.lit("tool").alias("role"), "tool")), 2, 1 << 30),
    )
    rows = linked.select("conv_id", F.coalesce("turn", "answered").alias("turn"), (F.coalesce("level", F.lit(0)) + 1).alias("level"), "call_id", status.alias("status"), body.alias("json"))
    nothing = F.lit(None).cast("string")

    def unlinked(rows: DataFrame, role: str, status: str) -> DataFrame:
        content = {"result": nothing} if role == "call" else {"result": F.col("text"), "tool": nothing, "arguments": nothing}
        return rows.withColumns(content).select("conv_id", "turn", F.lit(None).cast("long").alias("level"), "call_id", F.lit(status).alias("status"), body.alias("json"))

    for role, more in (("call", more_calls), ("result", more_results)):
        unnamed = messages.where((F.col("role") == role) & (F.col("conv_id").isNull() | F.col("call_id").isNull()))
        rows = rows.unionByName(unlinked(more, role, "repeated identifier")).unionByName(unlinked(unnamed, role, "no identifier"))
    return plain.unionByName(rows)
