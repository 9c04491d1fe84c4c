"""Tool calls of conversations, linked to their results and put in a workable order.

Everything is DataFrame work: calls meet results by identifier, arguments are
parsed as variants and checked against the tool's parameters, and each round
of a join settles the calls whose inputs are settled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.session import written

KEY = ["conv_id", "call_id"]
GIVEN = "array<struct<name: string, kind: string, needs: string>>"


def _value_kind(value) -> F.Column:
    """JSON type of a variant: string, number, integer, boolean, array, object or null."""
    shape = F.schema_of_variant(value)
    return (
        F.when(shape == "STRING", "string")
        .when(shape == "BIGINT", "integer")
        .when(shape == "BOOLEAN", "boolean")
        .when(shape.startswith("ARRAY"), "array")
        .when(shape.startswith("OBJECT"), "object")
        .when(shape == "VOID", "null")
        .otherwise("number")
    )


def call_order(calls: DataFrame, references: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) of every call: 0 without inputs, else one more than its latest input.

    ``references`` has (conv_id, call_id, needs).  Calls on a cycle, or behind
    one, never settle and have no row; a reference to an unknown call is ignored.
    """
    known = calls.select(*KEY).distinct()
    needs = references.join(known.withColumnRenamed("call_id", "needs"), ["conv_id", "needs"]).distinct()
    waiting = written(needs, "call-inputs")
    settled = written(known.join(waiting, KEY, "left_anti").withColumn("step", F.lit(0)), "call-steps")
    steps = [settled]
    while settled.limit(1).count():
        reached = settled.withColumnsRenamed({"call_id": "needs", "step": "before"})
        marked = waiting.join(reached, ["conv_id", "needs"], "left")
        if "done" in waiting.columns:
            marked = marked.withColumn("done", F.coalesce("before", "done")).drop("before")
        else:
            marked = marked.withColumnRenamed("before", "done")
        waiting = written(marked, "call-inputs")
        open_calls = waiting.groupBy(*KEY).agg(F.count("*").alias("n"), F.count("done").alias("n_done"), F.max("done").alias("last"))
        ready = written(open_calls.filter("n = n_done").select(*KEY, (F.col("last") + 1).alias("step")), "call-steps")
        waiting = waiting.join(ready, KEY, "left_anti")
        settled = ready
        steps.append(ready)
    found = steps[0]
    for step in steps[1:]:
        found = found.union(step)
    return found


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per tool call with its result, its place in the order, its faults and canonical JSON.

    ``calls``       (conv_id, call_id, tool, arguments): arguments is JSON text; a
                    value ``{"$result": "<call_id>"}`` takes another call's result.
    ``results``     (conv_id, call_id, turn, content); of several, the earliest counts.
    ``parameters``  (tool, name, kind, required): kind is a JSON type name.

    Returns (conv_id, step, call_id, tool, faults, json).  Sorting by step,
    then call_id, runs every call after its inputs; ``step`` is null on a
    cycle.  ``json`` has sorted keys and no spare spaces; a missing result is
    null.  Exact copies of a call count once; results without a call and calls
    without conv_id or call_id are left out.
    """
    calls = calls.select(*KEY, "tool", "arguments").dropna(subset=KEY).distinct()
    parsed = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    values = F.when(is_object, parsed.cast("map<string,variant>"))
    given = F.transform(
        F.map_entries(values),
        lambda e: F.struct(
            e["key"].alias("name"), _value_kind(e["value"]).alias("kind"), F.try_variant_get(e["value"], "$['$result']", "string").alias("needs")
        ),
    )
    calls = written(calls.withColumn("is_object", is_object).withColumn("given", F.coalesce(given, F.array().cast(GIVEN))), "tool-calls")
    needs = calls.select(*KEY, F.explode("given.needs").alias("needs")).dropna()
    order = call_order(calls, needs)
    tools = parameters.dropna(subset=["tool", "name"]).groupBy("tool").agg(F.collect_set(F.struct("name", "kind", "required")).alias("expected"))
    first = results.dropna(subset=KEY).groupBy(*KEY).agg(F.min(F.struct("turn", "content"))["content"].alias("content"))
    linked = calls.join(first, KEY, "left").join(order, KEY, "left").join(tools, "tool", "left")
    fits = lambda g, e: (g["name"] == e["name"]) & (
        g["needs"].isNotNull() | (g["kind"] == e["kind"]) | ((g["kind"] == "integer") & (e["kind"] == "number"))
    )
    named = lambda text, column: F.concat(F.lit(text), column)
    missing = F.filter("expected", lambda e: e["required"] & ~F.exists("given", lambda g: g["name"] == e["name"]))
    unknown = F.filter("given", lambda g: ~F.exists("expected", lambda e: g["name"] == e["name"]))
    wrong = F.filter(
        "given", lambda g: F.exists("expected", lambda e: g["name"] == e["name"]) & ~F.exists("expected", lambda e: fits(g, e))
    )
    faults = (
        F.when(F.col("expected").isNull(), F.array(F.lit("unknown tool")))
        .when(~F.col("is_object"), F.array(F.lit("arguments are no object")))
        .otherwise(
            F.array_sort(
                F.concat(
                    F.transform(missing, lambda e: named("missing ", e["name"])),
                    F.transform(unknown, lambda g: named("unknown ", g["name"])),
                    F.transform(wrong, lambda g: named("wrong type of ", g["name"])),
                )
            )
        )
    )
    # A variant keeps the keys of its objects sorted, so its text is canonical.
    canonical = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.lit("null"))
    json = F.concat(
        F.lit('{"arguments":'), canonical, F.lit(',"call_id":'), _json_text("call_id"), F.lit(',"result":'), _json_text("content"),
        F.lit(',"tool":'), _json_text("tool"), F.lit("}"),
    )
    return linked.select("conv_id", "step", "call_id", "tool", faults.alias("faults"), json.alias("json"))


def _json_text(name: str) -> F.Column:
    """A text column as a quoted JSON string, or null."""
    listed = F.to_json(F.array(name))
    return F.when(F.col(name).isNull(), "null").otherwise(F.substr(listed, F.lit(2), F.length(listed) - 2))
