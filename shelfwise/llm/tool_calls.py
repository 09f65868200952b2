"""Tool calls of chats: linked to their results, put in order, checked and serialised.

Calls and results meet in a join on their identifier. A call may use the
result of an earlier one; following those references gives every call its
depth, and depth and turn together order the chat so that nothing is used
before it exists. Arguments are checked against the tool's parameters, and
each message becomes one line of canonical JSON: sorted keys, no spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import written


def _canonical(**fields: Column) -> Column:
    """A JSON object with sorted keys and without spaces; null fields are written as null."""
    return F.to_json(F.struct(*[fields[name].alias(name) for name in sorted(fields)]), {"ignoreNullFields": "false"})


def call_order(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, depth, ready_turn)`` for each distinct call.

    ``depth`` is the number of calls that a call builds on, one by one through
    ``uses_call``; ``ready_turn`` is the latest turn among them and itself. A
    reference to an unknown call counts as none. Both are null for calls that
    build on themselves. References are followed in doubling steps, so a chain
    of n calls takes about log2(n) joins.
    """
    known = calls.groupBy("conv_id", "call_id").agg(F.min("turn").alias("ready_turn"), F.min("uses_call").alias("next"))
    names = known.select("conv_id", F.col("call_id").alias("next"), F.lit(1).alias("depth"))
    state = known.join(names, ["conv_id", "next"], "left").select(
        "conv_id", "call_id", "ready_turn", F.coalesce("depth", F.lit(0)).cast("long").alias("depth"),
        F.when(F.col("depth").isNotNull(), F.col("next")).alias("next"))
    state = written(state, "call-order")
    open_calls, reach = state.where("next is not null").count(), 1
    while open_calls and reach <= open_calls:
        ahead = state.select("conv_id", F.col("call_id").alias("next"), F.col("depth").alias("more"),
                             F.col("ready_turn").alias("later"), F.col("next").alias("beyond"))
        state = state.join(ahead, ["conv_id", "next"], "left").select(
            "conv_id", "call_id", F.greatest("ready_turn", "later").alias("ready_turn"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("beyond").alias("next"))
        state = written(state, "call-order")
        open_now = state.where("next is not null").count()
        if not open_now:
            break
        reach *= 2
    ended = F.col("next").isNull()
    return state.select("conv_id", "call_id", F.when(ended, F.col("depth")).alias("depth"),
                        F.when(ended, F.col("ready_turn")).alias("ready_turn"))


def argument_problems(arguments: Column, types: Column, required: Column) -> Column:
    """What is wrong with a call's ``arguments`` (a variant), as a sorted array of short texts; empty if nothing.

    ``types`` maps the tool's parameters to string, integer, number, boolean,
    array or object, and is null for an unknown tool.
    """
    given = F.try_variant_get(arguments, "$", "map<string,variant>")

    def kind(value: Column) -> Column:
        stored = F.schema_of_variant(value)
        return (F.when(stored == "STRING", "string").when(stored == "BIGINT", "integer").when(stored == "BOOLEAN", "boolean")
                .when(stored.startswith("DECIMAL") | stored.isin("DOUBLE", "FLOAT"), "number")
                .when(stored.startswith("ARRAY"), "array").when(stored.startswith("OBJECT"), "object").otherwise("null"))

    def fits(name: Column, value: Column) -> Column:
        wanted = F.element_at(types, name)
        return (kind(value) == wanted) | ((wanted == "number") & (kind(value) == "integer"))

    names = F.map_keys(given)
    missing = F.transform(F.array_except(required, names), lambda n: F.concat(F.lit("missing "), n))
    surplus = F.transform(F.array_except(names, F.map_keys(types)), lambda n: F.concat(F.lit("unexpected "), n))
    known = F.map_filter(given, lambda n, v: F.map_contains_key(types, n))
    wrong = F.transform(F.map_keys(F.map_filter(known, lambda n, v: ~fits(n, v))), lambda n: F.concat(
        n, F.lit(" is not "), F.element_at(types, n)))
    return (F.when(types.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull(), F.array(F.lit("arguments are not an object")))
            .otherwise(F.array_sort(F.concat(missing, surplus, wrong))))


def _number_calls(calls: DataFrame) -> DataFrame:
    """Each distinct call with a ``row`` of its own and its place ``nth`` among the ``shared`` calls of its identifier."""
    calls = calls.select("conv_id", "turn", "call_id", "uses_call", "tool", "arguments").distinct()
    same = Window.partitionBy("conv_id", "call_id")
    named = calls.where("call_id is not null").withColumn("shared", F.count(F.lit(1)).over(same)).withColumn(
        "nth", F.row_number().over(same.orderBy("turn", "tool", "arguments", "uses_call")))
    unnamed = calls.where("call_id is null and (tool is not null or arguments is not null)")
    numbered = named.unionByName(unnamed.withColumns({"shared": F.lit(0).cast("long"), "nth": F.lit(0)}))
    return written(numbered.withColumn("row", F.monotonically_increasing_id()), "calls")


def _references(calls: DataFrame) -> DataFrame:
    """``calls`` for ``call_order``, named by ``row``: a shared identifier means its latest call so far, or else its next."""
    none = F.lit(None).cast("long")
    # At one turn, a call comes before those that use it, but not before itself.
    uses = calls.where("uses_call is not null").select(
        "conv_id", F.col("uses_call").alias("name"), "turn", F.when(F.col("uses_call") == F.col("call_id"), 0).otherwise(2).alias("place"),
        F.lit(0).alias("nth"), none.alias("target"), "row")
    targets = calls.where("call_id is not null").select(
        "conv_id", F.col("call_id").alias("name"), "turn", F.lit(1).alias("place"), "nth", F.col("row").alias("target"), none.alias("row"))
    order = Window.partitionBy("conv_id", "name").orderBy("turn", "place", "nth")
    before = F.last("target", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("target", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    found = uses.unionByName(targets).withColumn("used", F.coalesce(before, after)).where("row is not null").select("row", "used")
    return calls.join(found, "row", "left").select("conv_id", "turn", F.col("row").alias("call_id"), F.col("used").alias("uses_call"))


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """The chats as rows ``conv_id, turn, step, kind, call_id, problems, line``.

    Takes ``messages (conv_id, turn, role, text)``, ``calls (conv_id, turn,
    call_id, uses_call, tool, arguments)``, ``results (conv_id, call_id,
    content)`` and ``parameters (tool, parameter, type, required)``. ``line``
    is a message, a call or a result in canonical JSON. Sorted by turn and
    step, a conversation's lines are in order: a turn's message, then its
    calls by depth, each followed by its result.

    Every message gives a line; a null text or role is written as null. Every
    distinct call gives one line, and one more for its result. Calls that
    share an identifier have the problem "shared identifier" and get its
    results in order: by turn if ``results`` has a column ``turn``, then by
    text. Calls and results without one have the problem "no identifier";
    rows without any content are none. Of several results for an identifier
    with one call the smallest text is taken; a call without one has
    the problem "no result", a result without a call is the kind "orphan",
    and calls that build on themselves have the problem "circular" and stand
    at their own turn. Arguments that are not JSON are written as the string
    they are. A conversation may hold any share of the rows: none is gathered.
    """
    keys = ["conv_id", "call_id", "nth"]
    calls = _number_calls(calls)
    order = call_order(_references(calls)).select(F.col("call_id").alias("row"), "depth", "ready_turn")
    timed = ["turn"] if "turn" in results.columns else []
    results = results.select("conv_id", "call_id", "content", *timed)
    results = results.distinct() if timed else results
    single = calls.where("shared = 1").select("conv_id", "call_id", F.lit(True).alias("single"))
    nth = F.row_number().over(Window.partitionBy("conv_id", "call_id").orderBy(*timed, "content"))
    answers = results.where("call_id is not null").withColumn("nth", nth).join(single, ["conv_id", "call_id"], "left")
    answers = answers.withColumn("nth", F.when(F.col("single"), 1).otherwise(F.col("nth"))).groupBy(*keys).agg(
        F.min("content").alias("content"), F.lit(True).alias("answered"))
    unnamed = results.where("call_id is null and content is not null").select(
        "conv_id", "call_id", F.lit(-1).alias("nth"), "content", F.lit(True).alias("answered"))
    answers = answers.unionByName(unnamed)
    declared = parameters.where("tool is not null and parameter is not null").groupBy("tool", "parameter").agg(
        F.min("type").alias("type"), F.max("required").alias("required"))
    tools = declared.groupBy("tool").agg(
        F.map_from_entries(F.collect_list(F.struct("parameter", "type"))).alias("types"),
        F.collect_list(F.when(F.col("required"), F.col("parameter"))).alias("required"))

    parsed = F.try_parse_json("arguments")
    linked = calls.join(answers, keys, "full").join(order, "row", "left").join(tools, "tool", "left")
    is_call = F.col("row").isNotNull()
    no_name = F.when(F.col("call_id").isNull(), F.array(F.lit("no identifier")))
    problems = F.concat(
        argument_problems(parsed, F.col("types"), F.col("required")),
        F.when(F.col("answered").isNull(), F.array(F.lit("no result"))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("depth").isNull(), F.array(F.lit("circular"))).otherwise(F.array().cast("array<string>")),
        F.coalesce(no_name, F.when(F.col("shared") > 1, F.array(F.lit("shared identifier"))), F.array().cast("array<string>")))
    arguments = F.coalesce(parsed, F.to_variant_object(F.array("arguments")))
    call_line = _canonical(arguments=F.when(parsed.isNotNull(), parsed).otherwise(F.try_variant_get(arguments, "$[0]", "variant")),
                           id=F.col("call_id"), name=F.col("tool"), role=F.lit("assistant"), type=F.lit("tool_call"))
    result_line = _canonical(content=F.col("content"), role=F.lit("tool"), tool_call_id=F.col("call_id"))
    row = lambda step, kind, problems, line: F.struct(
        step.cast("long").alias("step"), F.lit(kind).alias("kind"), problems.alias("problems"), line.alias("line"))
    none = F.lit(None).cast("array<string>")
    at = 2 * F.coalesce("depth", F.lit(0))
    events = F.when(is_call & F.col("answered").isNotNull(), F.array(
        row(at + 1, "call", problems, call_line), row(at + 2, "result", none, result_line))).when(
        is_call, F.array(row(at + 1, "call", problems, call_line))).otherwise(
        F.array(row(F.lit(None), "orphan", no_name, result_line)))
    told = linked.select("conv_id", F.coalesce("ready_turn", "turn").alias("turn"), "call_id", F.explode(events).alias("event"))
    told = told.select("conv_id", "turn", "event.step", "event.kind", "call_id", "event.problems", "event.line")
    said = messages.select("conv_id", "turn", F.lit(0).cast("long").alias("step"), F.lit("message").alias("kind"),
                           F.lit(None).cast("string").alias("call_id"), none.alias("problems"),
                           _canonical(content=F.col("text"), role=F.col("role")).alias("line"))
    return said.unionByName(told)
