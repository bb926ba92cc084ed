"""Chat formatting: calls meet their results, chains are ordered, arguments checked, JSON is canonical."""

from tarmac.llm.chat import format_chat

COLUMNS = "conv_id long, turn int, role string, text string, call_id string, tool string, uses string, arguments string"


def test_linking(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "user", 'say "hi"', None, None, None, None),
        (1, 1, "call", None, "a", "add", None, '{"y": 2.5, "x": 1}'),
        (1, 1, "call", None, "b", "add", "a", '{"x": "1", "y": 2}'),
        (1, 1, "call", None, "c", "add", "b", '{"x":1,"y":2}'),
        (1, 2, "result", "3.5", "a", None, None, None),
        (1, 2, "result", "again", "a", None, None, None),
        (1, 2, "result", "lost", "z", None, None, None),
        (1, 3, "call", None, "p", "add", "q", '{"x":1,"y":2}'),
        (1, 3, "call", None, "q", "add", "p", '{"x":1,"y":2}'),
        (1, 4, "call", None, "n", "none", None, "no json"),
        (1, 5, "call", None, None, "add", None, "{}"),
        (None, None, None, None, None, None, None, None),
    ]
    tools = spark.createDataFrame([("add", {"x": "integer", "y": "number"})], "tool string, parameters map<string,string>")
    messages = spark.createDataFrame(rows, COLUMNS)
    got = format_chat(messages, tools).collect()
    by_call = {r.call_id: (r.status, r.level) for r in got if r.status not in ("message", "repeated identifier", "no identifier")}
    assert by_call == {
        "a": ("linked", 1), "b": ("invalid arguments", 2), "c": ("no result", 3), "z": ("result without call", 1),
        "p": ("circular", 1), "q": ("circular", 1), "n": ("unknown tool", 1),
    }
    json = {r.call_id: r.json for r in got if r.status != "repeated identifier"}
    assert json["a"] == '{"arguments":{"x":1,"y":2.5},"id":"a","result":"3.5","role":"tool","tool":"add"}'
    assert '{"content":"say \\"hi\\"","role":"user"}' in [r.json for r in got]
    assert sorted(r.status for r in got if r.level is None) == ["no identifier", "repeated identifier"]
    assert len(got) == len(rows) - 1  # one result is in its call's row
    assert format_chat(messages.limit(0), tools).count() == 0


def test_repeated_and_unnamed_rows_keep_their_content(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 1, "call", None, "call_1", "add", None, '{"x": 1}'),
        (1, 2, "result", "one", "call_1", None, None, None),
        (1, 3, "call", None, "call_1", "add", None, '{"y": 3, "x": 2}'),
        (1, 3, "call", None, "call_1", "add", None, '{"y": 3, "x": 2}'),
        (1, 4, "result", "two", "call_1", None, None, None),
        (1, 5, "call", None, None, "add", None, '{"x": 5}'),
        (1, 6, "result", "six", None, None, None, None),
    ]
    tools = spark.createDataFrame([("add", {"x": "integer"})], "tool string, parameters map<string,string>")
    got = format_chat(spark.createDataFrame(rows, COLUMNS), tools).collect()
    again = '{"arguments":{"x":2,"y":3},"id":"call_1","role":"tool","tool":"add"}'
    assert sorted((r.turn, r.status, r.json) for r in got) == [
        (1, "linked", '{"arguments":{"x":1},"id":"call_1","result":"one","role":"tool","tool":"add"}'),
        (3, "repeated identifier", again),
        (3, "repeated identifier", again),
        (4, "repeated identifier", '{"arguments":null,"id":"call_1","result":"two","role":"tool"}'),
        (5, "no identifier", '{"arguments":{"x":5},"role":"tool","tool":"add"}'),
        (6, "no identifier", '{"arguments":null,"result":"six","role":"tool"}'),
    ]


def test_malformed_arguments_are_invalid(spark):
    # Tool calls made up for the test, with text that is no single JSON object.
    arguments = {
        "good": ' {"x": 1} ', "twice": '{"x":1,"x":2}', "more": '{"x":1} trailing', "closed": '{"x":1}} trailing', "two": '{"x":1},"y":{"x":1}',
        "list": '[{"x":1}]', "text": '"x"', "none": None, "empty": "", "open": '{"x":1', "long": '{"x":1,"y":"' + "a" * 200_000 + '"}',
    }
    calls = spark.createDataFrame([(1, 1, "call", None, name, "add", None, text) for name, text in arguments.items()], COLUMNS)
    tools = spark.createDataFrame([("add", {"x": "integer"})], "tool string, parameters map<string,string>")
    got = {r.call_id: (r.status, '"arguments":{"x":1}' in r.json) for r in format_chat(calls, tools).collect()}
    assert got == {name: ("invalid arguments", False) for name in arguments} | {"good": ("no result", True)}
