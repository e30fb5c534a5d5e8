"""Generated JSON lines parsed by the library and by a plain-Python reading of
the same rules must agree. All lines here are made up by the generator; many
are deliberately broken."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowsmith.operators.validation import validated_lines
from rowsmith.sources.json_lines import user_records

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**70), 2**70),
    st.integers(-5, 200),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=12),
    st.sampled_from(["17", "28", "", "  Ann ", "é", "é", "😀", "a,b", "x\ny"]),
)
values = st.one_of(scalars, st.lists(st.text(max_size=4), max_size=3), st.dictionaries(st.text(max_size=3), st.integers(), max_size=2))
keys = st.sampled_from(["id", "name", "age", "email", "tags", "Name", "AGE"])
objects = st.dictionaries(keys, values, max_size=5)


@st.composite
def lines(draw):
    obj = draw(objects)
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()), separators=draw(st.sampled_from([(",", ":"), (", ", ": "), (" ,", " :  ")])))
    kind = draw(st.sampled_from(["ok", "ok", "ok", "cut", "comma", "array", "blank", "spaces"]))
    if kind == "cut" and len(text) > 2:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif kind == "comma" and obj:
        text = text[:-1] + ",}"
    elif kind == "array":
        text = json.dumps(list(obj.values()))
    elif kind == "blank":
        text = draw(st.sampled_from(["", " ", "\t", "  \t "]))
    elif kind == "spaces":
        text = "  " + text + "\t"
    return text


def _int_in(v, lo, hi):
    return v if type(v) is int and lo <= v <= hi else None


def expected(line):
    """The rules, read directly: None for a blank line, else (record, reason)."""
    if line.strip(" \t\r\n") == "":
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None, None, None), "malformed"
    age = _int_in(obj.get("age"), LONG_MIN, LONG_MAX)
    id_ = _int_in(obj.get("id"), LONG_MIN, LONG_MAX)
    name = obj.get("name") if isinstance(obj.get("name"), str) else None
    if id_ is None or not INT_MIN <= id_ <= INT_MAX:
        reason = "bad_id"
    elif obj.get("age") is not None and age is None:
        reason = "bad_age"
    elif obj.get("name") is not None and name is None:
        reason = "bad_name"
    else:
        reason = None
    return (age, id_, name), reason


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(lines(), min_size=1, max_size=60))
def test_parsing_matches_the_rules(spark, texts):
    rows = [(i, "f.jsonl", i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string")
    want = {i: expected(t) for i, t in enumerate(texts)}
    got_records = {r.line_id: (r.age, r.id, r.name) for r in user_records(df).collect()}
    got_reasons = {r.line_id: r.reason for r in validated_lines(df).collect()}
    assert set(got_records) == {i for i, w in want.items() if w is not None}
    for i, w in want.items():
        if w is None:
            continue
        assert got_records[i] == w[0], (texts[i], got_records[i], w[0])
        assert got_reasons[i] == w[1], (texts[i], got_reasons[i], w[1])
