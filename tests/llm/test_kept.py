"""A worker keeps one step's objects at a time."""

from pitwall.llm.kept import keep, release


def test_one_thing_is_kept_until_another_comes():
    release()
    first = keep("a", dict)
    assert keep("a", dict) is first
    keep("b", list)
    assert keep("a", dict) is not first
    release()
    assert keep("b", dict) == {}
