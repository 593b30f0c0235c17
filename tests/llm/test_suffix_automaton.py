"""Matches of the suffix automaton against a search for each string."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from orderlens.llm.suffix_automaton import SuffixAutomaton

STRINGS = st.text("abc", max_size=6).map(str.encode)


@given(st.lists(STRINGS, max_size=12, unique=True), st.text("abcd", max_size=30).map(str.encode))
def test_matches_equal_a_search_for_each_string(strings, text):
    expected = [(end, len(s), i) for i, s in enumerate(strings) if s for end in range(len(s), len(text) + 1) if text[end - len(s) : end] == s]
    found = list(SuffixAutomaton({s: i for i, s in enumerate(strings)}).matches(text))
    assert found == sorted(expected, key=lambda m: (m[0], -m[1]))
