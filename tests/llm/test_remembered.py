"""Memories of a worker stay within one bound."""

from __future__ import annotations

from starloom.llm import remembered
from starloom.llm.remembered import Remembered


def test_memories_are_bounded_together(monkeypatch):
    monkeypatch.setattr(remembered, "BYTES_KEPT", 50_000)
    calls = []
    first = Remembered(lambda key: calls.append(key) or key.upper())
    second = Remembered(lambda key: key * 2)
    assert [first["a"], first["a"], first["x" * 200]] == ["A", "A", "X" * 200]
    assert calls == ["a", "x" * 200]
    assert list(first) == ["a"]
    for i in range(5000):
        assert second[f"{i}"] == f"{i}{i}"
        assert len(first) + len(second) < 400
    assert not first
