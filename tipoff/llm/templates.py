"""A compiler for chat templates.

A template is text with ``{{ expression }}`` and ``{% statement %}`` marks:
``for name in expression``, ``if``, ``elif``, ``else``, ``generation`` and the
matching ``end...``. Expressions know constants, names, members, comparisons,
``and``, ``or``, ``not``, ``+`` and filters (``value | name``); nothing else is
accepted, so a template can neither call code nor reach Python's objects.

The source becomes a syntax tree, constant parts are folded, and the rest is
turned into nested Python closures once; rendering only runs those.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

_MARK = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)


class TemplateError(ValueError):
    """The template is malformed or uses something that is not allowed."""


@dataclass
class Output:
    """Rendered pieces, and the spans that a model is meant to generate."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)


@dataclass
class Value:
    """A compiled expression; ``constant`` once it needs no names."""

    get: Callable[[dict], object]
    constant: bool = False


def _folded(get: Callable[[dict], object], *parts: Value) -> Value:
    if all(p.constant for p in parts):
        result = get({})
        return Value(lambda scope: result, True)
    return Value(get)


def _text(value: object) -> str:
    return "" if value is None else str(value)


class Template:
    """``source`` compiled for repeated rendering with ``filters``."""

    def __init__(self, source: str, filters: Mapping[str, Callable[[str], str]] | None = None) -> None:
        self.filters = dict(filters or {})
        self.tokens = self._tokens(source)
        self.run, end = self._block(())
        if end:
            raise TemplateError(f"unexpected {end}")

    def render(self, **names) -> tuple[str, list[tuple[int, int]]]:
        """The text and its generated spans, as code point positions."""
        out = Output()
        self.run(names, out)
        return "".join(out.pieces), out.spans

    @staticmethod
    def _tokens(source: str) -> list[tuple[str, str]]:
        tokens, at = [], 0
        for m in _MARK.finditer(source):
            tokens.append(("text", source[at : m.start()]))
            tokens.append(("value", m[1].strip()) if m[1] is not None else ("statement", m[2].strip()))
            at = m.end()
        tokens.append(("text", source[at:]))
        return [t for t in tokens if t != ("text", "")][::-1]

    def _block(self, ends: tuple[str, ...]) -> tuple[Callable[[dict, Output], None], str]:
        """Everything up to a statement that starts with one of ``ends``."""
        steps: list[Callable[[dict, Output], None] | str] = []

        def constant(piece: str) -> None:
            if steps and isinstance(steps[-1], str):
                steps[-1] += piece
            else:
                steps.append(piece)

        ended = ""
        while self.tokens:
            kind, content = self.tokens.pop()
            if kind == "text":
                constant(content)
            elif kind == "value":
                value = self._expression(content)
                if value.constant:
                    constant(_text(value.get({})))
                else:
                    steps.append(lambda scope, out, get=value.get: out.write(_text(get(scope))))
            elif content.split(" ", 1)[0] in ends:
                ended = content
                break
            else:
                steps.append(self._statement(content))
        if ends and not ended:
            raise TemplateError(f"missing {ends[-1]}")
        compiled = [(lambda scope, out, s=s: out.write(s)) if isinstance(s, str) else s for s in steps]

        def run(scope: dict, out: Output) -> None:
            for step in compiled:
                step(scope, out)

        return run, ended

    def _statement(self, content: str) -> Callable[[dict, Output], None]:
        word, _, rest = content.partition(" ")
        if word == "for":
            return self._loop(rest)
        if word == "if":
            return self._choice(rest)
        if word == "generation":
            body, _ = self._block(("endgeneration",))

            def generate(scope: dict, out: Output) -> None:
                start = out.length
                body(scope, out)
                out.spans.append((start, out.length))

            return generate
        raise TemplateError(f"unknown statement: {content}")

    def _loop(self, rest: str) -> Callable[[dict, Output], None]:
        name, _, source = rest.partition(" in ")
        if not name.strip().isidentifier():
            raise TemplateError(f"bad loop: {rest}")
        items, name = self._expression(source), name.strip()
        body, _ = self._block(("endfor",))

        def loop(scope: dict, out: Output) -> None:
            rows = list(items.get(scope) or ())
            for i, item in enumerate(rows):
                place = {"index": i + 1, "first": i == 0, "last": i == len(rows) - 1}
                body({**scope, name: item, "loop": place}, out)

        return loop

    def _choice(self, condition: str) -> Callable[[dict, Output], None]:
        branches = []
        while True:
            test = self._expression(condition) if condition else Value(lambda scope: True, True)
            body, end = self._block(("elif", "else", "endif") if condition else ("endif",))
            if not test.constant or test.get({}):
                branches.append((test.get, body))
            if end == "endif":
                break
            condition = end.removeprefix("elif").strip() if end.startswith("elif") else ""

        def choose(scope: dict, out: Output) -> None:
            for test, body in branches:
                if test(scope):
                    body(scope, out)
                    return

        return choose

    def _expression(self, source: str) -> Value:
        try:
            return self._compile(ast.parse(source.strip(), mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"bad expression: {source}") from error

    def _compile(self, node: ast.expr) -> Value:
        match node:
            case ast.Constant(value=value) if isinstance(value, str | int | bool | None):
                return Value(lambda scope: value, True)
            case ast.Name(id=name):
                return Value(lambda scope: scope.get(name))
            case ast.Attribute(value=owner, attr=name) | ast.Subscript(value=owner, slice=ast.Constant(value=name)):
                part = self._compile(owner)
                return _folded(lambda scope: _member(part.get(scope), name), part)
            case ast.UnaryOp(op=ast.Not(), operand=operand):
                part = self._compile(operand)
                return _folded(lambda scope: not part.get(scope), part)
            case ast.BoolOp(op=op, values=values):
                parts, every = [self._compile(v) for v in values], isinstance(op, ast.And)
                test = all if every else any
                return _folded(lambda scope: test(p.get(scope) for p in parts), *parts)
            case ast.Compare(left=left, ops=[ast.Eq() | ast.NotEq() as op], comparators=[right]):
                a, b, same = self._compile(left), self._compile(right), isinstance(op, ast.Eq)
                return _folded(lambda scope: (a.get(scope) == b.get(scope)) is same, a, b)
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                a, b = self._compile(left), self._compile(right)
                return _folded(lambda scope: _text(a.get(scope)) + _text(b.get(scope)), a, b)
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in self.filters:
                part, change = self._compile(left), self.filters[name]
                return _folded(lambda scope: change(_text(part.get(scope))), part)
        raise TemplateError(f"not allowed: {ast.unparse(node)}")


def _member(owner: object, name: object) -> object:
    """A member of a mapping; other objects have none."""
    return owner.get(name) if isinstance(owner, Mapping) else None
