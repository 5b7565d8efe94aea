"""A small template language for conversations, compiled to Python closures.

Templates consist of text, ``{{ expression }}`` and the tags ``for``/``endfor``, ``if``/``elif``/``else``/``endif`` and
``generation``/``endgeneration``; the last pair marks what a model is trained to write.  Expressions have names,
fields (``m.role``), quoted text, ``==``, ``!=``, ``and``, ``or``, ``not``, ``+``, parentheses and filters
(``text | escape``).  They can read only the values and filters handed in: there are no calls, attributes or imports.

A template is parsed into a syntax tree, constants are folded, and each node becomes a closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

Scope = dict[str, Any]
Filters = Mapping[str, Callable[[str], str]]

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|([A-Za-z_]\w*)|(==|!=|[()|+.]))""")


class TemplateError(ValueError):
    """A template that is not well formed, or a value that it asks for and does not get."""


@dataclass(frozen=True)
class Node:
    """``kind`` with a value, and the nodes it is made of."""

    kind: str
    value: Any = None
    parts: tuple[Node, ...] = ()


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str) -> None:
        self.tokens, at = [], 0
        while source[at:].strip():
            if not (m := _TOKENS.match(source, at)):
                raise TemplateError(f"cannot read {source[at:].strip()!r}")
            self.tokens.append(("text", m[1][1:-1]) if m[1] else ("name", m[2]) if m[2] else ("sign", m[3]))
            at = m.end()
        self.tokens.append(("end", ""))
        self.tokens.reverse()

    def take(self, *values: str) -> str | None:
        kind, value = self.tokens[-1]
        return self.tokens.pop()[1] if kind != "text" and value in values else None

    def name(self) -> str:
        kind, value = self.tokens.pop()
        if kind != "name":
            raise TemplateError(f"expected a name, found {value!r}")
        return value

    def whole(self) -> Node:
        node = self.either()
        if self.tokens[-1][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[-1][1]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", parts=(node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", parts=(node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", parts=(self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.joined()
        while sign := self.take("==", "!="):
            node = Node(sign, parts=(node, self.joined()))
        return node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("+", parts=(node, self.filtered()))
        return node

    def filtered(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a parenthesis is not closed")
        elif self.tokens[-1][0] == "text":
            node = Node("constant", self.tokens.pop()[1])
        else:
            node = Node("name", self.name())
        while sign := self.take(".", "|"):
            node = Node("field" if sign == "." else "filter", self.name(), (node,))
        return node


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    stack: list[tuple[str, Any, list[Node]]] = [("", None, [])]
    at = 0
    for m in [*_TAGS.finditer(source), None]:
        if text := source[at:m.start() if m else len(source)]:
            stack[-1][2].append(Node("constant", text))
        if not m:
            break
        at = m.end()
        if m[1] is not None:
            stack[-1][2].append(Node("write", parts=(_Expression(m[1]).whole(),)))
            continue
        tag, _, rest = m[2].strip().partition(" ")
        if tag == "for":
            item, _, values = rest.partition(" in ")
            stack.append(("for", (item.strip(), _Expression(values).whole()), []))
        elif tag == "if":
            stack.append(("if", [(_Expression(rest).whole(), branch := [])], branch))
        elif tag in ("elif", "else") and stack[-1][0] == "if":
            branches = stack.pop()[1]
            branches.append((_Expression(rest).whole() if tag == "elif" else Node("constant", True), branch := []))
            stack.append(("if", branches, branch))
        elif tag == "generation":
            stack.append(("generation", None, []))
        elif tag.startswith("end") and stack[-1][0] == tag[3:] != "":
            kind, value, body = stack.pop()
            if kind == "for":
                node = Node("for", value[0], (value[1], Node("all", parts=tuple(body))))
            elif kind == "if":
                node = Node("if", parts=tuple(x for test, part in value for x in (test, Node("all", parts=tuple(part)))))
            else:
                node = Node("generation", parts=tuple(body))
            stack[-1][2].append(node)
        else:
            raise TemplateError(f"unexpected tag {tag!r}")
    if len(stack) > 1:
        raise TemplateError(f"tag {stack[-1][0]!r} is not closed")
    return Node("all", parts=tuple(stack[0][2]))


_OPERATORS: dict[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: str(a) + str(b),
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a,
}


def fold(node: Node, filters: Filters) -> Node:
    """The same tree with constant expressions computed, dead branches gone and neighbouring text joined."""
    node = replace(node, parts=tuple(fold(p, filters) for p in node.parts))
    constant = bool(node.parts) and all(p.kind == "constant" for p in node.parts)
    if node.kind in _OPERATORS and constant:
        return Node("constant", _OPERATORS[node.kind](*(p.value for p in node.parts)))
    if node.kind == "filter" and constant and node.value in filters:
        return Node("constant", filters[node.value](str(node.parts[0].value)))
    if node.kind == "write" and constant:
        return Node("constant", str(node.parts[0].value))
    if node.kind == "if":
        kept: list[Node] = []
        for test, body in zip(node.parts[::2], node.parts[1::2], strict=True):
            if test.kind == "constant" and not test.value:
                continue
            kept += [test, body]
            if test.kind == "constant":
                break
        return kept[1] if kept and kept[0].kind == "constant" else Node("if", parts=tuple(kept))
    if node.kind in ("all", "generation"):
        parts: list[Node] = []
        for p in (q for part in node.parts for q in (part.parts if part.kind == "all" else (part,))):
            if parts and p.kind == parts[-1].kind == "constant":
                parts[-1] = Node("constant", parts[-1].value + p.value)
            else:
                parts.append(p)
        return replace(node, parts=tuple(parts))
    return node


class Output:
    """Rendered text and the spans that a model is trained to write."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _value(node: Node, filters: Filters) -> Callable[[Scope], Any]:
    """A closure that computes an expression."""
    parts = [_value(p, filters) for p in node.parts]
    if node.kind == "constant":
        return lambda scope: node.value
    if node.kind in ("name", "field"):
        holder = parts[0] if parts else lambda scope: scope

        def read(scope: Scope) -> Any:
            values = holder(scope)
            if not isinstance(values, dict) or node.value not in values:
                raise TemplateError(f"there is no {node.value!r}")
            return values[node.value]

        return read
    if node.kind == "filter":
        if node.value not in filters:
            raise TemplateError(f"there is no filter {node.value!r}")
        change = filters[node.value]
        return lambda scope: change(str(parts[0](scope)))
    if node.kind in ("and", "or"):
        stop = node.kind == "or"
        return lambda scope: first if bool(first := parts[0](scope)) == stop else parts[1](scope)
    operator = _OPERATORS[node.kind]
    return lambda scope: operator(*(p(scope) for p in parts))


def _writer(node: Node, filters: Filters) -> Callable[[Scope, Output], None]:
    """A closure that writes a part of a template."""
    if node.kind == "constant":
        return lambda scope, out: out.write(node.value)
    if node.kind == "write":
        value = _value(node.parts[0], filters)
        return lambda scope, out: out.write(str(value(scope)))
    if node.kind == "for":
        values, body = _value(node.parts[0], filters), _writer(node.parts[1], filters)

        def loop(scope: Scope, out: Output) -> None:
            for item in values(scope):
                body({**scope, node.value: item}, out)

        return loop
    if node.kind == "if":
        branches = [(_value(test, filters), _writer(body, filters)) for test, body in zip(node.parts[::2], node.parts[1::2], strict=True)]

        def choose(scope: Scope, out: Output) -> None:
            for test, body in branches:
                if test(scope):
                    return body(scope, out)

        return choose
    parts = [_writer(p, filters) for p in node.parts]

    def each(scope: Scope, out: Output) -> None:
        start = out.length
        for part in parts:
            part(scope, out)
        if node.kind == "generation":
            out.spans.append((start, out.length))

    return each


def compile_template(source: str, filters: Filters) -> Callable[[Scope], tuple[str, list[tuple[int, int]]]]:
    """A function from values to the rendered text and its generation spans."""
    write = _writer(fold(parse(source), filters), filters)

    def render(values: Scope) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(values, out)
        return "".join(out.pieces), out.spans

    return render
