"""A small, sandboxed template language for chat formats, compiled to Python closures.

Text is copied; `{{ value }}` inserts; `{% for x in list %}`, `{% if test %}`
with `elif` and `else`, and `{% generation %}`, which marks what a model learns
to write, all close with `end` and their name. Values are literals, names,
`a.b` or `a['b']`, joined by `+`, `==`, `!=`, `in`, `not`, `and`, `or`, and
passed through filters with `|`. There are no calls and no attributes of Python
objects: a template reads the data that it is given and nothing else.

A template is parsed to a syntax tree, constant parts are computed once, and
every node becomes a closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
TOKENS = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|\d+|[A-Za-z_]\w*|==|!=|[|+.()\[\]])|(\S))")
CONSTANTS = {"true": True, "false": False, "none": None}
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
BINARY: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: a in b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "+": lambda a, b: a + b,
}


class TemplateError(ValueError):
    """A template that does not follow the language."""


@dataclass
class Node:
    """One node of the syntax tree: its kind, a name or constant, and the nodes below."""

    kind: str
    value: Any = None
    below: list["Node"] = field(default_factory=list)


@dataclass
class Page:
    """What a rendering has written, and the places (from, to) that the model is to learn."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    learned: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class _Values:
    """Parses one expression."""

    def __init__(self, source: str) -> None:
        found = TOKENS.findall(source)
        if any(bad for _, bad in found):
            raise TemplateError(f"cannot read {source!r}")
        self._tokens, self._source = [t for t, _ in found] + [""], source

    def whole(self) -> Node:
        node = self._level(0)
        if self._tokens != [""]:
            raise TemplateError(f"cannot read {self._source!r} from {self._tokens[0]!r} on")
        return node

    def _take(self, *wanted: str) -> str:
        return self._tokens.pop(0) if self._tokens[0] in wanted else ""

    def _need(self, wanted: str) -> None:
        if not self._take(wanted):
            raise TemplateError(f"{wanted!r} is missing in {self._source!r}")

    def _level(self, level: int) -> Node:
        """Operators from the loosest to the tightest."""
        levels = (("or",), ("and",), ("not",), ("==", "!=", "in"), ("+",))
        if level == len(levels):
            return self._item()
        if levels[level] == ("not",):
            return Node("not", None, [self._level(level)]) if self._take("not") else self._level(level + 1)
        node = self._level(level + 1)
        while sign := self._take(*levels[level]):
            node = Node("binary", sign, [node, self._level(level + 1)])
        return node

    def _item(self) -> Node:
        token = self._tokens.pop(0)
        if token == "(":
            node = self._level(0)
            self._need(")")
        elif token[:1] in ("'", '"') and token:
            node = Node("constant", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S))
        elif token.isdigit():
            node = Node("constant", int(token))
        elif token.isidentifier():
            node = Node("constant", CONSTANTS[token]) if token in CONSTANTS else Node("name", token)
        else:
            raise TemplateError(f"a value is missing in {self._source!r}")
        while sign := self._take(".", "[", "|"):
            if sign == "[":
                node = Node("item", None, [node, self._level(0)])
                self._need("]")
            else:
                name = self._tokens.pop(0)
                if not name.isidentifier():
                    raise TemplateError(f"a name is missing after {sign!r} in {self._source!r}")
                node = Node("filter", name, [node]) if sign == "|" else Node("item", None, [node, Node("constant", name)])
        return node


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    pieces = TAGS.split(source)

    def block(*ends: str) -> tuple[Node, str]:
        node = Node("block")
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                node.below.append(Node("write", None, [_Values(piece[2:-2]).whole()]))
            elif piece.startswith("{%"):
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in ends:
                    return node, piece[2:-2].strip()
                node.below.append(statement(word, rest))
            elif piece:
                node.below.append(Node("write", None, [Node("constant", piece)]))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return node, ""

    def statement(word: str, rest: str) -> Node:
        if word == "for" and (m := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
            return Node("for", m[1], [_Values(m[2]).whole(), block("endfor")[0]])
        if word == "if":
            then, end = block("elif", "else", "endif")
            word, _, more = end.partition(" ")
            other = statement("if", more) if word == "elif" else block("endif")[0] if word == "else" else Node("block")
            return Node("if", None, [_Values(rest).whole(), then, other])
        if word == "generation":
            return Node("generation", None, [block("endgeneration")[0]])
        raise TemplateError(f"unknown statement {word!r}")

    return block()[0]


def fold(node: Node, filters: dict[str, Callable[[Any], Any]]) -> Node:
    """The same tree with constant parts computed: values, tests, and neighbouring texts as one."""
    below = [fold(n, filters) for n in node.below]
    fixed = bool(below) and all(n.kind == "constant" for n in below)
    if node.kind in ("binary", "not", "filter", "item") and fixed:
        return Node("constant", _value(Node(node.kind, node.value, below), filters)({}))
    if node.kind == "if" and below[0].kind == "constant":
        return below[1] if below[0].value else below[2]
    if node.kind == "block":
        joined: list[Node] = []
        for n in (m for b in below for m in (b.below if b.kind == "block" else [b])):
            if joined and all(x.kind == "write" and x.below[0].kind == "constant" for x in (n, joined[-1])):
                n = Node("write", None, [Node("constant", _text(joined.pop().below[0].value) + _text(n.below[0].value))])
            joined.append(n)
        below = joined
    return Node(node.kind, node.value, below)


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _value(node: Node, filters: dict[str, Callable[[Any], Any]]) -> Callable[[dict[str, Any]], Any]:
    """The closure that computes an expression from the names in scope."""
    parts = [_value(n, filters) for n in node.below]
    if node.kind == "constant":
        return lambda names: node.value
    if node.kind == "name":
        return lambda names: names.get(node.value)
    if node.kind == "not":
        return lambda names: not parts[0](names)
    if node.kind == "filter":
        if node.value not in filters:
            raise TemplateError(f"unknown filter {node.value!r}")
        change = filters[node.value]
        return lambda names: change(parts[0](names))
    if node.kind == "item":
        def item(names: dict[str, Any]) -> Any:
            whole, key = parts[0](names), parts[1](names)
            if isinstance(whole, dict):
                return whole.get(key)
            return whole[key] if isinstance(whole, list | str) and isinstance(key, int) and key < len(whole) else None
        return item
    if node.value in ("and", "or"):
        first, second = parts
        return (lambda names: first(names) and second(names)) if node.value == "and" else (lambda names: first(names) or second(names))
    apply = BINARY[node.value]
    return lambda names: apply(parts[0](names), parts[1](names))


def _writer(node: Node, filters: dict[str, Callable[[Any], Any]]) -> Callable[[dict[str, Any], Page], None]:
    """The closure that writes a statement to the page."""
    if node.kind == "write":
        if node.below[0].kind == "constant":
            text = _text(node.below[0].value)
            return lambda names, page: page.write(text)
        value = _value(node.below[0], filters)
        return lambda names, page: page.write(_text(value(names)))
    if node.kind == "block":
        steps = [_writer(n, filters) for n in node.below]

        def block(names: dict[str, Any], page: Page) -> None:
            for step in steps:
                step(names, page)
        return block
    if node.kind == "generation":
        inner = _writer(node.below[0], filters)

        def learned(names: dict[str, Any], page: Page) -> None:
            start = page.length
            inner(names, page)
            page.learned.append((start, page.length))
        return learned
    value = _value(node.below[0], filters)
    bodies = [_writer(n, filters) for n in node.below[1:]]
    if node.kind == "if":
        return lambda names, page: bodies[0 if value(names) else 1](names, page)

    def loop(names: dict[str, Any], page: Page) -> None:
        items = list(value(names) or [])
        for n, item in enumerate(items):
            place = {"index0": n, "first": n == 0, "last": n == len(items) - 1}
            bodies[0]({**names, node.value: item, "loop": place}, page)
    return loop


def compile_template(source: str, filters: dict[str, Callable[[Any], Any]]) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function from names to the rendered text and the places in it that the model is to learn."""
    write = _writer(fold(parse(source), filters), filters)

    def render(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        page = Page()
        write(names, page)
        return "".join(page.parts), page.learned
    return render
