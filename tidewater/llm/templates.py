"""A small, safe template language for conversations, compiled to Python closures.

::

    {% for m in messages %}<|turn|>{{ m.role | escape }}<|says|>
    {%- if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}
    {%- else %}{{ m.text | escape }}{% endif %}<|end|>{% endfor %}

``{{ }}`` prints a value, ``{% %}`` holds ``for``, ``if``, ``elif``, ``else`` and
``generation``; what is printed inside ``generation`` is text a model shall learn to write.
``{%-`` and ``-%}`` strip white space on that side. Expressions know strings, integers, true,
false, names, ``a.b`` (a key of a mapping, nothing else), ``==``, ``!=``, ``+``, ``not``,
``and``, ``or``, parentheses and the filters given. Templates cannot call or import anything.
Parts that depend on no name are worked out when compiling. Rendering is lazy: messages may
be any iterable, and text comes out as it is made.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

Scope = dict[str, object]
Value = Callable[[Scope], object]
Part = Callable[[Scope], Iterator[tuple[str, bool]]]

_TAG = re.compile(r"(\s*\{%-|\{%|\s*\{\{-|\{\{)(.*?)(-%\}\s*|%\}|-\}\}\s*|\}\})", re.S)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[().|+]))")
_WORDS = {"and", "or", "not", "in", "true", "false"}


class TemplateError(ValueError):
    """The template is not well formed."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A function of other expressions; ``lazy`` ones get them unevaluated."""

    function: Callable
    arguments: tuple
    lazy: bool = False


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _key(value: object, name: str) -> object:
    if not isinstance(value, dict):
        raise TemplateError(f"no mapping to take {name!r} from")
    return value.get(name)


def _add(a: object, b: object) -> object:
    return a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b)


def _and(scope: Scope, a: Value, b: Value) -> object:
    return a(scope) and b(scope)


def _or(scope: Scope, a: Value, b: Value) -> object:
    return a(scope) or b(scope)


def _fold(node: Apply) -> Apply | Constant:
    """Work out what depends on constants only."""
    if all(isinstance(a, Constant) for a in node.arguments):
        return Constant(_value(node)({}))
    return node


def _value(node: Constant | Name | Apply) -> Value:
    if isinstance(node, Constant):
        return lambda scope, value=node.value: value
    if isinstance(node, Name):
        return lambda scope, name=node.name: scope.get(name)
    arguments = [_value(a) for a in node.arguments]
    if node.lazy:
        return lambda scope: node.function(scope, *arguments)
    return lambda scope: node.function(*(a(scope) for a in arguments))


class _Expression:
    """Reads one expression; looser operators call tighter ones."""

    def __init__(self, source: str, filters: dict[str, Callable[[str], str]]) -> None:
        self.source, self.filters = source, filters
        self.tokens: list[tuple[str, str]] = []
        at = 0
        while source[at:].strip():
            if not (m := _TOKEN.match(source, at)):
                raise TemplateError(f"cannot read {source[at:]!r}")
            kind = ("text", "number", "name", "sign")[m.lastindex - 1]
            self.tokens.append(("sign" if m[m.lastindex] in _WORDS else kind, m[m.lastindex]))
            at = m.end()
        self.at = 0

    def read(self) -> Constant | Name | Apply:
        node = self._either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r} in {self.source!r}")
        return node

    def _next(self, *signs: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] == "sign" and self.tokens[self.at][1] in signs:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def _either(self):
        node = self._both()
        while self._next("or"):
            node = _fold(Apply(_or, (node, self._both()), lazy=True))
        return node

    def _both(self):
        node = self._negated()
        while self._next("and"):
            node = _fold(Apply(_and, (node, self._negated()), lazy=True))
        return node

    def _negated(self):
        if self._next("not"):
            return _fold(Apply(lambda v: not v, (self._negated(),)))
        node = self._sum()
        while sign := self._next("==", "!="):
            same = sign == "=="
            node = _fold(Apply(lambda a, b, same=same: (a == b) is same, (node, self._sum())))
        return node

    def _sum(self):
        node = self._filtered()
        while self._next("+"):
            node = _fold(Apply(_add, (node, self._filtered())))
        return node

    def _filtered(self):
        node = self._single()
        while self._next("|"):
            name = self._name()
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            node = _fold(Apply(lambda v, f=self.filters[name]: f(_text(v)), (node,)))
        return node

    def _single(self):
        if self._next("("):
            node = self._either()
            if not self._next(")"):
                raise TemplateError(f"missing ')' in {self.source!r}")
        elif word := self._next("true", "false"):
            node = Constant(word == "true")
        else:
            kind, token = self.tokens[self.at] if self.at < len(self.tokens) else ("end", "")
            self.at += 1
            if kind == "text":
                node = Constant(re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), token[1:-1], flags=re.S))
            elif kind == "number":
                node = Constant(int(token))
            elif kind == "name":
                node = Name(token)
            else:
                raise TemplateError(f"a value is missing in {self.source!r}")
        while self._next("."):
            node = _fold(Apply(_key, (node, Constant(self._name()))))
        return node

    def _name(self) -> str:
        if self.at >= len(self.tokens) or self.tokens[self.at][0] != "name":
            raise TemplateError(f"a name is missing in {self.source!r}")
        self.at += 1
        return self.tokens[self.at - 1][1]


class _Compiler:
    def __init__(self, source: str, filters: dict[str, Callable[[str], str]]) -> None:
        self.filters = filters
        self.pieces: list[tuple[str, str]] = []
        at = 0
        for m in _TAG.finditer(source):
            self.pieces.append(("text", source[at : m.start()]))
            self.pieces.append(("print" if "{{" in m[1] else "tag", m[2].strip()))
            at = m.end()
        self.pieces.append(("text", source[at:]))
        self.at = 0

    def expression(self, source: str) -> Constant | Name | Apply:
        return _Expression(source, self.filters).read()

    def block(self, *ends: str) -> tuple[Part, str]:
        """Parts up to one of the tags in ``ends``, and that tag."""
        parts: list[str | Part] = []
        while self.at < len(self.pieces):
            kind, body = self.pieces[self.at]
            self.at += 1
            if kind == "text":
                parts.append(body)
            elif kind == "print":
                node = self.expression(body)
                parts.append(_text(node.value) if isinstance(node, Constant) else _printed(_value(node)))
            elif body.split(" ")[0] in ends:
                return _sequence(parts), body
            elif body.startswith("if "):
                parts.append(self.choice(body[3:]))
            elif m := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", body, re.S):
                inner, _ = self.block("endfor")
                parts.append(_loop(m[1], _value(self.expression(m[2])), inner))
            elif body == "generation":
                inner, _ = self.block("endgeneration")
                parts.append(_marked(inner))
            else:
                raise TemplateError(f"unexpected tag {body!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]!r}")
        return _sequence(parts), ""

    def choice(self, condition: str) -> Part:
        test = self.expression(condition)
        then, tag = self.block("elif", "else", "endif")
        if tag.startswith("elif "):
            other = self.choice(tag[5:])
        elif tag == "else":
            other, _ = self.block("endif")
        else:
            other = _sequence([])
        if isinstance(test, Constant):
            return then if test.value else other
        value = _value(test)
        return lambda scope: then(scope) if value(scope) else other(scope)


def _sequence(parts: list[str | Part]) -> Part:
    """Parts one after the other; neighbouring fixed texts become one."""
    joined: list[str | Part] = []
    for part in parts:
        if isinstance(part, str) and joined and isinstance(joined[-1], str):
            joined[-1] += part
        elif part != "":
            joined.append(part)

    def render(scope: Scope) -> Iterator[tuple[str, bool]]:
        for part in joined:
            if isinstance(part, str):
                yield part, False
            else:
                yield from part(scope)

    return render


def _printed(value: Value) -> Part:
    return lambda scope: iter([(_text(value(scope)), False)])


def _loop(name: str, items: Value, body: Part) -> Part:
    def render(scope: Scope) -> Iterator[tuple[str, bool]]:
        for item in items(scope) or ():
            yield from body({**scope, name: item})

    return render


def _marked(body: Part) -> Part:
    return lambda scope: ((text, True) for text, _ in body(scope))


def compile_template(source: str, filters: dict[str, Callable[[str], str]] | None = None) -> Callable[..., Iterator[tuple[str, bool]]]:
    """A function of the template's names that yields ``(text, is it generated)`` in order."""
    part, _ = _Compiler(source, {"trim": str.strip, **(filters or {})}).block()
    return lambda **names: part(names)
