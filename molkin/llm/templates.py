"""A compiler for chat templates: parse into a syntax tree, fold constants, generate closures.

The language supports ``{{ value }}``, ``{# comment #}`` and the tags ``for``, ``if``/``elif``/``else``, ``set`` and
``generation``, which marks the text a model is trained to generate. A ``-`` inside a tag's braces strips
adjacent whitespace. Expressions are literals, names, ``a.key``, ``a[index]``, ``a | filter``, the operators
below and ``a if b else c``.

Templates are sandboxed by construction. They can index the dicts, lists and strings passed to them and apply
the functions listed here. They cannot call arbitrary functions or access attributes of Python objects.
"""

import ast
import json
import operator
import re
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


class Node(NamedTuple):
    """A syntax tree node. ``value`` is a constant, a name or a pure function, depending on ``kind``."""

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


class RenderedText(NamedTuple):
    """Rendered text and the code point ranges emitted inside ``generation`` tags."""

    text: str
    generated: list[tuple[int, int]]


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    in_bounds = (
        isinstance(container, list | str)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    )
    return container[key] if in_bounds else None


_FILTERS = {
    "trim": lambda value: _text(value).strip(),
    "lower": lambda value: _text(value).lower(),
    "upper": lambda value: _text(value).upper(),
    "capitalize": lambda value: _text(value).capitalize(),
    "length": lambda value: len(value or ""),
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
}

# Binary operators, from lowest to highest precedence. "or", "and" and "not" have lower precedence than all of these.
_OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "in": lambda item, container: item in container,
    },
    {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge},
    {"~": lambda left, right: _text(left) + _text(right)},
    {"+": operator.add, "-": operator.sub},
    {"%": lambda left, right: int(left) % int(right)},
)
_LITERALS = {"true": True, "false": False, "none": None}

_STRING = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_TAG = re.compile(
    rf"\{{#.*?#\}}|\{{([{{%])(-?)((?:{_STRING}|[^'\"])*?)(-?)[}}%]\}}", re.DOTALL
)
_WORD = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S")
_END_OF_TAG = "}}"


def compile_template(
    source: str, constants: Mapping[str, Any] | None = None
) -> Callable[..., RenderedText]:
    """Return a function that renders the template from keyword arguments. Undefined names are None and render empty."""
    compiled = _compile_node(fold_constants(parse(source), constants or {}))

    def render(**variables: Any) -> RenderedText:
        output = _OutputBuffer()
        compiled(variables, output)
        return RenderedText("".join(output.parts), output.generated)

    return render


def parse(source: str) -> Node:
    return _Parser(source).block()[0]


class _Parser:
    """Recursive descent parser over the tokens of all tags. Text between tags becomes a printed string literal."""

    def __init__(self, source: str):
        tokens, last_end, trim_next = [], 0, False
        for tag in [*_TAG.finditer(source), None]:
            text = source[last_end : tag.start() if tag else None]
            if "{{" in text or "{%" in text:
                raise TemplateError(f"A tag is not closed in {text!r}")
            text = text.lstrip() if trim_next else text
            tokens += [
                "print",
                repr(text.rstrip() if tag and tag[2] else text),
                _END_OF_TAG,
            ]
            if tag and tag[1]:
                tokens += (
                    ["print"] * (tag[1] == "{") + _WORD.findall(tag[3]) + [_END_OF_TAG]
                )
            last_end, trim_next = (tag.end(), bool(tag[4])) if tag else (None, False)
        self.words = ["", *reversed(tokens)]

    def accept(self, *expected: str) -> str | None:
        return self.words.pop() if self.words[-1] in expected else None

    def expect(self, expected: str) -> None:
        if not self.accept(expected):
            raise TemplateError(f"Expected {expected!r} but found {self.words[-1]!r}")

    def name(self) -> str:
        if not self.words[-1].isidentifier():
            raise TemplateError(f"Expected a name but found {self.words[-1]!r}")
        return self.words.pop()

    def block(self, *end_tags: str) -> tuple[Node, str | None]:
        """Parse statements until one of ``end_tags`` or the end of input. Return the block and the matched end tag."""
        statements = []
        while not (end_tag := self.accept(*end_tags)) and self.words[-1]:
            statements.append(self.statement(self.name()))
        if end_tags and not end_tag:
            raise TemplateError(f"The tag {end_tags[-1]} is missing")
        if end_tag not in (None, "elif"):
            self.expect(_END_OF_TAG)
        return Node("block", children=tuple(statements)), end_tag

    def statement(self, tag: str) -> Node:
        if tag == "print":
            return Node("print", children=(self.value_until(_END_OF_TAG),))
        if tag == "if":
            condition = self.value_until(_END_OF_TAG)
            then_branch, end_tag = self.block("elif", "else", "endif")
            if end_tag == "endif":
                return Node("choice", children=(condition, then_branch, Node("block")))
            else_branch = (
                self.statement("if") if end_tag == "elif" else self.block("endif")[0]
            )
            return Node("choice", children=(condition, then_branch, else_branch))
        if tag in ("for", "set"):
            name = self.name()
            self.expect("in" if tag == "for" else "=")
            value = self.value_until(_END_OF_TAG)
            return Node(
                tag,
                name,
                (value, self.block("endfor")[0]) if tag == "for" else (value,),
            )
        if tag == "generation":
            self.expect(_END_OF_TAG)
            return Node("generation", children=(self.block("endgeneration")[0],))
        raise TemplateError(f"Unexpected tag {tag}")

    def value_until(self, terminator: str) -> Node:
        value = self.value()
        self.expect(terminator)
        return value

    def value(self) -> Node:
        value = self.logical("or")
        if not self.accept("if"):
            return value
        condition = self.logical("or")
        return Node(
            "choice",
            children=(
                condition,
                value,
                self.value() if self.accept("else") else Node("constant"),
            ),
        )

    def logical(self, op: str) -> Node:
        left = self.logical("and") if op == "or" else self.negation()
        return Node(op, children=(left, self.logical(op))) if self.accept(op) else left

    def negation(self) -> Node:
        return (
            Node("call", operator.not_, (self.negation(),))
            if self.accept("not")
            else self.binary(0)
        )

    def binary(self, precedence: int) -> Node:
        if precedence == len(_OPERATORS):
            return self.suffixed(self.atom())
        left = self.binary(precedence + 1)
        while symbol := self.accept(*_OPERATORS[precedence]):
            left = Node(
                "call",
                _OPERATORS[precedence][symbol],
                (left, self.binary(precedence + 1)),
            )
        return left

    def suffixed(self, value: Node) -> Node:
        while symbol := self.accept(".", "[", "|"):
            if symbol != "|":
                key = (
                    Node("constant", self.name())
                    if symbol == "."
                    else self.value_until("]")
                )
                value = Node("call", _get_item, (value, key))
            elif (name := self.name()) in _FILTERS:
                value = Node("call", _FILTERS[name], (value,))
            else:
                raise TemplateError(f"Unknown filter {name}")
        return value

    def atom(self) -> Node:
        if self.accept("("):
            return self.value_until(")")
        if self.accept("-"):
            return Node("call", operator.neg, (self.suffixed(self.atom()),))
        if self.words[-1][:1] in ("'", '"') or self.words[-1].isdecimal():
            return Node(
                "constant", ast.literal_eval(self.words.pop().replace("\n", r"\n"))
            )
        name = self.name()
        return (
            Node("constant", _LITERALS[name])
            if name in _LITERALS
            else Node("name", name)
        )


def fold_constants(node: Node, constants: Mapping[str, Any]) -> Node:
    """Substitute ``constants``, evaluate constant expressions, remove dead branches and merge adjacent text nodes."""
    children = tuple(fold_constants(child, constants) for child in node.children)
    is_constant = [child.kind == "constant" for child in children]
    if node.kind in ("name", "for", "set") and node.value in constants:
        if node.kind != "name":
            raise TemplateError(f"The constant {node.value} cannot be assigned")
        return Node("constant", constants[node.value])
    if node.kind == "call" and all(is_constant):
        return Node("constant", node.value(*(child.value for child in children)))
    if node.kind == "choice" and is_constant[0]:
        return children[1] if children[0].value else children[2]
    if node.kind in ("and", "or") and is_constant[0]:
        return (
            children[0]
            if bool(children[0].value) == (node.kind == "or")
            else children[1]
        )
    if node.kind == "print" and is_constant[0]:
        return Node("text", _text(children[0].value))
    return node._replace(
        children=_flatten_statements(children) if node.kind == "block" else children
    )


def _flatten_statements(statements: tuple[Node, ...]) -> tuple[Node, ...]:
    flattened: list[Node] = []
    for statement in statements:
        for node in statement.children if statement.kind == "block" else [statement]:
            if node.kind == "text" and flattened and flattened[-1].kind == "text":
                flattened[-1] = Node("text", flattened[-1].value + node.value)
            elif node != Node("text", ""):
                flattened.append(node)
    return tuple(flattened)


class _OutputBuffer:
    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.generated: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _compile_node(node: Node) -> Callable[[dict, _OutputBuffer], Any]:
    """Compile ``node`` into a closure that takes a scope and an output buffer, so rendering never walks the tree."""
    value = node.value
    child_fns = [_compile_node(child) for child in node.children]
    first, second, third = [*child_fns, None, None, None][:3]

    def render_block(scope: dict, output: _OutputBuffer) -> None:
        for child_fn in child_fns:
            child_fn(scope, output)

    def render_loop(scope: dict, output: _OutputBuffer) -> None:
        items = first(scope, output) or []
        for index, item in enumerate(items):
            loop_vars = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == len(items) - 1,
            }
            second({**scope, value: item, "loop": loop_vars}, output)

    def render_generation(scope: dict, output: _OutputBuffer) -> None:
        start = output.length
        n_prior_spans = len(output.generated)
        first(scope, output)
        output.generated[n_prior_spans:] = [(start, output.length)]

    return {
        "constant": lambda scope, output: value,
        "name": lambda scope, output: scope.get(value),
        "call": lambda scope, output: value(
            *[child_fn(scope, output) for child_fn in child_fns]
        ),
        "and": lambda scope, output: first(scope, output) and second(scope, output),
        "or": lambda scope, output: first(scope, output) or second(scope, output),
        "choice": lambda scope, output: (second if first(scope, output) else third)(
            scope, output
        ),
        "text": lambda scope, output: output.write(value),
        "print": lambda scope, output: output.write(_text(first(scope, output))),
        "set": lambda scope, output: scope.update({value: first(scope, output)}),
        "block": render_block,
        "for": render_loop,
        "generation": render_generation,
    }[node.kind]
