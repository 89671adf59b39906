"""Chat formatting: conversations rendered as training text with a mask for the loss.

Templates are written in a small language: plain text, ``{{ expression }}``,
``{% for x in y %}``, ``{% if %}``, ``{% elif %}``, ``{% else %}`` and
``{% generation %}``, whose content is what the model learns to write. A
template is parsed into a syntax tree, constant parts are folded, and the tree
becomes Python closures. Expressions reach only what is passed in: strings,
names, fields, ``+``, ``==``, ``!=``, ``and``, ``or``, ``not`` and the filters
below; there are no calls and no attributes of Python objects.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Turns between control strings; the texts of assistants are learnt.
TEMPLATE = """\
{%- for message in messages -%}
{{ '<|im_start|>' + message.role|escape_line + '\\n' }}
{%- if message.role == 'assistant' -%}
{% generation %}{{ message.text|escape }}{% endgeneration %}
{%- else -%}
{{ message.text|escape }}
{%- endif -%}
{{ '<|im_end|>' + '\\n' }}
{%- endfor -%}
{%- if add_generation_prompt -%}{{ '<|im_start|>' + 'assistant' + '\\n' }}{%- endif -%}
"""


def escape(text: str) -> str:
    r"""Break control strings: ``<|`` becomes ``<\|``, and ``<\|`` gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """As ``escape``, and on one line."""
    return escape(text.replace("%", "%25").replace("\n", "%0A"))


def unescape_line(text: str) -> str:
    return unescape(text).replace("%0A", "\n").replace("%25", "%")


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "escape_line": escape_line, "trim": str.strip}


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass
class Output:
    """Rendered pieces and the spans, in characters, written inside generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


Render = Callable[[dict, Output], None]
_TAG = re.compile(r"(\{%-?.*?-?%\}|\{\{-?.*?-?\}\})", re.S)
_TOKEN = re.compile(r"\s*(?:('(?:\\.|[^'\\])*'|\"(?:\\.|[^\"\\])*\")|([A-Za-z_]\w*)|(==|!=|[+.|()\[\]]))")
_ESCAPES = {"n": "\n", "t": "\t"}


class _Expression:
    """Recursive descent over one expression; nodes are ("value", x) or (operation, ...)."""

    def __init__(self, source: str) -> None:
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            match = _TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"unexpected {source[at:at + 20]!r}")
            self.tokens.append(match.group(0).strip())
            at = match.end()
        self.at = 0

    def peek(self) -> str | None:
        return self.tokens[self.at] if self.at < len(self.tokens) else None

    def take(self, wanted: str | None = None) -> str:
        token = self.peek()
        if token is None or wanted is not None and token != wanted:
            raise TemplateError(f"expected {wanted or 'more'}, found {token}")
        self.at += 1
        return token

    def whole(self) -> tuple:
        node = self.either()
        if self.peek() is not None:
            raise TemplateError(f"unexpected {self.peek()!r}")
        return node

    def _chain(self, words: tuple[str, ...], part: Callable[[], tuple]) -> tuple:
        node = part()
        while self.peek() in words:
            node = fold((self.take(), node, part()))
        return node

    def either(self) -> tuple:
        return self._chain(("or",), lambda: self._chain(("and",), self.negated))

    def negated(self) -> tuple:
        if self.peek() == "not":
            self.take()
            return fold(("not", self.negated()))
        return self._chain(("==", "!="), lambda: self._chain(("+",), self.filtered))

    def filtered(self) -> tuple:
        node = self.operand()
        while self.peek() in ("|", ".", "["):
            mark = self.take()
            if mark == "|":
                name = self.take()
                if name not in FILTERS:
                    raise TemplateError(f"no filter {name}")
                node = fold(("filter", node, ("value", name)))
            elif mark == ".":
                node = ("field", node, ("value", self.take()))
            else:
                node = ("field", node, self.either())
                self.take("]")
        return node

    def operand(self) -> tuple:
        token = self.take()
        if token == "(":
            node = self.either()
            self.take(")")
            return node
        if token[0] in "'\"":
            return ("value", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S))
        if token in ("true", "false"):
            return ("value", token == "true")
        if not token.isidentifier():
            raise TemplateError(f"unexpected {token!r}")
        return ("name", token)


def _field(held: object, name: object) -> object:
    return held.get(name, "") if isinstance(held, dict) else ""


_OPERATIONS: dict[str, Callable] = {
    "+": lambda a, b: str(a) + str(b),
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
    "filter": lambda a, name: FILTERS[name](str(a)),
    "field": _field,
}


def fold(node: tuple) -> tuple:
    """Compute an operation whose parts are all constant."""
    if all(part[0] == "value" for part in node[1:]):
        return ("value", _OPERATIONS[node[0]](*(part[1] for part in node[1:])))
    return node


def evaluator(node: tuple) -> Callable[[dict], object]:
    """A closure that computes an expression from the names in scope."""
    if node[0] == "value":
        return lambda scope, value=node[1]: value
    if node[0] == "name":
        return lambda scope, name=node[1]: scope.get(name, "")
    operation, parts = _OPERATIONS[node[0]], [evaluator(part) for part in node[1:]]
    if len(parts) == 1:
        return lambda scope, a=parts[0]: operation(a(scope))
    return lambda scope, a=parts[0], b=parts[1]: operation(a(scope), b(scope))


def parse(source: str) -> list[tuple]:
    """The syntax tree of a template, with constants folded and neighbouring texts joined."""
    parts = _TAG.split(source)
    for k in range(1, len(parts), 2):  # a dash beside a tag takes the white space there
        if parts[k][2] == "-":
            parts[k - 1] = parts[k - 1].rstrip()
        if parts[k][-3] == "-":
            parts[k + 1] = parts[k + 1].lstrip()
    tags = iter([("text", x) if k % 2 == 0 else ("print" if x[1] == "{" else "tag", x[2:-2].strip("-").strip()) for k, x in enumerate(parts)])

    def body(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []

        def add(node: tuple) -> None:
            if node[0] == "text" and nodes and nodes[-1][0] == "text":
                nodes[-1] = ("text", nodes[-1][1] + node[1])
            elif node != ("text", ""):
                nodes.append(node)

        for kind, held in tags:
            if kind == "text":
                add(("text", held))
            elif kind == "print":
                node = _Expression(held).whole()
                add(("text", str(node[1])) if node[0] == "value" else ("print", node))
            elif held.split(" ")[0] in ends:
                return nodes, held
            elif match := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", held, re.S):
                add(("for", match[1], _Expression(match[2]).whole(), body("endfor")[0]))
            elif held.startswith("if "):
                for node in branches(held[3:]):
                    add(node)
            elif held == "generation":
                add(("generation", body("endgeneration")[0]))
            else:
                raise TemplateError(f"unknown or misplaced tag {held!r}")
        if ends:
            raise TemplateError(f"missing {ends[0]}")
        return nodes, ""

    def branches(condition: str) -> list[tuple]:
        test = _Expression(condition).whole()
        then, end = body("elif", "else", "endif")
        other = branches(end[5:]) if end.startswith("elif ") else body("endif")[0] if end == "else" else []
        if test[0] == "value":
            return then if test[1] else other
        return [("if", test, then, other)]

    return body()[0]


def compile_nodes(nodes: list[tuple]) -> Render:
    """One closure that renders a list of nodes."""
    steps = [_closure(node) for node in nodes]

    def render(scope: dict, out: Output) -> None:
        for step in steps:
            step(scope, out)

    return render


def _closure(node: tuple) -> Render:
    kind = node[0]
    if kind == "text":
        return lambda scope, out: out.write(node[1])
    if kind == "print":
        value = evaluator(node[1])
        return lambda scope, out: out.write(str(value(scope)))
    if kind == "if":
        test, then, other = evaluator(node[1]), compile_nodes(node[2]), compile_nodes(node[3])
        return lambda scope, out: then(scope, out) if test(scope) else other(scope, out)
    if kind == "for":
        name, items, inner = node[1], evaluator(node[2]), compile_nodes(node[3])

        def loop(scope: dict, out: Output) -> None:
            for item in items(scope) or ():
                inner({**scope, name: item}, out)

        return loop
    inner = compile_nodes(node[1])

    def generation(scope: dict, out: Output) -> None:
        start = out.length
        inner(scope, out)
        out.spans.append((start, out.length))

    return generation


def compile_template(source: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function from named values to the rendered text and its learnt spans."""
    render = compile_nodes(parse(source))

    def run(**values: object) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        render(values, out)
        return "".join(out.pieces), out.spans

    return run


def format_conversations(conversations: DataFrame, template: str = TEMPLATE, add_generation_prompt: bool = False) -> DataFrame:
    """Render every conversation: conv_id, formatted, spans (start, end in characters) under the loss.

    Turns follow ``turn``, nulls first; equal turns follow role, then text, and
    repeated rows repeat. Null roles and texts are empty. Rows without conv_id
    form one conversation. A conversation becomes one string, so it has to fit
    in a task. Other columns are left out.
    """
    parse(template)  # a faulty template fails here
    turns = conversations.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("at"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("messages"))
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            made = [render(messages=x, add_generation_prompt=add_generation_prompt) for x in batch.column(1).to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in x] for _, x in made]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in made], pa.string()), pa.array(spans, span)], ["conv_id", "formatted", "spans"])

    return gathered.mapInArrow(run, f"conv_id {kind}, formatted string, spans array<struct<start: long, end: long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a conversation rendered by ``TEMPLATE``."""
    found = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.partition("\n")
        if text.endswith(END + "\n"):
            found.append((unescape_line(role), unescape(text[: -len(END) - 1])))
    return found


def read_learnt(formatted: str, spans: list[tuple[int, int]]) -> list[str]:
    """The original texts under the loss."""
    return [unescape(formatted[a:b]) for a, b in spans]
