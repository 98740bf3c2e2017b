"""Find secrets in source code, configuration and prose.

Fixed patterns find credentials by their shape. A small lexer then reads
assignments (``name = "literal"``, ``name: value``, ``name: type = "literal"``,
``"name" => "a" + b``) into name-literal pairs, carries constants through later assignments, and scores each
literal by how sensitive the name is that it ends up in. ``dsn_part = "s3cr3t..."``
followed by ``db_password = dsn_part`` reports the literal where it was written.

Spans are code-point offsets, end exclusive. A null text has no spans.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")
SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Parts of a name, and what each says about the value being secret (1: surely).
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
    "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.6, "bearer": 0.9, "signature": 0.6,
}
# Pairs of parts that are sensitive only together.
SENSITIVE_PAIRS = {("api", "key"): 1.0, ("access", "key"): 1.0, ("private", "key"): 1.0, ("encryption", "key"): 1.0}
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|changeme|example.*|your.*|none|null|true|false|undefined|redacted|todo|test)$")
MIN_LITERAL = 8
MIN_SCORE = 0.6

_OPERATOR = re.compile(r":=|=>|[:=]")
_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_$.-")
# What may follow a name: a closing quote or bracket, an array's size, a mark for optional names.
_NAME_END = re.compile(r"""(?:\[\d*\]|["'`]?\]?\??)\Z""", re.ASCII)
_TYPE_NAME = r"""["']?[&*]*(?:'\w++[ \t]++)?(?:(?:mut|const|readonly)[ \t]++)?[A-Za-z_](?:\w|\.|::)*+(?>\[(?:[^=\n:;{}()]|::)*\]|<(?:[^=\n:;{}()]|::)*>)?[?!"']?"""
# The type in ``name: type = value``. Without a blank before ``=`` a quote must follow, as ``=`` may end encoded data.
_TYPE = re.compile(
    rf"""[ \t]*+{_TYPE_NAME}(?:[ \t]*+[|&][ \t]*+{_TYPE_NAME})*+(?:[ \t]++(?P<a>:?=)(?![=>])|(?P<b>:?=)(?=[ \t]*+[A-Za-z]{{0,2}}["'`]))""",
    re.ASCII,
)
# Types that are never names of constants.
TEXT_TYPES = {"str", "string", "String", "bytes", "char", "text", "Text", "any", "Any", "object", "Object", "None", "null", "undefined"}
_QUOTED = r"""[A-Za-z]{0,2}(?:"((?:[^"\\\n]|\\[\s\S])*+)"|'((?:[^'\\\n]|\\[\s\S])*+)'|`((?:[^`\\\n]|\\[\s\S])*+)`)"""
_BARE = r"[ \t]*+([A-Za-z0-9_$+/.=~-]+)"
_VALUE = re.compile(rf"[ \t]*+{_QUOTED}|{_BARE}")
# After ``=`` or ``+`` a quoted literal may stand on the next line.
_VALUE_BELOW = re.compile(rf"\s*+{_QUOTED}|{_BARE}")
# A sum may break its line on either side of ``+``; one in the first column marks an added line of a diff.
_PLUS = re.compile(r"(?:\s*[ \t])?\+\s*+(?=[\"'`A-Za-z_$])")
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")


def name_weight(name: str) -> float:
    """How sensitive a name's parts are, from 0 to 1 (``dbPassword``, ``API_KEY``)."""
    parts = [p.lower() for p in _PARTS.findall(name)]
    single = max((SENSITIVE.get(p, 0.0) for p in parts), default=0.0)
    return max([single, *(SENSITIVE_PAIRS.get(pair, 0.0) for pair in zip(parts, parts[1:]))])


def literal_weight(value: str) -> float:
    """How much a literal looks generated: 0 for placeholders and short values,
    else from one half up to 1 with the entropy of its characters."""
    if len(value) < MIN_LITERAL or PLACEHOLDER.match(value) or value.startswith(("$", "{", "<")):
        return 0.0
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    return 0.5 + 0.5 * min(1.0, entropy / 3.5)


def _name_before(text: str, end: int, blanks: str = " \t\r\n") -> tuple[str, int]:
    """The name that ends at ``end``, before any run of ``blanks``, and where it starts."""
    while end and text[end - 1] in blanks:
        end -= 1
    end = _NAME_END.search(text, max(0, end - 12), end).start()
    start = end
    while start and text[start - 1] in _NAME_CHARS:
        start -= 1
    while start < end and text[start] in "0123456789.-":
        start += 1
    return text[start:end], start


def _assigned(text: str, position: int, constants: dict, below: bool) -> tuple[dict, int]:
    """The literals that make up the value at ``position``, as a text by span, and where
    it ends. Known names stand for the literals they hold; ``+`` joins operands. A
    literal that occurs repeatedly in a sum counts once."""
    parts: dict[tuple[int, int], str] = {}
    while match := (_VALUE_BELOW if below else _VALUE).match(text, position):
        group, position = match.lastindex, match.end()
        value, bare = match.group(group), group == 4
        if bare and value in constants:
            parts.update(constants[value])
        elif not bare or any(c.isdigit() for c in value):
            parts[match.span(group)] = value
        plus = _PLUS.match(text, position)
        if not plus:
            break
        position, below = plus.end(), True
    return parts, position


def lexed_literals(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that end up in sensitively named targets."""
    constants: dict[str, dict] = {}
    found: set[tuple[int, int]] = set()
    done = 0
    for operator in _OPERATOR.finditer(text):
        start = operator.start()
        if start < done:
            continue
        name, begin = _name_before(text, start)
        if not name:
            continue
        names, parts = [name], {}
        if operator[0] == ":" and (typed := _TYPE.match(text, operator.end())):
            parts, end = _assigned(text, typed.end(), constants, True)
            # In ``note: name = value`` what looks like a type is the name.
            inner = _name_before(text, typed.start(typed.lastgroup))[0]
            if parts and inner and inner not in TEXT_TYPES:
                names.append(inner)
        elif name in TEXT_TYPES and (declared := _name_before(text, begin, " \t")[0]):
            names.append(declared)
        if not parts:
            parts, end = _assigned(text, operator.end(), constants, operator[0] != ":")
        if not parts:
            constants.pop(name, None)
            continue
        done = end
        constants.update(dict.fromkeys(names, parts))
        weight = max(map(name_weight, names))
        if weight and weight * literal_weight("".join(parts.values())) >= MIN_SCORE:
            found.update((a, b) for a, b in parts if b > a)
    return sorted(found)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end), by start, then kind.

    The lexer adds only literals that no pattern already covers."""
    text = text or ""
    spans = []
    assigns = "=" in text or ":" in text
    if assigns:
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if assigns:
        # Of the spans that start at or before a literal, the one that reaches furthest decides.
        covered = sorted((a, b) for _, a, b in spans)
        starts, reach = [a for a, _ in covered], [0, *accumulate((b for _, b in covered), max)]
        spans += [("literal", a, b) for a, b in lexed_literals(text) if reach[bisect_right(starts, a)] < b]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with every secret replaced by ``mark``; overlapping spans become one."""
    spans = find_secrets(text)
    if not spans:
        return text
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secret_spans(text: Column) -> Column:
    """Column of the secrets in ``text``: an array of (kind, start, end)."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py())] for t in texts]
        return pa.array(rows, kind)

    return spans(text)


def redacted(text: Column, mark: str = "[SECRET]") -> Column:
    """Column of ``text`` with its secrets replaced by ``mark``; null stays null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py(), mark) for t in texts], pa.string())

    return clean(text)
